"""Words that give a protected value away are removed with it.

All texts, names and numbers here are made up for the tests.
"""

import random

from kmpost.llm import personal_data

COMMON = ("the train leaves early from platform nine and arrives late while rain falls over quiet hills near old "
          "stations where people wait with heavy bags for news about lines bridges signals tracks call at").split()


def redacted(spark, texts):
    """The redacted ``texts``, which stand among 3,000 others of common words."""
    draw = random.Random(3)
    others = [" ".join(draw.choices(COMMON, k=12)) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate([*texts, *others])), "doc_id bigint, text string")
    rows = personal_data.redacted_documents(spark, docs).filter(f"doc_id < {len(texts)}").orderBy("doc_id").collect()
    return [r["text"] for r in rows]


def test_name_beside_a_number_of_one_text(spark):
    assert redacted(spark, ["call Zephyrine at +49 30 7654321 about the train"]) == ["call  at [phone] about the train"]


def test_copies_of_a_text_do_not_hide_a_name(spark):
    texts = [f"call Zephyrine at +49 30 7654321 {end}" for end in ("early", "late", "about news")]
    found = redacted(spark, texts + texts[:1] * 1000)
    assert set(found) == {f"call  at [phone] {end}" for end in ("early", "late", "about news")}


def test_every_mention_in_the_text_goes_short_names_too(spark):
    middle = " the train leaves early" * 20
    text = f"Kim Zephyrine{middle} call kim at +49 30 7654321{middle} news about Zephyrine"
    assert redacted(spark, [text]) == [f" {middle} call  at [phone]{middle} news about "]
