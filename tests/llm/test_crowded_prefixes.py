"""Near copies are found within large families of pages made from one template. All texts are made up for the test."""

from kmpost.llm import near_duplicates


def test_near_copies_among_pages_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PREFIX_CHUNK", 1)
    template = " ".join(f"template{i}" for i in range(100))
    texts = [(2 * pair + side, " ".join([template, *(f"pair{pair}x{i}" for i in range(34)),
                                         *(f"page{pair}x{side}x{i}" for i in range(14))]))
             for pair in range(300) for side in range(2)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    rows = near_duplicates.near_duplicate_classes(spark, docs).collect()
    assert {(r["doc_id"], r["class_id"], r["n_links"]) for r in rows} == {(d, d - d % 2, 1) for d, _ in texts}
