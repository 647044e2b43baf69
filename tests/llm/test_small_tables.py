"""Odd rows in small tables: nulls, empty and wordless texts, repeated rows, extra columns; and empty tables.

All texts here are made up for the tests.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kmpost.llm import (curve_packing, language, near_duplicates, permutation_index, personal_data, sharding,
                        source_mixing, token_files, toxicity, vector_approximation)
from kmpost.llm.tokenization import WordCachingTokenizer, tokenizer_file

TEXT = "The quick brown fox jumps over the lazy dog and runs far away into the deep green forest at night"
ROWS = [
    (1, TEXT, "en", "a", 1), (1, TEXT, "en", "a", 1), (2, TEXT + " again", "en", None, 2), (3, None, None, "b", 3),
    (4, "", "en", "b", None), (5, "!!! ...", None, "c", 5), (None, TEXT, None, None, None), (6, "x" * 50_000, "de", "c", 6),
    (7, "Write to ann@example.org or +49 30 1234567, card 4111 1111 1111 1111, host 10.0.0.256 or 10.0.0.25.", "en", "a", 7),
]
SCHEMA = "doc_id bigint, text string, lang string, source string, score int"


@pytest.fixture(scope="module", params=["odd rows", "empty table"])
def docs(spark, request):
    return spark.createDataFrame(ROWS if request.param == "odd rows" else [], SCHEMA)


def test_every_row_gets_a_result(spark, docs, tmp_path):
    count = docs.count()
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, None)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert toxicity.score_toxicity(docs, model).filter("score between 0 and 1").count() == count
    found = language.identify_languages(docs, language.learn_languages(docs))
    assert found.count() == count and found.filter("doc_id in (3, 4, 5) and lang_pred <> 'und'").count() == 0
    assert source_mixing.mix_sources(docs).filter("copies between 0 and 3").count() == count
    shards = sharding.shard_documents(spark, docs, 4).groupBy("shard").count().collect()
    assert sum(r["count"] for r in shards) == count and all(r["count"] in (2, 3) for r in shards)
    packed = curve_packing.pack_documents(spark, docs, tokenizer_file("byte_bpe_50k.json"), 0)
    assert packed.filter("start = 0").count() == count
    token_files.write_token_files(docs, f"{tmp_path}/tokens", tokenizer_file("word_bpe_49k.json"), 1)
    assert token_files.read_token_files(spark, f"{tmp_path}/tokens").count() == count


def test_near_duplicates_of_odd_rows(spark, docs):
    found = {(r["doc_id"], r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicate_classes(spark, docs).collect()}
    if docs.isEmpty():
        assert not found
    else:
        assert found == {(1, 1, 3), (2, 1, 3), (None, 1, 3), (3, 3, 0), (4, 4, 0), (5, 5, 0), (6, 6, 0), (7, 7, 0)}


def test_redaction_keeps_rows_and_columns(spark, docs):
    rows = personal_data.redacted_documents(spark, docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r["doc_id"] == 7:
            assert r["text"] == "Write to [email] or [phone], card [card], host 10.0.0.256 or [ip]."
            assert r["score"] == 7


def test_toxic_words_in_other_spellings_and_in_quotations():
    lexicon = toxicity.FuzzyLexicon(["wretch", "fool"])
    assert lexicon.match("wretch") == (0, 0)
    assert [lexicon.match(w) for w in ("wrtch", "wrretch", "wretsh")] == [(0, 1)] * 3
    assert lexicon.match("fooi") is None and lexicon.match("wr") is None
    assert toxicity.term_strengths(lexicon, "You wretch") == {0: 1.0}
    assert toxicity.term_strengths(lexicon, 'He said "you wretch" to me') == {0: toxicity.QUOTED}


def test_vectors_with_holes(spark):
    rows = [(0, [1.0, 0.0]), (100, [0.0, 1.0]), (1, [1.0, 0.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]),
            (5, [0.0, 0.0]), (6, [1.0, 0.0, 0.0]), (None, [1.0, 1.0]), (7, [])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    query = F.col("vec_id") % 100 == 0
    near = permutation_index.nearest_neighbours(vectors, query, 2).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in near} == {(0, 1, 1), (0, 2, 100), (100, 1, 0), (100, 2, 1)}
    best = vector_approximation.largest_inner_products(vectors, query, 1).collect()
    assert {(r["query_id"], r["vec_id"], r["score"]) for r in best} == {(0, 1, 65536), (100, 0, 0)}
    empty = vectors.limit(0)
    assert permutation_index.nearest_neighbours(empty, query).count() == 0


def test_products_of_large_components(spark):
    """Plain integer arithmetic gives the same scores; one vector goes beyond 64 bits."""
    rows = [(i, [float(x) for x in (1e6 * (i % 3), -3.5e3 * i, 0.123 * i, 1e6)] * 16) for i in range(60)]
    rows.append((99, [1e300] * 64))
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows[:-1]}
    best = vector_approximation.largest_inner_products(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 50 == 0, 3).collect()
    for q in (0, 50):
        scores = sorted(((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q))
        found = [(-r["score"], r["vec_id"]) for r in sorted(best, key=lambda r: r["rank"]) if r["query_id"] == q and r["vec_id"] != 99]
        assert found == scores[:len(found)] and len(found) >= 2


def test_strings_of_special_tokens_give_their_ids():
    from tokenizers import Tokenizer

    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain, ours = Tokenizer.from_file(tokenizer_file(name)), WordCachingTokenizer(tokenizer_file(name))
        for text in ("one <|endoftext|> two", "<|endoftext|>", "<|ENDOFTEXT|> no", "a<|startoftext|>\n b"):
            assert ours.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("count", [0, 1, 1023, 1024, 5000])
def test_token_blocks_round_trip(count):
    ids = np.random.default_rng(count).integers(0, 50_000, count).astype(np.uint32)
    ids[::97] = 2**32 - 1
    data = token_files.encode_ids(ids)
    assert (token_files.decode_ids(data) == ids).all()
    assert (token_files.decode_ids(data, 900, 2100) == ids[900:2100]).all()


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 4), axis=-1).reshape(-1, 4)
    keys = curve_packing.hilbert_key(cells, 3)
    along = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(8**4)) and (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_pipeline_over_odd_rows(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # Document 2 repeats document 1, and the mix has no room for both documents of source a.
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 3, 4, 5, 6}
