"""Token alignment against plain encoding of whole texts; all texts are made up for the tests."""

import hashlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from kmpost.llm import token_alignment
from kmpost.llm.tokenization import tokenizer_file

TEXTS = ["Hello, wonderful world. Hello again!", "a  b\n\nc\td", " leading and trailing ", "\nfirst", "x,y.z, w .5 3.14,",
         "naïve café — 日本 語 🙂 b", "<|endoftext|> <s> <0x41>", "a▁b", "", None, "Hello, wonderful world. Hello again!",
         "donaudampfschifffahrt" * 500]


def plain_alignment(aligner, text):
    """(A ids, B ids, groups, links) by comparing all byte ranges of whole-text encodings."""
    if not text:
        return [], [], [], []
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    in_a, in_b = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if b"".join(in_a) != (" " + text).encode() or b"".join(in_b) != (" " + text).encode():
        return [], [], [], []
    ends_a, ends_b = [0, *accumulate(map(len, in_a))], [0, *accumulate(map(len, in_b))]
    links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
             if ends_a[i] < ends_b[j + 1] and ends_b[j] < ends_a[i + 1]] if len(a) < 500 else None
    shared = [0, *sorted(set(ends_a[1:]) & set(ends_b[1:]))]
    groups = [(a[ends_a.index(x):ends_a.index(y)], b[ends_b.index(x):ends_b.index(y)])
              for x, y in zip(shared, shared[1:])]
    return a, b, groups, links


@pytest.fixture(scope="module")
def paths():
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def test_groups_equal_those_of_whole_texts(paths):
    aligner = token_alignment.PieceAligner(*paths)
    for text in TEXTS:
        assert aligner.groups(text) == plain_alignment(aligner, text)[2]


def test_counts_over_all_texts(spark, paths):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS[:-1])] + [(None, "Hello", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, pairs string").repartition(3)
    aligner, total, best = token_alignment.PieceAligner(*paths), Counter(), defaultdict(int)
    expected = {doc_id: plain_alignment(aligner, text) for doc_id, text, _ in rows}
    for *_, links in expected.values():
        total.update(links)
    for (_, b), n in total.items():
        best[b] = max(best[b], n)
    found = token_alignment.align_tokenizers(spark, docs, *paths).collect()
    assert len(found) == len(rows)
    for r in found:
        a, b, groups, links = expected[r["doc_id"]]
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert tuple(r)[1:] == (len(a), len(b), len(groups), len(links), sum(total[p] == best[p[1]] for p in links),
                                sum(total[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if a else "")
    assert token_alignment.align_tokenizers(spark, docs.limit(0), *paths).count() == 0


def test_files_are_read_a_few_chunks_at_a_time(spark, paths, tmp_path):
    # Each text, made up for the test, fills a chunk.
    docs = spark.createDataFrame([(i,) for i in range(6)], "doc_id bigint").coalesce(1).selectExpr("doc_id", "repeat('a ', 1000000) text")
    token_alignment._write_chunks(docs, f"{tmp_path}/chunks", *paths)
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "chunks").glob("*.parquet")]
    groups = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(groups) == 6 and max(groups) <= 4


def test_chunks_count_alike_after_pieces_are_forgotten(paths):
    aligner = token_alignment.PieceAligner(*paths)
    rows = []
    for _ in range(2):
        chunk = token_alignment._Chunk(aligner)
        for doc_id, text in enumerate(TEXTS[:-1]):
            chunk.add(doc_id, text)
        rows.append(chunk.row(0))
        aligner.forget()
        aligner.pieces("other words first")
    assert rows[0]["counts"] == rows[1]["counts"] and rows[0]["hashes"] == rows[1]["hashes"]
    assert dict(zip(rows[0]["pairs"], rows[0]["uses"])) == dict(zip(rows[1]["pairs"], rows[1]["uses"]))
