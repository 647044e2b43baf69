"""Every corpus query over whole tables against a plain computation of the same result."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from kmpost.llm import queries
from kmpost.llm.text_hashing import word_shingles
from tests.conftest import data_dir

FOLDER = data_dir("sf0.01")


@pytest.fixture(scope="module")
def documents(spark):
    rows = spark.read.parquet(f"{FOLDER}/documents.parquet").collect()
    return {r["doc_id"]: r for r in rows}


@pytest.fixture(scope="module")
def vectors(spark):
    rows = spark.read.parquet(f"{FOLDER}/embeddings.parquet").collect()
    return np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], np.float64)


def test_toxicity_separates_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = queries.toxicity_scores(spark, folder).collect()
    held = [(labels[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    toxic, clean = [p for label, p in held if label], [p for label, p in held if not label]
    assert np.mean(toxic) > 0.85
    assert np.mean(clean) < 0.03
    assert len(rows) == 10_000 and all(0 <= r["score"] <= 1 for r in rows)


def test_languages_of_held_out_documents(spark, documents):
    rows = queries.document_languages(spark, FOLDER).collect()
    right = [r["lang_pred"] == documents[r["doc_id"]]["lang"] for r in rows
             if r["held_out"] and len(documents[r["doc_id"]]["text"]) > 50]
    assert np.mean(right) > 0.95
    assert len(rows) == len(documents)


def test_permutation_index_recall(spark):
    folder = data_dir("sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    ids, values = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], np.float64)
    found = defaultdict(list)
    for r in queries.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    recalls = []
    for q in ids[ids % 100 == 0]:
        apart = np.sqrt(((values - values[ids == q]) ** 2).sum(axis=1))
        apart[ids == q] = np.inf
        true = ids[np.lexsort((ids, apart))[:10]]
        recalls.append(len(set(true) & {v for v, _ in found[q]}) / 10)
        assert all(abs(s - apart[ids == v][0]) < 1e-12 for v, s in found[q])
    assert np.mean(recalls) >= 0.9


def test_vector_approximation_is_exact(spark, vectors):
    ids, values = vectors
    whole = np.floor(256 * values).astype(np.int64)
    expected = {}
    for q in ids[ids % 50 == 0]:
        scores = whole @ whole[ids == q][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        expected.update({(q, rank + 1): (ids[i], scores[i]) for rank, i in enumerate(order)})
    rows = queries.largest_products(spark, FOLDER).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in rows} == expected


def _encoded(documents, name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {d: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids for d, r in documents.items()}


def test_token_files_hold_every_id(spark, documents):
    expected, start = {}, 0
    encoded = _encoded(documents, "word_bpe_49k.json")
    for doc_id in sorted(documents):
        ids = np.array([*encoded[doc_id], 1], "<u4")
        expected[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    rows = queries.token_file_digests(spark, FOLDER).collect()
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in rows} == expected


def test_mix_meets_its_targets(spark, documents):
    rows = queries.source_mix(spark, FOLDER).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        doc = documents[r["doc_id"]]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"]))
        assert r["taken"] <= 3 * r["size"]
        sizes[doc["source"]] += r["size"]
        taken[doc["source"]] += r["taken"]
        targets[doc["source"]] = r["target"]
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes))}
    left, open_sources, expected = sum(sizes.values()), set(sizes), {}
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if share * weights[s] > 3 * sizes[s]]
        for s in full or list(open_sources):
            expected[s] = 3 * sizes[s] if full else share * weights[s]
            open_sources.discard(s)
        left -= sum(expected[s] for s in full)
    for s in sizes:
        assert targets[s] == pytest.approx(expected[s])
        assert abs(taken[s] - targets[s]) <= max(r["size"] for r in rows)


def test_near_duplicates_match_all_pairs(spark, documents):
    sets = {d: frozenset(word_shingles(r["text"]).tolist()) for d, r in documents.items()}
    holders = defaultdict(list)
    for d, shingles in sets.items():
        for s in shingles:
            holders[s].append(d)
    links, label = defaultdict(set), {d: d for d in sets}
    for d, shingles in sets.items():
        for other in {o for s in shingles for o in holders[s] if o < d}:
            if len(shingles & sets[other]) >= 0.8 * len(shingles | sets[other]):
                links[d].add(other)
                links[other].add(d)
    for d in sorted(sets):
        open_docs = [d] if label[d] == d else []
        while open_docs:
            for o in links[open_docs.pop()]:
                if label[o] > d:
                    label[o] = d
                    open_docs.append(o)
    rows = queries.near_duplicate_documents(spark, FOLDER).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == {d: (label[d], len(links[d])) for d in sets}


def _luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def plain_spans(text):
    """The pattern matches of a text, found with the patterns in their plain form."""
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 12 <= len(d) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
    }
    found = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, valid)) in enumerate(patterns.items())
             for m in re.finditer(pattern, text) if valid(m.group(), re.sub("[^0-9]", "", m.group()))]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_personal_data_patterns(spark, documents):
    rows = queries.personal_data_spans(spark, FOLDER).collect()
    assert len(rows) == len(documents)
    for r in rows:
        expected = plain_spans(documents[r["doc_id"]]["text"])
        assert r["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert r["n_email"] == sum(s.startswith("email") for s in expected)
        assert set(expected) <= set(r["spans"].split(",")) | {""}


def test_packed_sequences_hold_every_id_once(spark, documents):
    encoded = _encoded(documents, "byte_bpe_50k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, FOLDER).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, ids in encoded.items():
        ids, at = np.array([*ids, 0], "<u4"), 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 1024 and at & (at - 1) == 0


def test_shards_are_equal_and_keep_copies_together(spark, documents):
    rows = queries.document_shards(spark, FOLDER).collect()
    slots, groups = defaultdict(list), defaultdict(set)
    for r in rows:
        text = documents[r["doc_id"]]["text"].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        slots[r["shard"]].append(r["slot"])
        groups[text].add(r["shard"])
    assert len(rows) == len(documents) and set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(len(s) - 1 for s in groups.values()) <= 16
