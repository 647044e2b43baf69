"""Near-duplicate documents: MinHash bands over word shingles, then exact verification.

1. Every text becomes its set of five-word shingles and a MinHash signature, cut into trees. Texts with
   equal sets are one node from here on, however many copies there are.
2. Each tree groups the nodes by a hash of the first levels of their signature. This prefix has the longest length at
   which two nodes of the wanted similarity share one in some tree with the target probability. Only prefixes that
   several nodes share go on.
3. Inside a shared prefix, whole signatures tell which nodes may be similar. Each prefix yields at most one
   link per node, enough to keep candidates connected; the connected sets are the candidate groups.
4. Within a candidate group every pair of shingle sets is compared exactly, in blocks of bounded size, with
   matrix products. No pair ever becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kmpost.llm.text_hashing import mix, word_shingles
from kmpost.llm.worker_models import release_models
from kmpost.operators.components import connected_components
from kmpost.session import scratch_dir

TREES = 20
LONGEST_PREFIX = 6
TARGET_RECALL = 0.999
#: Nodes of one prefix in a chunk; of larger prefixes, every two chunks are looked at together.
PREFIX_CHUNK = 4096
#: Work of one exact block: shingles plus a fixed share for each node.
BLOCK_WORK = 1 << 20
NODE_WORK = 512

_random = np.random.default_rng(5)
_FACTORS = _random.integers(1, 1 << 63, TREES * LONGEST_PREFIX, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, TREES * LONGEST_PREFIX, dtype=np.uint64)


def prefix_length(similarity: float, target: float = TARGET_RECALL) -> int:
    """The longest prefix that two sets of this similarity share in some tree with probability ``target``."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** TREES < target:
        length -= 1
    return length


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a non-empty shingle set."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[at:at + 2048]
        np.minimum(least, (part[None, :] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1), out=least)
    return mix(least)


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a shingle set."""
    return np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)], np.uint64).tobytes()


def sign_texts(docs: DataFrame, width: int, prefix: int) -> DataFrame:
    """doc_id, text_key, node (null for a text without words), n_shingles, prefixes (one hash a tree), signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_models()
        trees = np.arange(1, TREES + 1, dtype=np.uint64)
        for batch in batches:
            nodes, sizes, prefixes, signatures = [], [], [], []
            for text in batch.column("text"):
                shingles = word_shingles(text.as_py(), width)
                sizes.append(len(shingles))
                if not len(shingles):
                    nodes.append(None)
                    prefixes.append(None)
                    signatures.append(None)
                    continue
                values = minhash(shingles)
                own = trees
                for level in values.reshape(TREES, LONGEST_PREFIX)[:, :prefix].T:
                    own = mix(own * np.uint64(0x9E3779B97F4A7C15) ^ level)
                nodes.append(set_key(shingles))
                prefixes.append(own.view(np.int64))
                signatures.append((values & np.uint64(255)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                ["doc_id", "text_key", "node", "n_shingles", "prefixes", "signature"])

    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sign, "doc_id bigint, text_key bigint, node binary, n_shingles bigint, prefixes array<bigint>, signature binary")


def _merge(group: np.ndarray, members: np.ndarray) -> bool:
    """Gives all groups that ``members`` belong to one number; tells whether that changed any."""
    old = np.unique(group[members])
    if len(old) < 2:
        return False
    group[np.isin(group, old)] = old[0]
    return True


def _candidate_links(similarity: float):
    """Links within each prefix between nodes whose signatures agree about as often as similar sets' do."""
    functions = TREES * LONGEST_PREFIX
    expected = similarity + (1 - similarity) / 256
    least = functions * expected - 3.5 * np.sqrt(functions * expected * (1 - expected))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, targets = [], []
            for low, members in zip(batch.column("low").to_pylist(), batch.column("members"), strict=True):
                rows = sorted(members.as_py(), key=lambda r: r["chunk"] != low)
                # Members of the higher chunk meet each other where that chunk is alone.
                leading = sum(r["chunk"] == low for r in rows)
                nodes = [r["node"] for r in rows]
                signatures = np.frombuffer(b"".join(r["signature"] for r in rows), np.uint8).reshape(len(rows), -1)
                group = np.arange(len(rows))
                for i in range(leading):
                    near = np.flatnonzero((signatures == signatures[i]).sum(axis=1) >= least)
                    _, first = np.unique(group[near], return_index=True)
                    joined = [j for j in near[first] if group[j] != group[i]]
                    if _merge(group, near):
                        sources += [nodes[i]] * len(joined)
                        targets += [nodes[j] for j in joined]
                        if (group == group[0]).all():
                            break
            yield pa.RecordBatch.from_arrays([pa.array(sources, pa.binary()), pa.array(targets, pa.binary())],
                                             ["src", "dst"])

    return link


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of flags: which sets (sorted, distinct hashes) have at least this Jaccard similarity.

    Sets are described by how they differ from what most of them hold, so groups of near copies need
    only a few columns.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets], np.float32)
    rows = np.repeat(np.arange(count), sizes.astype(np.int64))
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held * 2 > count
    differing = np.where(common, count - held, held)
    apart = np.bincount(rows, np.where(common[column], -1.0, 1.0), count).astype(np.float32) + common.sum()
    shared = np.zeros((count, count), np.float32)
    wanted = np.flatnonzero(differing > 1)
    number = np.full(len(held), -1)
    number[wanted] = np.arange(len(wanted))
    at = number[column]
    order = np.argsort(at, kind="stable")
    at, rows = at[order], rows[order]
    for begin in range(0, len(wanted), 4096):
        chosen = wanted[begin:begin + 4096]
        block = np.zeros((count, len(chosen)), np.float32)
        own = slice(*np.searchsorted(at, (begin, begin + len(chosen))))
        block[rows[own], at[own] - begin] = 1
        block[:, common[chosen]] = 1 - block[:, common[chosen]]
        shared += block @ block.T
    apart = apart[:, None] + apart[None, :] - 2 * shared
    both = sizes[:, None] + sizes[None, :]
    return (both - apart).astype(np.float64) / (both + apart) >= similarity


def _verified(similarity: float):
    """(node, root, links) for nodes with a verified link: copies of similar nodes, and a node of the same group."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[list, list, list] = ([], [], [])
            for low, high, members in zip(*(batch.column(c) for c in ("low", "high", "members")), strict=True):
                values = members.values
                nodes = values.field("node").to_pylist()
                blocks = values.field("block").to_numpy()
                copies = values.field("copies").to_numpy()
                lists = values.field("shingles")
                flat, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
                near = similar_pairs([flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], similarity)
                np.fill_diagonal(near, False)
                if low.as_py() != high.as_py():
                    near &= blocks[:, None] != blocks[None, :]
                links = near @ copies
                group = np.arange(len(nodes))
                for i in np.flatnonzero(near.any(axis=1)):
                    _merge(group, np.append(np.flatnonzero(near[i]), i))
                for i in np.flatnonzero(links):
                    for column, value in zip(found, (nodes[i], nodes[group[i]], int(links[i])), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.binary()), pa.array(found[1], pa.binary()),
                                              pa.array(found[2], pa.int64())], ["node", "root", "links"])

    return verify


def _classify(spark: SparkSession, docs: DataFrame, similarity: float, width: int) -> DataFrame:
    """doc_id, text_key, label (null without words), class_id and n_links of each row."""
    folder = scratch_dir(spark, "near-duplicates")
    sign_texts(docs, width, prefix_length(similarity)).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    (signed.filter("node is not null").groupBy("node")
     .agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
          F.first("prefixes").alias("prefixes"), F.first("signature").alias("signature"))
     .write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")

    posts = nodes.select("node", F.explode("prefixes").alias("prefix"))
    crowded = posts.groupBy("prefix").agg(F.count("*").alias("n")).filter("n > 1")
    chunks = F.ceil(F.col("n") / PREFIX_CHUNK)
    shared = posts.join(crowded, "prefix").select(
        "node", "prefix", F.pmod(F.xxhash64("node", "prefix"), chunks).alias("chunk"), chunks.alias("chunks"))
    members = (shared.join(nodes.select("node", "signature"), "node")
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)))
               .groupBy("prefix", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))
               .agg(F.collect_list(F.struct("node", "signature", "chunk")).alias("members")).filter(F.size("members") > 1))
    links = members.select("low", "members").mapInArrow(_candidate_links(similarity), "src binary, dst binary")
    candidates = connected_components(spark, links).withColumnRenamed("label", "candidate")

    candidates = candidates.join(nodes.drop("prefixes", "signature"), "node")
    work = F.col("n_shingles") + NODE_WORK
    blocks = candidates.groupBy("candidate").agg(F.ceil(F.sum(work) / BLOCK_WORK).alias("blocks"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [word_shingles(t.as_py(), width) for t in batch.column("text")]
            same = [set_key(s) == n.as_py() for s, n in zip(sets, batch.column("node"), strict=True)]
            kept = pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["node", "shingles"])
            yield kept.filter(pa.array(same, pa.bool_()))

    texts = (docs.select(F.col("doc_id").cast("bigint"), "text").join(candidates.select("doc_id", "node"), "doc_id")
             .select("node", "text").mapInArrow(shingle, "node binary, shingles array<bigint>")
             .groupBy("node").agg(F.first("shingles").alias("shingles")))
    block = F.pmod(F.xxhash64("node"), "blocks")
    placed = (candidates.join(blocks, "candidate").join(texts, "node")
              .select("candidate", "node", "copies", "shingles", block.alias("block"),
                      F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")))
    pairs = (placed.groupBy("candidate", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .agg(F.collect_list(F.struct("node", "block", "copies", "shingles")).alias("members"))
             .filter(F.size("members") > 1).select("low", "high", "members"))
    pairs.mapInArrow(_verified(similarity), "node binary, root binary, links bigint").write.parquet(f"{folder}/links")
    linked = spark.read.parquet(f"{folder}/links")

    groups = connected_components(spark, linked.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (nodes.select("node", "copies", "doc_id").join(groups, "node", "left").join(counts, "node", "left")
               .withColumn("label", F.coalesce("label", "node")))
    names = classes.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    classes = classes.join(names, "label").select(
        "node", "label", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "text_key", "node").join(classes, "node", "left").select(
        "doc_id", "text_key", "label", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, similarity: float = 0.8,
                           width: int = 5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id and n_links.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is at least
    ``similarity``; case and punctuation do not count. Classes are the connected sets of links, named by their
    smallest doc_id; n_links counts a document's links, copies included. A text without words (null, empty,
    only signs) has no links and is its own class. Rows without doc_id are classed by their text. Other
    columns are ignored.
    """
    return _classify(spark, docs, similarity, width).select("doc_id", "class_id", "n_links")


def distinct_documents(spark: SparkSession, docs: DataFrame, similarity: float = 0.8, width: int = 5) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates: the one with the smallest doc_id, with all columns.

    Texts without words are no duplicates of each other, but of rows with equal doc_id and text one stays.
    """
    found = _classify(spark, docs, similarity, width)
    # A row without doc_id stands for its class only if all of them lack it.
    own = F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("kept_id"),
                   F.col("text_key").alias("kept_key"))
    kept = (found.filter("label is not null").groupBy("label").agg(F.min(own).alias("kept")).select("kept.*")
            .unionByName(found.filter("label is null").select(own.alias("kept")).select("kept.*")).distinct())
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct(*docs.columns).alias("row"))
    joined = whole.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key")))
    first = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("doc_id"))
    return joined.withColumn("copy", first).filter("copy = 1").select("row.*")
