"""Compact files of token ids: patched frame-of-reference blocks.

Ids are cut into blocks of 1,024. A block stores its smallest id, the differences from it packed
at the bit width that holds nine tenths of them, and the differences that need more bits as a list
of exceptions. Start positions of the blocks let a reader decode any range without the rest.

Documents lie in ascending order of their id. One row of the written Parquet table is one segment:
whole documents, about a million ids, with the lengths of its documents. Parquet carries the binary
segments so that Spark's committer places them on any storage and a lost executor leaves no partial file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kmpost.llm.tokenization import shared_tokenizer

BLOCK = 1024
LANES = 64
PACKED_SHARE = 0.9
SEGMENT_IDS = 1 << 20
HEADER = np.dtype([("ids", "<u8"), ("blocks", "<u4"), ("exceptions", "<u4")])
BLOCK_INDEX = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2"), ("start", "<u4")])
SEGMENTS = "part int, segment int, n_ids long, doc_ids array<bigint>, lengths array<bigint>, payload binary"
DECODED = "part int, segment int, position bigint, doc_id bigint, n_tokens bigint, ids_crc32 bigint"


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 values below 2**width as rows of ``width`` 64-bit words."""
    packed = np.zeros((len(values), width), np.uint64)
    for lane in range(LANES if width else 0):
        word, shift = divmod(lane * width, 64)
        packed[:, word] |= values[:, lane] << np.uint64(shift)
        if shift + width > 64:
            packed[:, word + 1] |= values[:, lane] >> np.uint64(64 - shift)
    return packed


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    values = np.zeros((len(packed), LANES), np.uint64)
    for lane in range(LANES if width else 0):
        word, shift = divmod(lane * width, 64)
        values[:, lane] = packed[:, word] >> np.uint64(shift)
        if shift + width > 64:
            values[:, lane] |= packed[:, word + 1] << np.uint64(64 - shift)
    return values & np.uint64((1 << width) - 1)


def encode_ids(ids: np.ndarray) -> bytes:
    """Ids (unsigned 32-bit) as one binary segment."""
    count = len(ids)
    blocks = -(-count // BLOCK)
    padded = np.empty(blocks * BLOCK, np.uint64)
    padded[:count] = ids
    padded[count:] = ids[-1] if count else 0
    padded = padded.reshape(blocks, BLOCK)
    index = np.zeros(blocks, BLOCK_INDEX)
    least = padded.min(axis=1) if blocks else np.empty(0, np.uint64)
    rest = padded - least[:, None]
    place = int(PACKED_SHARE * BLOCK)
    high = np.partition(rest, place, axis=1)[:, place] if blocks else least
    widths = np.frexp(high.astype(np.float64))[1].astype(np.uint8)
    outside = rest >= (np.uint64(1) << widths.astype(np.uint64))[:, None]
    at = np.flatnonzero(outside)
    exceptions = (at % BLOCK).astype("<u2"), rest.reshape(-1)[at].astype("<u4")
    rest[outside] = 0
    index["least"], index["width"], index["exceptions"] = least, widths, outside.sum(axis=1)
    lengths = widths.astype(np.int64) * (BLOCK // LANES)
    starts = np.concatenate(([0], np.cumsum(lengths)))
    index["start"] = starts[:-1]
    words = np.empty(starts[-1], np.uint64)
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        packed = _pack(rest[chosen].reshape(-1, LANES), int(width)).reshape(len(chosen), -1)
        words[starts[chosen][:, None] + np.arange(packed.shape[1])] = packed
    header = np.array([(count, blocks, len(at))], HEADER)
    return b"".join(x.tobytes() for x in (header, index, *exceptions, words.astype("<u8")))


def decode_ids(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` up to ``last`` (exclusive; default all) of a segment; reads only the blocks that hold them."""
    count, blocks, exceptional = (int(x) for x in np.frombuffer(data, HEADER, 1)[0])
    last = count if last is None else min(last, count)
    if first >= last:
        return np.empty(0, np.uint32)
    at = HEADER.itemsize
    index = np.frombuffer(data, BLOCK_INDEX, blocks, at)
    at += blocks * BLOCK_INDEX.itemsize
    positions = np.frombuffer(data, "<u2", exceptional, at)
    values = np.frombuffer(data, "<u4", exceptional, at + 2 * exceptional)
    at += 6 * exceptional
    begin, end = first // BLOCK, -(-last // BLOCK)
    rest = np.empty((end - begin, BLOCK), np.uint64)
    for width in np.unique(index["width"][begin:end]):
        chosen = np.flatnonzero(index["width"][begin:end] == width)
        size = int(width) * (BLOCK // LANES)
        words = np.frombuffer(data, "<u8", -1, at)
        packed = words[index["start"][begin:end][chosen].astype(np.int64)[:, None] + np.arange(size)]
        rest[chosen] = _unpack(packed.reshape(len(chosen) * (BLOCK // LANES), int(width)), int(width)).reshape(-1, BLOCK)
    bounds = np.concatenate(([0], np.cumsum(index["exceptions"], dtype=np.int64)))
    own = slice(bounds[begin], bounds[end])
    rows = np.repeat(np.arange(end - begin), index["exceptions"][begin:end])
    rest[rows, positions[own]] = values[own]
    ids = (rest + index["least"][begin:end].astype(np.uint64)[:, None]).reshape(-1)
    return ids[first - begin * BLOCK:last - begin * BLOCK].astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encodes ``docs`` (doc_id, text) and writes their ids, each document followed by ``end_id``, to a new folder.

    Rows with equal doc_id are ordered by a hash of their text; a null doc_id comes first; a null text counts as empty.
    Other columns are ignored. Every text is encoded whole.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        end = np.array([end_id], np.uint32)
        part, number, size, held = TaskContext.get().partitionId(), 0, 0, []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate([x for _, x in held])
            row = {"part": part, "segment": number, "n_ids": len(ids), "doc_ids": [d for d, _ in held],
                   "lengths": [len(x) for _, x in held], "payload": encode_ids(ids)}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())]))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                held.append((doc_id, np.concatenate((tokenizer.encode(text.as_py()), end))))
                size += len(held[-1][1])
                if size >= SEGMENT_IDS:
                    yield segment()
                    number, size, held = number + 1, 0, []
        if held:
            yield segment()

    order = ["doc_id", "text_key"]
    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text")
               .repartitionByRange(*order).sortWithinPartitions(*order))
    ordered.select("doc_id", "text").mapInArrow(segments, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a folder written by ``write_token_files``, from its decoded ids.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers).
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(row["payload"]).astype("<u4").tobytes()
                lengths = np.array(row["lengths"], np.int64)
                ends = 4 * np.cumsum(lengths)
                n = len(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - 4 * lengths, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["segment"], np.int32)),
                     pa.array(ends // 4 - lengths), pa.array(row["doc_ids"], pa.int64()), pa.array(lengths),
                     pa.array(sums, pa.int64())],
                    ["part", "segment", "position", "doc_id", "n_tokens", "ids_crc32"])

    files = spark.read.schema(SEGMENTS).parquet(path)
    sizes = files.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row per written partition, so the running total over all of them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("inner_start", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).join(parts, "part")
              .select("part", "segment", (F.col("part_start") + F.col("inner_start")).alias("segment_start")))
    decoded = files.select("part", "segment", "doc_ids", "lengths", "payload").mapInArrow(
        documents, DECODED)
    return decoded.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("position")).alias("start"), "n_tokens", "ids_crc32")
