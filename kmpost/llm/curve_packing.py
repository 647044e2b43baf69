"""Packing of documents into training sequences along a space-filling curve.

Each document becomes a hashed vector of its character runs, projected to four dimensions and
placed on a Hilbert curve. Documents sorted by their place on the curve resemble their neighbours,
so a sequence holds related text. Tokens are laid down one after another and cut every 1,024; what
is left at the end of a partition becomes sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmpost.llm.text_hashing import character_counts
from kmpost.llm.tokenization import shared_tokenizer
from kmpost.session import scratch_dir

DIMENSIONS = 4
BITS = 8
FEATURES = 256
PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint")


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of rows of cell numbers below 2**bits.

    The cells' bits are read from the highest: each level's orthant is turned into the curve's local
    frame (a reflection and a rotation of the axes) and gives the next digit of the key.
    """
    count, dims = cells.shape
    full = (1 << dims) - 1
    entry, turn, key = np.zeros(count, np.int64), np.zeros(count, np.int64), np.zeros(count, np.int64)
    for level in range(bits - 1, -1, -1):
        corner = np.zeros(count, np.int64)
        for axis in range(dims):
            corner |= ((cells[:, axis] >> level) & 1) << axis
        local = corner ^ entry
        by = (turn + 1) % dims
        local = ((local >> by) | (local << (dims - by))) & full
        digit = local.copy()
        for shift in (1, 2, 4):
            digit ^= digit >> shift
        key = (key << dims) | digit
        # Where the curve enters the next orthant, and along which axis it crosses it.
        even = np.where(digit == 0, 0, (digit - 1) & ~1)
        enters = even ^ (even >> 1)
        back = np.where(digit % 2 == 0, digit - 1, digit)
        trailing_ones = np.zeros(count, np.int64)
        rest = np.where(digit == 0, 0, back)
        for _ in range(dims):
            trailing_ones += rest & 1
            rest = np.where(rest & 1, rest >> 1, 0)
        across = trailing_ones % dims
        entry ^= ((enters << by) | (enters >> (dims - by))) & full
        turn = (turn + across + 1) % dims
    return key


def _projections(texts: list[str | None]) -> np.ndarray:
    """Hashed vectors of texts, of length one, projected to ``DIMENSIONS`` fixed directions."""
    directions = np.random.default_rng(20260102).standard_normal((FEATURES, DIMENSIONS))
    counts = np.array([character_counts(t, FEATURES) for t in texts], np.float64).reshape(len(texts), FEATURES)
    weights = np.log1p(counts)
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12) @ directions


def with_projections(docs: DataFrame) -> DataFrame:
    """doc_id and text of ``docs`` with ``at``, the text's place in ``DIMENSIONS`` dimensions, and a hash of the text."""
    @F.pandas_udf("array<double>")
    def project(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_projections(texts.tolist())))

    return docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_key"), project("text").alias("at"))


def curve_edges(projected: DataFrame) -> np.ndarray:
    """Edges of 2**BITS about equally filled cells in each dimension, from ``at`` of all documents."""
    shares = F.array(*[F.lit(i / (1 << BITS)) for i in range(1, 1 << BITS)])
    found = projected.agg(*[F.percentile_approx(F.col("at")[d], shares) for d in range(DIMENSIONS)]).first()
    return np.array([edges or [0.0] * ((1 << BITS) - 1) for edges in found]).T


def _filled_lengths(left: int) -> list[int]:
    """A remainder as powers of two, largest first."""
    return [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1]


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 1024) -> DataFrame:
    """Packs ``docs`` (doc_id, text) into sequences of ``length`` (a power of two) tokens.

    Every document is encoded whole and followed by ``end_id``; null texts count as empty. Returns one
    row per piece of a document in a sequence: doc_id, start (the document's ids before the piece),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id and
    offset. Repeated rows are packed each; other columns are ignored.
    """
    # Texts are projected once; edges, ranges and the sort then read the stored result.
    path = f"{scratch_dir(spark, 'curve-packing')}/projected"
    with_projections(docs).write.parquet(path)
    stored = spark.read.parquet(path)
    edges = curve_edges(stored)

    @F.pandas_udf("bigint")
    def place(at: pd.Series) -> pd.Series:
        projected = np.array(at.tolist(), np.float64).reshape(len(at), DIMENSIONS)
        cells = np.stack([np.searchsorted(edges[:, d], projected[:, d]) for d in range(DIMENSIONS)], axis=1)
        return pd.Series(hilbert_key(cells.astype(np.int64)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        end = np.array([end_id], np.uint32)
        sequence, filled, open_pieces, rows = TaskContext.get().partitionId() << 40, 0, [], []
        names = [field.split()[0] for field in PIECES.split(", ")]

        def emit(pieces: list[tuple], number: int) -> None:
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, number, offset))
                offset += len(ids)

        def batch_of_rows() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.concatenate((tokenizer.encode(text.as_py()), end)).astype("<u4")
                start = 0
                while start < len(ids):
                    piece = ids[start:start + length - filled]
                    open_pieces.append((doc_id, start, piece, len(ids)))
                    start, filled = start + len(piece), filled + len(piece)
                    if filled == length:
                        emit(open_pieces, sequence)
                        sequence, filled, open_pieces = sequence + 1, 0, []
            yield batch_of_rows()
            rows.clear()
        for size in _filled_lengths(filled):
            taken = []
            while size:
                doc_id, start, ids, total = open_pieces.pop(0)
                if len(ids) > size:
                    open_pieces.insert(0, (doc_id, start + size, ids[size:], total))
                    ids = ids[:size]
                taken.append((doc_id, start, ids, total))
                size -= len(ids)
            emit(taken, sequence)
            sequence += 1
        yield batch_of_rows()

    placed = stored.select("doc_id", "text", "text_key", place("at").alias("place"))
    order = ["place", "doc_id", "text_key"]
    along = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return along.select("doc_id", "text").mapInArrow(pack, PIECES)
