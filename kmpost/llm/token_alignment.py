"""Alignment of the tokens of two tokenizers over the same texts.

Both tokenizers spell out the same bytes, so each token ends at a byte offset. Offsets where tokens of both
end cut a text into groups, the smallest runs of tokens that spell the same. Within a group, tokens whose bytes
overlap are linked. Between any two neighbouring ends of either side lies one token of each, so the merged ends
give the links, one for each of them.

Neither tokenizer joins a word to the white space after it, so a text falls into pieces that are aligned on
their own; a worker aligns each different piece once. How often two ids are linked in all texts together is
counted over distinct pieces and pairs, never over single links.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmpost.llm.tokenization import BYTE_CHARACTERS
from kmpost.llm.worker_models import worker_model
from kmpost.session import scratch_dir

#: Both tokenizers start a token at single white space between other characters, and at a comma or full stop after a letter.
CUTS = re.compile(r"(?=[ \n.,])(?:(?<=\S)(?=[ \n]\S)|(?<=[^\W\d_])(?=[.,]))")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: Aligned pieces that a worker remembers, and pieces of texts in one chunk: bounds on memory.
REMEMBERED = 300_000
CHUNK_PIECES = 1_000_000
#: Chunks are rows of several megabytes, and writers and readers hold a whole row group.
ROW_GROUP_CHUNKS = 4
CHUNKS = ("chunk bigint, doc_ids array<bigint>, counts binary, hashes array<string>, pieces binary, links binary, "
          "pairs array<bigint>, uses array<bigint>")
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
           "groups_sha256 string")


class Alignment(NamedTuple):
    """Numbers of the groups that the tokens of both sides lie in, and for each link its two tokens and where it ends."""

    a_groups: np.ndarray
    b_groups: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray
    ends: np.ndarray


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
    """Groups and links of two tokenizations, given the byte offsets where their tokens end.

    Every token has at least one byte, and both sides end at the same offset.
    """
    ends = np.union1d(a_ends, b_ends)
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return Alignment(np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends),
                     np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends), ends)


def _written(ids: int, end: bytes) -> np.ndarray:
    """Each id as text, followed by a comma, and then each followed by ``end``."""
    return np.array([b"%d%s" % (i, after) for after in (b",", end) for i in range(ids)], object)


class PieceAligner:
    """Aligns texts as tokenized by a byte-level BPE file (A, with a space before the text) and a
    sentencepiece model (B, which adds that space itself)."""

    def __init__(self, byte_level_path: str, sentencepiece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        self.model = self.a.model
        self.b = SentencePieceProcessor(model_file=sentencepiece_path)
        byte_of = {chr(c): b for b, c in BYTE_CHARACTERS.items()}
        self.a_bytes = {i: bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
                        for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.b_bytes = []
        for i in range(self.b.get_piece_size()):
            name = self.b.id_to_piece(i)
            byte = BYTE_PIECE.fullmatch(name) if self.b.is_byte(i) else None
            self.b_bytes.append(bytes([int(byte[1], 16)]) if byte else name.replace("▁", " ").encode())
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_sizes[[*self.a_bytes]] = [*map(len, self.a_bytes.values())]
        self.b_sizes = np.array([*map(len, self.b_bytes)], np.int64)
        self.a_written, self.b_written = _written(len(self.a_sizes), b"|"), _written(len(self.b_sizes), b";")
        self.forget()

    def forget(self) -> None:
        """Gives up all known pieces; their numbers lose their meaning."""
        self.numbers: dict[str, int] = {}
        self.inexact: set[int] = set()
        #: By number: the groups as text, four counts (A's and B's tokens, groups, links) and, joined, the linked pairs.
        self.written: list[bytes] = []
        self.counts, self.links = array("q"), array("q")

    def _ids_of_a(self, piece: str) -> list[int]:
        if piece[1:].isalpha() and piece[0] == " ":
            # A word of letters is one unit to the tokenizer, so its merges apply at once.
            return [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_CHARACTERS))]
        return self.a.encode(piece, add_special_tokens=False).ids

    def aligned(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, Alignment, np.ndarray] | None:
        """Ids of both sides, their alignment and the number of A's ids up to the end of each piece.

        Returns None if a tokenizer does not spell out the pieces exactly.
        """
        # B's own space would join a comma, but not a line feed; so pieces without a space follow one.
        of_b = self.b.encode([p[1:] if p[0] == " " else "\n" + p for p in pieces], num_threads=1)
        a_ids, b_ids, stops = [], [], []
        for piece, ids in zip(pieces, of_b, strict=True):
            a_ids += self._ids_of_a(piece)
            b_ids += ids if piece[0] == " " else ids[2:]
            stops.append(len(a_ids))
        if not b"".join([self.a_bytes[i] for i in a_ids]) == "".join(pieces).encode() == b"".join([self.b_bytes[i] for i in b_ids]):
            return None
        a, b = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
        return a, b, align(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])), np.array(stops)

    def _learn(self, pieces: list[str]) -> None:
        if not (found := self.aligned(pieces)):
            if len(pieces) > 1:
                self._learn(pieces[:len(pieces) // 2])
                self._learn(pieces[len(pieces) // 2:])
            else:
                self.inexact.add(len(self.written))
                self.numbers[pieces[0]] = len(self.written)
                self.written.append(b"")
                self.counts.extend((0, 0, 0, 0))
            return
        a, b, (a_groups, b_groups, a_linked, b_linked, ends), a_stops = found
        # Tokens in the order of the groups, A's first; the last one of a group and side is followed by another mark.
        last_a, last_b = (np.append(groups[1:] != groups[:-1], True) for groups in (a_groups, b_groups))
        order = np.argsort(np.concatenate((2 * a_groups, 2 * b_groups + 1)), kind="stable")
        marked = np.concatenate((self.a_written[a + len(self.a_sizes) * last_a], self.b_written[b + len(self.b_sizes) * last_b]))
        written = marked[order].tolist()
        groups = a_groups[a_stops - 1] + 1
        b_stops = np.searchsorted(b_groups, groups)
        links = np.searchsorted(a_linked, a_stops)
        stops = np.column_stack((a_stops, b_stops, groups, links))
        self.counts.frombytes(np.diff(stops, axis=0, prepend=0).astype(np.int64).tobytes())
        self.links.frombytes((a[a_linked] << 32 | b[b_linked]).tobytes())
        start = 0
        for piece, stop in zip(pieces, (a_stops + b_stops).tolist(), strict=True):
            self.numbers[piece] = len(self.written)
            self.written.append(b"".join(written[start:stop]))
            start = stop

    def pieces(self, text: str | None) -> list[int]:
        """Numbers of the aligned pieces of a text; none if the text is null or empty or a tokenizer does not
        spell it out exactly."""
        if not text:
            return []
        found = CUTS.split(" " + text)
        if new := set(found).difference(self.numbers):
            self._learn(list(new))
        numbers = [*map(self.numbers.__getitem__, found)]
        return numbers if self.inexact.isdisjoint(numbers) else []

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        """The groups of a text in order, as ids of both sides."""
        written = b"".join([self.written[i] for i in self.pieces(text)]).decode()
        return [tuple([*map(int, side.split(","))] for side in group.split("|")) for group in written.split(";")[:-1]]


def shared_aligner(byte_level_path: str, sentencepiece_path: str) -> PieceAligner:
    """The aligner of a Python worker, which keeps its known pieces from task to task."""
    return worker_model(PieceAligner, byte_level_path, sentencepiece_path)


class _Chunk:
    """Documents of one task with the numbers of their pieces, which ``aligner`` must know until the row is made."""

    def __init__(self, aligner: PieceAligner):
        self.aligner = aligner
        self.doc_ids: list[int | None] = []
        self.hashes: list[str] = []
        self.lengths: list[int] = []
        self.pieces = array("I")

    def add(self, doc_id: int | None, text: str | None) -> None:
        own = self.aligner.pieces(text)
        written = b"".join([*map(self.aligner.written.__getitem__, own)])
        self.doc_ids.append(doc_id)
        self.hashes.append(hashlib.sha256(written[:-1]).hexdigest() if own else "")
        self.lengths.append(len(own))
        self.pieces.extend(own)

    def is_full(self) -> bool:
        return len(self.pieces) + len(self.doc_ids) >= CHUNK_PIECES or len(self.aligner.numbers) > REMEMBERED

    def row(self, number: int) -> dict:
        """The chunk with its distinct pieces numbered anew, and its distinct linked pairs."""
        known = np.array(self.aligner.counts, np.int64).reshape(-1, 4)
        pieces = np.array(self.pieces, np.uint32)
        used = np.bincount(pieces, minlength=len(known))
        held = np.flatnonzero(used)
        renumbered = np.zeros(len(known), np.uint32)
        renumbered[held] = np.arange(len(held))
        lengths = np.array(self.lengths, np.int64)
        ends = np.cumsum(lengths)
        counts = [lengths]
        for size in known.T:
            sums = np.concatenate(([0], np.cumsum(size[pieces])))
            counts.append(sums[ends] - sums[ends - lengths])
        flat = np.array(self.aligner.links, np.int64)[np.repeat(used > 0, known[:, 3])]
        pairs, at = np.unique(flat, return_inverse=True)
        n_links = known[held, 3]
        uses = np.bincount(at, weights=np.repeat(used[held], n_links), minlength=len(pairs)).astype(np.int64)
        return {"chunk": number, "doc_ids": self.doc_ids, "counts": np.column_stack(counts).tobytes(), "hashes": self.hashes,
                "pieces": renumbered[pieces].astype("<u4").tobytes(),
                "links": np.concatenate(([len(held)], n_links, at)).astype("<u4").tobytes(), "pairs": pairs, "uses": uses}


def _arrow_schema(text: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string(), "boolean": pa.bool_(),
             "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split(" ") for field in text.split(", "))])


def _write_chunks(docs: DataFrame, path: str, byte_level_path: str, sentencepiece_path: str) -> None:
    schema = _arrow_schema(CHUNKS)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(byte_level_path, sentencepiece_path)
        number, chunk = TaskContext.get().partitionId() << 32, _Chunk(aligner)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                chunk.add(doc_id, text.as_py())
                if chunk.is_full():
                    yield pa.RecordBatch.from_pylist([chunk.row(number)], schema)
                    number, chunk = number + 1, _Chunk(aligner)
                    if len(aligner.numbers) > REMEMBERED:
                        aligner.forget()
        if chunk.doc_ids:
            yield pa.RecordBatch.from_pylist([chunk.row(number)], schema)

    docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(chunks, CHUNKS).write.option(
        "parquet.block.row.count.limit", ROW_GROUP_CHUNKS).parquet(path)


def _sum_up(chunks: pa.Table, totals: pa.Table) -> pa.Table:
    """Rows of ``ALIGNED`` for the one chunk of a group, given the totals of its pairs."""
    rows = []
    order = np.argsort(totals.column("pair").to_numpy())
    total = totals.column("total").to_numpy()[order]
    best = totals.column("best").to_numpy(zero_copy_only=False)[order].astype(np.int64)
    for chunk in chunks.to_pylist():
        counts = np.frombuffer(chunk["counts"], np.int64).reshape(-1, 5)
        links = np.frombuffer(chunk["links"], "<u4").astype(np.int64)
        ends = np.cumsum(links[1:links[0] + 1])
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        at = links[links[0] + 1:]
        pieces = np.frombuffer(chunk["pieces"], "<u4")
        stops = np.cumsum(counts[:, 0])
        sums = []
        for value in (best, total):
            over_links = np.concatenate(([0], np.cumsum(value[at] if len(at) else at)))
            over_pieces = np.concatenate(([0], np.cumsum((over_links[ends] - over_links[starts])[pieces])))
            sums.append(over_pieces[stops] - over_pieces[stops - counts[:, 0]])
        rows.append([pa.array(chunk["doc_ids"], pa.int64()), *(pa.array(c) for c in counts[:, 1:].T), *map(pa.array, sums),
                     pa.array(chunk["hashes"], pa.string())])
    schema = _arrow_schema(ALIGNED)
    return pa.Table.from_batches([pa.RecordBatch.from_arrays(r, schema=schema) for r in rows], schema)


def align_tokenizers(spark: SparkSession, docs: DataFrame, byte_level_path: str, sentencepiece_path: str) -> DataFrame:
    """Aligns the tokens of every text of ``docs`` (doc_id, text); one row of counts per document.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is linked at least as often
    in all texts as any other pair with the same B id), count_sum (how often the pairs of its links are linked in
    all texts, summed over its links) and groups_sha256 (hash of the groups written as ``a1,a2|b1;a3|b2,b3``).
    Texts that are null, empty or not spelled out exactly by both tokenizers have no tokens: zeros and an empty
    string. Repeated rows count each; other columns are ignored. ``PieceAligner.groups`` gives the groups themselves.
    """
    path = f"{scratch_dir(spark, 'token-alignment')}/chunks"
    _write_chunks(docs, path, byte_level_path, sentencepiece_path)
    chunks = spark.read.schema(CHUNKS).parquet(path)
    uses = chunks.select("chunk", F.explode(F.arrays_zip("pairs", "uses")).alias("p")).select(
        "chunk", F.col("p.pairs").alias("pair"), F.col("p.uses").alias("uses"))
    totals = uses.groupBy("pair").agg(F.sum("uses").alias("total"))
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_id")
    # One row for each id of the vocabulary, so this side is small.
    highest = totals.groupBy(b_id).agg(F.max("total").alias("highest"))
    judged = totals.withColumn("b_id", b_id).join(F.broadcast(highest), "b_id").select(
        "pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    known = uses.select("chunk", "pair").join(judged, "pair")
    held = spark.read.schema(CHUNKS).parquet(path).drop("pairs", "uses")
    return held.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(_sum_up, ALIGNED)
