"""Repair of conversations whose turns were lost, emptied, repeated, cut off or given to the wrong role.

A repaired conversation alternates between user and assistant, starts with the user, ends with the assistant and
may have a system turn first. Turns are kept (free), given to the other role (2) or deleted (3, required for blank and
repeated turns), and empty turns are inserted (2); an unfinished turn that stays costs 1. The cheapest edits are
found by Hirschberg's method: the costs of reaching each state of the role pattern from the front and from the back
meet in the middle of a conversation, the state where they meet is fixed, and both halves are solved on their own.
Of equally cheap edits the alphabetically first are taken, so only a few numbers are kept for each turn.

Spark first reduces each turn to one byte (its role and its fault), so that whole conversations of any length fit
into a row; texts are read once more, in order, to apply the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmpost.session import scratch_dir

#: States of the role pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLE_STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL_PAIRS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
RETELL, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
#: Inserted turns (their cost and letters) that complete the pattern after each state.
ENDINGS = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}
UNREACHED = 1 << 60

BLOCK = 100_000
BLOCKS = "conv_id {0}, part int, number int, codes binary, first_turn bigint, last_turn bigint, turns bigint"
AUDITS = ("conv_id {0}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string")
REPAIRED = "conv_id {0}, place bigint, edit string, role string, text string"
ORDER = ["conv_id", "turn", "role", "head", "text_key"]


def next_role(state: int) -> int:
    """The role that must follow, which is also the state after it."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def moves(code: int) -> list[dict[int, tuple[int, str]]]:
    """For each state before a turn, the states after it with the cheapest edits that lead there.

    Edits are the inserts before the turn and the edit of the turn itself, as letters.
    """
    role, fault = divmod(code, 4)
    found = []
    for before in range(4):
        reached: dict[int, tuple[int, str]] = {}
        state = before
        for inserted in range(3):
            options = [(DELETE, "D", state)]
            if fault < BLANK:
                stays = UNFINISHED if fault == TRUNCATED else 0
                options.append((RETELL + stays, "R", next_role(state)))
                if role == (SYSTEM if state == START and role == SYSTEM else next_role(state)):
                    options.append((stays, "K", role))
            for cost, letter, after in options:
                edit = (inserted * INSERT + cost, "I" * inserted + letter)
                reached[after] = min(edit, reached.get(after, edit))
            state = next_role(state)
        found.append(reached)
    return found


@lru_cache(maxsize=100_000)
def _advance(code: int, costs: tuple, ranks: tuple) -> tuple[int, tuple, tuple]:
    """Costs and alphabetical ranks of the edits that lead to each state, one turn further (costs less the smallest)."""
    best = [(UNREACHED, 0, "")] * 4
    for state, options in enumerate(moves(code)):
        if costs[state] < UNREACHED:
            for after, (cost, letters) in options.items():
                best[after] = min(best[after], (costs[state] + cost, ranks[state], letters))
    order = sorted({b[1:] for b in best})
    least = min(b[0] for b in best)
    return least, tuple(b[0] - least if b[0] < UNREACHED else UNREACHED for b in best), tuple(order.index(b[1:]) for b in best)


@lru_cache(maxsize=100_000)
def _retreat(code: int, costs: tuple) -> tuple:
    """Costs of completing from each state, one turn earlier (less the smallest)."""
    found = [min([cost + costs[after] for after, (cost, _) in options.items()]) for options in moves(code)]
    least = min(found)
    return tuple(min(c - least, UNREACHED) for c in found)


def _from_front(codes: bytes, state: int) -> tuple[int, tuple, tuple]:
    total, costs, ranks = 0, tuple(0 if s == state else UNREACHED for s in range(4)), (0, 0, 0, 0)
    for code in codes:
        least, costs, ranks = _advance(code, costs, ranks)
        total += least
    return total, costs, ranks


def _edits_between(codes: bytes, start: int, end: int) -> str:
    """The cheapest edits of turns that lead from one state to another."""
    if len(codes) == 1:
        return moves(codes[0])[start][end][1]
    middle = len(codes) // 2
    _, front, ranks = _from_front(codes[:middle], start)
    back = tuple(0 if s == end else UNREACHED for s in range(4))
    for code in reversed(codes[middle:]):
        back = _retreat(code, back)
    # Edits that lead to different states differ before either ends, so the first halves alone decide the order.
    meet = min(range(4), key=lambda s: (front[s] + back[s], ranks[s]))
    return _edits_between(codes[:middle], start, meet) + _edits_between(codes[middle:], meet, end)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """(cost, edits) that repair a conversation, given 4 x role state + fault of each turn.

    Edits are K (keep), R (other role), D (delete) and I (insert); of equally cheap ones the alphabetically first.
    """
    if not codes:
        return 0, ""
    total, costs, ranks = _from_front(codes, START)
    end = min(range(4), key=lambda s: (costs[s] + ENDINGS[s][0], ranks[s]))
    return total + costs[end] + ENDINGS[end][0], _edits_between(codes, START, end) + ENDINGS[end][1]


#: Short conversations are much alike, so their edits are remembered.
_edits_of_short = lru_cache(maxsize=100_000)(cheapest_edits)


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns with the columns of ``ORDER``; the order of turns of equal number is that of role and text."""
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"head": F.substring("text", 1, 40), "text_key": F.md5("text")})


def _codes(turns: DataFrame) -> DataFrame:
    """One row for each different turn: its code, how many copies there are, and the code of the copies."""
    initial = F.substring("role", 1, 1)
    role = F.coalesce(*[F.when(initial == letter, F.lit(state)) for letter, state in ROLE_STATES.items()], F.lit(0))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    once = (turns.select(*ORDER, (role * 4 + fault).alias("code")).groupBy(*ORDER, "code")
            .agg(F.count(F.lit(1)).alias("copies")))
    # Null turns come first, so a text seen in one of them is repeated by every numbered turn.
    seen = once.groupBy(F.col("conv_id").alias("seen_conv"), F.col("role").alias("seen_role"),
                        F.col("text_key").alias("seen_text")).agg(
        F.min("turn").alias("first"), F.max(F.col("turn").isNull()).alias("unnumbered"),
        F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    same = F.expr("conv_id <=> seen_conv and role = seen_role and text_key = seen_text")
    repeats = F.expr("coalesce(turn is not null and (unnumbered or turn > first), false)")
    copy = F.when(F.col("code") % 4 == BLANK, F.col("code")).otherwise(F.col("code") - F.col("code") % 4 + DUPLICATE)
    return once.join(seen, same, "left").select(
        *ORDER, F.when(repeats, copy).otherwise(F.col("code")).alias("code"), copy.alias("copy_code"), "copies")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Codes of consecutive turns of a conversation, from turns in order."""
    part, number, conv, codes, numbered = TaskContext.get().partitionId(), 0, None, bytearray(), []

    for batch in batches:
        rows = []
        for conv_id, turn, code, copy_code, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if codes and (conv_id != conv or len(codes) >= BLOCK):
                rows.append((conv, part, number, bytes(codes), *(numbered or (None, None, 0))))
                number, codes, numbered = number + 1, bytearray(), []
            conv = conv_id
            codes.append(code)
            codes.extend(bytes([copy_code]) * (copies - 1))
            if turn is not None:
                numbered = [numbered[0], turn, numbered[2] + (turn != numbered[1])] if numbered else [turn, turn, 1]
        yield _batch(rows, batch.schema.field(0).type, BLOCKS)
    if codes:
        yield _batch([(conv, part, number, bytes(codes), *(numbered or (None, None, 0)))], batch.schema.field(0).type, BLOCKS)


def _batch(rows: list[tuple], id_type: pa.DataType, fields: str) -> pa.RecordBatch:
    kinds = {"{0}": id_type, "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (f.split(" ") for f in fields.split(", "))])
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _audit(conv_id: object, blocks: list[tuple]) -> tuple:
    codes = b"".join([b[0] for b in blocks])
    faults, roles = codes.translate(bytes(c & 3 for c in range(256))), codes.translate(bytes(c >> 2 for c in range(256)))
    spans = [b[1:] for b in blocks if b[1] is not None]
    distinct = sum(s[2] for s in spans) - sum(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    gaps = spans[-1][1] - spans[0][0] + 1 - distinct if spans else 0
    illegal = sum(pair not in LEGAL_PAIRS for pair in zip(roles, roles[1:]))
    return (conv_id, gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal,
            *(_edits_of_short if len(codes) <= 64 else cheapest_edits)(codes))


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audits of whole conversations, from their blocks in order."""
    conv, held, kind = None, [], None
    for batch in batches:
        rows, kind = [], batch.schema.field(0).type
        for conv_id, *block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and conv_id != conv:
                rows.append(_audit(conv, held))
                held = []
            conv = conv_id
            held.append(block)
        yield _batch(rows, kind, AUDITS)
    if held:
        yield _batch([_audit(conv, held)], kind, AUDITS)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns, from each conversation's edits followed by its turns in order."""
    names = {USER: "user", ASSISTANT: "assistant"}
    edits, at, place, state = "", 0, 0, START
    for batch in batches:
        rows = []

        def insert(conv_id: object) -> None:
            nonlocal at, place, state
            while edits[at:at + 1] == "I":
                state = next_role(state)
                rows.append((conv_id, place, "I", names[state], ""))
                at, place = at + 1, place + 1

        for conv_id, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not is_turn:
                edits, at, place, state = text, 0, 0, START
                insert(conv_id)
                continue
            edit, at = edits[at], at + 1
            if edit == "R":
                state = next_role(state)
                role = names[state]
            elif edit == "K":
                state = ROLE_STATES[role[0]]
            if edit != "D":
                rows.append((conv_id, place, edit, role, text))
                place += 1
            insert(conv_id)
        yield _batch(rows, batch.schema.field(0).type, REPAIRED)


def repair_conversations(spark: SparkSession, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and edits of every conversation, and the repaired turns, of ``turns`` (conv_id, turn, role, text).

    The first result has one row per conversation: gaps (missing turn numbers), blank, duplicate and truncated (turns by
    their first fault), illegal (neighbours whose roles may not follow each other), cost and audit (the letters of the
    edits in order). The second has the repaired turns: conv_id, place (from 0), edit, role and text; its partitions
    hold whole conversations in order. Roles count by their first letter. Turns without a number come first; null roles
    and texts count as empty, and empty roles fit nowhere. Repeated rows are duplicate turns; a null conv_id is one
    conversation; other columns are ignored.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    keyed = _keyed(turns)
    codes = _codes(keyed).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    blocks = codes.select("conv_id", "turn", "code", "copy_code", "copies").mapInArrow(_blocks, BLOCKS.format(kind))
    in_order = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
    path = f"{scratch_dir(spark, 'conversation-repair')}/audits"
    in_order.select("conv_id", "codes", "first_turn", "last_turn", "turns").mapInArrow(
        _audits, AUDITS.format(kind)).write.parquet(path)
    audits = spark.read.parquet(path)
    edits = audits.select("conv_id", F.lit(False).alias("is_turn"), F.col("audit").alias("text"))
    both = keyed.withColumn("is_turn", F.lit(True)).unionByName(edits, allowMissingColumns=True)
    along = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *ORDER[1:])
    return audits, along.select("conv_id", "is_turn", "role", "text").mapInArrow(_apply, REPAIRED.format(kind))


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): hash of each repaired conversation written as lines ``role:text``.

    ``repaired`` is the second result of ``repair_conversations``. Texts are hashed as they pass.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    fields = "conv_id {0}, repaired_sha256 string"

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running, id_type = None, None, None
        for batch in batches:
            rows, id_type = [], batch.schema.field(0).type
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if running:
                        rows.append((conv, running.hexdigest()))
                    conv, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield _batch(rows, id_type, fields)
        if running:
            yield _batch([(conv, running.hexdigest())], id_type, fields)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(hashes, fields.format(kind))
