"""Conversation repair against a search over all edits; all turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from kmpost.llm import conversation_repair as repair

FAULTS = {"": repair.FINE, "truncated": repair.TRUNCATED, "blank": repair.BLANK, "duplicate": repair.DUPLICATE}
NAMES = {"u": "user", "a": "assistant"}


def faults_of(turns):
    seen, found = set(), []
    for turn in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", turn[1])
        found.append("blank" if not visible else "duplicate" if turn in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def search(turns, faults):
    """(cost, edits, repaired turns): the first complete repair in order of cost and edits."""
    open_paths, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, kept = heapq.heappop(open_paths)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, list(kept)
        needed = "a" if last == "u" else "u"
        heapq.heappush(open_paths, (cost + 2, edits + "I", at, needed, (*kept, (NAMES[needed], ""))))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heapq.heappush(open_paths, (cost + 3, edits + "D", at + 1, last, kept))
            if fault in ("", "truncated"):
                cost += fault == "truncated"
                heapq.heappush(open_paths, (cost + 2, edits + "R", at + 1, needed, (*kept, (NAMES[needed], text))))
                if role[:1] == needed or role[:1] == "s" and not last:
                    heapq.heappush(open_paths, (cost, edits + "K", at + 1, role[:1], (*kept, (role, text))))


def some_conversation(chosen):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [(chosen.choice(roles), chosen.choice(["", " \n", "A.", "B!", "C", "D?", "E. ", "F. "]))
            for _ in range(chosen.randint(1, 8))]


def test_edits_are_the_cheapest_and_first():
    chosen = random.Random(7)
    for _ in range(3000):
        turns = some_conversation(chosen)
        faults = faults_of(turns)
        codes = bytes(4 * repair.ROLE_STATES.get(role[:1], 0) + FAULTS[f] for (role, _), f in zip(turns, faults))
        assert repair.cheapest_edits(codes) == search(turns, faults)[:2]


def test_long_conversation_is_one_pass_of_halves():
    codes = bytes([4 * repair.USER, 4 * repair.ASSISTANT] * 50_000 + [4 * repair.USER])
    assert repair.cheapest_edits(codes) == (2, "K" * 100_001 + "I")


def test_tables_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK", 3)
    chosen = random.Random(11)
    conversations = {i: some_conversation(chosen) for i in [*range(40), None]}
    rows = [(i, None if n == 0 else 2 * n, role or None, text or None, 1) for i, turns in conversations.items()
            for n, (role, text) in enumerate(turns)]
    rows.append((rows[0][0], *rows[0][1:]))
    conversations[0].insert(0, conversations[0][0])
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, codes int").repartition(5)
    audits, repaired = repair.repair_conversations(spark, turns)
    hashes = {r["conv_id"]: r["repaired_sha256"] for r in repair.conversation_hashes(repaired).collect()}
    kept = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        kept.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    found = {r["conv_id"]: r for r in audits.collect()}
    assert found.keys() == conversations.keys()
    for i, turns in conversations.items():
        faults = faults_of(turns)
        cost, edits, expected = search(turns, faults)
        r = found[i]
        assert (r["cost"], r["audit"], kept.get(i, [])) == (cost, edits, expected)
        assert [r["blank"], r["duplicate"], r["truncated"]] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbered = len(turns) - 1 - (i == 0)
        assert r["gaps"] == max(numbered - 1, 0)
        if expected:
            assert hashes[i] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in expected).encode()).hexdigest()


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id string, turn bigint, role string, text string")
    audits, repaired = repair.repair_conversations(spark, turns)
    assert audits.count() == 0 and repaired.count() == 0
