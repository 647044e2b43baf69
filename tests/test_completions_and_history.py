"""Completed beginnings, codes as of a time and positions between facilities against plain computations."""

import datetime
from collections import defaultdict

import pytest

from kmpost import schemas
from kmpost.operators import completions, history
from kmpost.plans import facility, milestone
from kmpost.schemas import FACILITY_KINDS, FACILITY_LIFECYCLE_PREFIXES
from kmpost.sources import read_facility_requests, read_point_edits, read_points
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def continued(typed, names):
    """names: (name_value, terms, route_count)"""
    counts = defaultdict(int)
    for name, terms, count in names:
        if any(" ".join(terms[i:]).startswith(typed) for i in range(len(terms))):
            counts[name] = max(counts[name], count or 0)
    best = sorted(counts.items(), key=lambda n: (-n[1], n[0].encode()))[:20]
    return [(typed, at, name, count) for at, (name, count) in enumerate(best, 1)]


def test_completions_match_all_comparisons(spark, folder):
    valid = {r["request_id"] for r in facility.validate_facility_requests(spark, folder).collect() if r["mode"] in ("name", "q")}
    typed = {" ".join(r["tokens"]) for r in facility.normalize_names(spark, folder).collect()
             if r["request_id"] in valid and r["tokens"]}
    names = [(r["name_value"], r["terms"], r["route_count"]) for r in facility.build_facility_names(spark, folder).collect()]
    expected = {row for term in typed for row in continued(term, names)}
    rows = facility.complete_search_terms(spark, folder).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 0


def test_long_beginnings_and_repeated_words(spark):
    long_word = "x" * 40
    names = [("Nord Nord", ["nord", "nord"], 3), ("Nordheim", ["nordheim"], None), ("NORD", ["nord"], 3),
             (f"{long_word} a b", [long_word, "a", "b"], 1), (f"{long_word} a c", [long_word, "a", "c"], 2),
             ("x" * 39, ["x" * 39], 9), ("-", [], 7), ("a " * 40 + "end", ["a"] * 40 + ["end"], 5)]
    typed = ["nord", "nord n", "ord", f"{long_word} a", f"{long_word} a b", "x" * 39, "x" * 41, "a a a", ("a " * 30) + "en", "e"]
    found = completions.complete_terms(spark.createDataFrame([(t,) for t in typed], "term_key string"),
                                       spark.createDataFrame(names, "name_value string, terms array<string>, route_count int"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(row for t in typed for row in continued(t, names))


def codes(row):
    tags = row["tags"] or {}
    kinds = [row["railway"], *(tags.get(f"{p}:railway") for p in FACILITY_LIFECYCLE_PREFIXES)]
    return {mode: tags.get(tag) for mode, tag in history.CODE_TAGS.items()} if set(kinds) & set(FACILITY_KINDS) else {}


def looked_up(requests, points, edits):
    """requests: (request_id, requested_at, mode, term, limit)"""
    snapshot, changes = {r["osm_id"]: r for r in points}, defaultdict(list)
    for e in edits:
        changes[e["osm_id"]].append(e)
    holders = defaultdict(set)
    for row in [*points, *edits]:
        for code in codes(row).items():
            holders[code].add(row["osm_id"])
    expected = []
    for request_id, at, mode, term, limit in requests:
        found = []
        for osm_id in sorted(holders[mode, term]):
            known = [e for e in changes[osm_id] if e["received_at"] <= at]
            last = max(known, key=lambda e: (e["version"], e["edit_id"])) if known else None
            state = snapshot.get(osm_id) if last is None else last if last["action"] != "delete" else None
            if state and codes(state).get(mode) == term:
                found.append((osm_id, state["name"], last and last["edit_id"]))
        expected += [(request_id, n, *row) for n, row in enumerate(found[:limit], 1)]
    return sorted(expected)


def test_code_lookups_match_a_replay_of_each_request(spark, folder):
    at = {r["request_id"]: r["requested_at"] for r in read_facility_requests(spark, folder).collect()}
    requests = [(r["request_id"], at[r["request_id"]], r["mode"], r["term"], r["limit"])
                for r in facility.validate_facility_requests(spark, folder).collect() if r["mode"] in history.CODE_TAGS]
    expected = looked_up(requests, read_points(spark, folder).collect(), read_point_edits(spark, folder).collect())
    rows = facility.code_lookups_as_of(spark, folder).collect()
    assert sorted(tuple(r) for r in rows) == expected and expected


def test_late_and_repeated_edits_count_from_their_arrival(spark):
    def hour(n):
        return datetime.datetime(2026, 1, 1, n)

    def edit(edit_id, osm_id, version, action, received, code):
        tags = None if code is None else {"railway:ref": code}
        return (edit_id, osm_id, version, action, hour(0), hour(received), f"v{version}", "station", None, tags, None)

    points = spark.createDataFrame([(1, "old", "station", None, {"railway:ref": "AB"}, None),
                                    (2, "two", "halt", None, {"railway:ref": "AB"}, None)], schemas.POINTS)
    edits = spark.createDataFrame([
        edit(10, 1, 3, "modify", 4, "CD"), edit(11, 1, 2, "modify", 6, "AB"), edit(12, 1, 5, "delete", 8, None),
        edit(10, 1, 3, "modify", 4, "CD"), edit(13, 1, 4, "modify", 8, "AB"), edit(14, 1, 5, "create", 10, "AB"),
        edit(15, 3, 1, "create", 10, "AB")], schemas.POINT_EDITS)
    requests = [(100 * n + h, hour(h), "ref", code, limit) for n, (code, limit) in enumerate([("AB", 20), ("CD", 1), ("AB", 1), ("AB", 0)])
                for h in range(2, 12)]
    found = history.lookups_as_of(
        spark.createDataFrame(requests, "request_id long, requested_at timestamp, mode string, term string, limit int"),
        history.code_history(points, edits))
    rows = sorted(tuple(r) for r in found.collect())
    assert rows == looked_up(requests, points.collect(), edits.collect())
    assert {r[2:] for r in rows if r[0] == 11} == {(1, "v5", 14), (2, "two", None), (3, "v1", 15)}


def described(requests, facilities):
    """requests: (request_id, ref, position); facilities: (osm_id, name, route_ref, operator, position)"""
    lines = defaultdict(list)
    for osm_id, name, ref, operator, position in facilities:
        if name is not None:
            lines[ref, operator].append((position, osm_id, name))
    expected = set()
    for request_id, ref, p in requests:
        for (line, operator), places in lines.items():
            if line == ref:
                before = max((f for f in places if f[0] <= p), key=lambda f: (f[0], -f[1]), default=(None,) * 3)
                after = min((f for f in places if f[0] > p), default=(None,) * 3)
                expected.add((request_id, operator, before[1], before[2], before[0], after[1], after[2], after[0]))
    return expected


def test_positions_lie_between_their_facilities(spark, folder):
    requests = [(r["request_id"], r["ref"], r["position"]) for r in milestone.validate_milestone_requests(spark, folder).collect()
                if r["error_type"] is None]
    facilities = milestone.locate_facilities_on_lines(spark, folder).select("osm_id", "name", "route_ref", "operator", "position")
    expected = described(requests, facilities.collect())
    rows = milestone.describe_line_positions(spark, folder).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 0
