"""Order of mileages along tracks against walked chains and all subsets."""

import itertools
import random
from collections import defaultdict

import pytest

from kmpost import schemas
from kmpost.operators.contradictions import DOUBTFUL, FITS, WRONG, judge_order
from kmpost.plans import milestone
from tests.conftest import data_dir


def judged_by_subsets(places, positions):
    def ordered(chosen):
        pairs = [(a, b) if places[a] < places[b] else (b, a) for a, b in itertools.combinations(chosen, 2) if places[a] != places[b]]
        return all(positions[a] <= positions[b] for a, b in pairs) or all(positions[a] >= positions[b] for a, b in pairs)

    for size in range(len(places), 0, -1):
        found = [set(c) for c in itertools.combinations(range(len(places)), size) if ordered(c)]
        if found:
            return [FITS if all(i in c for c in found) else DOUBTFUL if any(i in c for c in found) else WRONG
                    for i in range(len(places))]
    return []


def test_verdicts_match_all_subsets():
    dice = random.Random(7)
    for _ in range(1500):
        n = dice.randint(0, 8)
        places, positions = [dice.randint(0, 6) for _ in range(n)], [float(dice.randint(0, 5)) for _ in range(n)]
        assert judge_order(places, positions) == judged_by_subsets(places, positions), (places, positions)


def on_segment(p, a, b):
    return (min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])
            and (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) == 0)


def walked_chains(segments):
    """Vertex lists of all open chains; ``segments`` holds pairs of vertices."""
    ends = defaultdict(set)
    for a, b in segments:
        ends[a].add(b)
        ends[b].add(a)
    for start in ends:
        for onward in ends[start] if len(ends[start]) != 2 else ():
            chain = [start, onward]
            while len(ends[chain[-1]]) == 2:
                chain.append((ends[chain[-1]] - {chain[-2]}).pop())
            if chain[0] < chain[-1]:
                yield chain


def contradictions(tracks, nodes, values):
    """tracks: (ref, vertices); nodes: {osm_id: place}; values: (osm_id, precision, ordinal, position)"""
    segments, best = defaultdict(set), defaultdict(int)
    for ref, way in tracks:
        segments[ref] |= {tuple(sorted(s)) for s in zip(way, way[1:]) if s[0] != s[1] and None not in (*s[0], *s[1])}
    for ref, found in segments.items():
        for chain in walked_chains(found):
            at = {}
            for i, (a, b) in enumerate(zip(chain, chain[1:])):
                for osm_id, p in nodes.items():
                    if on_segment(p, a, b):
                        place = (i + 1, 0.0) if p == b else (i, ((p[0] - a[0]) ** 2 + (p[1] - a[1]) ** 2) ** 0.5)
                        at.setdefault(osm_id, place)
            here = [v for v in values if v[0] in at]
            for value, verdict in zip(here, judge_order([at[v[0]] for v in here], [v[3] for v in here])):
                best[ref, *value] = max(best[ref, *value], verdict + 1)
    return {(*key, "wrong" if v == 1 else "doubtful") for key, v in best.items() if v <= 2}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_contradictions_match_walked_chains(spark, scale):
    folder = data_dir(scale)
    tracks = [(r["ref"], [tuple(v) for v in r["way"]]) for r in milestone.filter_tracks(spark, folder).collect()]
    values = [tuple(r) for r in milestone.extract_mileages(spark, folder).collect()]
    located = {r["osm_id"] for r in milestone.join_points_on_tracks(spark, folder).collect()}
    nodes = {r["osm_id"]: tuple(r["way"]) for r in milestone.build_milestones(spark, folder).collect() if r["osm_id"] in located}
    expected = contradictions(tracks, nodes, values)
    rows = milestone.contradictory_mileages(spark, folder).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 0


def test_rings_junctions_and_crossings(spark, tmp_path):
    ways = [("A", [(0, 0), (10, 0), (20, 0), (30, 0)]), ("A", [(20, 0), (10, 0)]), ("A", [(30, 0), (40, 10)]), ("A", [(30, 0), (40, -10)]),
            ("A", [(40, 10), (50, 10), (50, 20), (40, 10)]), ("B", [(100, 0), (110, 0), (110, 10), (100, 0)]),
            ("B", [(0, 0), (0, 0), (30, 0)]), ("B", [(15, -5), (15, 5)])]
    marks = [((0, 0), "1.0"), ((5, 0), "2.0"), ((10, 0), "9.0"), ((15, 0), "3.0;3.5"), ((20, 0), "4.0"), ((30, 0), "0.5"), ((35, 5), "0.2"),
             ((50, 10), "7.0"), ((105, 0), "5.0"), ((110, 5), "1.0"), ((40, -10), "0.1"), ((60, 60), "8.0")]
    spark.createDataFrame([(i, None, "rail", ref, {}, [{"x": float(x), "y": float(y)} for x, y in way]) for i, (ref, way) in enumerate(ways, 1)],
                          schemas.RAIL_LINES).write.parquet(f"{tmp_path}/rail_lines.parquet")
    spark.createDataFrame([(i, None, "milestone", None, {"railway:position": text}, {"x": float(x), "y": float(y)})
                           for i, ((x, y), text) in enumerate(marks, 1)], schemas.POINTS).write.parquet(f"{tmp_path}/points.parquet")
    values = [(i, 1, n, float(text)) for i, (_, texts) in enumerate(marks, 1) for n, text in enumerate(texts.split(";"), 1)]
    expected = contradictions(ways, {i: place for i, (place, _) in enumerate(marks, 1)}, values)
    rows = {tuple(r) for r in milestone.contradictory_mileages(spark, str(tmp_path)).collect()}
    assert rows == expected and ("A", 3, 1, 1, 9.0, "wrong") in rows
