"""Mileage tables and lookups on hand-built tables."""

import random

from pyspark.sql import functions as F

from kmpost.operators import milestones as ms, spatial
from kmpost.operators.clustering import cluster_within_distance
from kmpost.operators.requests import validate_milestone_requests
from kmpost import schemas
from tests import cases


def located(spark):
    points, lines = cases.milestone_tables(spark)
    return spatial.locate_on_tracks(ms.build_milestones(points), ms.filter_tracks(lines))


def test_milestone_table_prefers_exact_and_falls_back(spark):
    points, _ = cases.milestone_tables(spark)
    got = {r.osm_id: (r.position, r.precision) for r in ms.build_milestones(points).collect()}
    assert got[14] == (11.25, 3)
    assert got[19] == (-0.5, 1)
    assert 18 not in got


def test_points_on_tracks_exact_with_siding_excluded(spark):
    got = {(r.osm_id, r.track_id) for r in located(spark).collect()}
    assert got == {(11, 101), (12, 101), (12, 102), (13, 103), (14, 102), (15, 104), (19, 101)}


def test_grid_join_equals_brute_force(spark):
    rng = random.Random(7)
    tracks, points = [], []
    for t in range(40):
        x, y = rng.uniform(-5000, 5000), rng.uniform(-5000, 5000)
        way = [(x, y)]
        for _ in range(rng.randint(1, 6)):
            x, y = x + rng.choice([0, 1, -1]) * rng.randint(1, 3000), y + rng.choice([0, 1, -1]) * rng.randint(1, 3000)
            way.append((float(x), float(y)))
        tracks.append((100 + t, way))
    pid = 0
    for _, way in tracks:
        for (ax, ay), (bx, by) in zip(way, way[1:]):
            for px, py in [(ax, ay), ((ax + bx) / 2, (ay + by) / 2), (ax + 1.0, ay)]:
                points.append((pid, px, py))
                pid += 1
    for _ in range(200):
        points.append((pid, rng.uniform(-9000, 9000), rng.uniform(-9000, 9000)))
        pid += 1
    expected = set()
    for i, px, py in points:
        for t, way in tracks:
            for (ax, ay), (bx, by) in zip(way, way[1:]):
                inside = min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)
                if inside and (bx - ax) * (py - ay) - (by - ay) * (px - ax) == 0:
                    expected.add((i, t))
    lines = spark.createDataFrame([(t, None, "rail", "1", {}, [{"x": x, "y": y} for x, y in way]) for t, way in tracks],
                                  schemas.RAIL_LINES)
    marks = spark.createDataFrame([(i, None, "milestone", None, {"railway:position": "1.0"}, {"x": x, "y": y})
                                   for i, x, y in points], schemas.POINTS)
    got = {(r.osm_id, r.track_id) for r in spatial.join_points_on_tracks(ms.build_milestones(marks), lines).collect()}
    assert got == expected
    boxes = {(r.osm_id, r.track_id) for r in spatial.join_bounding_boxes(ms.build_milestones(marks), lines).collect()}
    brute = set()
    for i, px, py in points:
        for t, way in tracks:
            xs, ys = [p[0] for p in way], [p[1] for p in way]
            if min(xs) <= px <= max(xs) and min(ys) <= py <= max(ys):
                brute.add((i, t))
    assert boxes == brute


def test_clusters_merge_transitively(spark):
    loc = located(spark).select("osm_id", "route_ref", "operator", "position", "x", "y")
    keys = ["route_ref", "operator", "position"]
    wide = {r.osm_id: r.cluster_id for r in cluster_within_distance(spark, loc, keys, 25.0).collect()}
    narrow = {r.osm_id: r.cluster_id for r in cluster_within_distance(spark, loc, keys, 5.0).collect()}
    assert wide[12] == wide[13] == 12
    assert narrow[12] == 12 and narrow[13] == 13
    chain = spark.createDataFrame([(i, "1", None, 1.0, float(i * 20), 0.0) for i in range(1, 30)] +
                                  [(99, "1", None, 1.0, 5000.0, 0.0)],
                                  "osm_id long, route_ref string, operator string, position double, x double, y double")
    labels = {r.osm_id: r.cluster_id for r in cluster_within_distance(spark, chain, keys, 25.0).collect()}
    assert all(labels[i] == 1 for i in range(1, 30)) and labels[99] == 99
