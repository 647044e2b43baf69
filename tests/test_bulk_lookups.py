"""Large lookups move few rows: tracks as runs, markers as numbered groups, matches not at all."""

import re

from kmpost import schemas
from kmpost.operators import spatial
from kmpost.plans import milestone
from tests.conftest import data_dir

MARKERS = ("osm_id bigint, track_id bigint, route_ref string, operator string, position double, railway string, "
           "x double, y double")


def test_a_track_takes_few_rows_and_keeps_every_segment(spark):
    way = [{"x": 150.0 * i, "y": 100.0 + 8.0 * (i % 3)} for i in range(400)]
    way[200] = {"x": float("nan"), "y": 0.0}
    way += [{"x": 150.0 * 399, "y": 50_000.0}]
    lines = spark.createDataFrame([(1, None, "rail", "9", {}, way)], schemas.RAIL_LINES)
    runs = spatial.track_runs(lines)
    assert spatial.segments_on_grid(runs, spatial.RUN_GRID).count() < 150
    middles = [((a["x"] + b["x"]) / 2, (a["y"] + b["y"]) / 2) for a, b in zip(way, way[1:])]
    marks = spark.createDataFrame([(i, 1.0, "milestone", {"x": x, "y": y}) for i, (x, y) in enumerate(middles)],
                                  "osm_id bigint, position double, railway string, way struct<x: double, y: double>")
    found = {r["osm_id"] for r in spatial.join_points_on_tracks(marks, lines).collect()}
    assert found == set(range(400)) - {199, 200}


def test_a_cell_gets_only_the_part_of_a_track_that_touches_it(spark):
    way = [{"x": 2048.0 * 5 - 450 + 150 * i, "y": 100.0} for i in range(9)]
    ways = spark.createDataFrame([(1, way)], "track_id long, way array<struct<x: double, y: double>>")
    placed = spatial._parts_in_cells(spatial.segments_on_grid(spatial.way_runs(ways), spatial.RUN_GRID))
    assert sorted((r["cx"], r["from"], len(r["xs"]), r["max_x"]) for r in placed.collect()) == [(4, 1, 5, 10390.0), (5, 3, 7, 10990.0)]


def test_markers_lie_on_one_level_unless_tracks_reach_off_the_map(spark):
    for end, top in ((2e7, 0), (1e15, 3), (float("inf"), 5), (float("nan"), 5)):
        ways = spark.createDataFrame([([{"x": -2e7, "y": 0.0}, {"x": end, "y": 0.0}],)], "way array<struct<x: double, y: double>>")
        points = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
        placed = spatial.points_on_grid(points, spatial.RUN_GRID, spatial.top_level(ways, spatial.RUN_GRID))
        assert sorted(r["level"] for r in placed.collect()) == list(range(top + 1))


def test_answers_meet_their_requests_where_they_were_ranked(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = milestone.locate_milestones(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The requests and the markers found are each dealt out once, by nothing but the number of the lookup.
    assert len(re.findall(r"Exchange hashpartitioning\(lookup_id#\d+L, \d+\)", plan)) == 2


def test_requests_are_validated_before_they_meet_markers(spark):
    plan = milestone.locate_milestones(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" not in plan


def test_matches_of_a_band_are_not_shuffled(spark):
    plan = milestone.join_mileage_band(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    topmost = next(line for line in plan.splitlines() if "Join" in line)
    assert "bucket" in topmost
