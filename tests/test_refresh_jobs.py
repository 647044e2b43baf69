"""Weekly snapshots, replayed requests, rejections and repeated nodes against plain computations."""

import datetime
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kmpost import schemas
from kmpost.plans import facility, jobs, milestone
from kmpost.streaming import snapshots
from tests import cases
from tests.conftest import data_dir
from tests.frames import spark_rows


def weekly(nodes, edits):
    """(edits, deciding edits, nodes) of each week, from (edit_id, osm_id, version, action, received_at)."""
    decided, found = {}, {}
    edits = {e[0]: e for e in edits}.values()
    monday = lambda at: (at - datetime.timedelta(days=at.weekday())).date()
    for week in sorted({monday(e[4]) for e in edits}):
        new = [e for e in edits if monday(e[4]) == week]
        for e in new:
            decided[e[1]] = max(decided.get(e[1], (0, 0)), (e[2], e[0], e[3]))
        ids = {e[0] for e in new}
        gone = {i for i, d in decided.items() if d[2] == "delete"}
        found[week] = (len(new), sum(d[1] in ids for d in decided.values()), len((nodes | decided.keys()) - gone))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_weekly_snapshots(spark, scale, tmp_path):
    folder, out = data_dir(scale), str(tmp_path / "out")
    nodes = {r["osm_id"] for r in spark.read.parquet(f"{folder}/points.parquet").select("osm_id").collect()}
    edits = [tuple(r) for r in spark.read.parquet(f"{folder}/point_edits.parquet").select(
        "edit_id", "osm_id", "version", "action", "received_at").collect()]
    rows = snapshots.compact_node_snapshot(spark, folder, out).collect()
    assert {r["week_start"]: tuple(r)[1:] for r in rows} == weekly(nodes, edits)
    assert spark_rows(snapshots.read_snapshot(spark, out)) == spark_rows(jobs.apply_point_edits(spark, folder))


def test_snapshots_go_on_after_a_stop(spark, tmp_path):
    """Edits made up for the test: a node is deleted, and an older edit of it arrives two weeks later."""
    folder, out = tmp_path / "in", str(tmp_path / "out")
    here = (0.0, 0.0)
    spark.createDataFrame([(i, "n", None, None, None, here) for i in (1, 2)], schemas.POINTS).write.parquet(f"{folder}/points.parquet")

    def arrive(*edits):
        rows = [(e, i, v, action, datetime.datetime(2026, 1, day), datetime.datetime(2026, 1, day), None, None, None, None, here)
                for e, i, v, action, day in edits]
        spark.createDataFrame(rows, schemas.POINT_EDITS).coalesce(1).write.mode("append").parquet(f"{folder}/point_edits.parquet")
        return {r["week_start"].day: tuple(r)[1:] for r in snapshots.compact_node_snapshot(spark, str(folder), out).collect()}

    assert arrive((10, 1, 3, "delete", 6), (11, 5, 1, "create", 7)) == {5: (2, 2, 2)}
    first = spark.read.parquet(f"{out}/bases/base=1").count()
    assert arrive((11, 5, 1, "create", 7), (12, 1, 2, "modify", 20)) == {5: (2, 2, 2), 19: (1, 0, 2)}
    # More edits of a week that was folded before fold it again.
    assert arrive((13, 2, 1, "delete", 21)) == {5: (2, 2, 2), 19: (2, 1, 1)}
    assert [r["osm_id"] for r in snapshots.read_snapshot(spark, out).collect()] == [5]
    assert spark.read.parquet(f"{out}/bases/base=1").count() == first


def test_every_rejection_has_its_own_advice(spark):
    folder = data_dir("sf0.01")
    rows = jobs.explain_rejected_requests(spark, folder).collect()
    rejected = {("facility", r["request_id"], r["error_type"]) for r in facility.validate_facility_requests(spark, folder)
                .filter("error_type is not null").collect()}
    rejected |= {("milestone", r["request_id"], r["error_type"]) for r in milestone.validate_milestone_requests(spark, folder)
                 .filter("error_type is not null").collect()}
    assert {(r["endpoint"], r["request_id"], r["type"]) for r in rows} == rejected and len(rows) == len(rejected)
    told = {(r["endpoint"], r["type"], r["detail"]) for r in rows}
    assert len({t[:2] for t in told}) == len(told) == len({(e, d) for e, _, d in told})
    named = {(e, kind): d for e, kind, d in told}
    assert all(p in named["facility", "no_query_arg"] for p in ("q", "name", "ref", "uic_ref"))
    assert all(p in named["milestone", "no_query_arg"] for p in ("ref", "position"))


def test_copies_of_a_node_may_order_their_tags_differently(spark, tmp_path):
    points, stations = cases.facility_tables(spark)
    tags = {"railway:ref": "NH", "uic_ref": "8000001"}
    swapped = dict(reversed(tags.items()))
    copy = points.filter("osm_id = 1").withColumn("tags", F.create_map(*[F.lit(x) for pair in swapped.items() for x in pair]))
    signals = spark.createDataFrame([(99, n, "signal", {}, None, cases.HERE) for n in ("a", "b")], schemas.STATIONS)
    counts = jobs.store_facility_tables(spark, points.unionByName(copy), stations.unionByName(signals), str(tmp_path / "good"))
    assert {r["table_name"]: r["row_count"] for r in counts.collect()}["facility_codes"] == 2
    with pytest.raises(jobs.DuplicateKeyError):
        other = points.filter("osm_id = 1").withColumn("name", F.lit("Other"))
        jobs.store_facility_tables(spark, points.unionByName(other), stations, str(tmp_path / "bad"))
