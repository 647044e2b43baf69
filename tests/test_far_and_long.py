"""Cases at the edges of the value ranges: far coordinates, long chains, long numbers, rare letters."""

import time
import unicodedata

import pytest
from pyspark.sql import functions as F

from kmpost import schemas
from kmpost.functions.text import tokens
from kmpost.operators import spatial
from kmpost.operators.clustering import cluster_within_distance
from kmpost.operators.requests import validate_milestone_requests
from kmpost.plans import facility, jobs, milestone
from tests import cases
from tests.conftest import data_dir
from tests.frames import spark_rows


@pytest.mark.parametrize("track", [
    [(2e15, 0.0), (2e15 + 64, 64.0)],
    [(2e15, 0.0), (2e15 + 64, 0.0), (0.0, 0.0)],
    [(0.0, 0.0), (0.0, 4e12), (2e15, 0.0)],
])
def test_markers_on_far_and_very_long_segments(spark, track):
    lines = spark.createDataFrame([(1, None, "rail", "9", {}, [{"x": x, "y": y} for x, y in track])], schemas.RAIL_LINES)
    spots = [*track, ((track[0][0] + track[1][0]) / 2, (track[0][1] + track[1][1]) / 2)]
    marks = spark.createDataFrame([(i, 1.0, "milestone", {"x": x, "y": y}) for i, (x, y) in enumerate(spots)],
                                  "osm_id bigint, position double, railway string, way struct<x: double, y: double>")
    assert {r["osm_id"] for r in spatial.join_points_on_tracks(marks, lines).collect()} == set(range(len(spots)))
    assert {r["osm_id"] for r in spatial.join_bounding_boxes(marks, lines).collect()} == set(range(len(spots)))


def test_long_chain_is_one_cluster(spark):
    ids = [1, *range(3, 201), 2]
    points = spark.createDataFrame([(n, "a", float(10 * i), 0.0) for i, n in enumerate(ids)],
                                   "osm_id bigint, line string, x double, y double")
    found = cluster_within_distance(spark, points, ["line"], 10.0)
    assert {r["cluster_id"] for r in found.collect()} == {1} and found.count() == 200


@pytest.mark.parametrize("word", ["Ǿrsted", "Ǽro", "서울역", "𑂚𑂫", "Łódź", "Straße"])
def test_composed_and_decomposed_names_have_equal_tokens(spark, word):
    rows = spark.createDataFrame([(unicodedata.normalize(f, word),) for f in ("NFC", "NFD")], "t string")
    first, second = (r[0] for r in rows.select(tokens(F.col("t"))).collect())
    assert first == second and first


def test_plain_spelling_finds_accented_special_letter(spark):
    rows = spark.createDataFrame([("Ǿrsted",), ("Orsted",)], "t string").select(tokens(F.col("t"))).collect()
    assert rows[0] == rows[1]


def test_searches_give_the_same_rows_from_prepared_tables(spark, tmp_path):
    folder = data_dir("sf0.001")
    assert jobs.prepare_facility_tables(spark, folder, f"{tmp_path}/f").count() == 3
    assert jobs.prepare_milestone_tables(spark, folder, f"{tmp_path}/m").count() == 3
    for job in (facility.search_by_name, facility.search_any, facility.lookup_by_railway_ref, facility.lookup_by_uic_ref):
        stored = job(spark, folder, prepared=f"{tmp_path}/f")
        assert spark_rows(stored) == spark_rows(job(spark, folder))
        assert "stations.parquet" not in " ".join(stored.inputFiles())
    stored = milestone.locate_milestones(spark, folder, prepared=f"{tmp_path}/m")
    assert spark_rows(stored) == spark_rows(milestone.locate_milestones(spark, folder))
    assert "rail_lines" not in " ".join(stored.inputFiles())
    answers = [spark_rows(jobs.answer_facility_requests(spark, folder, f"{tmp_path}/{n}", prepared=p))
               for n, p in (("a", None), ("b", f"{tmp_path}/f"))]
    assert answers[0] == answers[1]


def test_conflicting_copies_stop_the_preparation(spark, tmp_path):
    points, stations = cases.facility_tables(spark)
    points.write.parquet(f"{tmp_path}/points.parquet")
    changed = stations.filter("osm_id = 1").withColumn("route_count", F.lit(5))
    stations.unionByName(stations).unionByName(changed).write.parquet(f"{tmp_path}/stations.parquet")
    with pytest.raises(jobs.DuplicateKeyError):
        jobs.prepare_facility_tables(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
