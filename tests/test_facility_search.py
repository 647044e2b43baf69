"""Facility search semantics on hand-built tables."""

import pytest
from pyspark.sql import functions as F

from kmpost.functions.text import contains_phrase
from kmpost.operators import requests as req
from kmpost.plans.facility import FacilityTables, facility_answers, valid_facility_requests
from kmpost.plans.jobs import facility_request_answers
from tests import cases
from tests.conftest import data_dir


def answers(spark, rows):
    points, stations = cases.facility_tables(spark)
    requests = cases.facility_requests(spark, rows)
    result = facility_answers(valid_facility_requests(requests), FacilityTables.from_snapshot(points, stations))
    out = {}
    for r in result.orderBy("request_id", "result_pos").collect():
        out.setdefault(r.request_id, []).append((r.osm_id, r.rank))
    return out


def test_name_search_ranks_by_route_count_with_other_name_keys(spark):
    got = answers(spark, [(1, None, "Nordheim", None, None, None), (2, None, "Nordheim", None, None, "2")])
    assert got[1] == [(1, 176), (3, 60), (2, 20), (5, 0)]
    assert got[2] == [(1, 176), (3, 60)]


def test_combined_search_limits_branches_before_merging_in_id_order(spark):
    got = answers(spark, [(1, "Nordheim", None, None, None, "3"), (2, "Nordheim", None, None, None, "2"),
                          (3, "X1", None, None, None, None)])
    assert [i for i, _ in got[1]] == [1, 2, 3]
    assert [i for i, _ in got[2]] == [1, 3]
    assert got[3] == [(8, 0)]  # the name row wins the merge and carries its rank


def test_combined_search_describes_names_by_stations_and_codes_by_nodes(spark):
    points, stations = cases.facility_tables(spark)
    tables = FacilityTables.from_snapshot(points.withColumn("ref", F.lit("node")), stations.withColumn("tags", F.map_concat(
        F.map_filter("tags", lambda k, v: k != "ref"), F.create_map(F.lit("ref"), F.lit("station")))))
    requests = cases.facility_requests(spark, [(1, "X1", None, None, None, None), (2, "NH", None, None, None, None)])
    found = facility_answers(valid_facility_requests(requests), tables).orderBy("request_id").select("request_id", "osm_id", "ref", "has_rank")
    assert [tuple(r) for r in found.collect()] == [(1, 8, "station", True), (2, 1, "node", False)]


def test_log_and_names_are_tokenized_before_the_searches(spark):
    _, answers = facility_request_answers(spark, data_dir("sf0.001"), None)
    assert "translate(" not in answers._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("term,expected", [
    ("Nordheim-Süd", [2]), ("nordheim sud", [2]), ("Marktstrasse", [3]), ("Oberl", [4]),
    ("Süd Nordheim", []), ("Nord", []), ("Decoy", []), ("()", []),
])
def test_phrase_matching(spark, term, expected):
    got = answers(spark, [(1, None, term, None, None, None)])
    assert [i for i, _ in got.get(1, [])] == expected


def test_phrase_is_a_run_of_whole_words(spark):
    cases_of = [(["bad", "aue", "west"], ["aue", "west"], True), (["bad", "aue", "west"], ["bad", "west"], False), (["bad"], ["ba"], False),
                (["a", "a", "b"], ["a", "b"], True), (["bad"], ["bad", "aue"], False), (["bad"], [], False), ([], [], False), (None, ["bad"], False)]
    rows = spark.createDataFrame(cases_of, "terms array<string>, phrase array<string>, expected boolean")
    assert rows.filter(~contains_phrase(F.col("terms"), F.col("phrase")).eqNullSafe(F.col("expected"))).isEmpty()


def test_code_lookups_are_exact_and_unranked(spark):
    got = answers(spark, [(1, None, None, "NH", None, None), (2, None, None, None, "8000001", None),
                          (3, None, None, "nh", None, None)])
    assert got[1] == [(1, None)]
    assert got[2] == [(1, None)]
    assert 3 not in got


def test_validation_errors_in_precedence_order(spark):
    rows = [(1, None, "a", "b", None, None), (2, None, "", None, None, None), (3, None, "a", None, None, "x"),
            (4, None, "a", None, None, "201"), (5, None, "a", None, None, "-1"), (6, None, "a%", None, None, None),
            (7, "a_", None, None, None, None), (8, None, "a", None, None, " 7"), (9, None, "a", None, None, "1_0"),
            (10, None, "a%", None, None, "abc"), (11, None, None, "R_2", None, None), (12, None, "a", None, None, "0")]
    got = {r.request_id: r for r in req.validate_facility_requests(cases.facility_requests(spark, rows)).collect()}
    assert got[1].error_type == "multiple_query_args"
    assert got[2].error_type == "no_query_arg"
    assert got[3].error_type == "limit_not_integer"
    assert got[4].error_type == "limit_too_high"
    assert got[5].error_type == "limit_negative"
    assert got[6].error_type == "wildcard_in_query"
    assert got[7].error_type == "wildcard_in_query"
    assert (got[8].error_type, got[8].limit) == (None, 7)
    assert got[9].error_type == "limit_not_integer"
    assert got[10].error_type == "limit_not_integer"
    assert (got[11].error_type, got[11].mode, got[11].term) == (None, "ref", "R_2")
    assert (got[12].error_type, got[12].limit) == (None, 0)


def test_repeated_request_rows_answered_once(spark):
    got = answers(spark, [(1, None, "Oberl", None, None, None), (1, None, "Oberl", None, None, None)])
    assert got[1] == [(4, 0)]
