"""Jobs over whole request logs, on small logs made up for the test, with answers worked out by hand."""

import json
from datetime import datetime, timezone

import pytest

from kmpost import schemas
from kmpost.plans import reports
from tests import cases

FIRST, SECOND = datetime(2024, 5, 1, 23, 59, tzinfo=timezone.utc), datetime(2024, 5, 2, 0, 1, tzinfo=timezone.utc)

# (request_id, requested_at, q, name, ref, uic_ref, limit)
SEARCHES = [
    (1, FIRST, None, "Nordheim", None, None, None),
    (2, FIRST, "NORDHEIM", None, None, None, "5"),
    (3, FIRST, None, "Nowhere", None, None, None),
    (3, FIRST, None, "Nowhere", None, None, None),
    (4, SECOND, None, " nordheim ", None, None, None),
    (5, SECOND, None, None, "ZZ", None, None),
    (6, SECOND, None, None, "ZZ", None, "0"),
    (7, SECOND, None, None, "NH", None, None),
    (8, SECOND, None, "Now%", None, None, None),
    (9, SECOND, None, None, None, None, None),
]
# (request_id, requested_at, ref, position, limit)
LOOKUPS = [
    (1, FIRST, "100", "9.0", "1"),
    (2, FIRST, "999", "9.0", None),
    (3, SECOND, "100", "nine", None),
    (4, SECOND, "100", "9.0", "201"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("logs"))
    facilities, stations = cases.facility_tables(spark)
    markers, lines = cases.milestone_tables(spark)
    tables = {"points": facilities.unionByName(markers), "stations": stations, "rail_lines": lines,
              "facility_requests": spark.createDataFrame(SEARCHES, schemas.FACILITY_REQUESTS),
              "milestone_requests": spark.createDataFrame(LOOKUPS, schemas.MILESTONE_REQUESTS)}
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_searches_without_results(spark, folder):
    assert rows(reports.zero_result_searches(spark, folder)) == [(3, "name", "Nowhere"), (5, "ref", "ZZ")]


def test_term_reports_count_each_request_once_whatever_its_spelling(spark, folder):
    top = reports.approx_top_search_terms(spark, folder)
    assert [(r.term_key, r.estimated_requests) for r in top.collect()] == [("nordheim", 3), ("nowhere", 1)]
    assert rows(reports.approx_distinct_search_terms_daily(spark, folder)) == [(FIRST.date(), 2), (SECOND.date(), 1)]


def test_outcomes_belong_to_the_utc_day_of_the_request(spark, folder):
    assert rows(reports.facility_request_outcomes_daily(spark, folder)) == [
        (FIRST.date(), "name", 2), (FIRST.date(), "q", 1), (SECOND.date(), "name", 1),
        (SECOND.date(), "no_query_arg", 1), (SECOND.date(), "ref", 3), (SECOND.date(), "wildcard_in_query", 1)]
    assert rows(reports.milestone_request_outcomes_daily(spark, folder)) == [
        (FIRST.date(), "empty", 1), (FIRST.date(), "found", 1), (SECOND.date(), "limit_too_high", 1),
        (SECOND.date(), "position_not_float", 1)]
