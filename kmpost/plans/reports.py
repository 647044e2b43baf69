"""Reports over the snapshot and the request logs, for monitoring the service and the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kmpost.operators import edits as ed
from kmpost.operators import requests as req
from kmpost.operators.locate import locate_milestones
from kmpost.plans.facility import FacilityTables, facility_answers, valid_facility_requests
from kmpost.plans.milestone import MilestoneTables, valid_milestone_requests
from kmpost.sources import (read_facility_requests, read_milestone_requests, read_point_edits, read_points,
                            read_rail_lines, read_stations)


def utc_day(ts: Column) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _term_keys(spark: SparkSession, in_dir: str) -> DataFrame:
    """(request_id, day, term_key) of accepted name and combined searches with tokens."""
    valid = valid_facility_requests(read_facility_requests(spark, in_dir), "requested_at")
    return (valid.filter(F.col("mode").isin("name", "q") & (F.size("tokens") > 0))
            .select("request_id", utc_day(F.col("requested_at")).alias("day"), F.array_join("tokens", " ").alias("term_key")))


def facility_request_outcomes_daily(spark: SparkSession, in_dir: str) -> DataFrame:
    """Daily counts of facility searches by mode, or by rejection reason."""
    validated = req.validate_facility_requests(read_facility_requests(spark, in_dir), "requested_at")
    return (validated.groupBy(utc_day(F.col("requested_at")).alias("day"), F.coalesce("mode", "error_type").alias("outcome"))
            .agg(F.count(F.lit(1)).alias("requests")))


def milestone_request_outcomes_daily(spark: SparkSession, in_dir: str) -> DataFrame:
    """Daily counts of mileage lookups: rejection reason, or found / empty."""
    requests = read_milestone_requests(spark, in_dir)
    validated = req.validate_milestone_requests(requests, "requested_at")
    answers = locate_milestones(valid_milestone_requests(requests), MilestoneTables.from_folder(spark, in_dir).located)
    found = answers.select("request_id").distinct().withColumn("found", F.lit(True))
    outcome = F.coalesce(F.col("error_type"), F.when(F.col("found"), F.lit("found")).otherwise(F.lit("empty")))
    return (validated.join(found, "request_id", "left")
            .groupBy(utc_day(F.col("requested_at")).alias("day"), outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("requests")))


def zero_result_searches(spark: SparkSession, in_dir: str) -> DataFrame:
    """Accepted facility searches with a positive limit that found nothing."""
    requests = read_facility_requests(spark, in_dir)
    valid = valid_facility_requests(requests)
    answers = facility_answers(valid, FacilityTables.from_folder(spark, in_dir))
    return (valid.filter(F.col("limit") > 0).join(answers.select("request_id").distinct(), "request_id", "left_anti")
            .select("request_id", "mode", "term"))


def top_search_terms_daily(spark: SparkSession, in_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most requested normalized name search terms per UTC day."""
    counts = _term_keys(spark, in_dir).groupBy("day", "term_key").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("day").orderBy(F.desc("requests"), F.asc("term_key"))
    return (counts.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= F.lit(top))
            .select("day", "position", "term_key", "requests"))


def approx_top_search_terms(spark: SparkSession, in_dir: str, top: int = 20) -> DataFrame:
    """Most frequent normalized search terms over the whole log.

    Counts are exact: a partial (map-side) aggregation per term followed by a global
    top-k that keeps only ``top`` rows per partition, so the counting error is zero and
    no partition holds more than the distinct terms routed to it.
    """
    counts = _term_keys(spark, in_dir).groupBy("term_key").agg(F.count(F.lit(1)).alias("estimated_requests"))
    return counts.orderBy(F.desc("estimated_requests"), F.asc("term_key")).limit(top)


def approx_distinct_search_terms_daily(spark: SparkSession, in_dir: str) -> DataFrame:
    """Estimated number of distinct normalized search terms per UTC day (HyperLogLog++, 1% error)."""
    return (_term_keys(spark, in_dir).groupBy("day")
            .agg(F.approx_count_distinct("term_key", 0.01).alias("distinct_terms")))


def late_edits_report(spark: SparkSession, in_dir: str) -> DataFrame:
    """Edits that arrived after a newer version of the same node had already arrived."""
    return ed.late_edits(read_point_edits(spark, in_dir))


def repeated_ids_report(spark: SparkSession, in_dir: str) -> DataFrame:
    """Ids occurring in several rows of the snapshot tables, and whether those rows are identical."""
    parts = [ed.repeated_ids(read_points(spark, in_dir), "points"),
             ed.repeated_ids(read_rail_lines(spark, in_dir), "rail_lines"),
             ed.repeated_ids(read_stations(spark, in_dir), "stations")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
