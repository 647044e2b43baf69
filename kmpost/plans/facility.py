"""Facility jobs: code and name tables, searches of the whole request log, their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmpost.functions.geo import latitude, longitude
from kmpost.functions.text import tokens
from kmpost.operators import completions, corrections
from kmpost.operators import facilities as fac
from kmpost.operators import history
from kmpost.operators import requests as req
from kmpost.operators import search
from kmpost.session import checkpoint_root
from kmpost.sources import read_facility_requests, read_point_edits, read_points, read_stations


class FacilityTables:
    """The derived facility tables, built from the raw snapshot or read from a prepared folder."""

    def __init__(self, codes: DataFrame, names: DataFrame, index: DataFrame):
        self.codes = codes
        self.names = names
        self.index = index

    @classmethod
    def from_snapshot(cls, points: DataFrame, stations: DataFrame) -> "FacilityTables":
        names = fac.build_facility_names(stations)
        return cls(fac.build_facility_codes(points), names, fac.build_name_index(names))

    @classmethod
    def from_folder(cls, spark: SparkSession, in_dir: str, prepared: str | None = None) -> "FacilityTables":
        """The tables stored in the folder ``prepared`` if given, else built from the snapshot in ``in_dir``."""
        if prepared:
            stored = (spark.read.parquet(f"{prepared.rstrip('/')}/{t}") for t in ("facility_codes", "facility_names",
                                                                                  "name_index"))
            return cls(*stored)
        return cls.from_snapshot(read_points(spark, in_dir), read_stations(spark, in_dir))


def labelled_facility_requests(requests: DataFrame, *carried: str) -> DataFrame:
    """``validate_facility_requests`` with the ``tokens`` of accepted name and combined terms."""
    term_tokens = F.when(F.col("mode").isin("name", "q"), tokens(F.col("term"))).otherwise(
        F.array().cast("array<string>"))
    return req.validate_facility_requests(requests, *carried).withColumn("tokens", term_tokens)


def accepted_requests(labelled: DataFrame, *carried: str) -> DataFrame:
    """Accepted ones (request_id, mode, term, limit, tokens) of labelled requests."""
    return labelled.filter(F.col("error_type").isNull()).select("request_id", "mode", "term", "limit", "tokens", *carried)


def valid_facility_requests(requests: DataFrame, *carried: str) -> DataFrame:
    """Accepted requests (request_id, mode, term, limit) with the tokens of name and combined terms."""
    return accepted_requests(labelled_facility_requests(requests, *carried), *carried)


def facility_answers(valid: DataFrame, tables: FacilityTables) -> DataFrame:
    """Answers of every accepted request by its mode, with ``has_rank`` for rank-bearing rows."""
    # Name and combined searches look for the same phrases.
    phrases = search.distinct_phrases(valid.filter(F.col("mode").isin("name", "q")))
    name_hits = search.name_hits_by_key(phrases, tables.index, tables.names)
    by_name = search.search_by_name(valid.filter(F.col("mode") == "name"), tables.index, tables.names, name_hits)
    by_ref = search.lookup_by_code(valid.filter(F.col("mode") == "ref"), tables.codes, "railway_ref")
    by_uic = search.lookup_by_code(valid.filter(F.col("mode") == "uic_ref"), tables.codes, "uic_ref")
    by_any = search.search_any(valid.filter(F.col("mode") == "q"), tables.index, tables.names, tables.codes, name_hits)
    return (by_name.withColumn("has_rank", F.lit(True))
            .unionByName(by_ref.withColumn("has_rank", F.lit(False)))
            .unionByName(by_uic.withColumn("has_rank", F.lit(False)))
            .unionByName(by_any.withColumn("has_rank", F.col("priority") == 0).drop("priority")))


# --- jobs over the input folder -------------------------------------------------------------


def validate_facility_requests(spark: SparkSession, in_dir: str) -> DataFrame:
    """Label each facility search request valid (mode, term, limit) or rejected (error_type)."""
    return req.validate_facility_requests(read_facility_requests(spark, in_dir))


def normalize_names(spark: SparkSession, in_dir: str) -> DataFrame:
    """Folded text and ordered tokens of the term of every name or combined search request."""
    return req.normalize_requests(read_facility_requests(spark, in_dir))


def filter_facilities(spark: SparkSession, in_dir: str) -> DataFrame:
    """Map nodes that are railway facilities, lifecycle ones included."""
    return fac.filter_facilities(read_points(spark, in_dir))


def build_facility_codes(spark: SparkSession, in_dir: str) -> DataFrame:
    """Code lookup table: facilities with a station or international code."""
    return fac.build_facility_codes(read_points(spark, in_dir))


def explode_names(spark: SparkSession, in_dir: str) -> DataFrame:
    """Every searchable name of every facility, one row per facility and name key."""
    return fac.explode_names(read_stations(spark, in_dir))


def build_facility_names(spark: SparkSession, in_dir: str) -> DataFrame:
    """Name search table: each facility name with its tokens."""
    return fac.build_facility_names(read_stations(spark, in_dir))


def build_name_postings(spark: SparkSession, in_dir: str) -> DataFrame:
    """Token index of facility names with the number of names per token."""
    return fac.build_name_postings(fac.build_facility_names(read_stations(spark, in_dir)))


def hot_name_tokens(spark: SparkSession, in_dir: str) -> DataFrame:
    """The 100 most frequent name tokens: they drive the cost of name matching."""
    return fac.hot_name_tokens(build_name_postings(spark, in_dir))


def _name_like_requests(spark: SparkSession, in_dir: str) -> DataFrame:
    valid = valid_facility_requests(read_facility_requests(spark, in_dir))
    return valid.filter(F.col("mode").isin("name", "q"))


def match_phrases(spark: SparkSession, in_dir: str) -> DataFrame:
    """Every (request, facility name) where the name contains the requested phrase."""
    names = fac.build_facility_names(read_stations(spark, in_dir))
    return search.match_phrases(_name_like_requests(spark, in_dir), fac.build_name_index(names))


def score_facilities(spark: SparkSession, in_dir: str) -> DataFrame:
    """Importance of every (request, facility name) pair sharing a token."""
    names = fac.build_facility_names(read_stations(spark, in_dir))
    return search.score_facilities(_name_like_requests(spark, in_dir), names)


def search_by_name(spark: SparkSession, in_dir: str, prepared: str | None = None) -> DataFrame:
    """Answers of all name searches: ranked facilities, each request cut to its limit.

    This and the other searches read the tables of the folder ``prepared`` if given.
    """
    valid = valid_facility_requests(read_facility_requests(spark, in_dir)).filter(F.col("mode") == "name")
    tables = FacilityTables.from_folder(spark, in_dir, prepared)
    return search.search_by_name(valid, tables.index, tables.names)


def _lookup(spark: SparkSession, in_dir: str, mode: str, column: str, prepared: str | None) -> DataFrame:
    valid = valid_facility_requests(read_facility_requests(spark, in_dir)).filter(F.col("mode") == mode)
    return search.lookup_by_code(valid, FacilityTables.from_folder(spark, in_dir, prepared).codes, column)


def lookup_by_railway_ref(spark: SparkSession, in_dir: str, prepared: str | None = None) -> DataFrame:
    """Answers of all station-code lookups, in osm_id order."""
    return _lookup(spark, in_dir, "ref", "railway_ref", prepared)


def lookup_by_uic_ref(spark: SparkSession, in_dir: str, prepared: str | None = None) -> DataFrame:
    """Answers of all international station code lookups, in osm_id order."""
    return _lookup(spark, in_dir, "uic_ref", "uic_ref", prepared)


def search_any(spark: SparkSession, in_dir: str, prepared: str | None = None) -> DataFrame:
    """Answers of all combined searches (name, station code and international code merged)."""
    valid = valid_facility_requests(read_facility_requests(spark, in_dir)).filter(F.col("mode") == "q")
    tables = FacilityTables.from_folder(spark, in_dir, prepared)
    return search.search_any(valid, tables.index, tables.names, tables.codes).drop("priority")


def _searched_terms(requests: DataFrame) -> DataFrame:
    """(term_key, tokens, requests) of accepted name and combined searches with at least one token."""
    return (requests.filter(F.col("mode").isin("name", "q") & (F.size("tokens") > 0))
            .groupBy(search.term_key(F.col("tokens")).alias(search.TERM_KEY), "tokens")
            .agg(F.count(F.lit(1)).alias("requests")))


def suggest_search_corrections(spark: SparkSession, in_dir: str, prepared: str | None = None) -> DataFrame:
    """Corrected spelling of every search that found nothing because no facility name has one of its words.

    Such a search finds nothing by name, so only a code equal to a combined search's term can answer it.
    """
    tables = FacilityTables.from_folder(spark, in_dir, prepared)
    requests = valid_facility_requests(read_facility_requests(spark, in_dir)).filter(F.col("limit") > 0)
    codes = tables.codes.select(F.explode(F.array("railway_ref", "uic_ref")).alias("code")).filter("code is not null")
    unanswered = requests.join(codes.distinct(), (F.col("mode") == "q") & (F.col("term") == F.col("code")), "left_anti")
    # Every step reads both, so what is not stored yet is stored once instead of being tokenized again each time.
    checkpoint_root(spark)
    index = tables.index if prepared else tables.index.checkpoint()
    return corrections.correct_terms(_searched_terms(unanswered).checkpoint(), index)


def facility_search_term_coverage(spark: SparkSession, in_dir: str, prepared: str | None = None) -> DataFrame:
    """For each searched term, whether one facility name holds all its words, and whether it does so in order."""
    requests = valid_facility_requests(read_facility_requests(spark, in_dir))
    return search.term_coverage(_searched_terms(requests), FacilityTables.from_folder(spark, in_dir, prepared).index)


def complete_search_terms(spark: SparkSession, in_dir: str, prepared: str | None = None) -> DataFrame:
    """The most important facility names that continue each typed beginning, as a search box suggests them."""
    typed = _searched_terms(valid_facility_requests(read_facility_requests(spark, in_dir)))
    names = (FacilityTables.from_folder(spark, in_dir, prepared).names if prepared
             else fac.build_facility_names(read_stations(spark, in_dir)))
    return completions.complete_terms(typed, names)


def code_lookups_as_of(spark: SparkSession, in_dir: str) -> DataFrame:
    """What each code lookup would have found in the map as it was known when the request came in."""
    requests = valid_facility_requests(read_facility_requests(spark, in_dir), "requested_at").filter(
        F.col("mode").isin(*history.CODE_TAGS))
    states = history.code_history(read_points(spark, in_dir), read_point_edits(spark, in_dir))
    return history.lookups_as_of(requests, states)


def reproject_points(spark: SparkSession, in_dir: str) -> DataFrame:
    """Longitude and latitude (WGS84 degrees) of every map node."""
    points = fac.one_row_per_id(read_points(spark, in_dir).select("osm_id", "way"))
    return points.select("osm_id", longitude(F.col("way.x")).alias("longitude"),
                         latitude(F.col("way.y")).alias("latitude"))


def duplicate_station_codes(spark: SparkSession, in_dir: str) -> DataFrame:
    """Station and international codes that several facility nodes share."""
    codes = fac.build_facility_codes(read_points(spark, in_dir))
    pairs = codes.select(F.explode(F.array(
        F.struct(F.lit("railway_ref").alias("code_type"), F.col("railway_ref").alias("code")),
        F.struct(F.lit("uic_ref").alias("code_type"), F.col("uic_ref").alias("code")))).alias("c"), "osm_id")
    pairs = pairs.select("c.code_type", "c.code", "osm_id").filter(F.col("code").isNotNull())
    counts = pairs.groupBy("code_type", "code").agg(F.count(F.lit(1)).alias("facility_count"))
    shared = counts.filter(F.col("facility_count") >= 2)
    return (pairs.join(shared, ["code_type", "code"])
            .groupBy("code_type", "code", "facility_count")
            .agg(F.sort_array(F.collect_list("osm_id")).alias("osm_ids")))


def facilities_missing_route_counts(spark: SparkSession, in_dir: str) -> DataFrame:
    """Facility nodes whose importance cannot be computed: absent from stations or with a null route count."""
    facilities = fac.filter_facilities(read_points(spark, in_dir)).select("osm_id", "name")
    counts = (read_stations(spark, in_dir).groupBy("osm_id")
              .agg(F.count(F.lit(1)).alias("rows"), F.count("route_count").alias("known")))
    joined = facilities.join(counts, "osm_id", "left")
    reason = F.when(F.col("rows").isNull(), F.lit("absent")).when(F.col("known") == 0, F.lit("null_count"))
    return joined.select("osm_id", "name", reason.alias("reason")).filter(F.col("reason").isNotNull())
