"""Facility tables: which nodes are facilities, their codes, names, tokens and token index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kmpost.functions.text import tokens
from kmpost.schemas import FACILITY_KINDS, FACILITY_LIFECYCLE_PREFIXES, NAME_KEYS


def one_row_per_id(df: DataFrame, key: str = "osm_id") -> DataFrame:
    """Drop repeated copies of a row. The snapshot tables promise that rows sharing an id
    are identical, so keeping one row per id equals a full-row distinct, without having
    to compare maps (which ``distinct`` cannot do)."""
    return df.dropDuplicates([key])


def is_facility(railway: Column, tags: Column) -> Column:
    """A node is a facility when ``railway`` or one lifecycle ``<prefix>:railway`` tag is a facility kind."""
    tests = [railway.isin(FACILITY_KINDS)]
    tests += [F.try_element_at(tags, F.lit(f"{prefix}:railway")).isin(FACILITY_KINDS)
              for prefix in FACILITY_LIFECYCLE_PREFIXES]
    return reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for t in tests])


def filter_facilities(points: DataFrame) -> DataFrame:
    """Facility nodes of the snapshot, one row per node, columns unchanged.

    The filter runs before the de-duplication so that only facility rows are shuffled.
    """
    return one_row_per_id(points.filter(is_facility(F.col("railway"), F.col("tags"))))


def build_facility_codes(points: DataFrame) -> DataFrame:
    """The code lookup table: facilities with a ``railway:ref`` or ``uic_ref`` key, codes lifted to columns."""
    has_code = F.coalesce(F.map_contains_key("tags", "railway:ref") | F.map_contains_key("tags", "uic_ref"),
                          F.lit(False))
    kept = points.filter(has_code & is_facility(F.col("railway"), F.col("tags")))
    return one_row_per_id(kept).select(
        "osm_id", "name", "tags", "railway",
        F.try_element_at("tags", F.lit("station")).alias("station"),
        "ref",
        F.try_element_at("tags", F.lit("railway:ref")).alias("railway_ref"),
        F.try_element_at("tags", F.lit("uic_ref")).alias("uic_ref"),
        "way",
    )


def is_name_key(key: Column) -> Column:
    """Name keys: one of the six name keys, alone or followed by ':' and anything."""
    tests = [key.isin(NAME_KEYS)] + [key.startswith(f"{k}:") for k in NAME_KEYS]
    return reduce(lambda a, b: a | b, tests)


def explode_names(stations: DataFrame) -> DataFrame:
    """One row per facility and name key of the stations table.

    A non-null ``name`` column replaces (or adds) the ``name`` tag; null tags give no names.
    Only name keys are kept, and they are filtered inside the map before the explode.
    """
    facilities = one_row_per_id(stations.filter(is_facility(F.col("railway"), F.col("tags"))))
    names_only = F.map_filter("tags", lambda k, v: is_name_key(k))
    with_column_name = F.map_concat(F.map_filter(names_only, lambda k, v: k != F.lit("name")),
                                    F.create_map(F.lit("name"), F.col("name")))
    name_map = F.when(F.col("tags").isNull(), F.lit(None)).when(F.col("name").isNotNull(), with_column_name) \
        .otherwise(names_only)
    return facilities.select(
        "osm_id",
        F.explode(name_map).alias("name_key", "name_value"),
        "name", "railway",
        F.try_element_at("tags", F.lit("station")).alias("station"),
        F.try_element_at("tags", F.lit("ref")).alias("ref"),
        "route_count", "tags", "way",
    )


def build_facility_names(stations: DataFrame) -> DataFrame:
    """The name search table: every facility name with its lower-cased tokens in order."""
    names = explode_names(stations)
    return names.select("osm_id", "name_key", "name_value", tokens(F.col("name_value")).alias("terms"),
                        "name", "railway", "station", "ref", "route_count", "tags", "way")


def build_name_index(facility_names: DataFrame) -> DataFrame:
    """One row per distinct token of each name, carrying the name's terms.

    This is the inverted index used for matching: a phrase is looked up by one token
    and checked against ``terms`` in the same row, so matching needs a single join.
    """
    return facility_names.select("osm_id", "name_key", "terms",
                                 F.explode(F.array_distinct("terms")).alias("token"))


def token_frequencies(name_index: DataFrame) -> DataFrame:
    """Number of names holding each token (a partial aggregate, so hot tokens do not skew it)."""
    return name_index.groupBy("token").agg(F.count(F.lit(1)).alias("frequency"))


def build_name_postings(facility_names: DataFrame) -> DataFrame:
    """Token index of names: (token, osm_id, name_key) with the number of names holding the token."""
    index = build_name_index(facility_names)
    return index.join(token_frequencies(index), "token").select("token", "osm_id", "name_key", "frequency")


def hot_name_tokens(postings: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most frequent name tokens, ties by token; a global top-k, reduced per partition first."""
    per_token = postings.groupBy("token").agg(F.max("frequency").alias("frequency"))
    best = per_token.orderBy(F.desc("frequency"), F.asc("token")).limit(top)
    return best.select(F.row_number().over(Window.orderBy(F.desc("frequency"), F.asc("token"))).cast("int")
                       .alias("position"), "token", "frequency")
