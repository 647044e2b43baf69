"""Milestone tables: positioned nodes, their mileages, the one kept per node, usable tracks.

Every per-node step is a narrow, per-row expression: the pieces of a node's mileage tags
are split, validated and chosen inside the row, so building the milestone table shuffles
only once (to drop repeated copies of a node), after all filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kmpost.functions.parse import MILEAGE_TEXT
from kmpost.operators.facilities import one_row_per_id
from kmpost.schemas import (EXACT_POSITION_TAG, MILESTONE_LIFECYCLE_PREFIXES, POSITION_TAG, SERVICE_TRACK_USAGES,
                            TRACK_KINDS)

# (tag, precision) of the two mileage tags, best precision first.
MILEAGE_TAGS = [(EXACT_POSITION_TAG, 3), (POSITION_TAG, 1)]


def _has_key(tags: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(tags, key), F.lit(False))


def is_positioned(railway: Column, tags: Column) -> Column:
    """A node that may carry a mileage: any ``railway`` value or a lifecycle ``<prefix>:railway`` key,
    and a mileage tag (any value, even empty)."""
    railway_like = reduce(lambda a, b: a | b,
                          [railway.isNotNull()] + [_has_key(tags, f"{p}:railway") for p in MILESTONE_LIFECYCLE_PREFIXES])
    return railway_like & (_has_key(tags, POSITION_TAG) | _has_key(tags, EXACT_POSITION_TAG))


def filter_positioned_features(points: DataFrame) -> DataFrame:
    """Positioned nodes, one row per node, columns unchanged."""
    return one_row_per_id(points.filter(is_positioned(F.col("railway"), F.col("tags"))))


def _pieces(tags: Column, tag: str) -> Column:
    """The ';'-separated pieces of a tag with their 1-based ordinals; empty when the tag is absent."""
    parts = F.split(F.try_element_at(tags, F.lit(tag)), ";", -1)
    return F.coalesce(
        F.transform(parts, lambda v, i: F.struct((i + 1).cast("int").alias("ordinal"), v.alias("value"))),
        F.array().cast("array<struct<ordinal:int,value:string>>"))


def _valid(piece: Column) -> Column:
    return F.coalesce(piece["value"].rlike(MILEAGE_TEXT), F.lit(False))


def extract_mileages(positioned: DataFrame) -> DataFrame:
    """(osm_id, precision, ordinal, position): one row per valid piece of both mileage tags."""
    def as_mileage(precision: int):
        return lambda p: F.struct(F.lit(precision).cast("smallint").alias("precision"), p["ordinal"].alias("ordinal"),
                                  p["value"].cast("double").alias("position"))

    per_tag = [F.transform(F.filter(_pieces(F.col("tags"), tag), _valid), as_mileage(precision))
               for tag, precision in MILEAGE_TAGS]
    return positioned.select("osm_id", F.inline(F.concat(*per_tag)))


def quarantine_invalid_mileages(positioned: DataFrame) -> DataFrame:
    """(osm_id, tag, ordinal, value): one row per malformed piece of either mileage tag."""
    def as_rejected(tag: str):
        return lambda p: F.struct(F.lit(tag).alias("tag"), p["ordinal"].alias("ordinal"), p["value"].alias("value"))

    per_tag = [F.transform(F.filter(_pieces(F.col("tags"), tag), lambda p: ~_valid(p)), as_rejected(tag))
               for tag, _ in MILEAGE_TAGS]
    return positioned.select("osm_id", F.inline(F.concat(*per_tag)))


def chosen_mileage(tags: Column) -> Column:
    """struct(position, precision) of the first valid piece of the best tag, or null.

    The exact tag wins when it has a valid piece; otherwise the coarse tag's first valid piece.
    """
    firsts = []
    for tag, precision in MILEAGE_TAGS:
        first = F.try_element_at(F.filter(_pieces(tags, tag), _valid), F.lit(1))
        firsts.append(F.when(first.isNotNull(), F.struct(first["value"].cast("double").alias("position"),
                                                         F.lit(precision).cast("smallint").alias("precision"))))
    return F.coalesce(*firsts)


def build_milestones(points: DataFrame) -> DataFrame:
    """The milestone table: one mileage per positioned node with at least one valid piece."""
    positioned = points.filter(is_positioned(F.col("railway"), F.col("tags")))
    chosen = positioned.withColumn("_m", chosen_mileage(F.col("tags"))).filter(F.col("_m").isNotNull())
    return one_row_per_id(chosen).select("osm_id", F.col("_m.position").alias("position"),
                                         F.col("_m.precision").alias("precision"),
                                         "railway", "name", "ref", "tags", "way")


def is_usable_track(railway: Column, ref: Column, osm_id: Column, tags: Column) -> Column:
    """Track kind, a line number, a way (not a relation), and not an excluded service track.

    Null tags drop the row (its service test is unknown); empty tags pass.
    """
    service_ok = (~F.map_contains_key(tags, "service")) | F.coalesce(
        F.try_element_at(tags, F.lit("usage")).isin(SERVICE_TRACK_USAGES), F.lit(False))
    return (railway.isin(TRACK_KINDS) & ref.isNotNull() & (osm_id > 0) & tags.isNotNull()
            & F.coalesce(service_ok, F.lit(False)))


def filter_tracks(rail_lines: DataFrame) -> DataFrame:
    """Track pieces that can carry a line mileage; repeated rows of one way stay separate.

    The predicate is a plain conjunction (a null test result drops the row), so its
    column tests on railway, ref and osm_id reach the Parquet scan as pushed filters.
    """
    return rail_lines.filter(is_usable_track(F.col("railway"), F.col("ref"), F.col("osm_id"), F.col("tags")))
