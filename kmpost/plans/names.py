"""Refresh of the name search tables after node edits and new route counts.

Only facilities that an edit or a count touches are derived again; the names of all others are taken over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmpost.operators import edits as ed
from kmpost.operators import facilities as fac
from kmpost.session import scratch_dir
from kmpost.sources import read_point_edits, read_points, read_stations, read_stations_edits, write_table

STATION_COLUMNS = ["osm_id", "name", "railway", "tags", "route_count", "way"]


def refreshed_stations(stations: DataFrame, points: DataFrame, edits: DataFrame, counts: DataFrame) -> DataFrame:
    """Stations after node edits, then route counts.

    A node's deciding edit replaces all but its route count, or removes it. Its latest count then applies, null
    included. A counted node that stations lack is taken from the map; if it isn't there either, the count is ignored.
    """
    latest = ed.latest_edits(edits)
    stations = fac.one_row_per_id(stations)
    edited = latest.filter("action <> 'delete'").join(stations.select("osm_id", "route_count"), "osm_id", "left")
    rows = stations.join(latest.select("osm_id"), "osm_id", "left_anti").select(*STATION_COLUMNS).unionByName(
        edited.select(*STATION_COLUMNS))
    # In a struct, a count of null differs from no count.
    counted = counts.groupBy("osm_id").agg(
        F.max_by(F.struct("route_count"), F.struct("counted_at", "change_id")).alias("counted"))
    # Edited nodes have their row by now, or are deleted.
    unedited = counted.join(rows, "osm_id", "left_anti").join(latest.select("osm_id"), "osm_id", "left_anti")
    added = fac.one_row_per_id(points.join(unedited, "osm_id", "left_semi")).withColumn("route_count", F.lit(None).cast("int"))
    count = F.when(F.col("counted").isNotNull(), F.col("counted.route_count")).otherwise(F.col("route_count"))
    return rows.unionByName(added.select(*STATION_COLUMNS)).join(counted, "osm_id", "left").withColumn(
        "route_count", count).select(*STATION_COLUMNS)


def name_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(osm_id, change, old_rank, new_rank) of facilities whose rows differ between two name tables."""
    def by_facility(names: DataFrame, side: str) -> DataFrame:
        row = F.struct(*[ed.comparable(c, kind).alias(c) for c, kind in sorted(names.dtypes) if c != "osm_id"])
        rank = F.lit(2) * F.coalesce(F.max("route_count"), F.lit(0)).cast("long")
        return names.groupBy("osm_id").agg(F.sort_array(F.collect_list(row)).alias(side), rank.alias(f"{side}_rank"))

    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(F.col("old") != F.col("new"), "update"))
    return by_facility(old, "old").join(by_facility(new, "new"), "osm_id", "full_outer").select(
        "osm_id", change.alias("change"), "old_rank", "new_rank").filter("change is not null")


def refresh_name_search(spark: SparkSession, in_dir: str, out_dir: str | None = None, prepared: str | None = None) -> DataFrame:
    """Write stations, facility_names and name_postings as they are after all edits and counts, and list the changes.

    Everything goes to a new location, so the old tables stay readable. Names stored in the folder ``prepared`` are
    taken over from there. Returns (osm_id, change, old_rank, new_rank) of each facility whose names, data or rank changed.
    """
    out = out_dir.rstrip("/") if out_dir else scratch_dir(spark, "name-refresh")
    stations, edits, counts = read_stations(spark, in_dir), read_point_edits(spark, in_dir), read_stations_edits(spark, in_dir)
    write_table(refreshed_stations(stations, read_points(spark, in_dir), edits, counts), f"{out}/stations", sort_by=["osm_id"])
    touched = edits.select("osm_id").union(counts.select("osm_id")).distinct()
    old = (spark.read.parquet(f"{prepared.rstrip('/')}/facility_names") if prepared else fac.build_facility_names(stations))
    new = fac.build_facility_names(spark.read.parquet(f"{out}/stations").join(touched, "osm_id", "left_semi"))
    write_table(old.join(touched, "osm_id", "left_anti").unionByName(new), f"{out}/facility_names", sort_by=["osm_id", "name_key"])
    names = spark.read.parquet(f"{out}/facility_names")
    write_table(fac.build_name_postings(names), f"{out}/name_postings", sort_by=["token", "osm_id", "name_key"])
    write_table(name_changes(old.join(touched, "osm_id", "left_semi"), names.join(touched, "osm_id", "left_semi")), f"{out}/changes")
    return spark.read.parquet(f"{out}/changes")
