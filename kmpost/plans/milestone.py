"""Milestone jobs: mileage tables, markers located on tracks, lookups of the request log, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmpost.functions.geo import segment_length
from kmpost.operators import facilities as fac
from kmpost.operators import locate
from kmpost.operators import milestones as ms
from kmpost.operators import requests as req
from kmpost.operators import sections, spatial
from kmpost.operators.between import describe_positions
from kmpost.operators.clustering import cluster_within_distance as cluster_points
from kmpost.operators.contradictions import contradictory_values
from kmpost.operators.interpolation import interpolate_positions
from kmpost.operators.nearest import facilities_on_lines
from kmpost.session import checkpoint_root
from kmpost.sources import read_milestone_requests, read_points, read_rail_lines


class MilestoneTables:
    """Milestones, usable tracks and markers located on them."""

    def __init__(self, milestones: DataFrame, tracks: DataFrame, located: DataFrame):
        self.milestones = milestones
        self.tracks = tracks
        self.located = located

    @classmethod
    def from_snapshot(cls, points: DataFrame, rail_lines: DataFrame) -> "MilestoneTables":
        milestones = ms.build_milestones(points)
        tracks = ms.filter_tracks(rail_lines)
        return cls(milestones, tracks, spatial.locate_on_tracks(milestones, tracks))

    @classmethod
    def from_folder(cls, spark: SparkSession, in_dir: str, prepared: str | None = None) -> "MilestoneTables":
        """The tables stored in the folder ``prepared`` if given, else built from the snapshot in ``in_dir``."""
        if prepared:
            return cls(*(spark.read.parquet(f"{prepared.rstrip('/')}/{t}")
                         for t in ("milestones", "tracks", "located_markers")))
        return cls.from_snapshot(read_points(spark, in_dir), read_rail_lines(spark, in_dir))


def valid_milestone_requests(requests: DataFrame) -> DataFrame:
    return req.validate_milestone_requests(requests).filter(F.col("error_type").isNull())


def validate_milestone_requests(spark: SparkSession, in_dir: str) -> DataFrame:
    """Label each mileage lookup valid (ref, position, limit) or rejected (error_type)."""
    return req.validate_milestone_requests(read_milestone_requests(spark, in_dir)).drop("position_decimal", "position_rest")


def filter_positioned_features(spark: SparkSession, in_dir: str) -> DataFrame:
    """Map nodes that carry a mileage tag: markers, signals, crossings."""
    return ms.filter_positioned_features(read_points(spark, in_dir))


def extract_mileages(spark: SparkSession, in_dir: str) -> DataFrame:
    """One row per valid kilometre value of the coarse and exact mileage tags."""
    return ms.extract_mileages(ms.filter_positioned_features(read_points(spark, in_dir)))


def quarantine_invalid_mileages(spark: SparkSession, in_dir: str) -> DataFrame:
    """Every malformed mileage tag piece, for mappers to fix."""
    return ms.quarantine_invalid_mileages(ms.filter_positioned_features(read_points(spark, in_dir)))


def build_milestones(spark: SparkSession, in_dir: str) -> DataFrame:
    """One kilometre value per positioned node, exact preferred over coarse."""
    return ms.build_milestones(read_points(spark, in_dir))


def filter_tracks(spark: SparkSession, in_dir: str) -> DataFrame:
    """Track pieces that can carry a line mileage."""
    return ms.filter_tracks(read_rail_lines(spark, in_dir))


def join_bounding_boxes(spark: SparkSession, in_dir: str) -> DataFrame:
    """Milestones paired with every track whose bounding box holds them."""
    t = MilestoneTables.from_folder(spark, in_dir)
    return spatial.join_bounding_boxes(t.milestones, t.tracks)


def join_points_on_tracks(spark: SparkSession, in_dir: str) -> DataFrame:
    """Milestones located exactly on track pieces, with the track's line number and operator."""
    return MilestoneTables.from_folder(spark, in_dir).located.select(
        "osm_id", "track_id", "route_ref", "operator", "position")


def markers_off_track(spark: SparkSession, in_dir: str) -> DataFrame:
    """Milestones on no usable track: their mileage can never be found."""
    t = MilestoneTables.from_folder(spark, in_dir)
    return (t.milestones.join(t.located.select("osm_id"), "osm_id", "left_anti")
            .select("osm_id", "position", "railway", "way"))


def collapse_same_mileage(spark: SparkSession, in_dir: str) -> DataFrame:
    """Located markers merged per line, operator and mileage into one representative."""
    return locate.collapse_same_mileage(MilestoneTables.from_folder(spark, in_dir).located)


def join_mileage_band(spark: SparkSession, in_dir: str) -> DataFrame:
    """For every valid lookup, the located markers of its line within ten kilometres."""
    valid = valid_milestone_requests(read_milestone_requests(spark, in_dir))
    return locate.join_mileage_band(valid, MilestoneTables.from_folder(spark, in_dir).located)


def locate_milestones(spark: SparkSession, in_dir: str, prepared: str | None = None) -> DataFrame:
    """Answers of all mileage lookups: the mapped markers nearest the kilometre, per operator.

    Reads the markers stored in the folder ``prepared`` if given.
    """
    valid = valid_milestone_requests(read_milestone_requests(spark, in_dir))
    return locate.locate_milestones(valid, MilestoneTables.from_folder(spark, in_dir, prepared).located)


def line_mileage_summary(spark: SparkSession, in_dir: str) -> DataFrame:
    """Mileage coverage per line and operator."""
    return locate.line_mileage_summary(MilestoneTables.from_folder(spark, in_dir).located)


def mileage_gaps(spark: SparkSession, in_dir: str) -> DataFrame:
    """Stretches of a line without markers: consecutive located mileages more than 2 km apart."""
    return locate.mileage_gaps(MilestoneTables.from_folder(spark, in_dir).located)


def cluster_within_distance(spark: SparkSession, in_dir: str) -> DataFrame:
    """Markers of equal line, operator and mileage linked within 25 map units, transitively."""
    located = MilestoneTables.from_folder(spark, in_dir).located
    points = located.select("osm_id", "route_ref", "operator", "position", "x", "y").dropDuplicates(
        ["osm_id", "route_ref", "operator", "position"])
    return cluster_points(spark, points, ["route_ref", "operator", "position"], 25.0)


def network_length_per_operator(spark: SparkSession, in_dir: str) -> DataFrame:
    """Total track length per infrastructure operator, in map units."""
    tracks = ms.filter_tracks(read_rail_lines(spark, in_dir))
    n = F.greatest(F.size("way") - 1, F.lit(0))
    lengths = F.transform(F.slice("way", 1, n), lambda a, i: segment_length(
        a["x"], a["y"], F.element_at("way", i + 2)["x"], F.element_at("way", i + 2)["y"]))
    per_row = tracks.select(F.try_element_at("tags", F.lit("operator")).alias("operator"), "osm_id",
                            F.aggregate(lengths, F.lit(0.0), lambda acc, x: acc + x).alias("length"))
    return per_row.groupBy("operator").agg(F.sum("length").alias("length"),
                                           F.count_distinct("osm_id").alias("pieces"))


def requests_per_line(spark: SparkSession, in_dir: str) -> DataFrame:
    """How often each line number is asked for, and whether a usable track carries it."""
    valid = valid_milestone_requests(read_milestone_requests(spark, in_dir))
    counts = valid.groupBy("ref").agg(F.count(F.lit(1)).alias("requests"))
    lines = ms.filter_tracks(read_rail_lines(spark, in_dir)).select(F.col("ref").alias("_line")).distinct()
    return (counts.join(lines, counts["ref"] == lines["_line"], "left")
            .select("ref", "requests", F.col("_line").isNotNull().alias("has_track")))


def locate_facilities_on_lines(spark: SparkSession, in_dir: str, prepared: str | None = None) -> DataFrame:
    """Line and kilometre of every facility: those of its nearest located marker, however far away."""
    checkpoint_root(spark)
    located = MilestoneTables.from_folder(spark, in_dir, prepared).located
    facilities = fac.filter_facilities(read_points(spark, in_dir)).select("osm_id", "name", "way")
    return facilities_on_lines(spark, facilities, located if prepared else located.checkpoint())


def describe_line_positions(spark: SparkSession, in_dir: str, prepared: str | None = None) -> DataFrame:
    """Between which facilities of its line each requested kilometre lies, as incident reports say it."""
    valid = valid_milestone_requests(read_milestone_requests(spark, in_dir))
    return describe_positions(valid, locate_facilities_on_lines(spark, in_dir, prepared).checkpoint())


def split_lines_into_sections(spark: SparkSession, in_dir: str, prepared: str | None = None) -> DataFrame:
    """Connected stretches of track of every line, with their length and mileage range.

    More than one section means a break in the line, or unrelated lines that share a number.
    """
    tables = MilestoneTables.from_folder(spark, in_dir, prepared)
    return sections.section_summary(sections.track_sections(spark, tables.tracks), tables.tracks, tables.located)


def contradictory_mileages(spark: SparkSession, in_dir: str) -> DataFrame:
    """Mapped mileages that break the order along their track, for mappers to correct."""
    positioned = ms.filter_positioned_features(read_points(spark, in_dir))
    return contradictory_values(spark, positioned, ms.extract_mileages(positioned), ms.filter_tracks(read_rail_lines(spark, in_dir)))


def interpolate_line_position(spark: SparkSession, in_dir: str, prepared: str | None = None) -> DataFrame:
    """Place of every requested kilometre, measured along the track between the markers before and after it."""
    checkpoint_root(spark)
    tables = MilestoneTables.from_folder(spark, in_dir, prepared)
    valid = locate.band_bounds(valid_milestone_requests(read_milestone_requests(spark, in_dir)))
    pieces = sections.track_sections(spark, tables.tracks).checkpoint()
    return interpolate_positions(spark, valid, tables.tracks, tables.located, pieces)
