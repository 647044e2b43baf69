"""Jobs that write: prepared tables, whole request logs answered, JSON responses, refreshes.

Each job takes the input folder and an output folder. Without an output folder a new
one is taken below the session's shared checkpoint folder. Outputs always go to a new
location, so readers of earlier outputs are never disturbed while a job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmpost.operators import edits as ed
from kmpost.operators import export
from kmpost.operators import facilities as fac
from kmpost.operators import milestones as ms
from kmpost.operators import requests as req
from kmpost.operators import spatial
from kmpost.operators.locate import locate_milestones
from kmpost.plans.facility import FacilityTables, accepted_requests, facility_answers, labelled_facility_requests
from kmpost.plans.milestone import MilestoneTables, valid_milestone_requests
from kmpost.schemas import FACILITY_RESULT_COLUMNS, MILESTONE_RESULT_COLUMNS
from kmpost.session import checkpoint_root, scratch_dir
from kmpost.sources import (read_facility_requests, read_milestone_requests, read_point_edits, read_points,
                            read_rail_lines, read_stations, write_table)


class DuplicateKeyError(RuntimeError):
    """A derived table would hold a key twice; nothing was written."""


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_dir(spark, job)


def _require_consistent(rows: DataFrame, table: str) -> None:
    """Stop if copies of one osm_id differ; identical copies count as one row."""
    content = F.xxhash64(F.to_json(F.struct(*[ed.comparable(c, kind).alias(c) for c, kind in rows.dtypes])))
    copies = rows.groupBy("osm_id").agg(F.min(content).alias("a"), F.max(content).alias("b"))
    if not copies.filter("a <> b").isEmpty():
        raise DuplicateKeyError(f"{table}: rows with the same osm_id differ")


def _write_facility_tables(spark: SparkSession, codes: DataFrame, names: DataFrame, out: str) -> list[str]:
    """Write codes, names and, from the stored names, the token tables; returns the main tables' names.

    Token tables are clustered by token and name, so a common token spreads over many tasks.
    """
    write_table(codes, f"{out}/facility_codes", sort_by=["osm_id"])
    write_table(names, f"{out}/facility_names", sort_by=["osm_id", "name_key"])
    stored = spark.read.parquet(f"{out}/facility_names")
    by_token = ["token", "osm_id", "name_key"]
    write_table(fac.build_name_postings(stored), f"{out}/name_postings", sort_by=by_token)
    write_table(fac.build_name_index(stored), f"{out}/name_index", sort_by=by_token)
    return ["facility_codes", "facility_names", "name_postings"]


def _row_counts(spark: SparkSession, tables: list[str], out: str) -> DataFrame:
    counts = [spark.read.parquet(f"{out}/{name}").select(F.lit(name).alias("table_name"),
                                                            F.count(F.lit(1)).alias("row_count"))
              for name in tables]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# --- prepared tables ---------------------------------------------------------------------------


def prepare_facility_tables(spark: SparkSession, in_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write facility_codes, facility_names and name_postings once for many lookups.

    Fails before writing anything if rows with the same osm_id differ. The searches and the jobs that answer
    requests take the output folder as ``prepared``.
    """
    return store_facility_tables(spark, read_points(spark, in_dir), read_stations(spark, in_dir),
                                 _out(spark, out_dir, "facility-tables"))


def store_facility_tables(spark: SparkSession, points: DataFrame, stations: DataFrame, out: str) -> DataFrame:
    """Write the facility tables of a given state of the map; returns their row counts."""
    for table, rows in (("points", points), ("stations", stations)):
        _require_consistent(rows.filter(fac.is_facility(F.col("railway"), F.col("tags"))), table)
    tables = FacilityTables.from_snapshot(points, stations)
    return _row_counts(spark, _write_facility_tables(spark, tables.codes, tables.names, out), out)


def prepare_milestone_tables(spark: SparkSession, in_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write milestones, usable tracks and markers located on tracks once for many lookups.

    Fails before writing anything if rows with the same osm_id differ.
    """
    return store_milestone_tables(spark, read_points(spark, in_dir), read_rail_lines(spark, in_dir),
                                  _out(spark, out_dir, "milestone-tables"))


def store_milestone_tables(spark: SparkSession, points: DataFrame, rail_lines: DataFrame, out: str) -> DataFrame:
    """Write the milestone tables of a given state of the map; returns their row counts."""
    _require_consistent(points.filter(ms.is_positioned(F.col("railway"), F.col("tags"))), "points")
    write_table(ms.build_milestones(points), f"{out}/milestones", sort_by=["osm_id"])
    write_table(ms.filter_tracks(rail_lines), f"{out}/tracks")
    # The spatial join runs once; the stored result is then clustered for lookups.
    located = spatial.locate_on_tracks(spark.read.parquet(f"{out}/milestones"), spark.read.parquet(f"{out}/tracks"))
    checkpoint_root(spark)
    write_table(located.checkpoint(), f"{out}/located_markers", sort_by=["route_ref", "position", "osm_id"])
    return _row_counts(spark, ["milestones", "tracks", "located_markers"], out)


# --- whole request logs --------------------------------------------------------------------------


def facility_request_answers(spark: SparkSession, in_dir: str, prepared: str | None) -> tuple[DataFrame, DataFrame]:
    """(validated requests, answers with ``has_rank``) of the facility request log."""
    checkpoint_root(spark)
    # Every kind of search reads the requests and the names, so both are validated and tokenized once.
    labelled = labelled_facility_requests(read_facility_requests(spark, in_dir)).checkpoint()
    tables = FacilityTables.from_folder(spark, in_dir, prepared)
    if not prepared:
        names = tables.names.checkpoint()
        tables = FacilityTables(tables.codes, names, fac.build_name_index(names))
    return labelled.drop("tokens"), facility_answers(accepted_requests(labelled), tables)


def _summary(spark: SparkSession, validated: DataFrame, results_path: str, columns: list[str]) -> DataFrame:
    counts = (spark.read.parquet(results_path).groupBy("request_id")
              .agg(F.count(F.lit(1)).cast("int").alias("result_count")))
    return (validated.join(counts, "request_id", "left")
            .select(*columns, F.coalesce("result_count", F.lit(0)).alias("result_count")))


def answer_facility_requests(spark: SparkSession, in_dir: str, out_dir: str | None = None,
                             prepared: str | None = None) -> DataFrame:
    """Answer the whole facility request log: writes ``results`` and ``rejected`` tables.

    Returns (request_id, mode, error_type, result_count) per distinct request.
    """
    out = _out(spark, out_dir, "facility-answers")
    validated, answers = facility_request_answers(spark, in_dir, prepared)
    write_table(answers.select(*FACILITY_RESULT_COLUMNS), f"{out}/results")
    write_table(validated.filter(F.col("error_type").isNotNull()).select("request_id", "error_type"),
                f"{out}/rejected")
    return _summary(spark, validated, f"{out}/results", ["request_id", "mode", "error_type"])


def export_facility_responses(spark: SparkSession, in_dir: str, out_dir: str | None = None,
                              prepared: str | None = None) -> DataFrame:
    """Render every facility request's answer as the service's JSON body; one JSON document per request."""
    out = _out(spark, out_dir, "facility-responses")
    validated, answers = facility_request_answers(spark, in_dir, prepared)
    bodies = export.responses(validated, export.facility_result_json(answers))
    bodies.write.json(f"{out}/responses")
    return spark.read.schema("request_id bigint, status int, body string").json(f"{out}/responses")


def answer_milestone_requests(spark: SparkSession, in_dir: str, out_dir: str | None = None,
                              prepared: str | None = None) -> DataFrame:
    """Answer the whole mileage request log: writes ``results`` and ``rejected`` tables.

    Returns (request_id, error_type, result_count) per distinct request.
    """
    out = _out(spark, out_dir, "milestone-answers")
    requests = read_milestone_requests(spark, in_dir)
    validated = req.validate_milestone_requests(requests)
    located = MilestoneTables.from_folder(spark, in_dir, prepared).located
    answers = locate_milestones(valid_milestone_requests(requests), located)
    write_table(answers.select(*MILESTONE_RESULT_COLUMNS), f"{out}/results")
    write_table(validated.filter(F.col("error_type").isNotNull()).select("request_id", "error_type"),
                f"{out}/rejected")
    return _summary(spark, validated, f"{out}/results", ["request_id", "error_type"])


def export_milestone_responses(spark: SparkSession, in_dir: str, out_dir: str | None = None,
                               prepared: str | None = None) -> DataFrame:
    """Render every mileage request's answer as the service's JSON body; one JSON document per request."""
    out = _out(spark, out_dir, "milestone-responses")
    requests = read_milestone_requests(spark, in_dir)
    validated = req.validate_milestone_requests(requests)
    located = MilestoneTables.from_folder(spark, in_dir, prepared).located
    answers = locate_milestones(valid_milestone_requests(requests), located)
    bodies = export.responses(validated, export.milestone_result_json(answers), export.MILEAGE_REJECTIONS)
    bodies.write.json(f"{out}/responses")
    return spark.read.schema("request_id bigint, status int, body string").json(f"{out}/responses")


def explain_rejected_requests(spark: SparkSession, in_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tell the sender of every rejected request what is wrong: one JSON document each below ``explanations``.

    Returns (endpoint, request_id, status, type, error, detail).
    """
    out = _out(spark, out_dir, "rejections")
    logs = [("facility", req.validate_facility_requests(read_facility_requests(spark, in_dir)), export.REJECTIONS),
            ("milestone", req.validate_milestone_requests(read_milestone_requests(spark, in_dir)), export.MILEAGE_REJECTIONS)]
    told = [export.explain_rejections(validated.filter("error_type is not null"), texts).select(
        F.lit(endpoint).alias("endpoint"), "request_id", F.lit(400).alias("status"), F.col("error_type").alias("type"), "error",
        "detail") for endpoint, validated, texts in logs]
    write_table(told[0].unionByName(told[1]), f"{out}/rejected")
    rejected = spark.read.parquet(f"{out}/rejected")
    rejected.select("endpoint", "request_id", "type", "error", "detail").write.partitionBy("endpoint").json(f"{out}/explanations")
    return rejected


# --- edits and refreshes --------------------------------------------------------------------------


def apply_point_edits(spark: SparkSession, in_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all received node edits into the snapshot and write the new snapshot to a new location."""
    out = _out(spark, out_dir, "points")
    merged = ed.apply_edits(read_points(spark, in_dir), read_point_edits(spark, in_dir))
    write_table(merged, f"{out}/points", sort_by=["osm_id"])
    return spark.read.parquet(f"{out}/points")


def edited_stations(stations: DataFrame, new_points: DataFrame, edits: DataFrame) -> DataFrame:
    """Stations with the node state of edited nodes replaced; new facilities have no route count."""
    touched = ed.latest_edits(edits).select("osm_id")
    counts = stations.groupBy("osm_id").agg(F.max("route_count").alias("route_count"))
    kept = stations.join(touched, "osm_id", "left_anti")
    changed = (new_points.join(touched, "osm_id", "left_semi")
               .filter(fac.is_facility(F.col("railway"), F.col("tags")))
               .join(counts, "osm_id", "left")
               .select("osm_id", "name", "railway", "tags", "route_count", "way"))
    return kept.unionByName(changed)


def refresh_facility_tables(spark: SparkSession, in_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute the facility tables after map edits into a new location and list changed codes."""
    out = _out(spark, out_dir, "facility-refresh")
    points, edits = read_points(spark, in_dir), read_point_edits(spark, in_dir)
    write_table(ed.apply_edits(points, edits), f"{out}/points", sort_by=["osm_id"])
    new_points = spark.read.parquet(f"{out}/points")
    stations = edited_stations(read_stations(spark, in_dir), new_points, edits)
    new = FacilityTables.from_snapshot(new_points, stations)
    _write_facility_tables(spark, new.codes, new.names, out)
    changes = ed.diff_by_key(fac.build_facility_codes(points), spark.read.parquet(f"{out}/facility_codes"))
    write_table(changes, f"{out}/changes")
    return spark.read.parquet(f"{out}/changes")


def refresh_milestone_tables(spark: SparkSession, in_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute milestones and located markers after map edits into a new location and list changed markers."""
    out = _out(spark, out_dir, "milestone-refresh")
    checkpoint_root(spark)
    points, edits = read_points(spark, in_dir), read_point_edits(spark, in_dir)
    write_table(ed.apply_edits(points, edits), f"{out}/points", sort_by=["osm_id"])
    new_points = spark.read.parquet(f"{out}/points")
    milestones = ms.build_milestones(new_points)
    write_table(milestones, f"{out}/milestones", sort_by=["osm_id"])
    tracks = ms.filter_tracks(read_rail_lines(spark, in_dir))
    located = spatial.locate_on_tracks(spark.read.parquet(f"{out}/milestones"), tracks)
    write_table(located.checkpoint(), f"{out}/located_markers", sort_by=["route_ref", "position", "osm_id"])
    changes = ed.diff_by_key(ms.build_milestones(points), spark.read.parquet(f"{out}/milestones"))
    write_table(changes, f"{out}/changes")
    return spark.read.parquet(f"{out}/changes")
