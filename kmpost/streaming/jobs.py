"""Continuous jobs over the edit stream and the request logs.

All jobs run with a checkpoint folder below their output folder, so a stopped job
restarts where it left off. Outputs are idempotent per micro-batch: a batch writes to
its own ``batch_id=N`` partition with overwrite, so replaying a batch after a failure
rewrites the same files instead of adding rows twice.

De-duplication of redelivered rows (same edit or request id) uses Spark's streaming
``dropDuplicates`` without a watermark, since redeliveries and late rows can arrive at
any time; its state holds one key per id. The session settings of ``kmpost.session`` keep it
in the RocksDB state store, on executor disks rather than in the JVM heap.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmpost.operators import edits as ed
from kmpost.operators import facilities as fac
from kmpost.operators import milestones as ms
from kmpost.operators import requests as req
from kmpost.operators.locate import locate_milestones
from kmpost.plans.facility import FacilityTables, accepted_requests, facility_answers, labelled_facility_requests
from kmpost.plans.milestone import MilestoneTables, valid_milestone_requests
from kmpost.schemas import FACILITY_RESULT_COLUMNS, MILESTONE_RESULT_COLUMNS
from kmpost.session import scratch_dir
from kmpost.sources import read_points, read_rail_lines, read_stations, stream_table


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_dir(spark, job)


def _run(query_writer, checkpoint: str) -> None:
    query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _finished(spark: SparkSession, path: str) -> list[int]:
    """Numbers N of the completely written tables ``path/version=N``, in order."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    versions = [f.getPath() for f in files.listStatus(folder)]
    return sorted(int(v.getName().split("=")[1]) for v in versions
                  if files.exists(spark._jvm.org.apache.hadoop.fs.Path(v, "_SUCCESS")))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table that a stream keeps at ``path``; a later one never disturbs its readers."""
    return spark.read.parquet(f"{path}/version={_finished(spark, path)[-1]}")


# --- counters ---------------------------------------------------------------------------------


def _counts_table(spark: SparkSession, counts: DataFrame, out: str) -> DataFrame:
    """Run a streaming aggregation in complete mode; each batch stores a new version of the result."""
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts/version={batch_id}")

    _run(counts.writeStream.outputMode("complete").foreachBatch(store), f"{out}/_checkpoint")
    return read_current(spark, f"{out}/counts")


def edit_activity_hourly(spark: SparkSession, in_dir: str, out_dir: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Node edits per UTC hour of change time and action, maintained from the edit stream.

    Late edits count in their own hour; redelivered edits count once.
    """
    out = _out(spark, out_dir, "edit-activity")
    edits = stream_table(spark, in_dir, "point_edits", files_per_trigger).dropDuplicates(["edit_id"])
    counts = (edits.groupBy(F.window("changed_at", "1 hour").start.alias("window_start"), "action")
              .agg(F.count(F.lit(1)).alias("edits")))
    return _counts_table(spark, counts, out)


def request_counts_10min(spark: SparkSession, in_dir: str, out_dir: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Requests per endpoint and 10-minute window of request time, from both request logs."""
    out = _out(spark, out_dir, "request-counts")
    logs = None
    for endpoint, table in [("facility", "facility_requests"), ("milestone", "milestone_requests")]:
        log = (stream_table(spark, in_dir, table, files_per_trigger)
               .select(F.lit(endpoint).alias("endpoint"), "request_id", "requested_at"))
        logs = log if logs is None else logs.unionByName(log)
    counts = (logs.dropDuplicates(["endpoint", "request_id"])
              .groupBy("endpoint", F.window("requested_at", "10 minutes").start.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("requests")))
    return _counts_table(spark, counts, out)


# --- continuous answers -------------------------------------------------------------------------


def stream_facility_requests(spark: SparkSession, in_dir: str, out_dir: str | None = None,
                             files_per_trigger: int | None = None, prepared: str | None = None) -> DataFrame:
    """Answer facility searches as they arrive; results equal the batch job's.

    The facility tables are read from the folder ``prepared`` or built once per run, and cached; each micro-batch of new
    (never seen) requests is validated and answered against them. Results go to
    ``results``, rejections to ``rejected``.
    """
    out = _out(spark, out_dir, "facility-stream")
    tables = FacilityTables.from_folder(spark, in_dir, prepared)
    tables = FacilityTables(tables.codes.cache(), tables.names.cache(), tables.index.cache())
    requests = stream_table(spark, in_dir, "facility_requests", files_per_trigger).dropDuplicates(["request_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        # Every kind of search reads the requests, so they are validated and their terms tokenized once.
        labelled = labelled_facility_requests(batch).cache()
        answers = facility_answers(accepted_requests(labelled), tables).select(*FACILITY_RESULT_COLUMNS)
        _write_batch(answers, f"{out}/results", batch_id)
        _write_batch(labelled.filter(F.col("error_type").isNotNull()).select("request_id", "error_type"),
                     f"{out}/rejected", batch_id)
        labelled.unpersist()

    try:
        _run(requests.writeStream.foreachBatch(answer), f"{out}/_checkpoint")
    finally:
        for table in (tables.codes, tables.names, tables.index):
            table.unpersist()
    return spark.read.parquet(f"{out}/results").select(*FACILITY_RESULT_COLUMNS)


def stream_milestone_requests(spark: SparkSession, in_dir: str, out_dir: str | None = None,
                              files_per_trigger: int | None = None, prepared: str | None = None) -> DataFrame:
    """Answer mileage lookups as they arrive; results equal the batch job's."""
    out = _out(spark, out_dir, "milestone-stream")
    located = MilestoneTables.from_folder(spark, in_dir, prepared).located.cache()
    requests = stream_table(spark, in_dir, "milestone_requests", files_per_trigger).dropDuplicates(["request_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        validated = req.validate_milestone_requests(batch)
        answers = locate_milestones(valid_milestone_requests(batch), located).select(*MILESTONE_RESULT_COLUMNS)
        _write_batch(answers, f"{out}/results", batch_id)
        _write_batch(validated.filter(F.col("error_type").isNotNull()).select("request_id", "error_type"),
                     f"{out}/rejected", batch_id)
        batch.unpersist()

    try:
        _run(requests.writeStream.foreachBatch(answer), f"{out}/_checkpoint")
    finally:
        located.unpersist()
    return spark.read.parquet(f"{out}/results").select(*MILESTONE_RESULT_COLUMNS)


# --- upserted tables ------------------------------------------------------------------------------


def _upsert_stream(spark: SparkSession, in_dir: str, out: str, derive: Callable[[DataFrame], DataFrame],
                   files_per_trigger: int | None) -> DataFrame:
    """Keep ``derive(nodes)`` current as node edits stream in; return the current table.

    A streaming aggregation keeps, per node, the deciding edit seen so far (highest
    version, then edit id) in the state store, so a late edit never overwrites a higher
    version and a redelivered edit changes nothing. Each micro-batch emits only the
    nodes whose deciding edit changed; their derived rows (or deletions) are written
    to ``changes/version=N``. At the end of a run all new changes are folded into a new
    version of the table below ``table``, where ``read_current`` finds it.
    """
    edits = stream_table(spark, in_dir, "point_edits", files_per_trigger)
    winners = ed.latest_edits(edits)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The batch's deciding edits are stored first; the derived rows are computed from
        # that stored copy, which also makes a replayed batch rewrite identical files.
        _write_batch(batch, f"{out}/winners", batch_id)
        stored = f"{out}/winners/batch_id={batch_id}"
        live = spark.read.parquet(stored).filter(F.col("action") != "delete").select(*ed.NODE_COLUMNS)
        marked = derive(live).withColumn("present", F.lit(True))
        change = (spark.read.parquet(stored).select("osm_id", "version", "edit_id").join(marked, "osm_id", "left")
                  .withColumn("present", F.coalesce("present", F.lit(False))))
        change.write.mode("overwrite").parquet(f"{out}/changes/version={batch_id}")

    _run(winners.writeStream.outputMode("update").foreachBatch(upsert), f"{out}/_checkpoint")
    return _fold_changes(spark, derive(read_points(spark, in_dir)), out)


def _fold_changes(spark: SparkSession, snapshot: DataFrame, out: str) -> DataFrame:
    """Store the table with all changes since its last version, or since the snapshot, and read it back.

    A later batch changes a node only by a higher version of it, so changes apply in any order of runs.
    """
    stored, batches = _finished(spark, f"{out}/table"), _finished(spark, f"{out}/changes")
    new = [n for n in batches if not stored or n > stored[-1]]
    if new or not stored:
        table = read_current(spark, f"{out}/table") if stored else snapshot
        if new:
            changes = spark.read.parquet(*[f"{out}/changes/version={n}" for n in new])
            latest = ed.latest_by_version(changes)
            kept = table.join(latest.select("osm_id"), "osm_id", "left_anti")
            table = kept.unionByName(latest.filter("present").select(*table.columns))
        # Number -1 is the snapshot itself, before any change.
        table.write.mode("overwrite").parquet(f"{out}/table/version={new[-1] if new else -1}")
    return read_current(spark, f"{out}/table")


def stream_point_edits(spark: SparkSession, in_dir: str, out_dir: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """The node snapshot kept current by upserting edits as they arrive."""
    out = _out(spark, out_dir, "nodes-stream")
    return _upsert_stream(spark, in_dir, out, lambda nodes: fac.one_row_per_id(nodes).select(*ed.NODE_COLUMNS),
                          files_per_trigger)


def stream_facility_codes(spark: SparkSession, in_dir: str, out_dir: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """The facility code table kept current as node edits stream in."""
    out = _out(spark, out_dir, "codes-stream")
    return _upsert_stream(spark, in_dir, out, fac.build_facility_codes, files_per_trigger)


def stream_milestones(spark: SparkSession, in_dir: str, out_dir: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """The milestone table kept current as node edits stream in."""
    out = _out(spark, out_dir, "milestones-stream")
    return _upsert_stream(spark, in_dir, out, ms.build_milestones, files_per_trigger)
