"""Weekly base snapshots of the map's nodes, folded from the edit stream.

A run first stores the edits that arrived, by the week in which they were received, and then folds each
week that has new ones into a new base. A base also remembers deleted nodes and the version that decided
each node, so an edit that arrives weeks late neither replaces a newer one nor revives a deleted node.
Bases are never changed: a week that gets more edits is folded again, from the base before it, into a
further one. A run that stops halfway leaves what is recorded below ``weeks`` untouched, and the next run
folds the rest.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kmpost.operators import edits as ed
from kmpost.operators.facilities import one_row_per_id
from kmpost.session import scratch_dir
from kmpost.sources import read_points, stream_table

WEEKS = "base int, week_start date, last_batch bigint, edits bigint, folded bigint, snapshot_rows bigint"
MICROS_A_DAY = 86_400_000_000


def monday(ts: Column) -> Column:
    """The Monday (UTC) of a timestamp's week, whatever the session time zone."""
    day = F.floor(F.unix_micros(ts) / F.lit(MICROS_A_DAY)).cast("int")
    # Day 0 was a Thursday.
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def _fold(base: DataFrame, edits: DataFrame, week: datetime.date) -> DataFrame:
    """The base with a week's edits: each node's highest version decides, then the higher edit id."""
    state = ["version", "edit_id", "decided_in", "present", *ed.PAYLOAD]
    latest = ed.latest_edits(edits).withColumn("present", F.col("action") != "delete").withColumn("decided_in", F.lit(week))
    both = base.select("osm_id", F.struct(*state).alias("old")).join(
        latest.select("osm_id", F.struct(*state).alias("new")), "osm_id", "full_outer")
    newer = F.col("old").isNull() | F.col("old.version").isNull() | (
        F.struct("new.version", "new.edit_id") > F.struct("old.version", "old.edit_id"))
    return both.select("osm_id", F.when(F.col("new").isNotNull() & newer, F.col("new")).otherwise(F.col("old")).alias("s")).select(
        "osm_id", "s.*")


def _store_arrivals(spark: SparkSession, in_dir: str, out: str, files_per_trigger: int | None) -> None:
    edits = stream_table(spark, in_dir, "point_edits", files_per_trigger).dropDuplicates(["edit_id"])

    def store(batch: DataFrame, batch_id: int) -> None:
        # A repeated batch replaces its own files.
        (batch.withColumn("week", monday(F.col("received_at"))).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("week", "batch").parquet(f"{out}/pending"))

    (edits.writeStream.foreachBatch(store).option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True)
     .start().awaitTermination())


def compact_node_snapshot(spark: SparkSession, in_dir: str, out_dir: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Fold the streamed node edits into a new base snapshot for every week that has some.

    Returns (week_start, edits, folded, snapshot_rows) per week: edits received in it, nodes that they decide at its end
    (deletions included) and nodes in its base. ``read_snapshot`` gives the newest base.
    """
    out = out_dir.rstrip("/") if out_dir else scratch_dir(spark, "node-snapshots")
    _store_arrivals(spark, in_dir, out, files_per_trigger)
    arrived = spark.read.parquet(f"{out}/pending").withColumn("week", F.col("week").cast("date"))
    # One row for each week: small enough for the driver, which runs the weeks one after another.
    batches = {r["week"]: r["last"] for r in arrived.groupBy("week").agg(F.max("batch").alias("last")).collect()}
    done = _recorded_weeks(spark, out)
    latest = {r["week_start"]: r for r in sorted(done, key=lambda r: r["base"])}
    changed = [week for week, batch in batches.items() if week not in latest or latest[week]["last_batch"] < batch]
    number = max([r["base"] for r in done], default=0)
    for week in sorted(w for w in batches if changed and w >= min(changed)):
        before = max((w for w in latest if w < week), default=None)
        if before is None:
            nodes = one_row_per_id(read_points(spark, in_dir)).withColumn("present", F.lit(True))
            base = nodes.withColumns({"version": F.lit(None).cast("int"), "edit_id": F.lit(None).cast("bigint"),
                                      "decided_in": F.lit(None).cast("date")})
        else:
            base = spark.read.parquet(f"{out}/bases/base={latest[before]['base']}")
        number += 1
        received = arrived.filter(F.col("week") == F.lit(week)).drop("week", "batch")
        _fold(base, received, week).write.mode("overwrite").parquet(f"{out}/bases/base={number}")
        counts = spark.read.parquet(f"{out}/bases/base={number}").agg(
            F.count_if(F.col("decided_in") == F.lit(week)).alias("folded"), F.count_if("present").alias("rows")).first()
        row = (number, week, batches[week], received.count(), counts["folded"], counts["rows"])
        recorded = spark.createDataFrame([row], WEEKS)
        recorded.write.mode("overwrite").parquet(f"{out}/weeks/number={number}")
        latest[week] = recorded.first()
    rows = [(r["week_start"], r["edits"], r["folded"], r["snapshot_rows"]) for r in latest.values()]
    return spark.createDataFrame(rows, "week_start date, edits bigint, folded bigint, snapshot_rows bigint")


def _recorded_weeks(spark: SparkSession, out: str) -> list:
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{out}/weeks")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return []
    return spark.read.schema(WEEKS).parquet(f"{out}/weeks").collect()


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The nodes of the newest base below the output folder of ``compact_node_snapshot``."""
    newest = max(_recorded_weeks(spark, out_dir.rstrip("/")), key=lambda r: (r["week_start"], r["base"]))
    return spark.read.parquet(f"{out_dir.rstrip('/')}/bases/base={newest['base']}").filter("present").select(*ed.NODE_COLUMNS)
