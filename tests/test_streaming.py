"""Streams that stop, fail or get more input continue without loss or repetition and end equal to the batch jobs."""

import pytest
from pyspark.sql import functions as F
from kmpost.operators import milestones
from kmpost.plans.facility import FacilityTables, facility_answers, valid_facility_requests
from kmpost.plans.milestone import MilestoneTables
from kmpost.sources import (read_facility_requests, read_milestone_requests, read_point_edits, read_points,
                            read_stations)
from kmpost.streaming import jobs as streaming
from tests.conftest import data_dir
from tests.frames import spark_rows

SOURCE = data_dir("odd")


class Inbox:
    """An input folder whose stream tables arrive in parts; each part repeats some rows of the one before."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        for name in ("points", "stations", "rail_lines"):
            spark.read.parquet(f"{SOURCE}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")

    def deliver(self, tables, part):
        for table in tables:
            rows = self.spark.read.parquet(f"{SOURCE}/{table}.parquet")
            turn = F.pmod(F.xxhash64(rows.columns[0]), F.lit(10))
            chosen = turn < 4 if part == 0 else turn >= 3
            rows.filter(chosen).coalesce(1).write.mode("append").parquet(f"{self.folder}/{table}.parquet")


def hourly(spark):
    edits = read_point_edits(spark, SOURCE).dropDuplicates(["edit_id"])
    return edits.groupBy(F.window("changed_at", "1 hour").start.alias("window_start"), "action").agg(F.count("*").alias("edits"))


def ten_minutes(spark):
    logs = [read(spark, SOURCE).dropDuplicates(["request_id"]).select(F.lit(name).alias("endpoint"), "requested_at")
            for name, read in (("facility", read_facility_requests), ("milestone", read_milestone_requests))]
    return logs[0].unionByName(logs[1]).groupBy(
        "endpoint", F.window("requested_at", "10 minutes").start.alias("window_start")).agg(F.count("*").alias("requests"))


def found_facilities(spark):
    tables = FacilityTables.from_snapshot(read_points(spark, SOURCE), read_stations(spark, SOURCE))
    return facility_answers(valid_facility_requests(read_facility_requests(spark, SOURCE)), tables)


def test_failed_batch_is_taken_again(spark, tmp_path, monkeypatch):
    inbox = Inbox(spark, tmp_path / "in")
    inbox.deliver(["facility_requests"], 0)
    streaming.stream_facility_requests(spark, inbox.folder, str(tmp_path / "out"))
    inbox.deliver(["facility_requests"], 1)
    write, calls = streaming._write_batch, []

    def fail_halfway(df, path, batch_id):
        calls.append(path)
        if len(calls) == 2:
            raise OSError("made-up fault after the results are written, before the rejections")
        write(df, path, batch_id)

    monkeypatch.setattr(streaming, "_write_batch", fail_halfway)
    with pytest.raises(Exception, match="made-up fault"):
        streaming.stream_facility_requests(spark, inbox.folder, str(tmp_path / "out"))
    monkeypatch.undo()
    final = streaming.stream_facility_requests(spark, inbox.folder, str(tmp_path / "out"))
    assert spark_rows(final) == spark_rows(found_facilities(spark).select(*final.columns))


def test_terms_of_a_batch_are_tokenized_once_for_all_searches(spark, tmp_path, monkeypatch):
    inbox = Inbox(spark, tmp_path / "in")
    inbox.deliver(["facility_requests"], 0)
    write, inputs = streaming._write_batch, []

    def keep_inputs(df, path, batch_id):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        inputs.extend(leaves.apply(i).output().mkString(" ") for i in range(leaves.size()))
        write(df, path, batch_id)

    monkeypatch.setattr(streaming, "_write_batch", keep_inputs)
    streaming.stream_facility_requests(spark, inbox.folder, str(tmp_path / "out"))
    requests = [columns for columns in inputs if "request_id" in columns]
    assert requests and all("tokens" in columns for columns in requests)
