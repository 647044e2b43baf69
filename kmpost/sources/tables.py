"""Parquet sources and sinks.

Inputs are read with their declared schema, so a file with an unexpected layout fails
at the scan instead of deep inside a job, and Parquet column pruning and filter pushdown
apply to the fixed columns. Derived tables are written range-partitioned and sorted by
their lookup key, so that later point lookups skip row groups by min/max statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kmpost.schemas import INPUT_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name))


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "points")


def read_rail_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rail_lines")


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")


def read_point_edits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "point_edits")


def read_stations_edits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations_edits")


def read_facility_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "facility_requests")


def read_milestone_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "milestone_requests")


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a stream of files: every file added to it later is new input.

    The table may be one Parquet file or a folder of them. The path is given as a glob
    that matches exactly the table's name, so that the file stream source accepts a
    single file as well as a folder.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(folder, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a derived table, clustered by ``sort_by`` when given.

    Range partitioning on the key puts each key range in one file set and the sort
    inside partitions gives tight row-group statistics for lookups by that key.
    """
    if sort_by:
        df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    df.write.mode(mode).parquet(path)
