"""Running totals over very large groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_before(rows: DataFrame, group: str, bucket: str, order: list[str], value: str) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over the rows of ``group`` that come earlier.

    Rows are ordered by the column ``bucket`` and, within it, by ``order``. Each task sorts the rows of one
    bucket only, and totals of whole buckets give their starts; so buckets must be many and evenly filled.
    ``group`` and ``bucket`` must not hold nulls. ``rows`` is read twice and must give the same rows each time.
    """
    earlier = (Window.unboundedPreceding, -1)
    sums = rows.groupBy(group, bucket).agg(F.sum(value).alias("bucket_sum"))
    starts = sums.select(group, bucket, F.coalesce(
        F.sum("bucket_sum").over(Window.partitionBy(group).orderBy(bucket).rowsBetween(*earlier)),
        F.lit(0)).alias("bucket_start"))
    inner = F.sum(value).over(Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(*earlier))
    return (rows.withColumn("inner_start", F.coalesce(inner, F.lit(0))).join(starts, [group, bucket])
            .withColumn("before", F.col("bucket_start") + F.col("inner_start")).drop("bucket_start", "inner_start"))
