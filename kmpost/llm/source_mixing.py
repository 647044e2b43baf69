"""Mixing of sources to target weights by weighted fair queueing.

Documents of a source queue in shuffled order, up to ``REPEATS`` times over. A document's virtual finish
time is the words of its source up to its end, divided by the source's weight. Sorted by that time, all
sources advance in proportion to their weights, and a source whose queue runs dry leaves its share to the
rest. Cutting the order at the total budget gives every source its target. The virtual time at which the
budget is spent follows from the sizes and weights alone, so the cut needs no pass over the sorted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kmpost.llm.running_totals import totals_before
from kmpost.session import checkpoint_root

REPEATS = 3
BUCKETS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_no, weight, source_size and target of each source of ``sizes`` (source, size).

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share the total size in proportion; a
    target ends at ``REPEATS`` times its source's size, and what is left goes to the others by weight.
    """
    # One row per source from here on.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name))
               .withColumn("weight", (F.col("source_no") - 1) % 3 + 1))
    limit = F.lit(REPEATS) * F.col("source_size")
    by_fill = Window.orderBy(limit / F.col("weight"), "source_no")
    full_before = F.coalesce(F.sum(limit).over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - full_before) / weight_left
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight")))
            .drop("level"))


def mix_sources(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source), and when.

    Returns doc_id, size (words), source_size, target, copies (0 to 3), virtual_finish (of the first copy) and
    virtual_pass (time between copies). A document across its source's target is taken if more than half of it
    lies before. Null and empty texts have size 0 and are taken with the source's first copies; repeated rows
    count each. ``columns`` names further columns to carry along.
    """
    checkpoint_root(docs.sparkSession)
    shuffled = F.xxhash64(F.lit("mix"), "doc_id")
    sizes = docs.select(
        "doc_id", "source", *(columns or []),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        shuffled.alias("turn"), F.pmod(shuffled, F.lit(BUCKETS)).alias("bucket")).checkpoint()
    targets = source_targets(sizes).withColumnRenamed("source", "name")
    queued = totals_before(
        sizes.join(targets.select("name", "source_no"), F.col("source").eqNullSafe(F.col("name"))).drop("name"),
        "source_no", "bucket", ["turn", "doc_id", "size"], "size")
    queued = queued.join(targets.select("source_no", "weight", "source_size", "target"), "source_no")
    middle = F.col("before") + F.col("size") / 2
    copies = sum((F.when(middle + F.lit(n) * F.col("source_size") <= F.col("target"), 1).otherwise(0)
                  for n in range(1, REPEATS)),
                 F.when(middle <= F.col("target"), 1).otherwise(0))
    return queued.select(
        "doc_id", *(columns or []), "size", "source_size", "target", copies.alias("copies"),
        ((F.col("before") + F.col("size")) / F.col("weight")).alias("virtual_finish"),
        (F.col("source_size") / F.col("weight")).alias("virtual_pass"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the taken rows of ``docs``, with its columns, repeated and in order of virtual finish time.

    Documents without words are taken once. A column of ``docs`` may have any name.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), "text", whole.alias("row"))
    plan = mix_sources(keyed, ["text_key"]).groupBy("doc_id", "text_key").agg(
        F.max("copies").alias("copies"), F.min("virtual_finish").alias("finish"), F.min("virtual_pass").alias("pass"),
        F.max("size").alias("size"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("copies"))
    plan = plan.withColumn("copies", copies).filter("copies > 0").withColumnRenamed("doc_id", "id")
    taken = (keyed.select("doc_id", "text_key", "row")
             .join(plan.withColumnRenamed("text_key", "key"),
                   F.col("doc_id").eqNullSafe(F.col("id")) & F.col("text_key").eqNullSafe(F.col("key")))
             .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
             .withColumn("finish", F.col("finish") + F.col("copy") * F.col("pass")))
    return taken.repartitionByRange("finish", "doc_id").sortWithinPartitions("finish", "doc_id").select("row.*")
