"""Sharding by balanced label propagation: linked documents meet in one shard, shards stay equally full.

Documents start in random shards. In each round every link (a text or passage that several documents hold)
names the shard where most of its documents are, and a document asks to move where most of its links point. A
shard admits only as many as it has room for. At the end, rows above a shard's exact quota move to
shards below theirs, so row counts differ by one at most. Hot links and texts are never gathered in one task:
rounds exchange counts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmpost.llm.running_totals import totals_before
from kmpost.session import checkpoint_root

ROUNDS = 4
#: Rows that a shard may hold during the rounds, relative to its share.
SLACK = 1.05
#: Characters from which a line that texts share links them.
PASSAGE = 60


def passage_links(docs: DataFrame) -> DataFrame:
    """(unit, link) of texts and the long lines they share with other texts."""
    lines = docs.select(F.xxhash64("text").alias("unit"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    links = lines.filter(F.length("line") >= PASSAGE).select("unit", F.xxhash64("line").alias("link")).distinct()
    shared = links.groupBy("link").agg(F.count("*").alias("texts")).filter("texts > 1")
    return links.join(shared, "link").select("unit", "link", (1 / F.col("texts")).alias("weight"))


def _favourite(votes: DataFrame, key: str, weight: str) -> DataFrame:
    """The shard with the highest total ``weight`` for each ``key``; ties go to the smaller shard."""
    totals = votes.groupBy(key, "shard").agg(F.sum(weight).alias("total"))
    best = F.max(F.struct(F.round("total", 9), -F.col("shard"), "shard"))
    return totals.groupBy(key).agg(best["shard"].alias("shard"))


def propagate(units: DataFrame, links: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """(unit, rows, shard) for ``units`` (unit, rows), after moving linked units together under quotas."""
    placed = units.withColumn("shard", F.pmod(F.xxhash64(F.lit("start"), "unit"), F.lit(shards)).cast("int")).checkpoint()
    for turn in range(rounds):
        loads = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.sum("rows").alias("n")).collect()}
        room = SLACK * sum(loads.values()) / shards
        pointed = links.join(placed.select("unit", "rows", "shard"), "unit")
        wanted = _favourite(links.join(_favourite(pointed, "link", "rows"), "link"), "unit", "weight")
        asked = (placed.join(wanted.withColumnRenamed("shard", "wish"), "unit", "left")
                 .withColumn("wish", F.coalesce("wish", "shard"))).checkpoint()
        moves = asked.filter("wish <> shard").groupBy("wish").agg(F.sum("rows").alias("n")).collect()
        if not moves:
            return placed
        admitted = {r["wish"]: min(1.0, max(0.0, room - loads.get(r["wish"], 0)) / r["n"]) for r in moves}
        share = F.element_at(F.array(*[F.lit(float(admitted.get(s, 0))) for s in range(shards)]), F.col("wish") + 1)
        draw = F.pmod(F.xxhash64(F.lit(turn), "unit"), F.lit(1 << 30)) / float(1 << 30)
        placed = asked.select("unit", "rows", F.when(draw < share, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
        placed = placed.checkpoint()
    return placed


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deals the rows of ``docs`` (doc_id, text) to ``shards`` shards whose row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard and slot (0, 1, ... in each
    shard). Null texts count as empty. Equal texts and texts that share a long line stay together as far as
    quotas allow; a text with more copies than a shard holds is spread over several. Other columns are ignored.
    """
    checkpoint_root(spark)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.select("doc_id", (F.octet_length("text") + 1).cast("bigint").alias("size"),
                        F.crc32("text").alias("text_crc32"), F.xxhash64("text").alias("unit")).checkpoint()
    links = passage_links(texts).checkpoint()
    units = propagate(rows.groupBy("unit").agg(F.count("*").alias("rows")), links, shards)
    # Copies of a text lie together in a shard's order, but even one text's copies fill many buckets.
    bucket = F.pmod("unit", F.lit(1024)) * 64 + F.pmod(F.xxhash64("doc_id"), F.lit(64))
    placed = rows.join(units.select("unit", "shard"), "unit").withColumn("bucket", bucket).withColumn("one", F.lit(1))
    placed = totals_before(placed.checkpoint(), "shard", "bucket", ["unit", "doc_id"], "one")

    counts = {r["shard"]: r["count"] for r in rows.join(units, "unit").groupBy("shard").count().collect()}
    total = sum(counts.values())
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    above, spare, given, taken = [], [], 0, 0
    for s, quota in enumerate(quotas):
        count = counts.get(s, 0)
        above.append(given - quota)
        given += max(0, count - quota)
        if count < quota:
            spare.append((taken, s, count))
            taken += quota - count
    shard, before = F.col("shard"), F.col("before")
    pick = lambda values: F.element_at(F.array(*[F.lit(v).cast("bigint") for v in values]), shard + 1)
    surplus = F.when(before >= pick(quotas), before + pick(above))
    target, slot = shard, before
    for first, s, count in spare:
        target = F.when(surplus >= first, F.lit(s)).otherwise(target)
        slot = F.when(surplus >= first, surplus - first + count).otherwise(slot)
    return placed.select("doc_id", "size", "text_crc32", target.cast("int").alias("shard"), slot.cast("bigint").alias("slot"))
