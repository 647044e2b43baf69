"""Mileages that break the order along their track.

Along an unbranched stretch of track, mileage either never falls or never rises. The largest set of values for which
that holds is taken as right, and values outside it as wrong.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from kmpost.functions.geo import segment_length
from kmpost.operators.chains import chain_links, cut_into_stretches
from kmpost.operators.spatial import lies_on_segment, points_on_ways
from kmpost.session import checkpoint_root

WRONG, DOUBTFUL, FITS = 0, 1, 2


def _longest_ending(values: list[float]) -> list[int]:
    """For each value, the size of the largest never falling selection that ends with it."""
    tails, sizes = [], []
    for value in values:
        at = bisect_right(tails, value)
        tails[at:at + 1] = [value]
        sizes.append(at + 1)
    return sizes


def judge_order(places: list, positions: list[float]) -> list[int]:
    """Judges each position on a stretch by the largest ordered sets, rising or falling: in none, some or all of them.

    Values with equal ``places`` stand at one place and have no order among them.
    """
    largest, verdicts = 0, []
    for sign in (1, -1):
        order = sorted(range(len(places)), key=lambda i: (places[i], sign * positions[i]))
        values = [sign * positions[i] for i in order]
        before = _longest_ending(values)
        after = _longest_ending([-v for v in reversed(values)])[::-1]
        size = max(before, default=0)
        chosen = [b + a - 1 == size for b, a in zip(before, after)]
        rivals = Counter(b for b, c in zip(before, chosen) if c)
        found = [WRONG] * len(places)
        for i, b, c in zip(order, before, chosen):
            if c:
                found[i] = FITS if rivals[b] == 1 else DOUBTFUL
        if size > largest:
            largest, verdicts = size, found
        elif size == largest:
            verdicts = [a if a == b else DOUBTFUL for a, b in zip(verdicts, found)]
    return verdicts


@F.pandas_udf(ArrayType(IntegerType()))
def _judged(steps: pd.Series, vertices: pd.Series, rests: pd.Series, positions: pd.Series) -> pd.Series:
    return pd.Series([judge_order(list(zip(*place)), list(v)) for *place, v in zip(steps, vertices, rests, positions)], dtype=object)


def nodes_on_ways(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """(osm_id, way_id, segment, vertex, after, before) of each node (osm_id, x, y) on each segment of a way that it lies on.

    ``vertex`` is the number of the way's vertex at the node, if any; ``after`` and ``before`` are the distances from the
    segment's first and to its last vertex.
    """
    hits = points_on_ways(nodes, ways).select("osm_id", "way_id", "from", "x", "y", "xs", "ys", F.explode(
        F.filter(F.sequence(F.lit(1), F.size("xs") - 1), lies_on_segment)).alias("i"))
    ends = [(F.element_at("xs", i), F.element_at("ys", i)) for i in (F.col("i"), F.col("i") + 1)]
    first, last = ((F.col("x") == x) & (F.col("y") == y) for x, y in ends)
    segment = F.col("from") + F.col("i") - 1
    return hits.select("osm_id", "way_id", segment.alias("segment"), F.when(first, segment).when(last, segment + 1).alias("vertex"),
                       *[segment_length(x, y, F.col("x"), F.col("y")).alias(name) for name, (x, y) in zip(("after", "before"), ends)])


def values_along_chains(spark: SparkSession, tracks: DataFrame, mileages: DataFrame, nodes: DataFrame) -> DataFrame:
    """(route_ref, chain, step, vertex, rest, position, osm_id, precision, ordinal): each mileage at its place on each chain.

    ``step``, ``vertex`` and ``rest`` order the places of a chain. ``nodes`` holds (osm_id, x, y) of the mileages' nodes.
    """
    checkpoint_root(spark)
    ways = tracks.select(F.col("ref").alias("line"), F.monotonically_increasing_id().alias("way_id"), F.col("way.x").alias("xs"),
                         F.col("way.y").alias("ys")).checkpoint()
    ways = ways.select("line", "way_id", F.arrays_zip(F.col("xs").alias("x"), F.col("ys").alias("y")).alias("way"))
    stretches = cut_into_stretches(ways).checkpoint()
    links = stretches.select(F.col("stretch").alias("link"), "a", "b", F.lit(1).cast("long").alias("length")).distinct()
    chains = chain_links(spark, links).filter("first <> last").withColumnRenamed("link", "stretch")
    hits = nodes_on_ways(nodes, ways).join(stretches, "way_id").filter("segment >= `from` and segment < `to`").join(chains, "stretch")
    # Places are counted from the end of a stretch where the chain enters it. A vertex between two stretches belongs to the one
    # that it starts, so it is one place on both.
    along = F.col("forward") != F.col("flipped")
    passed = F.when(along, F.coalesce("vertex", "segment") - F.col("from")).otherwise(F.col("to") - F.coalesce("vertex", F.col("segment") + 1))
    rest = F.when(F.col("vertex").isNotNull(), 0.0).when(along, F.col("after")).otherwise(F.col("before"))
    place = F.when(passed == F.col("to") - F.col("from"), F.struct((F.col("reach") - 1).alias("step"), F.lit(0).alias("vertex"), F.lit(0.0).alias("rest"))
                   ).otherwise(F.struct(F.col("reach").alias("step"), (-passed).alias("vertex"), (F.lit(0.0) - rest).alias("rest")))
    placed = hits.select("way_id", "chain", "osm_id", place.alias("place")).join(ways.select("way_id", F.col("line").alias("route_ref")), "way_id").groupBy(
        "route_ref", "chain", "osm_id").agg(F.min("place").alias("place"))
    return placed.join(mileages, "osm_id").select("route_ref", "chain", "place.*", "position", "osm_id", "precision", "ordinal")


def contradictory_values(spark: SparkSession, positioned: DataFrame, mileages: DataFrame, tracks: DataFrame) -> DataFrame:
    """(route_ref, osm_id, precision, ordinal, position, verdict) of mileages that don't fit the order of their line.

    Each chain of track between junctions is judged alone. A value is 'wrong' if no largest ordered set of its chain
    holds it and 'doubtful' if only some do; on several chains of a line its best verdict counts. Only chains out of order
    reach Python, each with the values between two junctions.
    """
    nodes = positioned.select("osm_id", F.col("way.x").alias("x"), F.col("way.y").alias("y"))
    values = values_along_chains(spark, tracks, mileages, nodes)
    rows = values.groupBy("route_ref", "chain").agg(
        F.sort_array(F.collect_list(F.struct("step", "vertex", "rest", "position", "osm_id", "precision", "ordinal"))).alias("values")).checkpoint()
    falling = F.array_sort(F.transform("values", lambda v: F.struct(v["step"], v["vertex"], v["rest"], (-v["position"]).alias("position"))))

    def never_falls(found):
        pairs = F.arrays_zip(F.slice(found, 1, F.size(found) - 1).alias("a"), F.slice(found, 2, F.size(found)).alias("b"))
        return F.forall(pairs, lambda p: p["a"]["position"] <= p["b"]["position"])

    ordered = never_falls(F.col("values")) | never_falls(falling)
    fitting = rows.filter(ordered).select("route_ref", F.inline("values")).withColumn("verdict", F.lit(FITS))
    judged = rows.filter(~ordered).withColumn("verdicts", _judged("values.step", "values.vertex", "values.rest", "values.position"))
    judged = judged.select("route_ref", F.inline(F.arrays_zip("values", "verdicts"))).select(
        "route_ref", "values.*", F.col("verdicts").alias("verdict"))
    best = fitting.unionByName(judged).groupBy("route_ref", "osm_id", "precision", "ordinal").agg(
        F.first("position").alias("position"), F.max("verdict").alias("best"))
    return best.filter(F.col("best") < FITS).select(
        "route_ref", "osm_id", "precision", "ordinal", "position",
        F.when(F.col("best") == WRONG, "wrong").otherwise("doubtful").alias("verdict"))
