"""Distance clustering: connected sets of points linked within a radius, per group.

The radius link is transitive, so one self-join is not enough. The job

1. collapses points at the same location of a group into one node;
2. puts nodes on a grid whose cell diagonal is below the radius, so all nodes of one
   cell are linked to each other and become one super-node without comparing pairs;
3. links super-nodes of nearby cells when some pair of their nodes is within the radius;
4. labels connected super-nodes with their smallest id; chains of any length settle in
   a number of rounds that grows with the logarithm of their length.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmpost.operators.components import connected_components
from kmpost.session import checkpoint_root


def cluster_within_distance(spark: SparkSession, points: DataFrame, keys: list[str], radius: float) -> DataFrame:
    """Label each point (osm_id, keys..., x, y) with the smallest osm_id of its cluster.

    Points of the same group (equal ``keys``, nulls equal) at Euclidean distance at most
    ``radius`` are linked; clusters are the connected sets. Returns (osm_id, keys..., cluster_id).
    """
    cell = radius / math.sqrt(2.0) * (1.0 - 1e-9)
    reach = int(math.ceil(radius / cell))
    checkpoint_root(spark)
    gkey = F.to_json(F.struct(*[F.col(k) for k in keys]))
    # The input is materialized once: every later step reads it several times.
    pts = points.withColumn("gkey", gkey).checkpoint()
    locs = pts.groupBy("gkey", "x", "y").agg(F.min("osm_id").alias("loc"))
    locs = (locs.withColumn("cx", F.floor(F.col("x") / F.lit(cell)))
            .withColumn("cy", F.floor(F.col("y") / F.lit(cell))))
    cells = locs.groupBy("gkey", "cx", "cy").agg(F.min("loc").alias("node"))
    locs = locs.join(cells, ["gkey", "cx", "cy"]).checkpoint()
    offsets = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                                  for dx in range(-reach, reach + 1) for dy in range(-reach, reach + 1)
                                  if (dx, dy) > (0, 0)]))
    probes = locs.select("gkey", F.col("node").alias("src"), F.col("x").alias("px"), F.col("y").alias("py"),
                         "cx", "cy", offsets.alias("o"))
    probes = probes.select("gkey", "src", "px", "py", (F.col("cx") + F.col("o.dx")).alias("cx"),
                           (F.col("cy") + F.col("o.dy")).alias("cy"))
    near = probes.join(locs.select("gkey", "cx", "cy", F.col("node").alias("dst"), "x", "y"), ["gkey", "cx", "cy"])
    dist = F.sqrt((F.col("x") - F.col("px")) * (F.col("x") - F.col("px"))
                  + (F.col("y") - F.col("py")) * (F.col("y") - F.col("py")))
    edges = (near.filter((dist <= F.lit(radius)) & (F.col("src") != F.col("dst")))
             .select("gkey", "src", "dst").distinct())
    # Only super-nodes with a link get a label; every other one is its own cluster.
    links = edges.select(F.struct("gkey", F.col("src").alias("node")).alias("src"),
                         F.struct("gkey", F.col("dst").alias("node")).alias("dst"))
    labels = connected_components(spark, links).select("node.*", F.col("label.node").alias("label"))
    located = (pts.join(locs.select("gkey", "x", "y", "node"), ["gkey", "x", "y"])
               .join(labels, ["gkey", "node"], "left"))
    return located.select("osm_id", *keys, F.coalesce("label", "node").alias("cluster_id"))
