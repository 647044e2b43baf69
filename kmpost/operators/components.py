"""Connected components of an undirected graph given as a table of links.

Each round replaces links by shorter ones: first every node hands its smallest neighbour
to its larger neighbours, then to its smaller ones. Chains halve instead of being walked,
so the number of rounds grows with the logarithm of a component's size and needs no limit.
Every round is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmpost.session import checkpoint_root


def _to_larger(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("least"))
    smallest = smallest.select("high", F.least("high", "least").alias("least"))
    moved = both.filter(F.col("low") > F.col("high")).join(smallest, "high")
    return moved.select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(smallest, "high").filter(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(smallest.select("high", F.col("least").alias("low"))).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, label) of every node in ``links`` (src, dst); label is its component's smallest node.

    Nodes may be of any orderable type. Links with a null end or from a node to itself are ignored.
    """
    checkpoint_root(spark)
    current = (links.filter(F.col("src") != F.col("dst"))
               .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
               .distinct().checkpoint())
    state = None
    while True:
        found = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if found == state:
            break
        state = found
        current = _to_smaller(_to_larger(current)).checkpoint()
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("label")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("label")).unionByName(roots)
