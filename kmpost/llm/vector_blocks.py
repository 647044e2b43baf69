"""Nearest-neighbour search of many queries over all rows of a table, in blocks.

Rows and queries are dealt to blocks of bounded size; each pair of a row block and a query block is one
unit of work that returns its best few rows for each query, and those are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_BLOCK = 4096
QUERY_BLOCK = 1024


def usable_vectors(rows: DataFrame, nonzero: bool) -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that have an id and finite components, one for each id.

    Where an id is repeated with different vectors, the smallest counts. ``nonzero`` leaves out zero vectors.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.filter("vec_id is not null and size(embedding) > 0").filter(finite)
    if nonzero:
        kept = kept.filter(F.exists(vector, lambda x: x != 0))
    return kept.select(F.col("vec_id").cast("bigint"), vector.alias("embedding")).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"))


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block, in order of id."""
    ids = table.column("vec_id").to_numpy()
    order = np.argsort(ids)
    values = np.concatenate([c.flatten().to_numpy() for c in table.column("embedding").chunks])
    return ids[order], values.reshape(len(ids), -1)[order]


def search_blocks(vectors: DataFrame, is_query: Column, count: int, kind: str, descending: bool,
                  best: Callable[[np.ndarray, np.ndarray, dict[int, int]], Iterator[tuple]]) -> DataFrame:
    """query_id, rank, vec_id and score (of SQL type ``kind``) of the ``count`` best rows for each query.

    ``best`` gets the row and query vectors of a block pair, both in order of id, and the position of each
    query's own row if the block holds it; for each query it yields its position, the positions of its best
    rows and their scores. Vectors of different lengths are never compared. A query's own row must take no
    part; ties go to the smaller vec_id.
    """
    total = vectors.count()
    queries = vectors.filter(is_query)
    row_blocks, query_blocks = -(-total // ROW_BLOCK) or 1, -(-queries.count() // QUERY_BLOCK) or 1
    own = F.xxhash64("vec_id")
    left = vectors.select(F.size("embedding").alias("dims"), F.pmod(own, F.lit(row_blocks)).alias("row_block"),
                          F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"), "*")
    right = queries.select(F.size("embedding").alias("dims"),
                           F.explode(F.expr(f"sequence(0L, {row_blocks - 1}L)")).alias("row_block"),
                           F.pmod(own, F.lit(query_blocks)).cast("int").alias("query_block"), "*")
    score_type = pa.float64() if kind == "double" else pa.int64()

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        names, found = ["query_id", "vec_id", "score"], ([], [], [])
        if rows.num_rows and wanted.num_rows:
            row_ids, row_vectors = matrix(rows)
            query_ids, query_vectors = matrix(wanted)
            own = {q: i for q, i in zip(*np.intersect1d(query_ids, row_ids, return_indices=True)[1:], strict=True)}
            for q, positions, scores in best(row_vectors, query_vectors, own):
                found[0].append(np.full(len(positions), query_ids[q]))
                found[1].append(row_ids[positions])
                found[2].append(scores)
        columns = [np.concatenate(x) if x else np.empty(0) for x in found]
        return pa.table([pa.array(columns[0].astype(np.int64)), pa.array(columns[1].astype(np.int64)),
                         pa.array(columns[2], score_type) if len(columns[2]) else pa.array([], score_type)], names)

    keys = ["dims", "row_block", "query_block"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, f"query_id bigint, vec_id bigint, score {kind}")
    order = F.col("score").desc() if descending else F.col("score").asc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
