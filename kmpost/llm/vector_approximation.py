"""Exact search for the largest inner products with a vector-approximation file.

Every component is replaced by the number of its cell, one byte. A scan of the cells bounds each row's inner
product with a query from above; exact vectors are then read in the order of that bound until no unread row
can reach the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kmpost.llm.vector_blocks import search_blocks, usable_vectors

CELLS = 32
LARGEST = (1 << 63) - (1 << 10)
#: Exact vectors read at first; each further read is twice as large.
FIRST_READ = 32


def scaled_integers(vectors: np.ndarray, scale: int = 256) -> np.ndarray:
    """floor(scale * x) of each component; components that no 64-bit integer holds count as the nearest that fits."""
    return np.clip(np.floor(scale * vectors), -float(LARGEST), float(LARGEST)).astype(np.int64)


def inner_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; those that no 64-bit integer holds count as the nearest that fits."""
    reach = float(np.abs(rows).max(initial=0)) * float(np.abs(query).sum(dtype=np.float64))
    if reach < LARGEST:
        return rows @ query
    exact = [sum(a * b for a, b in zip(row, query.tolist(), strict=True)) for row in rows.tolist()]
    return np.array([max(-LARGEST, min(LARGEST, x)) for x in exact], np.int64)


def approximate(stored: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of each component (bytes), and the least and greatest value in each cell by dimension."""
    edges = np.quantile(stored, np.arange(1, CELLS) / CELLS, axis=0, method="lower")
    cells = np.empty(stored.shape, np.uint8)
    low, high = np.zeros((CELLS, stored.shape[1])), np.zeros((CELLS, stored.shape[1]))
    for d in range(stored.shape[1]):
        cells[:, d] = np.searchsorted(edges[:, d], stored[:, d], side="left")
        bottom, top = np.full(CELLS, np.inf), np.full(CELLS, -np.inf)
        np.minimum.at(bottom, cells[:, d], stored[:, d])
        np.maximum.at(top, cells[:, d], stored[:, d])
        filled = np.isfinite(bottom)
        low[filled, d], high[filled, d] = bottom[filled], top[filled]
    return cells, low, high


def largest_inner_products(rows: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """The ``count`` rows with the largest inner product for each query row of ``rows`` (vec_id, embedding).

    Components count as floor(256 * x). Returns query_id, rank, vec_id and score (an integer); results are exact.
    Vectors that are null or empty or hold null or non-finite components take no part. Scores beyond the 64-bit
    range count as its ends.
    """

    def best(stored: np.ndarray, queries: np.ndarray, own: dict[int, int]) -> Iterator[tuple]:
        stored, queries = scaled_integers(stored), scaled_integers(queries)
        cells, low, high = approximate(stored)
        across = np.arange(stored.shape[1])
        bounds = (np.maximum(queries, 0).astype(np.float64) @ high[cells, across].T
                  + np.minimum(queries, 0).astype(np.float64) @ low[cells, across].T)
        # Sums beyond 2**53 are rounded; a relative margin keeps them bounds.
        bounds += 1e-12 * np.abs(queries).sum(axis=1)[:, None] * float(np.abs(stored).max(initial=0))
        for q, query in enumerate(queries):
            bound = bounds[q]
            if q in own:
                bound[own[q]] = -np.inf
            order = np.argsort(-bound, kind="stable")[: len(stored) - (q in own)]
            read, size, found, scores = 0, FIRST_READ, np.empty(0, np.int64), np.empty(0, np.int64)
            while read < len(order) and (len(found) < count or bound[order[read]] >= scores[-1]):
                next_rows = order[read:read + size]
                found, scores = np.append(found, next_rows), np.append(scores, inner_products(stored[next_rows], query))
                first = np.lexsort((found, -scores))[:count]
                found, scores = found[first], scores[first]
                read, size = read + size, 2 * size
            yield q, found, scores

    return search_blocks(usable_vectors(rows, nonzero=False), is_query, count, "bigint", True, best)
