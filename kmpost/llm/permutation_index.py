"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order of the pivots nearest to it. Each pivot has an inverted file of the
vectors that list it, with its position. For a query, the files of its own pivots are read and the
footrule distance between the two orders is added up; the vectors with the smallest distance are then
ranked by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kmpost.llm.vector_blocks import search_blocks, usable_vectors

PIVOTS = 128
#: Pivots that represent a vector.
LISTED = 64
#: Share of a block that is ranked by true distance, and the least number of vectors.
RERANKED = 0.35
LEAST_RERANKED = 256


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> dict[int, np.ndarray]:
    """Different vectors by their length, from a sample of at most 8 times ``count`` rows in hashed order."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * count).collect()
    by_length: dict[int, dict[tuple, None]] = {}
    for row in sample:
        by_length.setdefault(len(row["embedding"]), {})[tuple(row["embedding"])] = None
    return {dims: np.array(list(found)[:count]) for dims, found in by_length.items()}


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, listed: int) -> np.ndarray:
    """The ``listed`` nearest pivots of each vector, nearest first."""
    apart = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(apart, axis=1, kind="stable")[:, :listed]


def nearest_neighbours(rows: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """The ``count`` nearest rows found for each query row of ``rows`` (vec_id, embedding), by Euclidean distance.

    Returns query_id, rank, vec_id and score (the distance in double precision). Null and zero vectors and those
    with null or non-finite components take no part. Every other row is indexed; recall is measured in the tests.
    """
    vectors = usable_vectors(rows, nonzero=True)
    pivots = choose_pivots(vectors)

    def best(stored: np.ndarray, queries: np.ndarray, own: dict[int, int]) -> Iterator[tuple]:
        marks = pivots.get(stored.shape[1])
        # A length that the sample misses is rare: its few vectors are their own pivots.
        marks = stored[:PIVOTS] if marks is None else marks
        listed = min(LISTED, len(marks))
        orders = pivot_order(stored, marks, listed)
        entries = np.argsort(orders.reshape(-1), kind="stable")
        members, places = entries // listed, entries % listed
        bounds = np.searchsorted(orders.reshape(-1)[entries], np.arange(len(marks) + 1))
        kept = min(len(stored), max(LEAST_RERANKED, int(RERANKED * len(stored))))
        for q, order in enumerate(pivot_order(queries, marks, listed)):
            # A pivot in both orders brings them nearer than if each lacked it, by twice what is left after the later place.
            nearer = np.zeros(len(stored), np.int32)
            for place, pivot in enumerate(order):
                file = slice(bounds[pivot], bounds[pivot + 1])
                nearer[members[file]] += (listed - np.maximum(places[file], place)).astype(np.int32)
            least = np.partition(nearer, len(stored) - kept)[len(stored) - kept]
            chosen = np.flatnonzero(nearer >= least)
            if q in own:
                chosen = chosen[chosen != own[q]]
            distances = np.sqrt(((stored[chosen] - queries[q]) ** 2).sum(axis=1))
            first = np.lexsort((chosen, distances))[:count]
            yield q, chosen[first], distances[first]

    return search_blocks(vectors, is_query, count, "double", False, best)
