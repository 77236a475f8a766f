"""Exact search for the largest inner products by Fagin's threshold algorithm.

Each shard sorts its rows by every dimension and reads these lists in step, from both
ends, so that all queries meet the rows in one order and can be scored together. A query stops
once no unread row can reach its k-th best score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.vectors import search_shards, usable
from logtally.plans.folder import read_table

FIRST_DEPTH = 16
#: Queries scored at once: enough for fast products, while their scores of a whole shard take a few MB.
TOGETHER = 64
#: Queries that one task takes to a shard: their vectors stay smaller than the shard's.
QUERY_ROWS = 2048

#: A depth at which queries may stop: the number of rows met, and the next entry of each list from its low and its high end.
Stop = tuple[int, np.ndarray, np.ndarray]
SortedLists = tuple[np.ndarray, np.ndarray, list[Stop]]


def sorted_lists(ids: np.ndarray, points: np.ndarray) -> SortedLists:
    """The ids and their vectors in the order in which reading the sorted lists meets them, and the stops on the way."""
    n, dimensions = len(ids), np.arange(points.shape[1])
    order = np.argsort(points, axis=0, kind="stable").astype(np.int32)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(n, dtype=np.int32)[:, None], axis=0)
    met_at = np.minimum(place, n - 1 - place).min(axis=1, initial=n - 1)
    single = points.astype(np.float32)
    points = single if np.array_equal(single, points) else points
    stops, depth = [], FIRST_DEPTH
    while depth <= met_at.max():
        stops.append((np.count_nonzero(met_at < depth), points[order[depth], dimensions], points[order[n - 1 - depth], dimensions]))
        depth *= 2
    rows = np.argsort(met_at, kind="stable")
    return ids[rows], points[rows], stops


def threshold_search(lists: SortedLists, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, ids and scores of the k rows other than its own with the largest inner product; of equal scores the smaller ids."""
    ids, points, stops = lists
    queries = queries.astype(points.dtype)
    scores = np.full((len(queries), len(ids)), -np.inf, dtype=points.dtype)
    best = np.full((len(queries), k), -np.inf, dtype=points.dtype)
    asking, begin = np.arange(len(queries)), 0
    for end, low, high in [*stops, (len(ids), None, None)]:
        found = queries[asking] @ points[begin:end].T
        found[query_ids[asking, None] == ids[begin:end]] = -np.inf
        scores[asking, begin:end] = found
        # the k best so far, the least of them first
        best[asking] = np.partition(np.hstack([best[asking], found]), end - begin, axis=1)[:, end - begin :]
        begin = end
        if low is not None:
            # the best that an unread row can score, from the next entry of every list
            bound = np.maximum(queries[asking], 0) @ high + np.minimum(queries[asking], 0) @ low
            asking = asking[best[asking, 0] <= bound]
    out = []
    for score, least in zip(scores, best[:, 0], strict=True):
        rows = np.flatnonzero((score >= least) & (score > -np.inf))
        rows = rows[np.lexsort((ids[rows], -score[rows]))[:k]]
        out.append((ids[rows], score[rows]))
    return out


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id, score: the k rows with the largest inner product with each query, leaving out its own.

    vectors and queries: vec_id, vector of whole numbers. Scores are exact up to 2 ** 53.
    """

    def search(lists: SortedLists, ids: np.ndarray, points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        own = lists[1]
        # single precision holds whole numbers up to 2 ** 24, so small products stay exact at half the memory
        small = float(np.abs(own).max(initial=0)) * np.abs(points).max(initial=0) * own.shape[1] < 2**24
        lists = (lists[0], own.astype(np.float32 if small else np.float64, copy=False), lists[2])
        parts = [slice(i, i + TOGETHER) for i in range(0, len(ids), TOGETHER)]
        return [found for part in parts for found in threshold_search(lists, ids[part], points[part], k)]

    return search_shards(vectors, queries, sorted_lists, search, k, QUERY_ROWS).withColumn("score", F.col("score").cast("long"))


def top_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best rows for every twentieth embedding, with components in steps of 1/64."""
    rows = read_table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    whole = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"))
    return top_products(whole, whole.where("vec_id % 20 = 0"))
