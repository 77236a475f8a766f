"""Searching vectors shard by shard: each shard gets an index of its own, and blocks of queries visit every shard."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 512
FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A column of vectors as rows of doubles; shorter vectors are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width)[None, :] < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    build: Callable[[np.ndarray, np.ndarray], Any],
    search: Callable[[Any, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]],
    k: int,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """query_id, rank, vec_id, score: each query's k best rows over all shards; of equal scores the smaller vec_id first.

    vectors and queries: vec_id, vector. build(ids, points) makes a shard's
    index, and search(index, query_ids, points) returns the ids and scores of each
    query's best rows there. Shards hold about SHARD_ROWS rows, dealt out by
    hash, so equal vectors spread over all of them. Each block of about query_rows
    queries gets a copy of every index: fast searches move less data with larger blocks.
    """
    rows, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    asked = queries.count()
    shards, blocks = max(1, -(-rows // SHARD_ROWS)), max(1, -(-asked // query_rows))

    def index(group: pa.Table) -> pa.Table:
        ids = group["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        made = build(ids[order], matrix(group["vector"], width)[order])
        return pa.table({"shard": group["shard"][:1], "index": pa.array([pickle.dumps(made, protocol=5)], pa.binary())})

    def visit(one: pa.Table, many: pa.Table) -> pa.Table:
        ids, found = many["vec_id"].to_numpy(), []
        if one.num_rows and len(ids):
            made, points = pickle.loads(one["index"][0].as_buffer()), matrix(many["vector"], width)
            for begin in range(0, len(ids), QUERY_ROWS):
                found += search(made, ids[begin : begin + QUERY_ROWS], points[begin : begin + QUERY_ROWS])
        sizes = [len(x[0]) for x in found]
        whole = lambda i, t: np.concatenate([x[i] for x in found]).astype(t) if found else np.zeros(0, t)
        return pa.table({"query_id": np.repeat(ids[: len(sizes)], sizes), "vec_id": whole(0, np.int64), "score": whole(1, np.float64)})

    number = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    indexes = vectors.withColumn("shard", number(shards, 1)).groupBy("shard").applyInArrow(index, "shard int, index binary").checkpoint()
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asking = queries.withColumn("block", number(blocks, 2)).select("vec_id", "vector", "block", every.alias("shard"))
    visited = indexes.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = visited.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block")).applyInArrow(visit, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
