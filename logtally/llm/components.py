"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One round: hook each node's neighbours to the smallest of them.

    Every edge has its larger node in `u` and its smaller one in `v`.
    """
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else edges
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("node"), F.least("u", "m").alias("m"))
    joined = both.join(least, F.col("u") == F.col("node"))
    if large:
        hooked = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        hooked = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select(F.col("node").alias("u"), F.col("m").alias("v")))
    return hooked.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: each node that has an edge, with the smallest node it can reach.

    edges: two columns of ids of one type. Edges from a node to itself and edges
    with a null end join nothing. Takes a number of rounds that grows with the
    logarithm of the longest path; each round is checkpointed.
    """
    a, b = edges.columns[:2]
    whole = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    now = whole.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct().checkpoint()
    state = None
    while True:
        now = _star(_star(now, large=True), large=False).checkpoint()
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = now.select("v").distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("v", "v"))
