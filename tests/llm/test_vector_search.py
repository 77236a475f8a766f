"""Exact and approximate vector search against all products, with equal vectors among the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import graph, topk, vectors


def rows(n=3000, width=16, copies=900, whole=False):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(n, width))
    points[:copies] = points[0]
    return np.round(points * 20) if whole else points


def frame(spark, points):
    return spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id long, vector array<double>")


def best(points, query, k):
    score = points @ points[query]
    others = np.delete(np.arange(len(points)), query)
    return others[np.lexsort((others, -score[others]))[:k]].tolist()


@pytest.mark.parametrize(("shard", "block"), [(8192, 2048), (700, 2048), (700, 9)])
def test_top_products_are_exact(spark, monkeypatch, shard, block):
    monkeypatch.setattr(vectors, "SHARD_ROWS", shard)
    monkeypatch.setattr(topk, "QUERY_ROWS", block)
    points = rows(whole=True)
    points[1500] = 0
    table = frame(spark, points)
    found = topk.top_products(table, table.where("vec_id % 100 = 0"), k=7).orderBy("query_id", "rank").collect()
    for query in range(0, 3000, 100):
        own = [r for r in found if r["query_id"] == query]
        assert [r["vec_id"] for r in own] == best(points, query, 7)
        assert [r["score"] for r in own] == [int(points[r["vec_id"]] @ points[query]) for r in own]


def test_queries_searched_together_keep_ties_repeated_ids_and_zeros():
    rng = np.random.default_rng(3)
    for n, k in ((1, 3), (30, 40), (500, 7)):
        points, ids = np.round(rng.normal(size=(n, 5)) * 3), np.sort(rng.integers(0, n, n))
        points[: n // 4], points[n // 2] = points[0], 0
        found = topk.threshold_search(topk.sorted_lists(ids, points), ids, points, k)
        for query, (got, scores) in enumerate(found):
            score = points @ points[query]
            others = np.flatnonzero(ids != ids[query])
            others = others[np.lexsort((ids[others], -score[others]))[:k]]
            assert got.tolist() == ids[others].tolist() and scores.tolist() == score[others].tolist()


def test_queries_stop_before_rows_that_cannot_reach_their_best():
    points = rows(copies=1, width=3, whole=True) * [100, 1, 1]
    ids, near, stops = topk.sorted_lists(np.arange(len(points)), points)
    near[stops[1][0] :] = np.nan  # a row read too far would spoil the scores
    asked = np.argsort(np.abs(points[:, 0]))[-20:]
    found = topk.threshold_search((ids, near, stops), asked, points[asked], 3)
    assert [x.tolist() for x, _ in found] == [best(points, q, 3) for q in asked]


def test_large_products_are_exact(spark):
    points = rows(n=200, copies=50, whole=True) * 100_003
    found = topk.top_products(frame(spark, points), frame(spark, points).where("vec_id % 40 = 0"), k=5).collect()
    assert len(found) == 25 and all(r["score"] == int(points[r["vec_id"]] @ points[r["query_id"]]) for r in found)
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 80] == best(points, 80, 5)


def test_graph_search_recall(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 1000)
    points = rows()
    table = frame(spark, points)
    found = graph.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect()
    hits = [len({r["vec_id"] for r in found if r["query_id"] == q} & set(best(points, q, 10))) for q in range(0, 3000, 50)]
    assert np.mean(hits) >= 9


def test_few_or_no_vectors(spark):
    for search in (topk.top_products, graph.nearest_neighbours):
        table = frame(spark, rows(n=3, copies=2, whole=True))
        assert search(table, table, k=20).count() == 6
        assert search(table.limit(0), table.limit(0)).count() == 0


def test_unusable_vectors(spark):
    values = [None, [], [1.0, None], [float("nan")], [float("-inf")], [0.0, 1.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "vec_id long, vector array<float>")
    assert [r["vec_id"] for r in table.where(vectors.usable(F.col("vector"))).collect()] == [5]
