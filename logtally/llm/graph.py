"""Approximate nearest neighbours by inner product, over one pruned directed graph per shard.

Greedy searches from the shard's middle propose neighbours for each vector. Of
these, robust pruning keeps the nearest and drops those that a kept one lies
nearer to by a factor, which leaves edges in diverse directions. Queries walk the
graph with a beam. An extra component makes all vectors equally long, so nearest
by distance is largest by inner product. Equal vectors share one node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.vectors import search_shards, usable
from logtally.plans.folder import read_table

DEGREE, ROOM = 24, 48
BUILD_BEAM, QUERY_BEAM = 48, 96
RELAX = 1.2
BATCH = 256


@dataclass
class Graph:
    """Nodes with neighbour lists (-1: none), and the ids that share each node, smallest first."""

    points: np.ndarray
    neighbours: np.ndarray
    entry: int
    ids: np.ndarray
    firsts: np.ndarray
    vectors: np.ndarray


def _distances(points: np.ndarray, rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its row of nodes; infinite for -1."""
    gap = np.einsum("bmd,bd->bm", points[rows], queries)
    out = (points**2).sum(axis=1)[rows] - 2 * gap + (queries**2).sum(axis=1)[:, None]
    return np.where(rows < 0, np.inf, np.maximum(out, 0))


def beam_search(points: np.ndarray, neighbours: np.ndarray, entry: int, queries: np.ndarray, beam: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes that greedy walks of all queries find, with their squared distances, nearest first."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    nodes = np.full((n, beam), -1)
    nodes[:, 0] = entry
    far = _distances(points, nodes, queries)
    done = nodes < 0
    met = np.zeros((n, len(points) + 1), dtype=bool)
    met[:, entry] = met[:, -1] = True
    norms = np.append((points**2).sum(axis=1), np.inf)
    while not done.all():
        # the nearest nodes of each beam that have not been walked from
        pick = np.argsort(done, axis=1, kind="stable")[:, :step]
        near = np.where((done[rows, pick])[:, :, None], -1, neighbours[nodes[rows, pick]]).reshape(n, -1)
        done[rows, pick] = True
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[met[rows, near]] = -1
        met[rows, near] = True
        some = (near >= 0).sum(axis=1).max(initial=0)
        if not some:
            continue
        near = np.sort(near, axis=1)[:, -some:]
        gap = norms[near] - 2 * np.matmul(points[near], queries[:, :, None])[:, :, 0] + (queries**2).sum(axis=1)[:, None]
        all_nodes, all_far = np.concatenate([nodes, near], axis=1), np.concatenate([far, gap], axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        nodes, far = all_nodes[rows, order], all_far[rows, order]
        done = np.concatenate([done, near < 0], axis=1)[rows, order] | (nodes < 0)
    return nodes, far


def robust_prune(points: np.ndarray, own: np.ndarray, near: np.ndarray) -> np.ndarray:
    """At most DEGREE of the proposed neighbours of each node: nearest first, without those that a chosen one covers."""
    rows = np.arange(len(own))
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near = np.where(near == own[:, None], -1, near)
    far = _distances(points, near, points[own])
    order = np.argsort(far, axis=1, kind="stable")
    near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
    left = near >= 0
    at = points[near]
    norms = (at**2).sum(axis=2)
    between = norms[:, :, None] + norms[:, None, :] - 2 * np.matmul(at, at.transpose(0, 2, 1))
    out = np.full((len(own), ROOM), -1)
    for i in range(DEGREE):
        if not left.any():
            break
        first = left.argmax(axis=1)
        found = left[rows, first]
        out[found, i] = near[rows, first][found]
        left &= RELAX**2 * between[rows, first] > far
        left[rows, first] = False
    return out


def build_graph(ids: np.ndarray, vectors: np.ndarray, seed: int = 1) -> Graph:
    """Index a shard. ids must be in rising order."""
    distinct, node = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(node.ravel(), kind="stable")
    firsts = np.searchsorted(node.ravel()[order], np.arange(len(distinct) + 1))
    norms = (distinct**2).sum(axis=1)
    points = np.concatenate([distinct, np.sqrt(np.maximum(0, norms.max() - norms))[:, None]], axis=1)
    points = (points / np.sqrt(norms.max())).astype(np.float32)
    n, rng = len(points), np.random.default_rng(seed)
    entry = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    neighbours = np.full((n, ROOM), -1)
    neighbours[:, : DEGREE // 2] = rng.integers(0, n, (n, DEGREE // 2))
    everyone = rng.permutation(n)
    for begin in range(0, n, BATCH):
        batch = everyone[begin : begin + BATCH]
        found, _ = beam_search(points, neighbours, entry, points[batch], BUILD_BEAM)
        neighbours[batch] = robust_prune(points, batch, np.concatenate([found, neighbours[batch]], axis=1))
        # lead back from each neighbour; lists that overflow are pruned again
        source, target = np.repeat(batch, ROOM), neighbours[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order_in = np.argsort(target, kind="stable")
        source, target = source[order_in], target[order_in]
        places = np.arange(len(target)) - np.searchsorted(target, target)
        full = (neighbours >= 0).sum(axis=1)[target] + places
        fits = full < ROOM
        crowded = np.unique(target[~fits])
        if len(crowded):
            extra = np.full((len(crowded), int(places.max()) + 1), -1)
            late = np.isin(target, crowded)
            extra[np.searchsorted(crowded, target[late]), places[late]] = source[late]
            for at in range(0, len(crowded), BATCH):
                own = crowded[at : at + BATCH]
                neighbours[own] = robust_prune(points, own, np.concatenate([neighbours[own], extra[at : at + BATCH]], axis=1))
            fits &= ~late
        neighbours[target[fits], full[fits]] = source[fits]
    return Graph(points, neighbours, entry, ids[order], firsts, distinct)


def search_graph(graph: Graph, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and exact inner products of the k best rows found for each query, without its own."""
    lengths = np.maximum(np.sqrt((queries**2).sum(axis=1, keepdims=True)), 1e-300)
    turned = np.concatenate([queries / lengths, np.zeros((len(queries), 1))], axis=1).astype(np.float32)
    nodes, _ = beam_search(graph.points, graph.neighbours, graph.entry, turned, max(QUERY_BEAM, k + 1))
    out = []
    for own, query, found in zip(query_ids, queries, nodes, strict=True):
        found = found[found >= 0]
        score = graph.vectors[found] @ query
        best = np.argsort(-score, kind="stable")[: k + 1]
        # of the rows that share a node, k and the query's own are enough
        shared = [graph.ids[graph.firsts[x] : min(graph.firsts[x + 1], graph.firsts[x] + k + 1)] for x in found[best]]
        ids, scores = np.concatenate(shared), np.repeat(score[best], [len(x) for x in shared])
        ids, scores = ids[ids != own], scores[ids != own]
        order = np.lexsort((ids, -scores))[:k]
        out.append((ids[order], scores[order]))
    return out


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id, score: about the k rows with the largest inner product with each query, leaving out its own.

    vectors and queries: vec_id, vector. Zero vectors have no direction and must be left out.
    """
    return search_shards(vectors, queries, build_graph, lambda graph, ids, points: search_graph(graph, ids, points, k), k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows found for every twentieth embedding."""
    rows = read_table(spark, data_dir, "embeddings").where(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
