"""Ranked lexical search: the best documents for each query text, found best first over document intervals.

Documents are dealt into shards as they are read. In a shard every term of a query has a
posting list in document order, and a sparse table answers which posting of any
stretch of a list has the greatest impact. The sum of these maxima bounds the
score of all documents in an interval. The interval of the highest bound is split at the
document of its greatest single impact; intervals whose bound cannot reach the best
scores found are never opened.

An impact is a whole number, so scores are exact and do not depend on the shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.words import text_slices, word_hashes
from logtally.plans.folder import read_table
from logtally.session import run_folder

SHARD_POSTINGS = 2_000_000
QUERY_CHARS = 20_000_000
MOST_SPLITS = 512
FOUND = "item_id long, doc_id long, score long"


@cache
def _separators() -> np.ndarray:
    """Terms are made of ASCII letters, digits and everything beyond ASCII."""
    other = np.ones(256, dtype=bool)
    for first, last in ((48, 57), (65, 90), (97, 122), (128, 255)):
        other[first : last + 1] = False
    return other


class Queries(NamedTuple):
    """Query texts as numbers of terms: each query's terms, and how often they occur in it."""

    ids: list[int | None]
    hashes: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def read_queries(rows: pa.Table) -> Queries:
    """rows: item_id, text. All different texts of one item_id make one query."""
    texts: dict[int | None, set[str]] = {}
    for item, text in zip(rows["item_id"].to_pylist(), rows["text"].to_pylist(), strict=True):
        texts.setdefault(item, set()).add(text or "")
    found = [np.concatenate([word_hashes(pa.array([text]), _separators())[0] for text in sorted(x)]) for x in texts.values()]
    hashes = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *found]))
    counted = [np.unique(np.searchsorted(hashes, x), return_counts=True) for x in found]
    return Queries(list(texts), hashes, [x for x, _ in counted], [x for _, x in counted])


def query_postings(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """doc_id, n_terms and, for the query terms a document holds, their numbers and counts."""

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for part in text_slices(b.column(1)):
                words, bounds = word_hashes(part, _separators())
                place = np.minimum(np.searchsorted(hashes, words), max(0, len(hashes) - 1))
                asked = hashes[place] == words if len(hashes) else np.zeros(len(words), dtype=bool)
                text = np.repeat(np.arange(len(part)), np.diff(bounds))
                pairs, counts = np.unique(text[asked] * len(hashes) + place[asked], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(part) + 1) * len(hashes)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pairs % max(1, len(hashes)), counts)]
                yield pa.RecordBatch.from_arrays([b.column(0).slice(at, len(part)), pa.array(np.diff(bounds)), *lists], ["doc_id", "n_terms", "terms", "counts"])
                at += len(part)

    return docs.mapInArrow(postings, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Shard:
    """Posting lists of some documents with a sparse table of range maxima."""

    def __init__(self, lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray):
        """lengths: postings of each document; sizes: its saturation m. Documents are in order of preference among equal scores."""
        self.docs = len(lengths)
        doc = np.repeat(np.arange(self.docs), lengths)
        order = np.argsort(terms, kind="stable")
        self.doc = doc[order]
        counts = counts[order].astype(np.int64)
        self.keys = terms[order].astype(np.int64) * self.docs + self.doc
        self.impact = (1_000_000_000 * counts // (1000 * counts + 8 * sizes[self.doc])).astype(np.int32)
        longest = int(np.bincount(terms).max()) if len(terms) else 1
        self.best = np.empty((longest.bit_length(), len(terms)), dtype=np.int32)
        self.best[0] = np.arange(len(terms))
        for level in range(1, len(self.best)):
            half = 1 << (level - 1)
            self.best[level] = self.best[level - 1]
            a, b = self.best[level - 1][:-half], self.best[level - 1][half:]
            self.best[level, :-half] = np.where(self.impact[a] >= self.impact[b], a, b)
        self.level = np.zeros(longest + 1, dtype=np.int8)
        for level in range(1, len(self.best)):
            self.level[1 << level :] = level

    def places(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Where each document stands or would stand in each term's list."""
        return np.searchsorted(self.keys, terms[None, :] * self.docs + docs[:, None])

    def bounds(self, weights: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals given as stretches of each list: the sum of their maxima, and the document of the greatest one."""
        held = end > begin
        level = self.level[np.where(held, end - begin, 0)]
        first = np.where(held, begin, 0)
        a, b = self.best[level, first], self.best[level, np.where(held, end - (1 << level.astype(np.int64)), 0)]
        top = np.where(self.impact[a] >= self.impact[b], a, b)
        values = np.where(held, weights * self.impact[top], 0)
        return values.sum(axis=1), self.doc[top[np.arange(len(top)), values.argmax(axis=1)]]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k documents of highest score above 0 and their scores; of equal scores the first documents."""
        docs = scores = np.zeros(0, dtype=np.int64)
        begin, end = self.places(terms, np.array([0])), self.places(terms + 1, np.array([0]))
        terms, weights = terms[(end > begin)[0]], weights[(end > begin)[0]]
        begin, end = begin[end > begin][None, :], end[end > begin][None, :]
        if not len(terms):
            return docs, scores
        low = np.array([0])
        bound, split = self.bounds(weights, begin, end)
        while len(bound):
            # the most promising intervals, and the documents that split them
            chosen = np.lexsort((low, -bound))[:MOST_SPLITS] if len(docs) == k else np.array([np.lexsort((low, -bound))[0]])
            other = np.ones(len(bound), dtype=bool)
            other[chosen] = False
            at = split[chosen]
            place = self.places(terms, at)
            inside = np.minimum(place, len(self.doc) - 1)
            hit = (place < end[chosen]) & (self.doc[inside] == at[:, None])
            docs = np.concatenate([docs, at])
            scores = np.concatenate([scores, np.where(hit, weights * self.impact[inside], 0).sum(axis=1)])
            top = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[top], scores[top]
            parts = (np.concatenate([begin[chosen], place + hit]), np.concatenate([place, end[chosen]]))
            new_bound, new_split = self.bounds(weights, *parts)
            begin, end = np.concatenate([begin[other], parts[0]]), np.concatenate([end[other], parts[1]])
            low = np.concatenate([low[other], low[chosen], at + 1])
            bound, split = np.concatenate([bound[other], new_bound]), np.concatenate([split[other], new_split])
            least, last = (scores[-1], docs[-1]) if len(docs) == k else (0, -1)
            open_ = (bound > least) | ((bound == least) & (low < last))
            begin, end, low, bound, split = begin[open_], end[open_], low[open_], bound[open_], split[open_]
        return docs[scores > 0], scores[scores > 0]


def _best_in_shards(stored: DataFrame, queries: Queries, weights: np.ndarray, documents: int, terms: int, k: int) -> DataFrame:
    """Each query's k best documents of every shard: item_id, doc_id, score."""

    def found(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        ids = rows["doc_id"]
        rows = rows.take(pa.array(np.lexsort((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy())))).combine_chunks()
        numbers, counts = (rows[x].combine_chunks() for x in ("terms", "counts"))
        sizes = 100 - 75 + 75 * rows["n_terms"].to_numpy() * documents // terms
        shard = Shard(np.diff(numbers.offsets.to_numpy()), numbers.flatten().to_numpy(), counts.flatten().to_numpy(), sizes)
        best = [shard.search(x, repeats * weights[x], k) for x, repeats in zip(queries.terms, queries.repeats, strict=True)]
        items = [item for item, (docs, _) in zip(queries.ids, best, strict=True) for _ in docs]
        docs = rows["doc_id"].take(pa.array(np.concatenate([x for x, _ in best]))).combine_chunks()
        return pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), docs, pa.array(np.concatenate([x for _, x in best]))], ["item_id", "doc_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, postings = [], 0
        for b in batches:
            held.append(b)
            postings += len(b.column("terms").flatten())
            if postings >= SHARD_POSTINGS:
                yield found(held)
                held, postings = [], 0
        if postings:
            yield found(held)

    return stored.mapInArrow(search, FOUND)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id, score: the k best documents with a term in common with each item; of equal scores the smaller doc_id first.

    docs: doc_id, text. items: item_id, text. Other columns are ignored. A term weighs
    more the fewer documents hold it, counts less the more often it occurs in a document, and less
    in long documents. Null and empty texts have no terms and are never found.
    Rows that repeat a doc_id are ranked as documents of their own, and documents
    without an id come last among equal scores. Different texts of one item_id are one query.

    Queries are taken in blocks of bounded size, each of which visits every document. Nothing
    but each shard's best documents is shuffled.
    """
    spark = docs.sparkSession
    typed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    found = []
    for block in range(blocks):
        queries = read_queries(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        folder = run_folder(spark, "lexical")
        query_postings(typed, queries.hashes).write.parquet(folder)
        stored = spark.read.parquet(folder)
        documents, terms = stored.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holders = stored.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        frequency = np.zeros(len(queries.hashes), dtype=np.int64)
        frequency[holders["term"].to_numpy()] = holders["count"].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(x) + 1))) for x in frequency], dtype=np.int64)
        found.append(_best_in_shards(stored, queries, weights, documents, terms, k))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item, to find texts that give test questions away."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
