"""Ranked search against scoring every document, on small rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from logtally.llm import lexical

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(text or "")]


def ranked(docs, items, k):
    found = {i: Counter(terms(text)) for i, text in docs}
    n = {i: sum(c.values()) for i, c in found.items()}
    known, total = sum(x > 0 for x in n.values()), sum(n.values())
    holders = Counter(x for c in found.values() for x in c)
    rows = []
    for item, text in items:
        scores = Counter()
        for term in terms(text):
            weight = math.floor(1000 * math.log((2 * known + 2) / (2 * holders[term] + 1)))
            for i, c in found.items():
                if c[term]:
                    scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 8 * (25 + 75 * n[i] * known // total)))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("postings", [5, 200, 10**6])
def test_every_item_gets_its_best_documents(spark, monkeypatch, postings):
    monkeypatch.setattr(lexical, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(lexical, "MOST_SPLITS", 3)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(40)] + ["École", "l'été", "A-b", "x9", "中文"]
    text = lambda: " ".join(rng.choice(words[: rng.choice([3, 45])]) for _ in range(rng.choice([1, 8, 60, 400])))
    docs = [(i, text()) for i in range(150)]
    # copies score alike, so their ids decide
    docs += [(i, docs[i % 7][1]) for i in range(150, 260)] + [(900, None), (901, ""), (902, " .,\n")]
    rng.shuffle(docs)
    items = [(i, text()) for i in range(12)] + [(90, None), (91, "unknown"), (92, docs[0][1]), (93, "W1 w1 w2")]
    found = lexical.ranked_documents(
        spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, doc_id int"))
    assert sorted(map(tuple, found.collect()), key=str) == ranked(docs, items, 10)


def test_blocks_of_queries_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b"), (2, "a c"), (2, "a c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b"), (1, "b"), (None, "c"), (3, "a"), (1, "c")], "item_id long, text string")
    whole = {tuple(r) for r in lexical.ranked_documents(docs, items).collect()}
    assert {(i, rank, d) for i, rank, d, _ in whole} == {
        (1, 1, 1), (1, 2, 2), (1, 3, 2), (1, 4, None), (None, 1, 2), (None, 2, 2), (3, 1, 1), (3, 2, 2), (3, 3, 2), (3, 4, None)}
    monkeypatch.setattr(lexical, "QUERY_CHARS", 2)
    assert {tuple(r) for r in lexical.ranked_documents(docs, items).collect()} == whole
    assert lexical.ranked_documents(docs.limit(0), items).collect() == []
    assert lexical.ranked_documents(docs, items.limit(0)).collect() == []


def test_bounds_spare_most_documents():
    rng = np.random.default_rng(1)
    lengths = np.full(5000, 20)
    found = np.sort(np.concatenate([rng.choice(300, 20, replace=False, p=np.arange(300, 0, -1) / 45150) for _ in lengths]).reshape(-1, 20), axis=1).ravel()
    shard = lexical.Shard(lengths, found, np.ones(len(found), dtype=np.int64), rng.integers(50, 200, 5000))
    opened, places = [], shard.places
    shard.places = lambda t, d: opened.append(len(d)) or places(t, d)
    shard.search(np.arange(280, 290), np.full(10, 5000), 10)
    assert sum(opened) < 2500
