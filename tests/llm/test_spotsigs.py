"""Fingerprints against plain sets of word chains, on small rows made up here."""

import random

from pyspark.sql import functions as F

from logtally.llm import spotsigs

COMMON = set(spotsigs.COMMON_WORDS.split())


def chains(text):
    words = (text or "").lower().split()
    anchors = [i for i, w in enumerate(words) if w in COMMON] or range(len(words))
    content = [i for i, w in enumerate(words) if w not in COMMON]
    return {(words[i], *[words[j] for j in content if j > i][:2]) for i in anchors}


def texts():
    rng = random.Random(2)
    words = ["the", "of", "für", "une", *(f"w{i}" for i in range(30))]
    made = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 60, 3000]))) for _ in range(60)]
    return [*made, None, "", " \n", "the", "The of", "x", "x y", "plain words only here", "the the the end"]


def test_fingerprints_are_sets_of_chains(spark):
    rows = texts()
    table = spark.createDataFrame([(i, x, i) for i, x in enumerate(rows)], "doc_id int, text string, fingerprint int")
    found = {r["doc_id"]: r for r in spotsigs.document_fingerprints(table.repartition(3)).collect()}
    whole = {}
    for i, text in enumerate(rows):
        assert found[i]["n_signatures"] == len(chains(text))
        assert whole.setdefault(frozenset(chains(text)), found[i]["fingerprint"]) == found[i]["fingerprint"]
    assert len(set(whole.values())) == len(whole)
    assert spotsigs.document_fingerprints(table.limit(0)).count() == 0


def test_likeness_is_jaccard(spark):
    rows = texts()
    pairs = [(a, b) for a in rows for b in random.Random(3).sample(rows, 12)] + [(x, x) for x in rows]
    pairs += [(x, x[: len(x) * 2 // 3]) for x in rows if x]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    a, b = spotsigs.fingerprint(F.col("a")), spotsigs.fingerprint(F.col("b"))
    prints = table.select("i", a.alias("a"), b.alias("b"))
    for least in (0.01, 0.5):
        found = prints.select("i", spotsigs.likeness(F.col("a"), F.col("b"), least)).collect()
        for i, value in found:
            one, two = chains(pairs[i][0]), chains(pairs[i][1])
            exact = len(one & two) / len(one | two) if one | two else 1.0
            assert value == (exact if exact >= least else 0.0)
