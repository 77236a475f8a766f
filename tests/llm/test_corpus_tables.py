"""Near copies, mixing, packing, address rules and archives against plain computations on small rows made up here."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import mixing, neardup, packing, urls, warc
from logtally.llm.components import connected_components

TEXTS = "doc_id long, text string, component_id int"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(sets, percent):
    ids = sorted(sets)
    label = {i: i for i in ids}
    while True:
        before = dict(label)
        for a in ids:
            for b in ids:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
        if label == before:
            return label


def test_bands_follow_the_threshold():
    for percent in (50, 80, 85, 95, 100):
        bands = neardup.bands_for(percent)
        assert (1 - (percent / 100) ** neardup.BAND_VALUES) ** bands <= neardup.MISS_RATE and bands % 2 == 0
    assert neardup.bands_for(50) > neardup.bands_for(80) > neardup.bands_for(85)


def near_copies():
    rng = random.Random(4)
    rows = []
    for base in range(6):
        words = [f"w{rng.randint(0, 10**6)}" for _ in range(rng.choice([3, 60, 200]))]
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 10**6)}"
            rows.append((len(rows), " ".join(copy), base))
    return rows + [(900, None, 1), (901, "", 1), (902, " \t ", 1), (903, "One", 1), (904, "one", 1)]


@pytest.mark.parametrize("block", [1000, 5])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_CLASSES", block)
    rows = near_copies()
    found = {r["doc_id"]: r for r in neardup.near_duplicates(spark.createDataFrame(rows, TEXTS)).collect()}
    sets = {i: shingles(x) for i, x, _ in rows}
    want = smallest_reachable(sets, 85)
    assert {i: (r["component_id"], r["n_shingles"], r["kept"]) for i, r in found.items()} == {i: (want[i], len(sets[i]), want[i] == i) for i in sets}


def test_joined_copies_are_not_compared_again(spark):
    """Of 30,000 joined classes and ten lone ones, only the lone ones meet others: about one task per block."""
    members = spark.range(30_010).select(F.col("id").alias("class"), F.lit(0).cast("long").alias("component"), F.lit(50).alias("size"))
    joined = spark.range(30_000).select(F.col("id").alias("node"), F.lit(0).cast("long").alias("component"))
    met = neardup._apart(members, joined).groupBy("task").agg(F.collect_set("class").alias("c")).collect()
    assert len(met) == 31
    assert all({*range(30_000, 30_010)} <= set(r["c"]) for r in met) and set().union(*(r["c"] for r in met)) == set(range(30_010))


def test_near_duplicates_of_odd_tables(spark):
    assert neardup.near_duplicates(spark.createDataFrame([], TEXTS)).count() == 0
    rows = neardup.near_duplicates(spark.createDataFrame([(None, "a b", 1), (5, "a b", 1), (5, "a b", 1)], TEXTS)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [(0, 0, True), (5, 5, True), (5, 5, True)]


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_raking_meets_marginals_within_what_exists():
    tokens = np.array([400.0, 100, 100, 400])
    codes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    taken = mixing.rake(tokens, codes, [np.array([0.5, 0.5]), np.array([0.7, 0.3])], 300)
    assert np.allclose([taken[:2].sum(), taken[[0, 2]].sum()], [150, 210], rtol=1e-3)
    assert (mixing.rake(tokens, codes, [np.array([0.5, 0.5]), np.array([0.0, 1.0])], 900) <= tokens + 1e-9).all()


def test_mixture_draws_the_wanted_shares(spark):
    rows = [(i, "word " * 20, "big" if i % 10 else None, "aa", 1) for i in range(4000)]
    docs = mixing.described(spark.createDataFrame([*rows, (9000, None, None, None, 2)], "doc_id long, text string, source string, lang string, topic int"))
    drawn = mixing.mixing_probabilities(docs, targets={"source": {"big": 0.5, None: 0.5}}, share=0.2).where(mixing.draw())
    counts = {r["source"]: r["count"] for r in drawn.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(400, rel=0.2) and counts[None] == pytest.approx(400, rel=0.05)
    assert mixing.mixing_probabilities(docs.limit(0)).count() == 0


@pytest.mark.parametrize("local", [0, 200_000])
def test_mixture_tells_all_sources_apart(spark, monkeypatch, local):
    monkeypatch.setattr(mixing, "LOCAL_CELLS", local)
    sizes = {f"s{i}": 1000 // (i + 1) + 1 for i in range(150)}
    docs = spark.createDataFrame([(k, "aa", "general", n) for k, n in sizes.items()], "source string, lang string, topic string, tokens long")
    found = {r["source"]: r["probability"] for r in mixing.mixing_probabilities(docs, share=0.2).collect()}
    weights = {k: n**0.7 for k, n in sizes.items()}
    total = 0.2 * sum(sizes.values())
    assert found == pytest.approx({k: total * w / sum(weights.values()) / sizes[k] for k, w in weights.items()})
    wanted = mixing.mixing_probabilities(docs, targets={"source": {"s149": 1.0}}, share=0.001).collect()
    assert {r["source"]: r["probability"] for r in wanted if r["probability"]} == pytest.approx({"s149": 0.001 * sum(sizes.values()) / sizes["s149"]})


def test_packing_keeps_every_id_once(spark):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = [" ".join(rng.choice(["Ab", "c'd", "12", "\n\n", "éé", "<|endoftext|>", "a<|endoftext|>\n", "  x"]) for _ in range(rng.choice([0, 3, 50, 900]))) for _ in range(120)]
    rows = [(i, x) for i, x in enumerate([*texts, None, " ", "  a"])]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), packing.read_ranks(), size=256).collect()
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0 and p["start"] == len(by_doc.setdefault(p["doc_id"], []))
        by_doc[p["doc_id"]] += ids
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert by_doc == {i: [*reader.encode(x or "", add_special_tokens=False).ids, packing.END_ID] for i, x in rows}
    for places in by_sequence.values():
        ends = [0, *(a + b for a, b in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_packing_without_open_windows(spark):
    ranks, schema = packing.read_ranks(), "doc_id long, text string"
    # the texts below are as many end ids, which fill windows of 4 without a rest
    full = spark.createDataFrame([(i, None) for i in range(8)], schema)
    assert full.coalesce(1).transform(packing.pack_documents, ranks, 4).groupBy("sequence_id").sum("length").collect() == [(0, 4), (1, 4)]
    # most tasks get no row at all
    assert packing.pack_documents(full.limit(1).repartition(6), ranks, 4).count() == 1
    assert packing.pack_documents(full.limit(0), ranks, 4).collect() == []


def test_level_choice_minimises_squared_counts():
    packer, rng = packing.SquaresPacker(16), random.Random(6)
    for i in range(300):
        length = rng.randint(1, 15)
        squares = {}
        for level in range(17 - length):
            if level and not packer.levels[level]:
                continue
            after = packer.levels.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 16
            squares[level] = int((after[:16] ** 2).sum())
        assert squares[packer.place(length)] == min(squares.values())
        list(packer.add(i, np.zeros(length, "<u4")))


def test_url_rules_and_list(spark):
    rows = [
        (1, "https://WWW.Example.ORG/es/1?x", "www.example.org", "/es/1", "example.org/es/", "block"),
        (2, "http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        (3, "http://notexample.org/en/1#a", "notexample.org", "/en/1", "org/", "allow"),
        (4, "http://m.pills.net/a/?b", "m.pills.net", "/a/", None, "block"),
        (5, "http://clean.net/a.html", "clean.net", "/a.html", None, "allow"),
        (6, "no address", "", "", None, "allow"),
        (7, None, "", "", None, "allow"),
        (8, "http://a.com?u=http://b.org/", "a.com", "", None, "allow"),
        (9, "http://org/", "org", "/", "org/", "allow"),
    ]
    pages = spark.createDataFrame([(r[0], r[1], "extra") for r in rows] * 2, "page_id long, url string, host string")
    listed = spark.createDataFrame([("pills.net/a",), ("pills.net/a",), (None,), ("",)], "listed string")
    found = urls.judge_urls(pages, listed).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found)) == sorted((r[0], *r[2:]) for r in rows * 2)
    assert urls.judge_urls(pages.limit(0), listed).count() == 0
    assert urls.judge_urls(pages, listed.limit(0)).where("page_id = 4 and verdict = 'allow'").count() == 2


def test_archives_return_what_was_written(spark, scratch):
    long = "é<p>\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://a/ b\n", long), (2, None, long), (3, "http://c", None), (4, "http://d", "x" * 999), (5, "http://e", "x" * 999), (6, "u", long + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(warc.plan_records(pages), f"{scratch}/archives").write.parquet(f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    found = {int(r["record_id"]): r for r in warc.read_archives(index, f"{scratch}/archives").collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6]
    for i, _, html in rows:
        body = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        assert found[i]["payload"] == (None if i == 1 else body)
    assert (found[1]["record_type"], found[1]["refers_to"], found[2]["record_type"]) == ("revisit", "2", "response")
    # a selection reads its own records only
    assert [r["url"] for r in warc.read_archives(index.where("url = 'http://d'"), f"{scratch}/archives").collect()] == ["http://d"]


def test_url_verdicts_keep_columns_of_any_name(spark):
    names = ["page_id", "url", "word", "block", "entry", "canonical", "listed", "page", "site", "host"]
    rows = [(1, "http://a.net/x", *range(8)), (2, "http://bets.net/x", *range(8)), (3, None, *range(8))]
    pages = spark.createDataFrame(rows, "page_id long, url string, " + ", ".join(f"{n} int" for n in names[2:]))
    found = urls.judge_urls(pages, urls.spam_addresses(pages)).orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == ["allow", "block", "allow"]
    assert [r["host"] for r in found] == ["a.net", "bets.net", ""]
    assert all([r[n] for n in names[2:-1]] == list(range(7)) for r in found)
