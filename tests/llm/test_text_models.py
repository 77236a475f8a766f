"""Language labels, quality grades and bigram scores on small texts made up here."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from logtally.llm import language, ngrams, quality
from logtally.llm.words import word_hashes

SYLLABLES = {"aa": ["ka", "to", "ri"], "bb": ["schu", "gen", "lich"], "cc": ["eau", "ment", "ion"]}
DOCS = "doc_id long, text string, lang string, lang_pred int"


def made_up(lang, words, rng):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_word_hashes_follow_words():
    texts = ["Ab  cd\tAB\n", "", None, "x" * 3_000_000 + " ab", "É é"]
    hashes, bounds = word_hashes(pa.array(texts))
    assert bounds.tolist() == [0, 3, 3, 3, 5, 7]
    assert hashes[0] == hashes[2] == hashes[4] != hashes[1]
    # only A-Z are folded
    assert hashes[5] != hashes[6]


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(1)
    model = language.fit_language_model({k: [made_up(k, 60, rng) for _ in range(30)] for k in SYLLABLES}, chains=300, epochs=15)
    rows = [(i, made_up(k, rng.choice([5, 40, 500]), rng), k, 1) for i, k in enumerate([*SYLLABLES] * 10)]
    odd = [(100, None, "aa", 1), (101, "", None, None), (102, "12 %% 3", "aa", 1), (100, None, "aa", 1)]
    found = language.add_language(spark.createDataFrame(rows + odd, DOCS), model).collect()
    assert len(found) == len(rows) + len(odd)
    for row in found:
        assert row["lang_pred"] == (row["lang"] if row["doc_id"] < 100 else "und")
        assert 0 <= row["lang_score"] <= 1
    # words of a text that switches are labelled one by one
    mixed = made_up("aa", 30, rng) + " " + made_up("bb", 30, rng)
    marginal, _ = language.label_words(model, pa.array([mixed]))
    labels = marginal.argmax(axis=1)
    assert (labels[:30] == 0).mean() > 0.9 and (labels[30:] == 1).mean() > 0.9


def test_long_texts_are_labelled_as_one_chain(monkeypatch):
    """Labels of a text cut into chains equal those of the whole text in one chain, also in unclear words around a cut."""
    rng = random.Random(8)
    model = language.fit_language_model({k: [made_up(k, 60, rng) for _ in range(30)] for k in SYLLABLES}, chains=300, epochs=15)
    text = " ".join([made_up(next(iter(SYLLABLES)), 60, rng), *["zq"] * 8, made_up(list(SYLLABLES)[-1], 180, rng)])
    texts = pa.array([text, "", made_up(next(iter(SYLLABLES)), 64, rng), made_up(next(iter(SYLLABLES)), 129, rng)])
    cut, _ = language.label_words(model, texts)
    monkeypatch.setattr(language, "CHAIN_WORDS", 1000)
    whole, _ = language.label_words(model, texts)
    assert np.abs(cut - whole).max() < 1e-4


def test_clear_texts_in_several_languages_are_kept(spark):
    rng = random.Random(7)
    rows = [(i, made_up(k, 60, rng), k) for i, k in enumerate([*SYLLABLES] * 20)]
    rows += [(100, " ".join(made_up(k, 50, rng) for k in SYLLABLES), None), (101, "12 %% 3", None)]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(60), 100]


def test_language_without_labels_or_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    model = language.fit_language_model(language.sample_passages(empty))
    assert language.add_language(empty, model).count() == 0
    assert language.add_language(spark.createDataFrame([(1, "ab", None, 1)], DOCS), model).first()["lang_pred"] == "und"


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(4, 1, 3)).astype(np.float32), rng.normal(size=(3, 3))
    marginal, _, _ = language.forward_backward(scores, np.array([4]), moves)
    want = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = math.exp(sum(scores[t, 0, y] for t, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for t, y in enumerate(path):
            want[t, y] += weight
    assert np.allclose(marginal[:, 0], want / want.sum(axis=1, keepdims=True), atol=1e-4)


def test_grades_of_held_out_texts(spark):
    rng = random.Random(2)
    rows, grades = [], []
    for i in range(600):
        words = made_up("aa", 40, rng).split()
        grade = i % 3
        # made-up marks of bad texts
        words[7] = {0: "zzbad" + rng.choice("xyz"), 1: "junk##", 2: "fine"}[grade]
        rows.append((i, " ".join(words)))
        grades.append((i, grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rated = spark.createDataFrame([g for g in grades if g[0] < 400] + [(None, 1), (3, None)], "doc_id long, grade int")
    model = quality.train_grades(docs, rated)
    assert (np.diff(model.thresholds) >= 0).all()
    found = quality.add_grade(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([(r["top_probability"] >= 0.5) == (r["doc_id"] % 3 == 2) for r in found]) > 0.95
    odd = quality.add_grade(spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string"), model).collect()
    assert [r["top_probability"] for r in odd] == [0, 0, 0]
    assert quality.add_grade(docs.limit(0), quality.train_grades(docs.limit(0), rated)).count() == 0


@pytest.mark.parametrize("run_bytes", [200, 1 << 20])
def test_bigram_scores_match_plain_counts(spark, monkeypatch, run_bytes):
    monkeypatch.setattr(ngrams, "RUN_BYTES", run_bytes)
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(rng.randint(0, 30))) for _ in range(80)] + [None, "", "A a"]
    rows = [(i, x, i % 5 > 0) for i, x in enumerate(texts)]
    found = {r["doc_id"]: r for r in ngrams.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    split = {i: [*(x or "").lower().split(), "</s>"] for i, x, _ in rows}
    words, pairs = Counter(), Counter()
    for i, _, learn in rows:
        if learn:
            words.update(split[i])
            pairs.update(zip(["</s>", *split[i]], split[i]))
    total = sum(words.values())
    factor = [ngrams.discounts(np.array([sum(c == r for c in x.values()) for r in range(1, 7)])) for x in (words, pairs)]
    less = lambda c, f: c - ngrams.LEAST_DISCOUNT if c > ngrams.RELIABLE else c * f[c]
    single = {w: less(c, factor[0]) / total for w, c in words.items()}
    unknown = 1 - sum(single.values())
    mass, covered = defaultdict(float), defaultdict(float)
    for (h, w), c in pairs.items():
        mass[h] += less(c, factor[1]) / words[h]
        covered[h] += single[w]

    def probability(h, w):
        if pairs[h, w]:
            return less(pairs[h, w], factor[1]) / words[h]
        return single.get(w, unknown) * ((1 - mass[h]) / (1 - covered[h]) if words[h] else 1)

    for h in ["a", "</s>", "never seen"]:
        assert sum(probability(h, w) for w in [*words, "unknown"]) == pytest.approx(1)
    for i, tokens in split.items():
        assert found[i]["score"] == pytest.approx(sum(math.log10(probability(h, w)) for h, w in zip(["</s>", *tokens], tokens)))
        assert (found[i]["n_tokens"], found[i]["train_tokens"]) == (len(tokens), total)
        assert found[i]["n_known"] == sum(w in words for w in tokens)


def test_texts_of_late_partitions_are_numbered(monkeypatch):
    class Late:
        get = classmethod(lambda cls: cls())
        partitionId = lambda self: 2**31 - 1

    monkeypatch.setattr(ngrams, "TaskContext", Late)
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([True, True]), pa.array(["a b", "b"])], names=["doc_id", "held_out", "text"])
    row = next(ngrams.number_words(iter([batch]))).to_pylist()[0]
    run = ngrams.Run(row)
    known = {level: np.zeros(ngrams.RELIABLE + 3, dtype=np.int64) for level in (1, 2)}
    scored = ngrams.score_run(run, row, np.zeros(len(run.words), np.int64), np.zeros(len(run.pairs), np.int64), known).to_pylist()
    assert [(x["run"], x["place"], x["doc_id"]) for x in scored] == [(2**31 - 1 << 32, 0, 1), (2**31 - 1 << 32, 1, 2), (None, None, None)]


def test_bigram_scores_of_no_rows(spark):
    assert ngrams.score_texts(spark.createDataFrame([], "doc_id long, text string, learn boolean")).count() == 0


def test_pipeline_keeps_good_texts_once(spark, scratch):
    """From documents, made up here, to sequences; the extra columns have names that the stages use themselves."""
    rng = random.Random(9)
    good = [(i, made_up(k, 120, rng), k) for i, k in enumerate([*SYLLABLES] * 20)]
    bad = [(i, " ".join(["buy now cheap"] * 40) + f" {i}", "aa") for i in range(100, 130)]
    copies = [(i + 200, text, k) for i, text, k in good[:10]]
    odd = [(300, None, None), (301, "", "aa"), (302, "12 %% 3", None)]
    rows = [(i, text, k, "web", i, i, i, i) for i, text, k in [*good, *bad, *copies, *odd]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copy_id long, topic long, lang_pred long, document long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i, _, _ in [*good, *bad]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    now = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, now, scratch)
        assert kept.columns == docs.columns and all(r["copy_id"] == r["topic"] == r["lang_pred"] == r["document"] == r["doc_id"] for r in kept.collect())
        now = kept.checkpoint()
        if name == "near_duplicates":
            assert {r["doc_id"] for r in now.collect()} == {i for i, _, _ in good}
    left = {r["doc_id"] for r in now.collect()}
    pieces = corpus_pipeline.run(spark, scratch).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert {r["doc_id"] for r in pieces} == left and all(r[1] == r[2] for r in pieces)
