"""Scoring texts with a word bigram model that backs off by Katz's rule.

Texts are kept as runs of word numbers with the run's own vocabulary. Each run
sends its distinct words and word pairs, with their counts in the training
texts, to the buckets of a hash; a bucket adds up the counts and sends the totals
back. A key therefore reaches its bucket once per run however often it occurs,
and no task needs the vocabulary of the corpus.

P(w | h) is the Good-Turing discounted share of the pair (h, w) among all pairs
that begin with h if training has seen it, else a weight of h times P(w). The
weights make all probabilities after h add up to exactly 1. P(w) is the
discounted share of the word, and what the discount leaves is the probability of
one further word that stands for all unknown ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.language import held_out
from logtally.llm.words import mix, text_slices, word_hashes
from logtally.plans.folder import read_table
from logtally.session import run_folder

RUN_BYTES = 8 << 20
MOST_BUCKETS = 4096
#: Hash that stands for the end of a text, and before its first word.
END = np.uint64(1)
#: Counts up to this are discounted by the Good-Turing estimate, larger ones by LEAST_DISCOUNT of one occurrence.
RELIABLE = 5
LEAST_DISCOUNT = 0.01
RUNS = "run long, ids array<long>, held array<boolean>, ends binary, words binary, tokens binary"
TOTALS = "run long, level int, bucket int, width int, totals binary, counts array<long>"
SCORED = (
    "run long, place int, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
    "history array<long>, occurrences array<long>, discounted array<double>, covered array<double>")


def to_planes(values: np.ndarray) -> bytes:
    """An array's bytes with the first byte of every value first, then all second ones, and so on.

    Leading bytes of sorted hashes and of small numbers are mostly alike, so
    stored and shuffled tables compress far better this way.
    """
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes | pa.Buffer, kind: np.dtype | type | str) -> np.ndarray:
    """The array that to_planes was given."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def discounts(frequencies: np.ndarray) -> np.ndarray:
    """Factor for counts 0 to RELIABLE from the number of keys that occur 1, 2, ... times.

    Where an estimate is not between 0 and 1, as in very small corpora, half an occurrence is taken off.
    """
    r = np.arange(1, RELIABLE + 1)
    n = frequencies[: RELIABLE + 1].astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        last = (RELIABLE + 1) * n[RELIABLE] / n[0]
        estimate = ((r + 1) * n[1:] / n[:-1] / r - last) / (1 - last)
    return np.concatenate([[0.0], np.where((estimate > 0) & (estimate < 1) & (last < 1), estimate, (r - 0.5) / r)])


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts with their discount taken off."""
    return np.where(counts > RELIABLE, counts - LEAST_DISCOUNT, counts * factors[np.minimum(counts, RELIABLE)])


def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows of (doc_id, held_out, text) into runs of word numbers. Every text ends with END."""
    run = TaskContext.get().partitionId() << 32
    for batch in batches:
        at = 0
        for part in text_slices(batch.column(2), RUN_BYTES):
            hashes, bounds = word_hashes(part)
            words, tokens = np.unique(np.insert(hashes, bounds[1:], END), return_inverse=True)
            ends = bounds[1:] + np.arange(1, len(part) + 1)
            yield pa.RecordBatch.from_arrays([
                pa.array([run], pa.int64()), pa.array([batch.column(0).slice(at, len(part)).to_pylist()], pa.list_(pa.int64())),
                pa.array([batch.column(1).slice(at, len(part)).to_pylist()], pa.list_(pa.bool_())),
                *(pa.array([to_planes(x)], pa.binary()) for x in (ends.astype(np.int64), words, tokens.astype(np.int32)))], names=[x.split()[0] for x in RUNS.split(", ")])
            at += len(part)
            run += 1


class Run:
    """A run's words, and its distinct pairs in order of their hash."""

    def __init__(self, row: dict):
        self.ends = from_planes(row["ends"], np.int64)
        self.words, self.tokens = from_planes(row["words"], np.uint64), from_planes(row["tokens"], np.int32)
        self.text = np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))
        self.held = np.array([bool(x) for x in row["held"]])
        self.trains = ~self.held[self.text]
        end = np.searchsorted(self.words, END)
        self.before = np.concatenate([[end], self.tokens[:-1]])
        hashes = mix(self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.tokens])
        self.pairs, self.first, self.pair = np.unique(hashes, return_index=True, return_inverse=True)


def bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of sorted keys starts, with the end last: buckets divide the range of hashes evenly."""
    edges = np.array([(i << 64) // buckets for i in range(buckets)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def add_up(group: pa.Table) -> pa.Table:
    """Total count of each key of a bucket, sent back to each run in the order of its keys.

    A total is doubled, and odd for the first run that has the key. The first row
    also tells all occurrences, the number of keys, and how many occur 1, 2, ... times.
    """
    keys = [from_planes(x.as_buffer(), np.uint64) for x in group["keys"]]
    counts = np.concatenate([from_planes(x.as_buffer(), np.int32) for x in group["counts"]])
    _, first, key = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    total = np.bincount(key, counts, len(first)).astype(np.int64)
    back = 2 * total[key]
    back[first] += 1
    known = [int(total.sum()), int((total > 0).sum()), *(int(x) for x in np.bincount(np.minimum(total, RELIABLE + 2), minlength=RELIABLE + 3)[1 : RELIABLE + 2])]
    # as few bytes a number as the part's largest needs
    parts = [x.astype(np.min_scalar_type(x.max(initial=0))) for x in np.split(back, np.cumsum([len(x) for x in keys])[:-1])]
    return pa.table({
        "run": group["run"], "level": group["level"], "bucket": group["bucket"], "width": pa.array([x.itemsize for x in parts], pa.int32()), "totals": pa.array([to_planes(x) for x in parts], pa.binary()),
        "counts": pa.array([known] + [None] * (len(parts) - 1), pa.list_(pa.int64()))})


def score_run(run: Run, row: dict, words: np.ndarray, pairs: np.ndarray, known: dict[int, np.ndarray]) -> pa.Table:
    """Scores of a run's texts as far as no backoff weight is needed, the histories that need one, and the run's share in these weights."""
    all_tokens, distinct = known[1][:2]
    factors = {level: discounts(x[2:]) for level, x in known.items()}
    count = words >> 1
    share = discounted(count, factors[1]) / max(1, all_tokens)
    # what the discount of all words leaves is the unknown word's
    frequent = known[1][2:][:RELIABLE]
    small = np.arange(1, RELIABLE + 1)
    kept = all_tokens - (frequent * small).sum() - LEAST_DISCOUNT * (distinct - frequent.sum()) + (frequent * small * factors[1][1:]).sum()
    share = np.where(count > 0, share, 1 - kept / all_tokens if all_tokens else 1.0)
    seen = pairs >> 1
    after = discounted(seen, factors[2])
    history = run.before
    with np.errstate(divide="ignore", invalid="ignore"):
        direct = np.log10(after[run.pair] / count[history])
    backs_off = seen[run.pair] == 0
    log = np.where(backs_off, np.log10(share)[run.tokens], direct)
    weighted = backs_off & (count[history] > 0)
    base = np.log10((count + 0.1) / (all_tokens + 0.1 * (distinct + 1)))
    texts = len(run.ends)
    sums = lambda x: np.bincount(run.text, x, texts)
    # each pair adds to the weight of its history once, in the first run that has it
    owned = np.flatnonzero((pairs & 1 == 1) & (seen > 0))
    of, word = history[run.first[owned]], run.tokens[run.first[owned]]
    # of no values, bincount returns integers
    mass, covered = (np.bincount(of, x, len(run.words)).astype(float) for x in (after[owned], share[word]))
    used = np.flatnonzero(mass)
    asked = run.words[history[weighted]].view(np.int64)
    borders = np.searchsorted(run.text[weighted], np.arange(texts + 1))
    nothing = pa.nulls(texts)
    docs = pa.table({
        "run": np.full(texts, row["run"], np.int64), "place": np.arange(texts, dtype=np.int32), "doc_id": pa.array(row["ids"], pa.int64()), "held_out": pa.array(run.held), "n_tokens": np.diff(run.ends, prepend=0),
        "n_known": sums(count[run.tokens] > 0).astype(np.int64), "base_score": sums(base[run.tokens]), "score": sums(log),
        "history": pa.ListArray.from_arrays(borders.astype(np.int32), asked), "occurrences": nothing.cast(pa.list_(pa.int64())),
        "discounted": nothing.cast(pa.list_(pa.float64())), "covered": nothing.cast(pa.list_(pa.float64()))})
    one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x))
    weights = pa.table({
        **{x: pa.nulls(1, docs.schema.field(x).type) for x in docs.column_names[:8]},
        "history": one(run.words[used].view(np.int64)), "occurrences": one(count[used]), "discounted": one(mass[used]), "covered": one(covered[used])})
    return pa.concat_tables([docs, weights])


def score_texts(docs: DataFrame, learn_from: str = "learn", key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score for each row of docs.

    Learns from rows whose boolean column learn_from is true. score is the log10
    probability of the whole text and its end, base_score that of single words with
    0.1 added to each count. A null text is empty and scores its end alone.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "ngrams")
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), (~F.coalesce(learn_from, F.lit(False))).alias("held_out"), F.coalesce(text, F.lit("")).alias("text"))
    rows.mapInArrow(number_words, RUNS).write.parquet(f"{folder}/runs")
    runs = spark.read.schema(RUNS).parquet(f"{folder}/runs")
    buckets = max(1, min(MOST_BUCKETS, runs.count() // 2))

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                run = Run(row)
                counts = np.bincount(run.tokens[run.trains], minlength=len(run.words)), np.bincount(run.pair[run.trains], minlength=len(run.pairs))
                for level, keys, count in ((1, run.words, counts[0]), (2, run.pairs, counts[1])):
                    bounds = bucket_bounds(keys, buckets)
                    parts = [(i, a, b) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["run"]] * len(parts), pa.int64()), pa.array([level] * len(parts), pa.int32()), pa.array([i for i, _, _ in parts], pa.int32()),
                        pa.array([to_planes(keys[a:b]) for _, a, b in parts], pa.binary()), pa.array([to_planes(count[a:b].astype(np.int32)) for _, a, b in parts], pa.binary()),
                    ], names=["run", "level", "bucket", "keys", "counts"])

    sent = runs.mapInArrow(keys_of, "run long, level int, bucket int, keys binary, counts binary")
    sent.groupBy("level", "bucket").applyInArrow(add_up, TOTALS).write.partitionBy("level").parquet(f"{folder}/totals")
    totals = spark.read.schema(TOTALS).parquet(f"{folder}/totals")
    sums = totals.where("counts is not null").select("level", F.posexplode("counts")).groupBy("level", "pos").agg(F.sum("col").alias("n")).collect()
    known = {level: np.zeros(RELIABLE + 3, dtype=np.int64) for level in (1, 2)}
    for x in sums:
        known[x["level"]][x["pos"]] = x["n"]

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        # sorted in numpy: Arrow's own sort starts threads, which a forked worker may wait for without end
        order = np.lexsort((answers["bucket"].to_numpy(), answers["level"].to_numpy()))
        totals, widths = answers["totals"], answers["width"].to_numpy()
        row = own.to_pylist()[0]
        run = Run(row)
        whole = np.concatenate([from_planes(totals[int(i)].as_buffer(), f"u{widths[i]}").astype(np.int64) for i in order])
        return score_run(run, row, whole[: len(run.words)], whole[len(run.words) :], known)

    runs.groupBy("run").cogroup(totals.drop("counts").groupBy("run")).applyInArrow(score, SCORED).write.parquet(f"{folder}/scored")
    scored = spark.read.schema(SCORED).parquet(f"{folder}/scored")
    weights = scored.where("run is null").select(F.explode(F.arrays_zip("history", "occurrences", "discounted", "covered")).alias("x")).select("x.*")
    weights = weights.groupBy("history").agg(F.max("occurrences").alias("n"), F.sum("discounted").alias("mass"), F.sum("covered").alias("covered"))
    weights = weights.select("history", F.log10((1 - F.col("mass") / F.col("n")) / (1 - F.col("covered"))).alias("weight"))
    texts = scored.where("run is not null")
    asked = texts.select("run", "place", F.explode("history").alias("history")).groupBy("run", "place", "history").agg(F.count("*").alias("times"))
    extra = asked.join(weights, "history").groupBy("run", "place").agg(F.sum(F.col("times") * F.col("weight")).alias("extra"))
    return texts.join(extra, ["run", "place"], "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(known[1][0])).cast("long").alias("train_tokens"), "base_score", (F.col("score") + F.coalesce("extra", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out("doc_id", 10, 0)).alias("learn"))
    return score_texts(docs)
