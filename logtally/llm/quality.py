"""Quality of texts as a grade: ordinal regression with cumulative links over hashed text features.

Grades are ordered (0 worst). One weight vector over hashed words and text
shapes is shared by all grades, and ordered thresholds part them:
P(grade > k) = sigmoid(score - threshold[k]). The expected grade ranks texts,
and the probability of the top grade selects them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.words import hash_spans, mix, text_bytes, text_slices, word_spans
from logtally.plans.folder import read_table

BUCKETS = 1 << 18
SHAPES = 64


@dataclass(frozen=True)
class GradeModel:
    """Weights by feature bucket and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def text_features(texts: pa.Array, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct feature buckets of each text, text after text; where each text's begin; each text's number of words.

    Features: the words, their first four and six bytes, the last two bytes of
    words that end in a symbol, and shapes of the whole text (steps of the share
    of distinct words, of words that end in a symbol, and of capital letters).
    With weights, buckets that weigh nothing are left out.
    """
    data, text_bounds = text_bytes(texts)
    starts, ends = word_spans(data, text_bounds)
    bounds = np.searchsorted(starts, text_bounds)
    n = len(bounds) - 1
    if not len(starts):
        return np.zeros(0, dtype=np.int64), np.zeros(n + 1, dtype=np.int64), np.zeros(n, dtype=np.int64)
    # punctuation at a word's end would hide the word
    tail = data[ends - 1]
    stop = np.isin(tail, np.frombuffer(b".,;:?!", dtype=np.uint8)) & (ends - starts > 1)
    inner = ends - stop
    hashes = hash_spans(data, starts, inner)
    text = np.repeat(np.arange(n), np.diff(bounds))
    symbol = (tail < 128) & ~((tail | 32) - 97 < 26) & ~(tail - 48 < 10)
    odd = symbol & ~np.isin(tail, np.frombuffer(b".,", dtype=np.uint8))
    before = data[np.maximum(ends - 2, starts)]
    found = [hashes, mix(tail[odd].astype(np.uint64) << np.uint64(8) | before[odd] | np.uint64(1 << 60))]
    head = np.zeros(len(starts), dtype=np.uint64)
    for i in range(6):
        byte = data[np.minimum(starts + i, inner - 1)].astype(np.uint64)
        byte |= ((byte >= 65) & (byte <= 90)).astype(np.uint64) << np.uint64(5)
        head = head << np.uint64(8) | np.where(starts + i < inner, byte, 0)
        if i in (3, 5):
            found.append(mix(head | np.uint64(i << 56)))
    texts_of = np.concatenate([text, text[odd], text, text])
    buckets = (np.concatenate(found) % np.uint64(BUCKETS - 3 * SHAPES)).astype(np.int64) + 3 * SHAPES
    if weights is not None:
        heavy = weights[buckets] != 0
        texts_of, buckets = texts_of[heavy], buckets[heavy]
    words = np.diff(bounds)
    order = np.sort(text * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
    distinct = np.bincount(order[np.concatenate([[True], order[1:] != order[:-1]])] // BUCKETS, minlength=n)
    capitals = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    some = np.maximum(1, words)
    shares = [distinct / some * np.minimum(1, 0.5 + words / 400), np.bincount(text[odd], minlength=n) / some, np.diff(capitals[text_bounds]) / np.maximum(1, np.diff(text_bounds))]
    filled = np.flatnonzero(words)
    shapes = [filled * BUCKETS + i * SHAPES + np.minimum(SHAPES - 1, (s[filled] * 20).astype(np.int64)) for i, s in enumerate(shares)]
    keys = np.unique(np.concatenate([texts_of * BUCKETS + buckets, *shapes]))
    return keys % BUCKETS, np.searchsorted(keys, np.arange(n + 1) * BUCKETS), words


def features_of(text: Column) -> Column:
    """The distinct feature buckets of a text, as an array."""

    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        parts = [text_features(x) for x in text_slices(texts)]
        return pa.concat_arrays([pa.ListArray.from_arrays(pa.array(b.astype(np.int32)), pa.array(f.astype(np.int32))) for f, b, _ in parts])

    return buckets(text)


def fit_grades(features: list[np.ndarray], grades: np.ndarray, least_texts: int = 5, epochs: int = 200, rate: float = 0.1, sparsity: float = 2e-4) -> GradeModel:
    """Fit shared weights and thresholds by maximum likelihood with an L1 penalty, under which most weights are exactly 0.

    Buckets found in fewer than least_texts texts weigh nothing.
    """
    levels = int(grades.max(initial=0))
    if not levels:
        return GradeModel(np.zeros(BUCKETS, np.float32), np.full(max(1, levels), -30.0))
    flat, owner = np.concatenate(features), np.repeat(np.arange(len(features), dtype=np.int32), [len(x) for x in features])
    used = np.bincount(flat, minlength=BUCKETS)[flat] >= least_texts
    flat, owner = flat[used], owner[used]
    weights, past = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    above = (grades[:, None] > np.arange(levels)).mean(axis=0).clip(0.001, 0.999)
    cuts = -np.log(above / (1 - above))
    past_cuts = np.full(levels, 1e-8)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    rows = np.arange(len(grades))
    for _ in range(epochs):
        score = np.bincount(owner, weights[flat], len(grades))
        tail = np.concatenate([np.ones((len(grades), 1)), sigmoid(score[:, None] - cuts), np.zeros((len(grades), 1))], axis=1)
        likely = np.maximum(tail[rows, grades] - tail[rows, grades + 1], 1e-9)
        slope = tail * (1 - tail)
        low, high = slope[rows, grades] / likely, slope[rows, grades + 1] / likely
        step = np.bincount(flat, (low - high)[owner], BUCKETS) / len(grades)
        past += step**2
        weights += rate * step / np.sqrt(past)
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - rate * sparsity / np.sqrt(past))
        step = np.array([(high[grades == k].sum() - low[grades == k + 1].sum()) / len(grades) for k in range(levels)])
        past_cuts += step**2
        cuts = np.maximum.accumulate(cuts + rate * step / np.sqrt(past_cuts))
    return GradeModel(weights.astype(np.float32), cuts)


def train_grades(docs: DataFrame, graded: DataFrame, most: int = 12_000) -> GradeModel:
    """Fit on about `most` rated documents, picked by hash.

    graded: doc_id, grade (0 worst). Ratings with a null id or grade are left out; of several ratings of a document the lowest counts.
    """
    graded = graded.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    share = min(1.0, most / max(1, graded.count()))
    sample = graded.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * most)
    # the sample has at most 2 * most rows of two numbers
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "grade", features_of(F.col("text")).alias("features"))
    table = rows.toArrow().sort_by("doc_id")
    if not table.num_rows:
        return GradeModel(np.zeros(BUCKETS, np.float32), np.array([-30.0]))
    grades = table["grade"].to_numpy()
    return fit_grades([np.asarray(x.values) for x in table["features"]], grades)


def add_grade(docs: DataFrame, model: GradeModel, text: str = "text") -> DataFrame:
    """docs with expected_grade and top_probability, from the whole text; columns of these names are replaced.

    A null or empty text gets grade 0 and probability 0.
    """

    @F.arrow_udf("expected double, top double")
    def grade(texts: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(texts):
            features, bounds, words = text_features(part, model.weights)
            sums = np.concatenate([[0], np.cumsum(model.weights[features], dtype=np.float64)])
            score = sums[bounds[1:]] - sums[bounds[:-1]]
            tail = 1 / (1 + np.exp(-np.clip(score[:, None] - model.thresholds, -30, 30)))
            tail[words == 0] = 0
            parts.append(pa.StructArray.from_arrays([pa.array(tail.sum(axis=1)), pa.array(tail[:, -1].copy())], ["expected", "top"]))
        return pa.concat_arrays(parts)

    return docs.withColumn("__grade", grade(F.col(text))).withColumns(
        {"expected_grade": F.col("__grade.expected"), "top_probability": F.col("__grade.top")}).drop("__grade")


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings as grades: 0 toxic, 1 of low quality, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def document_quality(spark: SparkSession, data_dir: str, least_probability: float = 0.5) -> DataFrame:
    """Expected grade of every document, the probability of the top grade, and whether the document is selected by it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_grades(docs, graded_labels(read_table(spark, data_dir, "labels")))
    return add_grade(docs, model).select(
        "doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= least_probability).alias("selected"))
