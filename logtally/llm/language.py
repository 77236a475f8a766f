"""Language of each text, read off word labels of a linear-chain conditional random field.

Every word gets a score per language from its affixes, its character n-grams
and a lexicon of frequent words; learned transitions tie neighbouring words
together, and forward-backward gives each word's language probabilities. A text
that switches between languages is thus labelled word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.words import hash_spans, mix, text_bytes, text_slices, word_spans
from logtally.plans.folder import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 16
CHAIN_WORDS = 64


@dataclass(frozen=True)
class LanguageModel:
    """Feature weights per language, transitions between neighbouring words and the lexicon's word hashes."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the given words, word after word, and where each word's features start."""
    lower = data.astype(np.uint64) | (((data >= 65) & (data <= 90)).astype(np.uint64) << np.uint64(5))
    sizes = ends - starts
    chars = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    last = np.repeat(ends, sizes)
    padded = np.concatenate([lower, np.zeros(3, dtype=np.uint64)])
    pair = np.where(chars + 1 < last, padded[chars] << np.uint64(8) | padded[chars + 1], 0)
    triple = np.where(chars + 2 < last, pair << np.uint64(8) | padded[chars + 2], 0)
    affixes = []
    for n in (1, 2, 3):
        head, tail = np.zeros(len(starts), dtype=np.uint64), np.zeros(len(starts), dtype=np.uint64)
        for i in range(n):
            head = head << np.uint64(8) | padded[np.minimum(starts + i, ends - 1)]
            tail = tail << np.uint64(8) | padded[np.maximum(ends - n + i, starts)]
        affixes += [head | np.uint64(n << 32), tail | np.uint64(n + 4 << 32)]
    known = np.zeros(len(hashes), dtype=np.uint64)
    if len(lexicon):
        at = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
        known = np.where(lexicon[at] == hashes, hashes, 0)
    per_word = np.stack([*affixes, known], axis=1)
    counts = 2 * sizes + per_word.shape[1]
    bounds = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(bounds[-1], dtype=np.uint64)
    for i in range(per_word.shape[1]):
        out[bounds[:-1] + i] = per_word[:, i]
    at = np.repeat(bounds[:-1] + per_word.shape[1] - 2 * np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + 2 * np.arange(len(chars))
    out[at], out[at + 1] = pair | np.uint64(9 << 32), triple | np.uint64(10 << 32)
    return (mix(out) % np.uint64(BUCKETS)).astype(np.int32), bounds


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label probabilities, expected transitions and log normalisers of many chains at once.

    scores: (steps, chains, labels), with the chains in order of falling length.
    """
    steps, chains, labels = scores.shape
    step = np.exp(transitions - transitions.max()).astype(np.float32)
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(steps + 1)]
    forward, backward = np.zeros_like(emit), np.ones_like(emit)
    for t in range(steps):
        n = active[t]
        a = emit[t, :n] if t == 0 else (forward[t - 1, :n] @ step) * emit[t, :n]
        forward[t, :n] = a / a.sum(axis=1, keepdims=True)
    pairs = np.zeros((labels, labels))
    for t in range(steps - 2, -1, -1):
        n = active[t + 1]
        ahead = emit[t + 1, :n] * backward[t + 1, :n]
        b = ahead @ step.T
        total = (forward[t, :n] * b).sum(axis=1, keepdims=True)
        pairs += step * ((forward[t, :n] / total).T @ ahead)
        backward[t, :n] = b / b.max(axis=1, keepdims=True)
    marginal = forward * backward
    return marginal / np.maximum(marginal.sum(axis=2, keepdims=True), 1e-30), pairs, np.array(active)


def _chains(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's words into chains of at most CHAIN_WORDS words: firsts and lengths, longest first."""
    pieces = -(-np.diff(bounds) // CHAIN_WORDS)
    text = np.repeat(np.arange(len(pieces)), pieces)
    first = bounds[text] + CHAIN_WORDS * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    length = np.minimum(CHAIN_WORDS, bounds[text + 1] - first)
    order = np.argsort(-length, kind="stable")
    return first[order], length[order]


def label_words(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for each word of the texts, and where each text's words start.

    Long texts are labelled in chains of CHAIN_WORDS words side by side, then once more with
    what the ends of the neighbouring chains say, so each word is read with at least CHAIN_WORDS words
    on either side.
    """
    data, text_bounds = text_bytes(texts)
    starts, ends = word_spans(data, text_bounds)
    bounds = np.searchsorted(starts, text_bounds)
    if not len(starts):
        return np.zeros((0, len(model.languages)), dtype=np.float32), bounds
    hashes, example, word = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    features, rows = word_features(data, starts[example], ends[example], hashes, model.lexicon)
    emissions = np.add.reduceat(model.weights[features], rows[:-1], axis=0)
    first, length = _chains(bounds)
    at = np.minimum(first[None, :] + np.arange(length[0])[:, None], len(starts) - 1)
    inside = np.arange(length[0])[:, None] < length[None, :]
    scores, out = emissions[word], np.empty((len(starts), len(model.languages)), dtype=np.float32)
    out[at[inside]] = forward_backward(scores[at], length, model.transitions)[0][inside]
    cuts = first[~np.isin(first, bounds)]
    if len(cuts):
        step = np.exp(model.transitions - model.transitions.max())
        before, after = out[cuts - 1] @ step, out[cuts] @ step.T
        scores[cuts] += np.log(np.maximum(before, 1e-30))
        scores[cuts - 1] += np.log(np.maximum(after, 1e-30))
        out[at[inside]] = forward_backward(scores[at], length, model.transitions)[0][inside]
    return out, bounds


def fit_language_model(passages: dict[str, list[str]], chains: int = 3000, switch: float = 0.05, lexicon_words: int = 300, epochs: int = 40, seed: int = 1) -> LanguageModel:
    """Fit the field to chains of words that switch between passages of known languages.

    Each chain takes runs of words from passages; after a word, another language
    follows with probability switch, so transitions are learned from mixed text.
    """
    languages = tuple(sorted(passages))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0)), np.zeros(0, np.uint64))
    texts = pa.array([" ".join(passages[x]) for x in languages], type=pa.large_string())
    data, text_bounds = text_bytes(texts)
    starts, ends = word_spans(data, text_bounds)
    bounds = np.searchsorted(starts, text_bounds)
    all_hashes = hash_spans(data, starts, ends)
    hashes, example, word, counts = np.unique(all_hashes, return_index=True, return_inverse=True, return_counts=True)
    frequent = [hashes[np.argsort(-np.bincount(word[a:b], minlength=len(hashes)), kind="stable")[:lexicon_words]] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    lexicon = np.unique(np.concatenate(frequent))
    features, rows = word_features(data, starts[example], ends[example], hashes, lexicon)
    k, rng = len(languages), np.random.default_rng(seed)
    present = np.flatnonzero(np.diff(bounds))
    label = np.empty((CHAIN_WORDS, chains), dtype=np.int64)
    at = np.empty_like(label)
    for t in range(CHAIN_WORDS):
        jump = np.ones(chains, bool) if t == 0 else rng.random(chains) < switch
        fresh = rng.choice(present, chains)
        label[t] = np.where(jump, fresh, label[t - 1] if t else 0)
        low, high = bounds[label[t]], bounds[label[t] + 1]
        anywhere = low + (rng.random(chains) * (high - low)).astype(np.int64)
        at[t] = np.where(jump, anywhere, (at[t - 1] + 1 if t else 0))
        at[t] = np.where(at[t] >= high, low, at[t])
    seen = word[at]
    gold = np.eye(k, dtype=np.float32)[label]
    gold_pairs = np.zeros((k, k))
    np.add.at(gold_pairs, (label[:-1].ravel(), label[1:].ravel()), 1)
    weights, transitions = np.zeros((BUCKETS, k), np.float32), np.zeros((k, k))
    past, past_pairs = np.full_like(weights, 1e-6), np.full((k, k), 1e-6)
    owner, lengths = np.repeat(np.arange(len(hashes)), np.diff(rows)), np.full(chains, CHAIN_WORDS)
    for _ in range(epochs):
        emissions = np.add.reduceat(weights[features], rows[:-1], axis=0)
        marginal, pairs, _ = forward_backward(emissions[seen], lengths, transitions)
        miss = (gold - marginal).reshape(-1, k)
        by_word = np.stack([np.bincount(seen.ravel(), miss[:, j], len(hashes)) for j in range(k)], axis=1)
        step = np.stack([np.bincount(features, by_word[owner, j], BUCKETS) for j in range(k)], axis=1) / seen.size - 1e-7 * weights
        past += step**2
        weights += (0.1 * step / np.sqrt(past)).astype(np.float32)
        step = (gold_pairs - pairs) / seen.size
        past_pairs += step**2
        transitions += 0.1 * step / np.sqrt(past_pairs)
    return LanguageModel(languages, weights, transitions, lexicon)


def sample_passages(labelled: DataFrame, text: str = "text", language: str = "lang", most: int = 400, chars: int = 2000) -> dict[str, list[str]]:
    """At most `most` passages of at most `chars` characters of every language label, from places all over the texts."""
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).rlike("\\p{L}")).select(
        F.col(language).alias("language"), F.col(text).alias("text"), F.xxhash64(text).alias("at"))
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().orderBy(F.desc("count"), "language").collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, 1.5 * most / n))])
    start = F.pmod(F.shiftright("at", 20), F.greatest(F.lit(1), F.length("text") - chars)) + 1
    picked = rows.where(F.pmod("at", F.lit(1 << 20)) < share[F.col("language")] * (1 << 20)).select(
        "language", "at", F.substring("text", start.cast("int"), F.lit(chars)).alias("text"))
    out: dict[str, list[str]] = {name: [] for name in sizes}
    for row in picked.orderBy("at", "text").limit(2 * most * len(sizes)).collect():
        if len(out[row["language"]]) < most:
            out[row["language"]].append(row["text"])
    return {k: v for k, v in out.items() if v}


def language_of(text: Column, model: LanguageModel) -> Column:
    """struct(language, score, certainty, words): the language most words are in, and its mean probability over them.

    certainty: the mean over words of the probability of each word's own likeliest
    language, which is high for clear texts in several languages too. The language
    is `und` with score and certainty 0 if the text is null or holds no letter, or if the model knows no language.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(0.0).alias("certainty"), F.lit(0).cast("long").alias("words"))
    if not model.languages:
        return unknown

    @F.arrow_udf("language string, score double, certainty double, words long")
    def predict(texts: pa.Array) -> pa.Array:
        parts, names = [], np.array(model.languages, dtype=object)
        for part in text_slices(texts):
            marginal, words = label_words(model, part)
            sums = np.concatenate([np.zeros((1, len(names))), np.cumsum(marginal, axis=0, dtype=np.float64)])
            mean = (sums[words[1:]] - sums[words[:-1]]) / np.maximum(1, np.diff(words))[:, None]
            best = mean.argmax(axis=1)
            score = np.clip(mean[np.arange(len(best)), best], 0, 1)
            clear = np.concatenate([[0.0], np.cumsum(marginal.max(axis=1), dtype=np.float64)])
            certainty = np.clip((clear[words[1:]] - clear[words[:-1]]) / np.maximum(1, np.diff(words)), 0, 1)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(score), pa.array(certainty), pa.array(np.diff(words))], ["language", "score", "certainty", "words"]))
        return pa.concat_arrays(parts)

    return F.when(F.coalesce(F.col("__letters"), F.lit(False)), predict(text)).otherwise(unknown)


def add_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """docs with lang_pred, lang_score and lang_certainty; columns of these names are replaced. Rows are kept as they are, repeated ones too."""
    found = docs.withColumn("__letters", F.col(text).rlike("\\p{L}")).withColumn("__found", language_of(F.col(text), model))
    return found.withColumns({"lang_pred": F.col("__found.language"), "lang_score": F.col("__found.score"), "lang_certainty": F.col("__found.certainty")}).drop("__found", "__letters")


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the share of rows set aside from learning: crc32 of the key's text, modulo parts, is part."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(sample_passages(docs.where(~held_out("doc_id", 4, 2))))
    return add_language(docs.drop("lang"), model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
