"""Fingerprints of documents from what follows their common words.

Common words such as "the" or "der" stand everywhere in running prose, but seldom in menus,
link lists and other boilerplate. Each of them anchors a signature: the word itself and the next
content words after it. A fingerprint is the set of a text's signatures, so
texts with the same prose have like fingerprints whatever surrounds it.

Likeness is the Jaccard similarity of two sets. Sets are told apart by length first: sizes fall
into partitions that grow by a constant factor, and sets from partitions that do not touch
are too unlike to be read at all.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.words import mix, text_slices, word_hashes

#: Frequent words of English, French, German and Spanish that open signatures.
COMMON_WORDS = (
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was were which with you "
    "au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qui que sa se ses son sont sur un une vous "
    "als am auch auf aus bei das dem den der des die durch ein eine einem einen einer er es für hat ich im in ist mit nach nicht sich sie sind so und von war wie wird zu zum zur "
    "al como con de del el en es esta está la las lo los más no o para pero por que se ser sin su sus un una y ya"
)
CHAIN_WORDS = 2
HEX_DIGITS = 8
LEAST_LIKENESS = 0.01


@cache
def _common() -> np.ndarray:
    return np.unique(word_hashes(pa.array([COMMON_WORDS]))[0])


def signature_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 32-bit signatures of each text, text after text, and where each text's begin.

    In a text without any common word, every word opens a signature. A chain ends with its text.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    anchor = np.isin(words, _common())
    content = np.append(np.flatnonzero(~anchor), np.full(CHAIN_WORDS, len(words)))
    anchor |= (np.bincount(text[anchor], minlength=len(counts)) == 0)[text]
    opens = np.flatnonzero(anchor)
    value, text = mix(words[opens]), text[opens]
    following = np.searchsorted(content, opens, side="right")
    padded, ends = np.append(words, np.uint64(0)), bounds[1:][text]
    for i in range(CHAIN_WORDS):
        at = content[np.minimum(following + i, len(content) - 1)]
        value = mix(value + np.where(at < ends, padded[at], np.uint64(i + 1)))
    pairs = np.unique(text.astype(np.uint64) << np.uint64(32) | value >> np.uint64(32))
    return pairs.astype(np.uint32), np.searchsorted(pairs, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(32))


def _fingerprints(texts: pa.Array) -> pa.Array:
    made = []
    for part in text_slices(texts):
        sets, bounds = signature_sets(part)
        digits = sets.astype(">u4").tobytes().hex()
        made += [digits[HEX_DIGITS * a : HEX_DIGITS * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    return pa.array(made, pa.string())


def fingerprint(text: Column) -> Column:
    """A text's signatures in ascending order, eight hexadecimal digits each. Null and empty texts have none."""
    return F.arrow_udf(_fingerprints, "string")(text)


def _keys(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All signatures, led by the number of their row, and each row's count."""
    values = prints.fill_null("").to_pylist()
    sizes = np.array([len(x) // HEX_DIGITS for x in values], dtype=np.int64)
    sets = np.frombuffer(bytes.fromhex("".join(values)), dtype=">u4").astype(np.uint64)
    return np.repeat(np.arange(len(values), dtype=np.uint64), sizes) << np.uint64(32) | sets, sizes


def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Shared signatures over all signatures of each pair of fingerprints, or null if either is null."""
    (a, size_a), (b, size_b) = _keys(left), _keys(right)
    place = np.searchsorted(b, a)
    shared = a[(place < len(b)) & (np.append(b, np.uint64(0))[place] == a)]
    common = np.bincount((shared >> np.uint64(32)).astype(np.int64), minlength=len(size_a))
    missing = left.is_null().to_numpy(zero_copy_only=False) | right.is_null().to_numpy(zero_copy_only=False)
    return pa.array(common / np.maximum(size_a + size_b - common, 1), mask=missing)


def likeness(left: Column, right: Column, least: float = LEAST_LIKENESS) -> Column:
    """How alike two fingerprints are, from 0 to 1; anything below `least` counts as 0.

    Equal fingerprints, two empty ones too, are alike by 1. A pair is read only if it can reach `least`:
    its sets must be of one partition of lengths or of neighbouring ones, and the
    smaller set must hold enough of the larger.
    """
    sizes = [F.length(x) / HEX_DIGITS for x in (left, right)]
    parts = [F.floor(F.log(F.greatest(x, F.lit(1.0))) / float(-np.log(least))) for x in sizes]
    near = (F.abs(parts[0] - parts[1]) <= 1) & (F.least(*sizes) >= least * F.greatest(*sizes)) & (left != right)
    found = F.arrow_udf(jaccard, "double")(F.when(near, left), F.when(near, right))
    return F.when(left == right, 1.0).when(found >= least, found).otherwise(0.0)


def document_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with the columns fingerprint and n_signatures in place of any of these names."""
    return docs.withColumn("fingerprint", fingerprint(F.col(text))).withColumn("n_signatures", F.length("fingerprint") / HEX_DIGITS)
