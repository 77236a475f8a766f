"""Near-duplicate documents by min-max hashing of word shingles, confirmed on whole shingle sets.

1. Each text becomes its set of distinct 5-word shingles. Texts with equal sets
   form a class, represented by its smallest doc_id.
2. Under each permutation both the smallest and the largest hash of a set are
   kept, which gives two signature values for one hash evaluation. Bands of
   these values put alike classes into common buckets; buckets that share a
   class form a family.
3. Inside a family intersections are computed exactly from whole sets, in tasks of
   bounded size. Only links that meet the threshold count. A large family is dealt
   into blocks twice, which joins most near copies of one text in work proportional to their number;
   after that only classes that are not joined yet are compared with all others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.components import connected_components
from logtally.llm.words import mix, text_slices, word_hashes
from logtally.plans.folder import read_table

SHINGLE_WORDS = 5
BAND_VALUES = 5
#: A lone pair that just meets the threshold shares no band, and is missed, at most this often.
MISS_RATE = 1e-5
BLOCK_CLASSES, BLOCK_SHINGLES = 1000, 2_000_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, text after text, and where each text's begin.

    A text of one to four words has its whole sequence as its one shingle; a text without words has none.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros(len(words), dtype=np.uint64)
    left = bounds[1:][text] - np.arange(len(words)) if len(words) else np.zeros(0, dtype=np.int64)
    for i in range(SHINGLE_WORDS):
        if i < len(words):
            part = (words[i:] ^ np.uint64(i + 1)) * np.uint64(0x9E3779B97F4A7C15 + 2 * i)
            total[: len(part)] += np.where(left[: len(part)] > i, part, np.uint64(0))
        # all sums take every round, wherever in the run the text stands
        total = mix(total)
    whole = (left >= SHINGLE_WORDS) | (np.arange(len(words)) == bounds[:-1][text] if len(words) else False)
    total, text = total[whole], text[whole]
    firsts = np.searchsorted(text, np.arange(len(counts) + 1))
    sets = [np.unique(total[a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
    return (np.concatenate(sets) if sets else total), np.concatenate([[0], np.cumsum([len(x) for x in sets], dtype=np.int64)])


def bands_for(percent: int) -> int:
    """How many bands keep the miss rate for pairs whose similarity is percent / 100; an even number, as values come in pairs."""
    shared = (percent / 100) ** BAND_VALUES
    return 2 if shared >= 1 else 2 * math.ceil(math.log(MISS_RATE) / math.log1p(-shared) / 2)


def band_keys(sets: np.ndarray, bounds: np.ndarray, bands: int) -> np.ndarray:
    """The bands of each set's min-max signature, one hash per band. No set may be empty."""
    permutations = bands * BAND_VALUES // 2
    values = np.empty((len(bounds) - 1, 2, permutations), dtype=np.uint64)
    for i in range(permutations):
        moved = sets * mix(np.array([2 * i + 1], dtype=np.uint64)) | np.uint64(0)
        moved ^= moved >> np.uint64(32)
        moved *= np.uint64(0xD6E8FEB86659FD93)
        values[:, 0, i] = np.minimum.reduceat(moved, bounds[:-1])
        values[:, 1, i] = np.maximum.reduceat(moved, bounds[:-1])
    banded = values.reshape(len(values), bands, BAND_VALUES)
    keys = np.zeros((len(values), bands), dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
    for i in range(BAND_VALUES):
        keys = mix(keys + banded[:, :, i])
    return keys


def signatures(texts: pa.Array, bands: int) -> pa.Array:
    """Size and 128-bit fingerprint of a text's shingle set, and its bands (null for an empty set)."""
    parts = []
    for part in text_slices(texts):
        sets, bounds = shingle_sets(part)
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        prints = np.zeros((2, len(sizes)), dtype=np.uint64)
        keys = np.zeros((0, bands), dtype=np.uint64)
        if len(full):
            firsts = np.append(bounds[full], bounds[-1])
            for i in (0, 1):
                prints[i, full] = np.add.reduceat(mix(sets + np.uint64(i + 1)), firsts[:-1])
            keys = band_keys(sets, firsts, bands)
        offsets = np.concatenate([[0], np.cumsum(sizes > 0)]) * bands
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(keys.ravel().view(np.int64)))
        parts.append(pa.StructArray.from_arrays([pa.array(sizes), *(pa.array(x.view(np.int64)) for x in prints), lists], ["size", "a", "b", "bands"]))
    return pa.concat_arrays(parts)


def packed_sets(texts: pa.Array) -> pa.Array:
    """A text's sorted shingle hashes as bytes."""
    parts = []
    for part in text_slices(texts):
        sets, bounds = shingle_sets(part)
        parts.append(pa.array([sets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()))
    return pa.concat_arrays(parts)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index of a set it is linked to, over any number of links.

    Two sets are linked if 100 * intersection >= percent * union.
    """
    n, sizes = len(sets), np.array([len(x) for x in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = uses[column] > 1
    numbers = np.cumsum(uses > 1) - 1
    row, column = row[shared], numbers[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), dtype=np.float32)
    width = 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (begin, begin + width))
        member = np.zeros((n, width), dtype=np.float32)
        member[row[a:b], column[a:b] - begin] = 1
        common += member @ member.T
    common = common.astype(np.int64)
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    near[np.arange(n), np.arange(n)] = True
    label = np.arange(n)
    while True:
        least = np.where(near, label[None, :], n).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _blocks() -> Column:
    """How many blocks of bounded size the classes of a group fill."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("size") / BLOCK_SHINGLES))


def _apart(members: DataFrame, joined: DataFrame) -> DataFrame:
    """class, task: every two classes of a family that are not joined yet meet in a task.

    members: class, component, size. joined: node, component, as found so far.
    A joined part that fills several blocks is a pile of its own, whose blocks never meet
    each other; all smaller parts of a family make up one pile, compared with itself too.
    """
    parts = members.join(joined.select("node", F.col("component").alias("part")), F.col("class") == F.col("node"), "left").select(
        "class", "component", "size", F.coalesce("part", "class").alias("part"))
    whole = parts.groupBy("component", "part").agg((_blocks() > 1).alias("whole"))
    pile = F.struct("whole", F.when(F.col("whole"), F.col("part")).otherwise(0).alias("part"))
    piled = parts.join(whole, ["component", "part"]).select("class", "component", "size", pile.alias("pile"))
    piles = piled.groupBy("component", "pile").agg(_blocks().alias("blocks"))
    one, two = (piles.select("component", F.col("pile").alias(x), F.col("blocks").alias(f"{x}_blocks")) for x in ("one", "two"))
    met = one.join(two, "component").where("one < two or (one = two and not one.whole)")
    for x in ("one", "two"):
        met = met.withColumn(f"{x}_block", F.explode(F.sequence(F.lit(0), F.col(f"{x}_blocks") - 1)))
    met = met.where("one < two or one_block <= two_block").withColumn("task", F.xxhash64("component", "one", "one_block", "two", "two_block"))
    sides = [met.select("component", F.col(x).alias("pile"), F.col(f"{x}_block").alias("block"), "task") for x in ("one", "two")]
    blocked = piled.join(piles, ["component", "pile"]).withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
    return blocked.join(sides[0].union(sides[1]).distinct(), ["component", "pile", "block"]).select("class", "task")


def near_duplicates(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id, kept for each row of docs.

    Documents are linked if 100 * intersection >= percent * union of their
    shingle sets; component_id is the smallest id reachable over links. Null and
    empty texts, and texts of separators only, have no shingles and are linked
    with nothing. Rows that repeat an id are one document. A row without an id
    has no component and is kept.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    bands = bands_for(percent)

    @F.arrow_udf("size long, a long, b long, bands array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        return signatures(texts, bands)

    signed = rows.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*").checkpoint()
    classes = signed.where("size > 0 and doc_id is not null").groupBy("size", "a", "b").agg(F.min("doc_id").alias("class"), F.any_value("bands").alias("bands"))
    banded = classes.select("class", "size", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("class").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    families = connected_components(banded.join(leaders, "band").where("class > leader").select("class", "leader"))
    members = families.join(classes.select("class", "size"), F.col("node") == F.col("class")).select("class", "component", "size").checkpoint()

    def links(group: pa.Table) -> pa.Table:
        ids, first = np.unique(group["class"].to_numpy(), return_index=True)
        sets = [np.frombuffer(group["shingles"][int(i)].as_buffer(), dtype=np.uint64) for i in first]
        least = linked(sets, percent)
        apart = least != np.arange(len(ids))
        return pa.table({"class": ids[apart], "least": ids[least[apart]]})

    def compare(dealt: DataFrame) -> DataFrame:
        """Links between the classes that have a task in common."""
        wanted = rows.join(dealt.select(F.col("class").alias("doc_id")), "doc_id", "left_semi")
        sets = wanted.select("doc_id", F.arrow_udf(packed_sets, "binary")("text").alias("shingles"))
        return dealt.join(sets, F.col("class") == F.col("doc_id")).select("class", "shingles", "task").groupBy("task").applyInArrow(links, "class long, least long")

    placed = members.join(members.groupBy("component").agg(_blocks().alias("blocks")), "component")
    deal = lambda i: F.xxhash64("component", F.pmod(F.xxhash64("class", F.lit(i)), "blocks")).alias("task")
    edges = compare(placed.select("class", deal(0)))
    large = placed.where("blocks > 1")
    if not large.isEmpty():
        edges = edges.union(compare(large.select("class", deal(1)))).checkpoint()
        edges = edges.union(compare(_apart(large, connected_components(edges))))
    found = connected_components(edges)
    resolved = classes.select("size", "a", "b", "class").join(found, F.col("class") == F.col("node"), "left").select(
        "size", "a", "b", F.coalesce("component", "class").alias("component"))
    return signed.drop("bands").join(resolved, ["size", "a", "b"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the one of smallest doc_id kept in each."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
