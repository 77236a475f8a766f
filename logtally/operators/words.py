"""Keyed word counting: tokens, per-batch counts, windows and running totals.

Tokens follow one rule everywhere (see ``functions.text.split_words``): the
empty token is a word, case and Unicode matter, nothing is trimmed.
Counting aggregations combine on the map side, so a skewed vocabulary (a
few words making up a large share of tokens) reaches the shuffle as one
partial count per word and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.text import split_words
from logtally.functions.timecodes import bucket_start_millis, epoch_millis, floor_div, millis_to_timestamp


def tokens(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    return lines.select(*keep, F.posexplode(split_words(line_col)).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def interval_start(ts_col: str, width_ms: int):
    """Epoch-aligned interval start of a timestamp column, as a timestamp."""
    return millis_to_timestamp(bucket_start_millis(epoch_millis(ts_col), width_ms))


def batch_counts(toks: DataFrame, ts_col: str = "arrival_ts", width_ms: int = 5_000) -> DataFrame:
    """Per ``width_ms`` interval of ``ts_col``: count of each word in that interval only."""
    return (toks.withColumn("batch_start", interval_start(ts_col, width_ms))
            .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count")))


def preview(counts: DataFrame, n: int = 10, batch_col: str = "batch_start") -> DataFrame:
    """At most ``n`` rows of each batch (the most frequent words first)."""
    w = Window.partitionBy(batch_col).orderBy(F.desc("count"), F.asc("word"))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def drop_blocked(toks: DataFrame, blocked: DataFrame) -> DataFrame:
    """Tokens whose text equals no blocked word (exact comparison).

    Listing a word twice blocks it once. Spark picks the join by the list's size.
    """
    return toks.join(blocked.select(F.col("word")).distinct(), "word", "left_anti")


def totals(toks: DataFrame) -> DataFrame:
    """Running totals: one row per word with its number of tokens."""
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def tumbling_counts(toks: DataFrame, ts_col: str, width_ms: int) -> DataFrame:
    """Word counts in epoch-aligned tumbling windows of ``width_ms`` on ``ts_col``."""
    b = bucket_start_millis(epoch_millis(ts_col), width_ms)
    counts = toks.withColumn("_w", b).groupBy("_w", "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(millis_to_timestamp("_w").alias("window_start"),
                         millis_to_timestamp(F.col("_w") + F.lit(width_ms)).alias("window_end"),
                         "word", "count")


def sliding_counts(toks: DataFrame, ts_col: str, width_ms: int, slide_ms: int) -> DataFrame:
    """Counts in windows of ``width_ms`` sliding by ``slide_ms`` (epoch-aligned).

    Tokens are first counted per (slide bucket, word); only those partial
    counts are fanned out to the width/slide windows containing the bucket.
    """
    if width_ms % slide_ms:
        raise ValueError("window length must be a multiple of the slide")
    per = width_ms // slide_ms
    b = bucket_start_millis(epoch_millis(ts_col), slide_ms)
    part = toks.withColumn("_b", b).groupBy("_b", "word").agg(F.count(F.lit(1)).alias("_n"))
    fanned = part.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(per - 1))))
    start = (F.col("_b") - F.col("_k") * F.lit(slide_ms)).cast("bigint")
    out = fanned.withColumn("_s", start).groupBy("_s", "word").agg(F.sum("_n").cast("bigint").alias("count"))
    return out.select(millis_to_timestamp("_s").alias("window_start"),
                      millis_to_timestamp(F.col("_s") + F.lit(width_ms)).alias("window_end"),
                      "word", "count")


def running_total_per_token(toks: DataFrame, order_ts: str = "arrival_ts",
                            chunk_ms: int = 1_000) -> DataFrame:
    """Each token with its word's total at that token, in (ts, line_id, pos) order.

    A frequent word would put all its tokens in one task under a plain
    ``partition by word`` window. Instead each word's sequence is cut into
    contiguous chunks of ``chunk_ms`` of ``order_ts``: the tokens of each
    chunk are counted (map-side combined), a prefix sum over those per-chunk
    counts gives each chunk's starting total, and tokens are numbered within
    their (word, chunk). Only one chunk's tokens share a task.
    """
    chunked = toks.withColumn("_c", floor_div(epoch_millis(order_ts), chunk_ms))
    per_chunk = chunked.groupBy("word", "_c").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("word").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_chunk.withColumn("_prior", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy("word", "_c").orderBy(order_ts, "line_id", "pos")
    numbered = chunked.join(starts, ["word", "_c"]).withColumn(
        "total", (F.col("_prior") + F.row_number().over(within)).cast("bigint"))
    return numbered.select("line_id", "pos", "word", "total")


def value_counts_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Row counts per ``keys``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
