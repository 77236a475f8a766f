"""Word-count and queue jobs over a data folder holding ``word_lines``,
``blocked_words`` and ``queued_numbers``.

Batches of the line socket are the epoch-aligned 5-second intervals of the
arrival time, so the per-batch reports are keyed aggregations with the
interval start as a key: the same numbers a 5-second micro-batch stream
produces, computed over the whole table in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import words as wd
from logtally.operators.recharge_reports import top_by
from logtally.operators.sketches import heavy_hitters
from logtally.plans.folder import read_table

BATCH_MS = 5_000


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of ``word_lines`` with line id, arrival time and position."""
    return wd.tokens(read_table(spark, data_dir, "word_lines"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every line, split exactly as the counting jobs split."""
    return word_tokens(spark, data_dir).select("line_id", "pos", "word")


def socket_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts within each 5-second arrival interval (nothing carries over)."""
    return wd.batch_counts(word_tokens(spark, data_dir), "arrival_ts", BATCH_MS)


def batch_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of each batch's word counts, the console preview of the stream."""
    return wd.preview(socket_word_count(spark, data_dir), n)


def blacklist_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5-second batch word counts after dropping blocked words."""
    blocked = read_table(spark, data_dir, "blocked_words").select("word").distinct()
    kept = wd.drop_blocked(word_tokens(spark, data_dir), blocked)
    return wd.batch_counts(kept, "arrival_ts", BATCH_MS)


def running_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word with its number of tokens over all lines."""
    return wd.totals(word_tokens(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words, ranked, ties by word text."""
    ranked = top_by(running_word_totals(spark, data_dir), n, [F.desc("total"), F.asc("word")])
    return ranked.select("rank", "word", "total")


def running_total_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token with its word's total at that token in arrival order."""
    return wd.running_total_per_token(word_tokens(spark, data_dir), "arrival_ts")


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in ten-second tumbling windows of arrival time."""
    return wd.tumbling_counts(word_tokens(spark, data_dir), "arrival_ts", 10_000)


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in ten-second windows sliding every two seconds of arrival time."""
    return wd.sliding_counts(word_tokens(spark, data_dir), "arrival_ts", 10_000, 2_000)


def word_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words above 1% of all tokens, estimated within 0.1% from bounded summaries."""
    return heavy_hitters(word_tokens(spark, data_dir), "word", share=0.01, slack=0.001, out_col="word")


def queue_number_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values per 5-second queueing interval; all datasets queued in an
    interval form one batch, repeats kept."""
    q = read_table(spark, data_dir, "queued_numbers")
    tagged = q.withColumn("batch_start", wd.interval_start("queued_at", BATCH_MS))
    return wd.value_counts_by(tagged, ["batch_start", "value"])


def queue_slice_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values per queued dataset, each dataset its own batch."""
    return wd.value_counts_by(read_table(spark, data_dir, "queued_numbers"), ["slice_id", "value"])
