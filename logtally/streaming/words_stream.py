"""Streaming word counts over line sources.

* per-batch counts (socket, folder or user-defined source): tokens of each
  micro-batch counted in ``foreachBatch`` and appended per batch id, with a
  console preview of each batch;
* running totals: a streaming aggregation in complete mode, restored from
  the checkpoint after a restart;
* running total per token: each batch numbers its tokens and adds the stored
  totals of the batches before it;
* event-time windows: tumbling or sliding windows with an opt-in watermark;
* frequent words from a summary of bounded size, however long the stream runs.
"""

from __future__ import annotations

from math import gcd

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.operators import sketches as sk
from logtally.operators import words as wd
from logtally.sinks import tables
from logtally.sinks.console import print_preview
from logtally.sinks.groups import read_groups, replace_groups
from logtally.streaming.common import Trigger


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP text socket (no replay: for demos and debugging)."""
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .load().select(F.col("value").alias("line"), F.current_timestamp().alias("arrival_ts")))


def folder_lines(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Lines of text files added to ``folder``; each trigger takes the next
    unprocessed files (remembered in the checkpoint across restarts).

    Lines end at ``\\n`` only, so carriage returns stay part of the line.
    ``source_file`` names the file each line came from.
    """
    return (spark.readStream.format("text").option("lineSep", "\n")
            .option("recursiveFileLookup", "true")  # files in subfolders; no partition inference
            .option("maxFilesPerTrigger", str(files_per_trigger))
            .load(folder)
            .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file")))


def file_interval_start(path_col: str = "source_file"):
    """Interval start encoded in a file path as ``batch_start_ms=<epoch ms>``."""
    ms = F.regexp_extract(F.col(path_col), r"batch_start_ms=(-?[0-9]+)", 1).try_cast("bigint")
    return F.timestamp_millis(ms)


def start_folder_counts(spark: SparkSession, folder: str, out_root: str, checkpoint: str,
                        trigger: Trigger = Trigger(interval="5 seconds"),
                        files_per_trigger: int = 1) -> StreamingQuery:
    """Word counts per new file of ``folder``, each file its own batch.

    Files carry their interval start in the path (``batch_start_ms=<ms>``)
    and counts are keyed by it, so taking several files per trigger (to catch
    up on a backlog) gives the same rows. Files already processed are
    skipped, also after a restart.
    """
    lines = folder_lines(spark, folder, files_per_trigger=files_per_trigger).withColumn(
        "batch_start", file_interval_start())
    return start_batch_counts(lines.select("batch_start", "line"), out_root, checkpoint,
                              ["batch_start"], trigger)


def topic_lines(records: DataFrame) -> DataFrame:
    """Text lines from topic records: the UTF-8 payload of each message."""
    return records.select(F.make_valid_utf8(F.col("value").cast("string")).alias("line"))


def count_batch(batch: DataFrame, batch_id: int, out_root: str, key_cols: list[str],
                blocked: DataFrame | None = None, preview_rows: int = 10, show: bool = False) -> None:
    """Count one micro-batch's tokens per ``key_cols`` + word and append them."""
    toks = wd.tokens(batch, keep=key_cols)
    if blocked is not None:
        toks = wd.drop_blocked(toks, blocked)
    counts = toks.groupBy(*key_cols, "word").agg(F.count(F.lit(1)).alias("count")).persist()
    try:
        tables.write_batch(counts, out_root, batch_id)
        if show:
            print_preview(counts, preview_rows, header=f"batch {batch_id}")
    finally:
        counts.unpersist()


def start_batch_counts(lines: DataFrame, out_root: str, checkpoint: str, key_cols: list[str],
                       trigger: Trigger = Trigger(interval="5 seconds"),
                       blocked: DataFrame | None = None, show: bool = False) -> StreamingQuery:
    """Per-batch word counts (nothing carries over), appended per batch id.

    ``blocked`` words are de-duplicated and size-checked once at start (a
    proven-small list is broadcast to every batch's join).
    """
    if blocked is not None:
        blocked = blocked.select("word").distinct().cache()
    writer = (lines.writeStream
              .foreachBatch(lambda df, bid: count_batch(df, bid, out_root, key_cols, blocked, show=show))
              .option("checkpointLocation", checkpoint))
    return trigger.apply(writer).start()


def start_running_totals(lines: DataFrame, out_root: str, checkpoint: str,
                         trigger: Trigger = Trigger(interval="2 seconds")) -> StreamingQuery:
    """Running totals; after every batch every word seen so far is published."""
    totals = wd.totals(wd.tokens(lines, keep=[]))
    writer = (totals.writeStream.outputMode("complete")
              .foreachBatch(lambda df, bid: tables.replace_snapshot(df, out_root, bid))
              .option("checkpointLocation", checkpoint))
    return trigger.apply(writer).start()


def start_heavy_hitters(lines: DataFrame, out_root: str, checkpoint: str,
                        trigger: Trigger = Trigger(interval="5 seconds"), slack: float = 0.001) -> StreamingQuery:
    """Keep a summary of all words seen so far, of at most 2 / slack counters.

    Each batch's summary is merged with the newest one before it and written as
    a new version, so a replayed batch changes nothing.
    """
    k = sk.counters_for(slack)

    def run(df: DataFrame, bid: int) -> None:
        parts = sk.misra_gries(wd.tokens(df, keep=[]), "word", k)
        earlier = tables.read_version(df.sparkSession, out_root, before=bid)
        parts = (parts if earlier is None else parts.unionByName(earlier)).persist()
        try:
            tables.write_version(sk.merge_summaries(parts, k), out_root, bid)
        finally:
            parts.unpersist()
    writer = lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def read_heavy_hitters(spark: SparkSession, out_root: str, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Words that make up at least ``share`` of all tokens so far; ``slack`` is the one the stream was started with."""
    summary = tables.read_version(spark, out_root)
    if summary is None:
        summary = spark.createDataFrame([], sk.SUMMARY_SCHEMA)
    return sk.frequent_items(summary, share, slack, out_col="word")


TOTALS = "word string, total long"
TOTAL_BUCKETS = 64


def _add_totals(held: DataFrame, counts: DataFrame) -> DataFrame:
    both = held.select("word", "total", "bucket").unionByName(counts.select("word", "total", "bucket"))
    return both.groupBy("word", "bucket").agg(F.sum("total").alias("total"))


def start_per_token_totals(lines: DataFrame, out_root: str, checkpoint: str,
                           trigger: Trigger = Trigger(interval="2 seconds")) -> StreamingQuery:
    """Each incoming token with its word's updated running total.

    Within a batch, tokens are numbered in (arrival_ts, line_id, pos) order;
    words without new tokens emit nothing. A batch numbers its tokens in chunks, so that a word
    which makes up most of them is spread over tasks, and adds each word's total of
    the batches before it. Totals are kept by bucket of words under ``<out_root>_totals``.
    """
    def number(batch: DataFrame, batch_id: int) -> None:
        spark, root = batch.sparkSession, f"{out_root}_totals"
        toks = wd.tokens(batch, keep=["line_id", "arrival_ts"])
        before = read_groups(spark, root, TOTALS, "bucket", before=batch_id).select("word", F.col("total").alias("before"))
        numbered = wd.running_total_per_token(toks).join(before, "word", "left")
        tables.write_batch(numbered.select("line_id", "pos", "word", (F.col("total") + F.coalesce("before", F.lit(0))).alias("total")), out_root, batch_id)
        counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
        bucket = F.pmod(F.xxhash64("word"), F.lit(TOTAL_BUCKETS)).cast("string")
        replace_groups(counts.withColumn("bucket", bucket), root, batch_id, "bucket", _add_totals)

    return trigger.apply(lines.writeStream.foreachBatch(number).option("checkpointLocation", checkpoint)).start()


def windowed_counts(lines: DataFrame, length: str, slide: str | None = None,
                    ts_col: str = "arrival_ts", watermark: str | None = None) -> DataFrame:
    """Word counts per event-time window (tumbling, or sliding with ``slide``).

    Sliding windows with a watermark are counted in two steps: tokens per short
    bucket first, then buckets per window, so that only counts are copied into
    the windows they fall in. Such a stream can be written in append mode alone.
    Without a watermark, which suits complete mode, Spark allows one aggregation
    and each token is copied.
    """
    toks = wd.tokens(lines, keep=[ts_col])
    if watermark:
        toks = toks.withWatermark(ts_col, watermark)
    if slide and watermark:
        buckets = toks.groupBy(F.window(ts_col, _common_step(length, slide)).alias("bucket"), "word").agg(F.count(F.lit(1)).alias("n"))
        counts = buckets.groupBy(F.window(F.window_time("bucket"), length, slide).alias("w"), "word").agg(F.sum("n").alias("count"))
    else:
        w = F.window(ts_col, length, slide) if slide else F.window(ts_col, length)
        counts = toks.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def _common_step(length: str, slide: str) -> str:
    """The longest bucket that fits a whole number of times into a window and into its step."""
    return f"{gcd(*(pd.Timedelta(x) // pd.Timedelta('1us') for x in (length, slide)))} microseconds"
