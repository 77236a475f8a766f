"""Streaming jobs run over stored tables until caught up.

Each function replays a table of the data folder through the streaming job
(checkpoint and outputs in a fresh folder under the shared root), waits
until every available record is processed, and returns the job's final
output table. The results equal the batch reports in ``plans.words`` and
``plans.clicks``, whatever the micro-batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.words import interval_start
from logtally.plans.folder import read_table, table_path
from logtally.schemas import QUEUED_NUMBERS, TOPIC_RECORD, WORD_LINES
from logtally.session import run_folder
from logtally.sinks import tables
from logtally.sources import replay
from logtally.sources.stored import FILES_PER_TRIGGER, stream_table
from logtally.streaming import batches, clicks_stream, words_stream
from logtally.streaming.common import Trigger, run_to_end


def _stored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "word_lines"), WORD_LINES)


def _last_version(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest version of a job's output; no rows if there was nothing to read."""
    found = tables.read_version(spark, root)
    return spark.createDataFrame([], schema) if found is None else found


def custom_source_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch word counts over the user-defined ``line_replay`` source."""
    replay.register(spark)
    work = run_folder(spark, "custom_source_word_count")
    replay.index_lines(spark, table_path(data_dir, "word_lines"), f"{work}/index")
    lines = spark.readStream.format("line_replay").option("index", f"{work}/index").option("intervalMs", "5000").load()
    tagged = lines.withColumn("batch_start", interval_start("arrival_ts", 5000))
    q = words_stream.start_batch_counts(tagged, f"{work}/out", f"{work}/checkpoint", ["batch_start"],
                                        Trigger(interval="1 second"))
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return tables.read_batches(spark, f"{work}/out", "batch_start timestamp, word string, count long").select(
        "batch_start", "word", "count")


def running_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word totals kept as streaming state; the last published table."""
    work = run_folder(spark, "running_word_totals")
    q = words_stream.start_running_totals(_stored_lines(spark, data_dir), f"{work}/out",
                                          f"{work}/checkpoint", Trigger(available_now=True))
    run_to_end(q)
    return _last_version(spark, f"{work}/out", "word string, total long").select("word", "total")


def running_total_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token with its word's running total, from the stateful stream."""
    work = run_folder(spark, "running_total_per_record")
    q = words_stream.start_per_token_totals(_stored_lines(spark, data_dir), f"{work}/out",
                                            f"{work}/checkpoint", Trigger(available_now=True))
    run_to_end(q)
    return tables.read_batches(spark, f"{work}/out", "line_id long, pos int, word string, total long").select(
        "line_id", "pos", "word", F.col("total").cast("bigint"))


def ad_click_running_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running clicks per date, province, city and ad: the final snapshot."""
    work = run_folder(spark, "ad_click_running_snapshot")
    records = stream_table(spark, table_path(data_dir, "click_topic"), TOPIC_RECORD, FILES_PER_TRIGGER)
    run_to_end(clicks_stream.start(records, f"{work}/out", f"{work}/checkpoint", Trigger(available_now=True)))
    return clicks_stream.read_snapshot(spark, f"{work}/out").select("date", "province", "city", "ad", "clicks")


def ad_click_stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running clicks and top three ads of the click job, resumed at the saved offsets and run until caught up."""
    work = run_folder(spark, "ad_click_stream_reports")
    records = stream_table(spark, table_path(data_dir, "click_topic"), TOPIC_RECORD, FILES_PER_TRIGGER)
    saved = read_table(spark, data_dir, "saved_offsets")
    run_to_end(clicks_stream.start(records, f"{work}/out", f"{work}/checkpoint", Trigger(available_now=True), saved_offsets=saved))
    return clicks_stream.read_reports(spark, f"{work}/out")


def queue_number_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored queued datasets replayed as a stream; values counted per
    5-second queueing interval (every dataset queued in an interval joins
    that batch, repeats kept, nothing carried over)."""
    work = run_folder(spark, "queue_number_count")
    queued = (stream_table(spark, table_path(data_dir, "queued_numbers"), QUEUED_NUMBERS, FILES_PER_TRIGGER)
              .withColumn("batch_start", interval_start("queued_at", 5000)))
    q = batches.start_value_counts(queued, ["batch_start", "value"], f"{work}/out", f"{work}/checkpoint",
                                   Trigger(available_now=True))
    run_to_end(q)
    # the datasets of one interval can lie in files that different triggers read
    counts = tables.read_batches(spark, f"{work}/out", "batch_start timestamp, value int, count long")
    return counts.groupBy("batch_start", "value").agg(F.sum("count").cast("bigint").alias("count"))
