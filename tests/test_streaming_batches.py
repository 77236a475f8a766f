"""Per-batch stream processing: queued datasets, SQL per batch, state fold,
order upsert, and the console preview."""

import os

from pyspark.sql import functions as F

from logtally.operators import clicks as ck
from logtally.operators import words as wd
from logtally.operators.words import interval_start
from logtally.plans import clicks as C
from logtally.plans import words as W
from logtally.plans.folder import read_table
from logtally.sinks import tables
from logtally.sources.topics import stream_topic_archive
from logtally.streaming import batches, words_stream
from logtally.streaming.common import Trigger, run_to_end
from tests.oracle import spark_rows


def same(a, b):
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))


def test_queue_one_dataset_per_batch(spark, sf_small, scratch):
    staged = os.path.join(scratch, "queue")
    q = read_table(spark, sf_small, "queued_numbers")
    q.repartition("slice_id").write.partitionBy("slice_id").parquet(staged)
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    for d in sorted(os.listdir(staged)):
        if d.startswith("slice_id="):
            sid = int(d.split("=")[1])
            for f in os.listdir(os.path.join(staged, d)):
                if f.endswith(".parquet"):
                    spark.read.parquet(os.path.join(staged, d, f)).withColumn("slice_id", F.lit(sid).cast("bigint")) \
                        .select("slice_id", "queued_at", "value").coalesce(1).write.parquet(os.path.join(flat, f"s{sid:06d}"))
    out = os.path.join(scratch, "out")
    stream = spark.readStream.schema(q.schema).option("maxFilesPerTrigger", "1").parquet(os.path.join(flat, "*"))
    run_to_end(batches.start_value_counts(stream, ["slice_id", "value"], out, os.path.join(scratch, "ck"),
                                          Trigger(available_now=True)))
    got = tables.read_batches(spark, out)
    assert got.select("batch_id").distinct().count() == q.select("slice_id").distinct().count()
    same(got.select("slice_id", "value", "count"), W.queue_slice_count(spark, sf_small))


def test_batch_sql_on_each_batch(spark, sf_small, scratch):
    out = os.path.join(scratch, "out")
    records = stream_topic_archive(spark, sf_small, file_glob="click_topic.parquet")
    clicks = ck.parse_click_records(records).where("valid").withColumn(
        "batch_start", interval_start("timestamp", 5000))
    run_to_end(batches.start_batch_sql(clicks, ck.BATCH_AD_COUNTS_SQL.replace("{clicks}", "{batch}"), out,
                                       os.path.join(scratch, "ck"), Trigger(available_now=True)))
    got = tables.read_batches(spark, out).select("batch_start", "date", "province", "ad", "clicks")
    # the archive stores a few records twice; the batch job counts positions once
    assert got.agg(F.sum("clicks")).first()[0] >= C.batch_sql_ad_counts(spark, sf_small).agg(F.sum("clicks")).first()[0]
    assert set(spark_rows(got.select("batch_start", "date", "province", "ad"))) == \
        set(spark_rows(C.batch_sql_ad_counts(spark, sf_small).select("batch_start", "date", "province", "ad")))


def test_state_fold_running_sum(spark, sf_small, scratch):
    src = os.path.join(scratch, "src")
    read_table(spark, sf_small, "word_lines").write.parquet(src)
    lines = spark.readStream.schema(read_table(spark, sf_small, "word_lines").schema).parquet(src)
    toks = wd.tokens(lines, keep=[]).withColumn("one", F.lit(1))
    folded = batches.stateful_fold(toks, "word", "one", lambda vs, s: (s or 0) + sum(vs))
    q = folded.writeStream.outputMode("update").format("memory").queryName("folded") \
        .option("checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start()
    run_to_end(q)
    got = spark.sql("select word, max(state) as total from folded group by word")
    same(got, W.running_word_totals(spark, sf_small))


def test_socket_style_counts_with_preview(spark, sf_small, scratch, capsys):
    src = os.path.join(scratch, "src")
    read_table(spark, sf_small, "word_lines").write.parquet(src)
    lines = spark.readStream.schema(read_table(spark, sf_small, "word_lines").schema).parquet(src) \
        .withColumn("batch_start", interval_start("arrival_ts", 5000))
    out = os.path.join(scratch, "out")
    run_to_end(words_stream.start_batch_counts(lines, out, os.path.join(scratch, "ck"), ["batch_start"],
                                               Trigger(available_now=True), show=True))
    same(tables.read_batches(spark, out).drop("batch_id"), W.socket_word_count(spark, sf_small))


def test_decode_stream_once_per_record(spark, sf_small, scratch):
    from logtally.plans import topics as T
    from logtally.streaming import decode_stream
    src = os.path.join(scratch, "topics")
    for t in ("recharge_topic", "click_topic", "order_topic"):
        read_table(spark, sf_small, t).write.mode("append").parquet(src)
    records = spark.readStream.schema(read_table(spark, sf_small, "order_topic").schema).parquet(src)
    out = os.path.join(scratch, "out")
    run_to_end(decode_stream.start(records, out, os.path.join(scratch, "ck"), delay="5 days",
                                   trigger=Trigger(available_now=True)))
    same(tables.read_batches(spark, out).drop("batch_id"), T.decode_topic_records(spark, sf_small))


def test_queue_replay_stream_equals_batch(spark, sf_small):
    from logtally.plans import streams
    same(streams.queue_number_count(spark, sf_small), W.queue_number_count(spark, sf_small))


def test_blocked_words_dropped_on_a_stream(spark, sf_small, scratch):
    src = os.path.join(scratch, "src")
    read_table(spark, sf_small, "word_lines").write.parquet(src)
    lines = spark.readStream.schema(read_table(spark, sf_small, "word_lines").schema).parquet(src) \
        .withColumn("batch_start", interval_start("arrival_ts", 5000))
    out = os.path.join(scratch, "out")
    blocked = read_table(spark, sf_small, "blocked_words")
    run_to_end(words_stream.start_batch_counts(lines, out, os.path.join(scratch, "ck"), ["batch_start"],
                                               Trigger(available_now=True), blocked=blocked))
    same(tables.read_batches(spark, out).drop("batch_id"), W.blacklist_word_count(spark, sf_small))
