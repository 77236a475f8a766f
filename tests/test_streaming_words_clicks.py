"""Streaming word and click jobs equal the batch reports."""

import os

from pyspark.sql import functions as F

from logtally.plans import clicks as C
from logtally.plans import streams
from logtally.plans import words as W
from logtally.plans.folder import read_table
from logtally.sinks import tables
from logtally.streaming import clicks_stream, words_stream
from logtally.streaming.common import Trigger, run_to_end
from tests.oracle import spark_rows


def same(a, b):
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))


def test_custom_source_counts_equal_batch(spark, sf_small):
    same(streams.custom_source_word_count(spark, sf_small), W.socket_word_count(spark, sf_small))


def test_running_totals_equal_batch(spark, sf_small):
    same(streams.running_word_totals(spark, sf_small), W.running_word_totals(spark, sf_small))


def test_per_token_totals_equal_batch(spark, sf_small):
    same(streams.running_total_per_record(spark, sf_small), W.running_total_per_record(spark, sf_small))


def test_click_snapshot_equals_batch(spark, sf_small):
    same(streams.ad_click_running_snapshot(spark, sf_small), C.ad_click_running_snapshot(spark, sf_small))


def _split_lines(spark, sf_dir, folder, parts):
    read_table(spark, sf_dir, "word_lines").repartitionByRange(parts, "arrival_ts").write.parquet(folder)


def test_running_totals_survive_restart(spark, sf_small, scratch):
    staged = os.path.join(scratch, "staged")
    _split_lines(spark, sf_small, staged, 3)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    for i, f in enumerate(files):  # the file stream delivers files in modification-time order
        os.utime(os.path.join(staged, f), (1_700_000_000 + i, 1_700_000_000 + i))
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    os.makedirs(src)
    per_out, per_ckpt = (os.path.join(scratch, x) for x in ("pout", "pckpt"))

    def run():
        lines = spark.readStream.schema(read_table(spark, sf_small, "word_lines").schema) \
            .option("maxFilesPerTrigger", "1").parquet(src)
        run_to_end(words_stream.start_running_totals(lines, out, ckpt, Trigger(available_now=True)))
        run_to_end(words_stream.start_per_token_totals(lines, per_out, per_ckpt, Trigger(available_now=True)))

    os.link(os.path.join(staged, files[0]), os.path.join(src, files[0]))
    run()
    for f in files[1:]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    run()
    same(tables.read_version(spark, out), W.running_word_totals(spark, sf_small))
    per = tables.read_batches(spark, per_out)
    assert per.select("batch_id").distinct().count() >= 2
    same(per.select("line_id", "pos", "word", "total"), W.running_total_per_record(spark, sf_small))


def test_click_top_ads_after_each_batch(spark, sf_small, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    topic = read_table(spark, sf_small, "click_topic")
    staged = os.path.join(scratch, "clicks")
    topic.repartitionByRange(3, "timestamp").write.parquet(staged)
    records = spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", "1").parquet(staged)
    run_to_end(clicks_stream.start(records, out, ckpt, Trigger(available_now=True)))
    assert tables.versions(spark, os.path.join(out, "top_ads_current")) == [1, 2]  # three batches, newest two kept
    same(clicks_stream.read_top_ads(spark, out), C.top_ads(spark, sf_small))


def test_event_time_windows_on_a_stream(spark, sf_small, scratch):
    src = os.path.join(scratch, "src")
    read_table(spark, sf_small, "word_lines").write.parquet(src)
    lines = spark.readStream.schema(read_table(spark, sf_small, "word_lines").schema).parquet(src)
    for name, counts, expected in [
        ("tumbling", words_stream.windowed_counts(lines, "10 seconds"), W.windowed_word_count(spark, sf_small)),
        ("sliding", words_stream.windowed_counts(lines, "10 seconds", "2 seconds"), W.sliding_word_count(spark, sf_small)),
    ]:
        q = (counts.writeStream.outputMode("complete").format("memory").queryName(f"win_{name}")
             .option("checkpointLocation", os.path.join(scratch, name)).trigger(availableNow=True).start())
        run_to_end(q)
        same(spark.table(f"win_{name}"), expected)


def test_sliding_windows_counted_by_bucket(spark, sf_small, scratch):
    """In append mode, every window that the watermark has passed holds all its tokens, over several batches."""
    staged = os.path.join(scratch, "staged")
    _split_lines(spark, sf_small, staged, 3)
    for i, f in enumerate(sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))):
        os.utime(os.path.join(staged, f), (1_700_000_000 + i, 1_700_000_000 + i))
    table = read_table(spark, sf_small, "word_lines")
    lines = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", "1").parquet(staged)
    passed = table.agg((F.max("arrival_ts") - F.expr("interval 1 minute")).alias("t")).first()["t"]
    for name, length, slide in [("whole", "10 seconds", "2 seconds"), ("uneven", "15 seconds", "10 seconds")]:
        counts = words_stream.windowed_counts(lines, length, slide, watermark="1 minute")
        run_to_end(counts.writeStream.outputMode("append").format("memory").queryName(f"bucketed_{name}")
                   .option("checkpointLocation", os.path.join(scratch, name)).trigger(availableNow=True).start())
        expected = words_stream.windowed_counts(table, length, slide).where(F.col("window_end") <= F.lit(passed))
        assert expected.count() > 0
        same(spark.table(f"bucketed_{name}"), expected)


def test_starting_offsets_seeded_from_saved_table(spark):
    from logtally.sources.topics import starting_offsets_json
    saved = spark.createDataFrame([("recharge", 0, 5), ("recharge", 0, 7), ("adclick", 1, 3)],
                                  "topic string, partid int, offset long")
    assert starting_offsets_json(spark, saved, "recharge", partitions=[0, 1]) == '{"recharge": {"0": 7, "1": -2}}'


def test_frequent_words_of_a_stream(spark, sf_small, scratch):
    """With few counters, over several batches and a restart, estimates stay within the promised bounds."""
    staged, out, ckpt = (os.path.join(scratch, x) for x in ("staged", "out", "ckpt"))
    _split_lines(spark, sf_small, staged, 3)
    lines = spark.readStream.schema(read_table(spark, sf_small, "word_lines").schema).option("maxFilesPerTrigger", "1").parquet(staged)
    assert words_stream.read_heavy_hitters(spark, out).count() == 0
    for _ in range(2):
        run_to_end(words_stream.start_heavy_hitters(lines, out, ckpt, Trigger(available_now=True), slack=0.02))
    counts = dict(spark_rows(W.running_word_totals(spark, sf_small)))
    n = sum(counts.values())
    found = dict(spark_rows(words_stream.read_heavy_hitters(spark, out, share=0.05, slack=0.02)))
    assert {w for w, c in counts.items() if c >= 0.05 * n} <= set(found)
    assert all(counts[w] >= 0.03 * n and counts[w] - 0.01 * n <= c <= counts[w] for w, c in found.items())
    assert tables.read_version(spark, out).count() <= 101
