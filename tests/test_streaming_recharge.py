"""The streaming top-up job: equals the batch reports however the stream is
cut, continues after a restart, and a replayed batch changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from logtally.plans import jobs
from logtally.plans import recharge as P
from logtally.plans import recharge_sql as S
from logtally.plans.folder import read_table
from logtally.plans.recharge_stream import recharge_stream_reports
from logtally.sinks import tables
from logtally.sources.topics import stream_topic_archive
from logtally.streaming import recharge_stream as RS
from logtally.streaming import revisions
from logtally.streaming.common import Trigger, run_to_end
from tests.oracle import assert_matches, spark_rows


def test_counters_match_sql(spark, sf_small):
    assert_matches(spark, recharge_stream_reports(spark, sf_small), sf_small, S.RECHARGE_STREAM_COUNTERS_SQL)


def _stage(spark, sf_dir, folder, parts):
    """Split the topic into time-ordered files (copies of a record stay together)."""
    topic = read_table(spark, sf_dir, "recharge_topic")
    topic.repartitionByRange(parts, "timestamp").write.parquet(folder)


def _run(spark, sf_dir, src, out, ckpt):
    q = RS.start(spark, stream_topic_archive(spark, src, max_files_per_trigger=1),
                 P.provinces(spark, sf_dir), spark.createDataFrame([], "topic string, partid int, offset bigint"),
                 out, ckpt, Trigger(available_now=True))
    run_to_end(q)


def test_split_stream_and_restart_equal_batch(spark, sf_small, scratch):
    staged = os.path.join(scratch, "staged")
    _stage(spark, sf_small, staged, 4)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for f in files[:2]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    _run(spark, sf_small, src, out, ckpt)
    for f in files[2:]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    _run(spark, sf_small, src, out, ckpt)  # restart on the same checkpoint

    counters = RS.read_counters(spark, out)
    day = {(r[0], r[1]): r[2] for r in spark_rows(counters)}
    for r in spark_rows(P.daily_overview(spark, sf_small)):
        d, total, money, success, time_ms = r
        assert day[(d, "total")] == total
        assert abs(day[(d, "money")] - float(money)) < 1e-6
        assert day[(d, "success")] == success
        assert day[(d, "time")] == time_ms
    hp = {(r[0], r[1]): r[2] for r in spark_rows(P.hourly_province_failures(spark, sf_small))}
    assert {k: v for k, v in day.items() if len(k[0]) == 10} == hp
    batches = spark.read.parquet(os.path.join(out, "batch_province_success_log")).select("batch_id").distinct().count()
    assert batches >= 2
    offsets = tables.read_version(spark, os.path.join(out, "saved_offsets"))
    expected = read_table(spark, sf_small, "recharge_topic").groupBy("partition").agg(F.max("offset") + 1)
    assert sorted(spark_rows(offsets.select("partid", "offset"))) == sorted(spark_rows(expected))


def test_replayed_batch_changes_nothing(spark, sf_small, scratch):
    out = os.path.join(scratch, "out")
    batch = read_table(spark, sf_small, "recharge_topic")
    provinces = P.provinces(spark, sf_small)
    RS.process_batch(batch, 0, provinces, RS.RechargeOutputs(out))
    first = sorted(spark_rows(RS.read_counters(spark, out)))
    RS.process_batch(batch, 0, provinces, RS.RechargeOutputs(out))
    assert sorted(spark_rows(RS.read_counters(spark, out))) == first
    log = spark.read.parquet(os.path.join(out, "batch_hourly_recharge_log"))
    assert log.count() == P.batch_hourly_recharge_log(spark, sf_small).count()


def test_counter_compaction_keeps_values(spark, scratch):
    root = os.path.join(scratch, "counters")
    for b in range(4):
        tables.add_counters(spark.createDataFrame([("d", "total", 1.0), (f"k{b}", "x", 2.0)],
                                                  "key string, field string, value double"), root, b)
    before = sorted(spark_rows(tables.read_counters(spark, root)))
    tables.compact_counters(spark, root, 1)
    tables.compact_counters(spark, root, 2)
    tables.compact_counters(spark, root, 2)  # replayed
    assert sorted(spark_rows(tables.read_counters(spark, root))) == before
    assert ("d", "total", 4.0) in before


def test_versions_pruned_only_when_written_here(spark, scratch):
    root = os.path.join(scratch, "snap")
    df = spark.createDataFrame([(1,)], "x int")
    os.makedirs(os.path.join(root, "version=0"))
    df.write.parquet(os.path.join(root, "version=0"), mode="overwrite")  # written by someone else
    for v in range(1, 6):
        tables.write_version(df, root, v)
    assert tables.versions(spark, root) == [0, 4, 5]


def test_revisions_of_a_split_stream(spark, sf_small, scratch, monkeypatch):
    """Copies lie in another file than their record; a restart goes on, and a SQL table gets every batch once."""
    sent = {}
    monkeypatch.setattr(revisions, "jdbc_replace_batch", lambda df, url, table, batch, properties: sent.update({batch: df.collect()}))
    log, topic = os.path.join(scratch, "log"), read_table(spark, sf_small, "recharge_topic")
    command = ["recharge-revisions", "--log", log, "--out", os.path.join(scratch, "out"), "--checkpoint", os.path.join(scratch, "checkpoint"), "--once"]
    with pytest.raises(SystemExit):
        jobs.main(command)
    for part in (topic.distinct().where("offset % 3 = 0"), topic.distinct().where("offset % 3 > 0"), topic):
        part.coalesce(1).write.mode("append").parquet(log)
        jobs.main([*command, "--sql-url", "jdbc:none"])
    assert_matches(spark, revisions.read_revisions(spark, os.path.join(scratch, "out")), sf_small, S.REPORT_REVISIONS_SQL)
    arrivals = spark.createDataFrame([r for rows in sent.values() for r in rows], revisions.ARRIVALS)
    assert_matches(spark, revisions.report_revisions(arrivals), sf_small, S.REPORT_REVISIONS_SQL)


def test_stream_command(spark, sf_small, scratch):
    """The command needs its arguments, and keeps the same counters as the batch reports."""
    with pytest.raises(SystemExit):
        jobs.main(["recharge-stream", "--provinces", "p", "--out", "o", "--checkpoint", "c"])
    with pytest.raises(SystemExit):
        jobs.main(["recharge-stream", "--brokers", "b:1", "--saved-offsets", "s", "--provinces", "p", "--out", "o", "--checkpoint", "c"])
    log, out = os.path.join(scratch, "log"), os.path.join(scratch, "out")
    read_table(spark, sf_small, "recharge_topic").write.parquet(log)
    jobs.main(["recharge-stream", "--log", log, "--provinces", os.path.join(sf_small, "province_lines.parquet"),
               "--saved-offsets", os.path.join(sf_small, "saved_offsets.parquet"),
               "--out", out, "--checkpoint", os.path.join(scratch, "checkpoint"), "--once"])
    assert_matches(spark, RS.read_counters(spark, out), sf_small, S.RECHARGE_STREAM_COUNTERS_SQL)
