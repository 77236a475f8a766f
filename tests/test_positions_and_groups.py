"""Positions kept as runs, and tables that change group by group, on small rows made up here."""

import datetime as dt
import glob
import os
import random

from pyspark.sql import functions as F

from logtally.schemas import TOPIC_RECORD
from logtally.sinks import tables
from logtally.sinks.groups import read_groups, replace_groups
from logtally.sources.stored import stream_table
from logtally.plans import jobs
from logtally.streaming import batches, clicks_stream, positions
from logtally.streaming.common import Trigger, run_to_end

POSITION = "topic string, partition int, offset long"


def runs_of(offsets):
    found = []
    for x in sorted(set(offsets)):
        if found and x == found[-1][1] + 1:
            found[-1][1] = x
        else:
            found.append([x, x])
    return [tuple(x) for x in found]


def test_runs_hold_exactly_the_positions_read(spark):
    rng = random.Random(8)
    read = {("a", 0): [*range(0, 3000), *range(5000, 5003), 1023, 9000], ("a", 1): rng.sample(range(6000), 900), ("b", 0): [7]}
    rows = [(t, p, x) for (t, p), offsets in read.items() for x in offsets]
    runs = positions.offset_runs(spark.createDataFrame(rows, POSITION).repartition(3))
    found = {}
    for r in runs.collect():
        found.setdefault((r["topic"], r["partition"]), []).append((r["first"], r["last"]))
    assert {k: sorted(v) for k, v in found.items()} == {k: runs_of(v) for k, v in read.items()}
    asked = {(t, p, rng.randrange(10_000)) for t in "abc" for p in (0, 1) for _ in range(400)} | {("a", 0, x) for x in (0, 2999, 3000, 4999, 5000, 5002, 5003)}
    left = positions.without_read(spark.createDataFrame(list(asked), POSITION).withColumn("value", F.lit("x")), runs)
    assert {tuple(r) for r in left.collect()} == {(*x, "x") for x in asked if x[2] not in read.get(x[:2], ())}
    assert positions.offset_runs(spark.createDataFrame([], POSITION)).collect() == []


def click_files(spark, root, batches):
    """One archive file for each batch, in order; the clicks are made up."""
    for i, rows in enumerate(batches):
        made = [("adclick", 0, offset, None, f"{1772668800000 + day * 86400000} p c u {ad}".encode() if ad else b"bad", dt.datetime(2026, 3, 5), 0) for offset, day, ad in rows]
        spark.createDataFrame(made, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(root)
        for path in glob.glob(f"{root}/*.parquet"):
            if not os.path.basename(path).startswith("f"):
                os.rename(path, f"{root}/f{i}.parquet")
                os.utime(f"{root}/f{i}.parquet", (1_000_000 + i * 100,) * 2)


def test_a_gap_free_archive_needs_one_row_of_memory(spark, scratch):
    click_files(spark, f"{scratch}/topic", [[(i, 0, "1") for i in range(50)], [(i, 0, "1") for i in range(20, 90)], [(3, 0, "1"), (90, 0, "1"), (91, 0, None)]])
    start = lambda: run_to_end(clicks_stream.start(stream_table(spark, f"{scratch}/topic", TOPIC_RECORD, 1), f"{scratch}/out", f"{scratch}/check", Trigger(available_now=True)))
    start()
    assert [tuple(r) for r in clicks_stream.read_snapshot(spark, f"{scratch}/out").collect()] == [("2026-03-05", "p", "c", "1", 91)]
    assert [tuple(r) for r in tables.read_version(spark, f"{scratch}/out/read_positions").collect()] == [("adclick", 0, 0, 91)]
    assert tables.read_version(spark, f"{scratch}/out/saved_offsets").first()["offset"] == 92
    assert tables.read_batches(spark, f"{scratch}/out/rejects").count() == 1
    start()
    assert clicks_stream.read_snapshot(spark, f"{scratch}/out").first()["clicks"] == 91


def test_a_batch_rewrites_only_its_dates(spark, scratch):
    days = [[(0, 0, "1"), (1, 1, "1"), (2, 2, "2")], [(3, 1, "2"), (4, 1, "2")]]
    click_files(spark, f"{scratch}/topic", days)
    parts = [spark.read.schema(TOPIC_RECORD).parquet(f"{scratch}/topic/f{i}.parquet") for i in (0, 1)]
    files = lambda: {f for table in ("snapshot", "top_ads") for f in glob.glob(f"{scratch}/out/{table}/*/*/*.parquet")}
    clicks_stream.process_batch(parts[0], 0, f"{scratch}/out")
    before = files()
    clicks_stream.process_batch(parts[1], 1, f"{scratch}/out")
    once = sorted(clicks_stream.read_top_ads(spark, f"{scratch}/out").collect())
    assert once == [("2026-03-05", "p", "1", 1, 1), ("2026-03-06", "p", "1", 1, 2), ("2026-03-06", "p", "2", 2, 1), ("2026-03-07", "p", "2", 1, 1)]
    assert before <= files() and {f.split("/day=")[1][:10] for f in files() - before} == {"2026-03-06"}
    clicks_stream.process_batch(parts[1], 1, f"{scratch}/out")
    assert before <= files() and sorted(clicks_stream.read_top_ads(spark, f"{scratch}/out").collect()) == once
    assert {r["day"] for r in read_groups(spark, f"{scratch}/out/top_ads", clicks_stream.TOP_ADS, "day").collect()} == {"2026-03-05", "2026-03-06", "2026-03-07"}


def test_older_files_of_a_group_go_when_no_batch_needs_them(spark, scratch):
    for batch in range(4):
        replace_groups(spark.createDataFrame([("a", batch)], "name string, n long"), f"{scratch}/t", batch, "name")
    assert sorted(os.listdir(f"{scratch}/t/name=a")) == ["batch_id=2", "batch_id=3"]
    assert [tuple(r) for r in read_groups(spark, f"{scratch}/t", "n long", "name", before=3).collect()] == [(2, "a")]


def test_click_stream_command(spark, scratch, monkeypatch):
    click_files(spark, f"{scratch}/topic", [[(i, 0, "1") for i in range(9)]])
    saved = spark.createDataFrame([("adclick", 0, 4), ("recharge", 0, 8)], "topic string, partid int, offset long")
    saved.write.parquet(f"{scratch}/saved")
    run = lambda out, *more: jobs.main(["click-stream", "--log", f"{scratch}/topic", "--out", f"{scratch}/{out}", "--checkpoint", f"{scratch}/{out}-check", "--once", *more])
    run("a", "--saved-offsets", f"{scratch}/saved")
    # a stand-in for a database, which tests do not start
    asked = []
    monkeypatch.setattr(type(spark.read), "jdbc", lambda self, url, table, properties=None: asked.append((url, table)) or saved)
    run("b", "--offsets-url", "jdbc:some:db", "--offsets-table", "positions")
    assert asked == [("jdbc:some:db", "positions")]
    for out in "ab":
        assert [tuple(r) for r in clicks_stream.read_reports(spark, f"{scratch}/{out}").collect()] == [("2026-03-05", "p", "c", "1", 5, 5, 1)]
    for wrong in (["click-stream"], ["click-stream", "--brokers", "b:1", "--out", "o", "--checkpoint", "c", "--saved-offsets", "s"]):
        try:
            jobs.main(wrong)
        except SystemExit as end:
            assert end.code
        else:
            raise AssertionError("started without its arguments")


def test_fold_keeps_key_types_and_streams_values(spark, scratch):
    rows = [(i % 3, (i % 2, "x"), i) for i in range(30)]
    spark.createDataFrame(rows, "a long, b struct<n: int, s: string>, v long").write.parquet(f"{scratch}/src")
    stream = spark.readStream.schema("a long, b struct<n: int, s: string>, v long").parquet(f"{scratch}/src")

    def total(values, state):
        assert not isinstance(values, list)
        return (state or 0) + sum(int(v) for v in values)

    for name, keys in (("one", "a"), ("two", ["a", "b"])):
        folded = batches.stateful_fold(stream, keys, "v", total)
        run_to_end(folded.writeStream.outputMode("update").format("memory").queryName(f"fold_{name}")
                   .option("checkpointLocation", f"{scratch}/{name}").trigger(availableNow=True).start())
    assert {tuple(r) for r in spark.table("fold_one").collect()} == {(k, sum(v for a, _, v in rows if a == k)) for k in range(3)}
    assert {(r["a"], tuple(r["b"]), r["state"]) for r in spark.table("fold_two").collect()} == {
        (a, b, sum(v for x, y, v in rows if (x, y) == (a, b))) for a, b, _ in rows}
