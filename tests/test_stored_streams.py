"""Streams over stored tables in any layout, strict parsing and repeatable ingests, on small inputs made up here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from logtally.operators import clicks as ck
from logtally.operators import recharge as rc
from logtally.plans import clicks, jobs, recharge, streams, words
from logtally.plans import recharge_stream as recharge_plans
from logtally.plans.folder import read_table
from logtally.plans.recharge_stream import recharge_stream_reports
from logtally.sinks import tables
from logtally.sinks.loads import read_loads
from logtally.sources import lines as lines_source
from logtally.sources.lines import placed_lines
from logtally.streaming import recharge_stream, revisions

TOPIC = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestampType int"
NOON = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
GOOD = '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"5","requestId":"20260305120000000","receiveNotifyTime":"20260305120001000"}'


def topic(spark, values, name="recharge", day=0):
    return spark.createDataFrame(
        [(name, 0, i, None, None if v is None else v if isinstance(v, bytes) else v.encode(), NOON + dt.timedelta(days=day), 0) for i, v in enumerate(values)], TOPIC)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The tables as folders of part files with 96-bit times, with copies of records in files that come later."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = str(tmp_path_factory.mktemp("parts"))
    spark.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    try:
        for name in ("recharge_topic", "click_topic", "word_lines", "queued_numbers", "province_lines", "saved_offsets"):
            table = spark.read.parquet(f"{source}/{name}.parquet")
            if name == "saved_offsets":
                table = table.limit(0)
            table.repartition(3).write.parquet(f"{root}/{name}.parquet")
            if name.endswith("_topic"):
                table.limit(200).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
    finally:
        spark.conf.unset("spark.sql.parquet.outputTimestampType")
    return root


def test_streams_over_folders_match_batch_reports(spark, folder, monkeypatch):
    """Every file is a trigger of its own."""
    for plans in (streams, recharge_plans):
        monkeypatch.setattr(plans, "FILES_PER_TRIGGER", 1)
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(streams.ad_click_running_snapshot(spark, folder)) == rows(ck.running_clicks(clicks.clicks(spark, folder)))
    assert rows(streams.custom_source_word_count(spark, folder)) == rows(words.socket_word_count(spark, folder))
    totals = {r["key"]: r["value"] for r in recharge_stream_reports(spark, folder).where("field = 'total'").collect()}
    assert totals == {r["day"]: r["total"] for r in recharge.daily_overview(spark, folder).collect()}
    assert rows(recharge_plans.recharge_report_revisions(spark, folder)) == rows(
        revisions.report_revisions(revisions.day_arrivals(read_table(spark, folder, "recharge_topic"))))
    queued = streams.queue_number_count(spark, folder)
    assert queued.agg(F.sum("count")).first()[0] == spark.read.parquet(f"{folder}/queued_numbers.parquet").count()
    assert queued.groupBy("batch_start", "value").count().where("count > 1").isEmpty()


def test_line_source_resumes_and_finds_files_indexed_later(spark, scratch):
    """Made-up lines. Tasks read the part of a file that is theirs, so each line is served once."""
    from logtally.sources import replay

    root, index = f"{scratch}/some lines", f"{scratch}/index"
    replay.register(spark)
    for day in (0, 1):
        lines = [(day * 100 + i, NOON + dt.timedelta(days=day, seconds=i), f"line {i}") for i in range(100)]
        spark.createDataFrame(lines, replay.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(root)
        for _ in range(2):  # files already listed are not listed again
            replay.index_lines(spark, root, index)
        assert spark.read.parquet(index).count() == day + 1
        query = (spark.readStream.format("line_replay").option("index", index).load().writeStream.format("parquet")
                 .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/check").start())
        query.processAllAvailable()
        query.stop()
        served = sorted(r["line_id"] for r in spark.read.parquet(f"{scratch}/out").collect())
        assert served == list(range((day + 1) * 100))


def test_cluster_paths_as_arrow_takes_them():
    from logtally.sources.files import arrow_uri

    assert [arrow_uri(x) for x in ("s3a://bucket/a", "hdfs://host/a", "/a/b", "file:///a")] == ["s3://bucket/a", "hdfs://host/a", "/a/b", "file:///a"]


def test_copies_in_later_batches_count_once(spark, scratch):
    from logtally.schemas import TOPIC_RECORD
    from logtally.sources.stored import stream_table
    from logtally.streaming import clicks_stream
    from logtally.streaming.common import Trigger, run_to_end

    lines = topic(spark, ["1772712000000 p c 1 3", "1772712000000 p c 2 3"], "adclick")
    for _ in range(2):
        lines.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    run_to_end(clicks_stream.start(stream_table(spark, f"{scratch}/topic", TOPIC_RECORD, 1), f"{scratch}/out", f"{scratch}/check", Trigger(available_now=True)))
    assert [r["clicks"] for r in clicks_stream.read_snapshot(spark, f"{scratch}/out").collect()] == [2]


def test_top_up_positions_come_from_the_parsed_batch(spark, scratch, monkeypatch):
    from logtally.schemas import TOPIC_RECORD
    from logtally.sources.stored import stream_table
    from logtally.streaming import positions
    from logtally.streaming.common import Trigger, run_to_end

    # made-up records: bad ones, a missing offset, and every record again in a second file that also brings a new one
    records = topic(spark, [GOOD, None, "{", GOOD, GOOD, GOOD]).where("offset <> 4")
    for part in (records.where("offset < 5"), records):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    persisted = []

    def save_positions(rows, root, batch_id):
        persisted.append(rows.storageLevel.useMemory)
        positions.save_positions(rows, root, batch_id)

    monkeypatch.setattr(recharge_stream, "save_positions", save_positions)
    provinces = spark.createDataFrame([], "code string, name string")
    saved = spark.createDataFrame([], "topic string, partid int, offset long")
    run_to_end(recharge_stream.start(spark, stream_table(spark, f"{scratch}/topic", TOPIC_RECORD, 1), provinces, saved,
                                     f"{scratch}/out", f"{scratch}/check", Trigger(available_now=True)))
    assert persisted == [True, True]
    assert sorted(map(tuple, tables.read_version(spark, f"{scratch}/out/read_positions").collect())) == [("recharge", 0, 0, 3), ("recharge", 0, 5, 5)]
    totals = {r["field"]: r["value"] for r in recharge_stream.read_counters(spark, f"{scratch}/out").where("key = '20260305'").collect()}
    assert totals == {"total": 3, "money": 15, "success": 3, "time": 3000}
    assert tables.read_batches(spark, f"{scratch}/out/rejects").count() == 2


def test_streams_over_empty_tables(spark, folder, scratch):
    for name in ("recharge_topic", "click_topic", "word_lines", "queued_numbers", "province_lines", "saved_offsets"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (recharge_stream_reports, recharge_plans.recharge_report_revisions, streams.ad_click_running_snapshot, streams.custom_source_word_count, streams.running_word_totals, streams.queue_number_count):
        assert job(spark, scratch).count() == 0


def test_rates_of_an_interval_spread_over_batches(spark, scratch):
    counts = "batch_start timestamp, province string, total long, successes long"
    log = recharge_stream.RechargeOutputs(scratch).province_log
    for batch, row in enumerate([(NOON, "x", 3, 3), (NOON, "x", 1, 0)]):
        tables.write_batch(spark.createDataFrame([row], counts), log, batch)
    found = recharge_stream.read_province_log(spark, scratch).collect()
    assert [(r["total"], float(r["success_rate"])) for r in found] == [(4, 75.0)]


def test_payload_must_be_one_strict_object(spark):
    bad = [GOOD + GOOD, GOOD + "," + GOOD, GOOD + " junk }", GOOD + "],[" + GOOD, GOOD.replace('"', "'"), GOOD.replace('"5"', "NaN"), "[" + GOOD + "]", "{", "", None]
    found = rc.parse_recharge_records(topic(spark, [*bad, GOOD, f" {GOOD}\n"])).orderBy("offset").collect()
    assert [r["reason"] for r in found] == ["not_json"] * len(bad) + [None, None]
    ends = [GOOD.replace('"5"', '"5\\n"'), GOOD.replace('1000"}', '1000\\n"}')]
    assert [r["reason"] for r in rc.parse_recharge_records(topic(spark, ends)).orderBy("offset").collect()] == ["bad_fee", "bad_notify_time"]
    failed = GOOD.replace("0000", "1", 1).replace('"20260305120001000"', "20260305120001000")
    row = rc.parse_recharge_records(topic(spark, [failed])).first()
    assert (row["reason"], row["notify_time"]) == (None, "20260305120001000")


def test_ingest_keeps_other_logs(spark, scratch):
    first, second = topic(spark, [GOOD, "{"]), topic(spark, [GOOD, GOOD, "{", "["])
    for log, name in ((first, "a"), (second, "b"), (second, "b")):
        jobs.ingest_recharge(log, f"{scratch}/valid", f"{scratch}/rejects", name)
    counts = lambda rows: {r["log"]: r["count"] for r in rows.groupBy("log").count().collect()}
    assert counts(jobs.read_ingested(spark, f"{scratch}/valid")) == {"a": 1, "b": 2}
    assert counts(read_loads(spark, f"{scratch}/rejects", jobs.RECHARGE_REJECTS)) == {"a": 1, "b": 2}


def test_logs_of_one_name_stay_apart_and_corrections_replace_all(spark, scratch):
    later = GOOD.replace("20260305", "20260306")
    texts = {"2026-03-05": [GOOD, later, "{", ""], "2026-03-06": [GOOD, GOOD], "2026-03-07": ["PING"]}

    def deliver(day, lines):
        os.makedirs(f"{scratch}/logs/{day}", exist_ok=True)
        with open(f"{scratch}/logs/{day}/recharge.log", "w") as f:
            f.write("".join(x + "\n" for x in lines))

    def held():
        valid = jobs.read_ingested(spark, f"{scratch}/valid").select("log", "day")
        rejects = read_loads(spark, f"{scratch}/rejects", jobs.RECHARGE_REJECTS).select("log", "reason")
        return sorted((log.split("/")[-2], x) for log, x in valid.union(rejects).collect())

    load = lambda path: jobs.main(["ingest-recharge", "--log", path, "--log-format", "text", "--out", f"{scratch}/valid", "--rejects", f"{scratch}/rejects"])
    for day, lines in texts.items():
        deliver(day, lines)
    load(f"{scratch}/logs/*/recharge.log")
    whole = held()
    assert whole == [("2026-03-05", "20260305"), ("2026-03-05", "20260306"), ("2026-03-05", "not_json"), ("2026-03-05", "not_json"),
                     ("2026-03-06", "20260305"), ("2026-03-06", "20260305"), ("2026-03-07", "not_json")]
    load(f"{scratch}/logs/2026-03-06/recharge.log")
    load(f"{scratch}/logs/2026-03-05/recharge.log")
    assert held() == whole
    deliver("2026-03-05", [later])
    deliver("2026-03-07", [])
    load(f"{scratch}/logs/*/recharge.log")
    assert held() == [("2026-03-05", "20260306"), ("2026-03-06", "20260305"), ("2026-03-06", "20260305")]
    with pytest.raises(SystemExit):
        jobs.main(["ingest-recharge", "--out", f"{scratch}/valid", "--rejects", f"{scratch}/rejects"])


def test_line_numbers_do_not_depend_on_splits(spark, scratch):
    lines = [f"line {i} " + "x" * (i * 7 % 90) for i in range(400)]
    for name, part in (("a", lines), ("b", lines[:150]), ("c", [""])):
        with open(f"{scratch}/{name}.txt", "w") as f:
            f.write("\n".join(part))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("1000", "7777", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = sorted((f[-5], n, x) for f, n, x in placed_lines(spark, f"{scratch}/*.txt").collect())
            assert found == [("a", n, x) for n, x in enumerate(lines)] + [("b", n, x) for n, x in enumerate(lines[:150])]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_text_logs_are_read_once_and_keep_their_line_numbers(spark, scratch, monkeypatch):
    # made-up logs with empty, repeated and bad lines, cut into many blocks
    texts = {"a": [GOOD, "", GOOD, "{", GOOD] * 20, "b": [""], "c": ["", GOOD]}
    for name, lines in texts.items():
        with open(f"{scratch}/{name}.log", "w") as f:
            f.write("".join(x + "\n" for x in lines))
    counted = []

    def number_lines(rows, *columns):
        counted.append(rows.storageLevel.useMemory)
        found = lines_source.number_lines(rows, *columns)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        return found

    monkeypatch.setattr(jobs, "number_lines", number_lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        jobs.ingest_recharge_files(spark, f"{scratch}/*.log", f"{scratch}/valid", f"{scratch}/rejects")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert counted == [True]
    places = lambda rows: sorted((r["log"][-5], r["offset"]) for r in rows.where("topic = log").collect())
    assert places(jobs.read_ingested(spark, f"{scratch}/valid")) == [(n, i) for n, lines in texts.items() for i, x in enumerate(lines) if x == GOOD]
    assert places(read_loads(spark, f"{scratch}/rejects", jobs.RECHARGE_REJECTS)) == [(n, i) for n, lines in texts.items() for i, x in enumerate(lines) if x != GOOD]
