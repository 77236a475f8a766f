"""Small hand-worked cases (inputs made up for the tests)."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from logtally.functions.text import split_words
from logtally.operators import clicks as ck
from logtally.operators import recharge as rc
from logtally.operators import recharge_reports as rr
from logtally.operators import words as wd
from logtally.operators.dimension import province_names
from logtally.plans import jobs
from logtally.sources.lines import numbered_lines, read_log_lines
from logtally.sources.topics import resume_filter
from tests.oracle import spark_rows

# Made-up recharge log: letter case, quoted and bare fees, a failure with a
# fee, a zero-fee success, a midnight crossing, an unknown province, one hour
# on two days, a foreign service and a broken line.
RECHARGE_LOG = [
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"30","requestId":"20260402081500250000000000000001","receiveNotifyTime":"20260402081503750","provinceCode":"110"}',
    '{"serviceName":"RECHARGENOTIFYREQ","bussinessRst":"0000","chargefee":49.5,"requestId":"2026040208595900002","receiveNotifyTime":"20260402090001000","provinceCode":"110"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"1001","chargefee":"200","requestId":"2026040208300000003","provinceCode":"110"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"0","requestId":"2026040223595950004","receiveNotifyTime":"20260403000000500","provinceCode":"220"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"20","requestId":"2026040308000000005","receiveNotifyTime":"20260403080000400","provinceCode":"990"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"0000","chargefee":"10","requestId":"2026040210000000006","provinceCode":"110"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"1001","requestId":"2026040210010000007","provinceCode":"110"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"1001","requestId":"2026040210020000008","provinceCode":"110"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"0000","chargefee":"10","requestId":"2026040211000000009","provinceCode":"990"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"1001","requestId":"2026040310000000010","provinceCode":"110"}',
    '{"serviceName":"otherReq"}',
    '{not json',
]
PROVINCE_FILE = ["110 Northfield", "220 Southport"]


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


@pytest.fixture
def recharge(spark, scratch):
    log = read_log_lines(spark, _write(scratch, "log.json", RECHARGE_LOG))
    prov = province_names(numbered_lines(spark, _write(scratch, "province.txt", PROVINCE_FILE)))
    parsed = rc.parse_recharge_records(log)
    m = rc.recharge_measures(rc.valid_recharge(parsed, services=[rc.NOTIFY_SERVICE]), prov)
    return parsed, m, prov


def rows(df):
    return sorted(spark_rows(df))


def test_daily_overview(recharge):
    _, m, _ = recharge
    assert rows(rr.daily_overview(m)) == [("20260402", 4, Decimal("79.50"), 3, 6500),
                                          ("20260403", 1, Decimal("20.00"), 1, 400)]


def test_hourly_failures_and_rates(recharge):
    _, m, _ = recharge
    assert rows(rr.hourly_province_failures(m)) == [
        ("2026040208", "Northfield", 1), ("2026040223", "Southport", 0), ("2026040308", "未知", 0)]
    assert rows(rr.province_success_rate(m)) == [
        ("Northfield", 3, 66.7), ("Southport", 1, 100.0), ("未知", 1, 100.0)]


def test_minute_and_hour_money(recharge):
    _, m, _ = recharge
    assert rows(rr.minute_recharge(m)) == [
        ("202604020815", 1, Decimal("30.00")), ("202604020830", 0, Decimal("0.00")),
        ("202604020859", 1, Decimal("49.50")), ("202604022359", 0, Decimal("0.00")),
        ("202604030800", 1, Decimal("20.00"))]
    assert rows(rr.hourly_recharge(m)) == [
        ("2026040208", 2, Decimal("79.50")), ("2026040223", 0, Decimal("0.00")),
        ("2026040308", 1, Decimal("20.00"))]


def test_one_day_request_failures(recharge):
    parsed, _, prov = recharge
    day = "20260402"
    req = rc.valid_recharge(rc.parsed_where(parsed, F.col("request_id").startswith(day)),
                            services=[rc.REQUEST_SERVICE]).withColumn("day", F.lit(day))
    out = rr.request_failures(rc.with_province(req, prov), by_day=True)
    assert rows(out) == [(day, "Northfield", 2, 66.67), (day, "未知", 0, 0.0)]


def test_rejects_and_reasons(recharge):
    parsed, _, _ = recharge
    reasons = sorted(r[0] for r in spark_rows(parsed.where("reason is not null").select("reason")))
    assert reasons == ["missing_field", "not_json"]


def test_reject_reasons_in_check_order(spark):
    # made-up payloads, one per failing check
    payloads = [
        None, "", "PING", "[1]", '{"a":1} tail',
        '{"bussinessRst":"0000"}', '{"serviceName":5,"bussinessRst":"0000"}',
        '{"serviceName":"sendRechargeReq","bussinessRst":"1001","requestId":"202603011"}',
        '{"serviceName":"sendRechargeReq","bussinessRst":"1001","requestId":"20261301000000000"}',
        '{"serviceName":"sendRechargeReq","bussinessRst":"0000","chargefee":"12,5","requestId":"20260301000000000"}',
        '{"serviceName":"sendRechargeReq","bussinessRst":"0000","chargefee":"","requestId":"20260301000000000"}',
        '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":1e1,"requestId":"20260301000000000","receiveNotifyTime":"2026030100000000"}',
        '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"9.995","requestId":"20260301000000000","receiveNotifyTime":"20260301000000100"}',
        '{"serviceName":"reChargeNotifyReq ","bussinessRst":"0000","chargefee":"1","requestId":"20260301000000000"}',
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "offset long, value string")
    out = {r["offset"]: (r["reason"], r["charge_fee"]) for r in rc.parse_recharge_records(df).collect()}
    assert [out[i][0] for i in range(len(payloads))] == [
        "not_json", "not_json", "not_json", "not_json", "not_json",
        "missing_field", "missing_field", "bad_request_id", "bad_request_id",
        "bad_fee", "bad_fee", "bad_notify_time", None, None]
    assert out[12][1] == Decimal("10.00")  # rounded half up to cents


def _click_records(spark, lines):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [("adclick", 0, i, None if v is None else v.encode("utf-8"), base + dt.timedelta(seconds=i))
            for i, v in enumerate(lines)]
    return spark.createDataFrame(data, "topic string, partition int, offset long, value binary, timestamp timestamp")


CLICKS = ["1704067200000 Hubei Wuhan 1 1", "1704067201000 Hubei Wuhan 2 1", "1704067202000 Hubei Jingzhou 3 1",
          "1704067209999 Hubei Wuhan 4 4", "1704067210000 Hubei Wuhan 5 3", "1704153599999 Hubei Wuhan 6 2",
          "1704153600000 Hunan Changsha 7 1", "t1704153600000 Hunan Changsha 7 1", "1704153600000 Hunan Changsha 7",
          None]


def test_clicks_running_and_top_three(spark):
    clicks = ck.valid_clicks(ck.parse_click_records(_click_records(spark, CLICKS)))
    assert rows(ck.running_clicks(clicks)) == sorted([
        ("2024-01-01", "Hubei", "Wuhan", "1", 2), ("2024-01-01", "Hubei", "Jingzhou", "1", 1),
        ("2024-01-01", "Hubei", "Wuhan", "2", 1), ("2024-01-01", "Hubei", "Wuhan", "3", 1),
        ("2024-01-01", "Hubei", "Wuhan", "4", 1), ("2024-01-02", "Hunan", "Changsha", "1", 1)])
    top = ck.rank_ads(ck.ad_province_clicks(clicks))
    assert rows(top.select("date", "province", "ad", "clicks")) == sorted([
        ("2024-01-01", "Hubei", "1", 3), ("2024-01-01", "Hubei", "2", 1), ("2024-01-01", "Hubei", "3", 1),
        ("2024-01-02", "Hunan", "1", 1)])
    lists = {(r[0], r[1]): [tuple(x) for x in r[2]] for r in ck.top_ads_lists(top).collect()}
    assert lists[("2024-01-01", "Hubei")] == [("1", 3), ("2", 1), ("3", 1)]


def test_split_like_java(spark):
    cases = ["a  b", " a", "a ", " ", "", "a\tb\rc"]
    df = spark.createDataFrame([(c,) for c in cases], "line string")
    got = [r[0] for r in df.select(split_words("line")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a"], [], [""], ["a\tb\rc"]]


def test_blacklist_then_count(spark):
    # made-up line and blocked names
    lines = spark.createDataFrame([(0, "apple pear plum fig pear2")], "line_id long, line string")
    blocked = spark.createDataFrame([("apple",), ("pear2",), ("kiwi",), ("pear2",)], "word string")
    kept = wd.drop_blocked(wd.tokens(lines), blocked)
    assert rows(kept.groupBy("word").count()) == [("fig", 1), ("pear", 1), ("plum", 1)]


def test_resume_from_saved_offset(spark):
    recs = spark.createDataFrame([("t", 0, o, None, None, None, 0) for o in range(3)] + [("t", 1, 0, None, None, None, 0)],
                                 "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestampType int")
    saved = spark.createDataFrame([("t", 0, 2)], "topic string, partid int, offset long")
    assert rows(resume_filter(recs, saved).select("partition", "offset")) == [(0, 2), (1, 0)]


def test_request_failures_job_appends_and_refuses_bad_day(spark, scratch):
    log = _write(scratch, "log.json", RECHARGE_LOG)
    prov = _write(scratch, "province.txt", PROVINCE_FILE)
    out, rej = os.path.join(scratch, "report"), os.path.join(scratch, "rejects")
    with pytest.raises(SystemExit):
        jobs.main(["request-failures", "--log", log, "--provinces", prov, "--out", out, "--rejects", rej])
    with pytest.raises(ValueError):
        jobs.run_request_failures(spark, log, prov, "", out, rej, "text", "text")
    for _ in range(2):  # running a day again replaces its rows
        jobs.run_request_failures(spark, log, prov, "20260402", out, rej, "text", "text")
    assert rows(spark.read.parquet(out).drop("report_day")) == [("20260402", "Northfield", 2, 66.67), ("20260402", "未知", 0, 0.0)]
    assert spark.read.parquet(rej).count() == 2


def test_order_merge_is_replay_safe(spark, scratch):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    schema = "topic string, partition int, offset long, value binary, timestamp timestamp"
    b0 = spark.createDataFrame([("orders", 0, 0, b"a 1", base), ("orders", 0, 1, b"b 2", base)], schema)
    b1 = spark.createDataFrame([("orders", 0, 2, b"c 1", base + dt.timedelta(seconds=5)), ("orders", 0, 3, b"d 3", base)], schema)
    root = os.path.join(scratch, "orders")
    jobs.apply_orders(spark, b0, root, 0)
    first = rows(jobs.apply_orders(spark, b1, root, 1))
    assert first == [(1, "c"), (2, "b"), (3, "d")]
    assert rows(jobs.apply_orders(spark, b1, root, 1)) == first  # replayed batch
