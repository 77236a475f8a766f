"""Audits, windows and running totals over small tables worked out by hand (all rows made up for the tests)."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from logtally.operators import clicks as ck
from logtally.operators import words as wd
from logtally.operators.outages import province_outages
from logtally.plans import recharge as P
from logtally.plans import topics as T
from logtally.schemas import TOPIC_RECORD
from tests.oracle import spark_rows

UTC = dt.timezone.utc
PAID = '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"30","requestId":"20260402081500000000000000000001","receiveNotifyTime":"20260402081501000","provinceCode":"110"}'
FAILED = '{"serviceName":"reChargeNotifyReq","bussinessRst":"1001","requestId":"20260402081900000000000000000002","provinceCode":"110"}'
REQUEST = '{"serviceName":"sendRechargeReq","bussinessRst":"1001","requestId":"20260402090000000000000000000003","provinceCode":"777"}'
NEXT_DAY = '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"20","requestId":"20260403000100000000000000000004","receiveNotifyTime":"20260403000102000","provinceCode":"777"}'


def at(*clock):
    return dt.datetime(2026, 4, *clock, tzinfo=UTC)


def rows(df):
    return sorted(spark_rows(df))



@pytest.fixture
def folder(spark, scratch):
    """A topic with a stored copy (offset 0), a late record (1) and a payload sent again (2)."""
    log = [(0, PAID, at(2, 8, 15, 2)), (0, PAID, at(2, 8, 15, 2)), (1, FAILED, at(2, 10, 0)), (2, PAID, at(2, 8, 20)),
           (3, REQUEST, at(2, 9, 0, 1)), (4, NEXT_DAY, at(3, 0, 1, 5))]
    records = [("recharge", 0, o, None, bytearray(v.encode()), t, 0) for o, v, t in log]
    spark.createDataFrame(records, TOPIC_RECORD).write.parquet(os.path.join(scratch, "recharge_topic.parquet"))
    spark.createDataFrame([(1, "110 Northfield")], "line_no long, line string").write.parquet(
        os.path.join(scratch, "province_lines.parquet"))
    saved = [("recharge", 0, 3, at(1, 0)), ("recharge", 7, 9, at(1, 0)), ("adclick", 0, 5, at(1, 0))]
    spark.createDataFrame(saved, "topic string, partid int, offset long, saved_at timestamp").write.parquet(
        os.path.join(scratch, "saved_offsets.parquet"))
    return scratch


def test_a_payload_sent_again_is_one_order(spark, folder):
    assert rows(P.daily_overview(spark, folder)) == [
        ("20260402", 3, Decimal("60.00"), 2, 2000), ("20260403", 1, Decimal("20.00"), 1, 2000)]
    assert rows(P.daily_overview_dedup(spark, folder)) == [
        ("20260402", 2, Decimal("30.00"), 1, 1000), ("20260403", 1, Decimal("20.00"), 1, 2000)]


def test_duplicate_request_ids(spark, folder):
    found = P.duplicate_request_ids(spark, folder).selectExpr(
        "request_id", "records", "unix_seconds(first_seen)", "unix_seconds(last_seen)")
    assert rows(found) == [("20260402081500000000000000000001", 2, int(at(2, 8, 15, 2).timestamp()), int(at(2, 8, 20).timestamp()))]


def test_unknown_province_codes(spark, folder):
    assert rows(P.unknown_province_codes(spark, folder)) == [("777", 2)]


def test_outages_cross_hours_and_end_with_a_success(spark):
    """Runs of A: three failures over two hours, two too few, four within one hour with no later row; B never fails thrice."""
    clocks = [("A", "0850", 1), ("A", "0858", 0), ("A", "0859", 0), ("A", "1001", 0), ("A", "1002", 1), ("A", "1003", 0),
              ("A", "1004", 0), ("A", "1005", 1), ("A", "1106", 0), ("A", "1107", 0), ("A", "1108", 0), ("A", "1109", 0),
              ("B", "0900", 0), ("B", "0901", 0), ("B", "0902", 1), ("B", "0903", 0)]
    notifications = spark.createDataFrame([(p, f"20260402{c}00000x", s) for p, c, s in clocks],
                                          "province string, request_id string, success int")
    found = province_outages(notifications).selectExpr(
        "province", "first_request_id", "unix_seconds(started_at)", "unix_seconds(last_failed_at)", "unix_seconds(recovered_at)", "failures")
    assert rows(found) == [
        ("A", "20260402085800000x", *(int(at(2, *c).timestamp()) for c in ((8, 58), (10, 1), (10, 2))), 3),
        ("A", "20260402110600000x", *(int(at(2, *c).timestamp()) for c in ((11, 6), (11, 9))), None, 4)]


def test_late_records(spark, folder):
    assert rows(P.late_recharge_records(spark, folder)) == [("20260402", 3, 1, 6_060_000), ("20260403", 1, 0, 5_000)]


def test_sliding_money(spark, folder):
    """Each order lies in the twelve one-hour windows that begin up to 55 minutes before its own five minutes."""
    got = P.sliding_recharge_money(spark, folder).selectExpr(
        "unix_seconds(window_start)", "unix_seconds(window_end)", "total", "paid_count", "money")
    expected = []
    for newest, sums in ((at(2, 8, 15), (3, 2, Decimal("60.00"))), (at(3, 0, 0), (1, 1, Decimal("20.00")))):
        for i in range(12):
            start = int(newest.timestamp()) - 300 * i
            expected.append((start, start + 3600, *sums))
    assert rows(got) == sorted(expected)


def test_saved_offsets_after_a_run(spark, folder):
    assert rows(T.offset_store_merge(spark, folder).select("topic", "partid", "offset")) == [
        ("adclick", 0, 5), ("recharge", 0, 5), ("recharge", 7, 9)]


def test_clicks_of_blocked_users_do_not_count(spark):
    """User 9 clicks ad 1 three times on one day, in two cities: all of that day's clicks go, also on ad 2."""
    first, second = "2026-04-02", "2026-04-03"
    clicks = spark.createDataFrame(
        [(first, "P", "A", "9", "1")] * 2 + [(first, "P", "B", "9", "1"), (first, "P", "A", "9", "2")]
        + [(first, "P", "A", "8", "1")] * 2 + [(second, "P", "A", "9", "1")],
        "date string, province string, city string, user_id string, ad string")
    assert rows(ck.clicks_without_blacklisted(clicks, max_clicks=2)) == [(first, "P", "A", "1", 2), (second, "P", "A", "1", 1)]


def test_running_total_of_each_word(spark):
    """Words count in order of arrival, line and place, also across the chunks that a word's tokens are cut into."""
    lines = spark.createDataFrame([(1, at(2, 8, 0, 0), "a b a"), (2, at(2, 8, 0, 2), "a"), (3, at(2, 8, 0, 0), "b")],
                                  "line_id long, arrival_ts timestamp, line string")
    assert rows(wd.running_total_per_token(wd.tokens(lines))) == [
        (1, 0, "a", 1), (1, 1, "b", 1), (1, 2, "a", 2), (2, 0, "a", 3), (3, 0, "b", 2)]
