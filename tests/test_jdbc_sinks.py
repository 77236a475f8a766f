"""JDBC sinks against an embedded in-memory Derby database (same process)."""

import pytest

from logtally.plans import recharge as P
from logtally.plans.folder import read_table
from logtally.sinks import jdbc
from logtally.streaming import recharge_stream as RS
from tests.oracle import spark_rows

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture
def url(scratch):
    return "jdbc:derby:memory:logtally_" + scratch.rsplit("-", 1)[-1].replace("_", "") + ";create=true"


def _read(spark, url, table):
    return sorted(spark_rows(spark.read.jdbc(url, table, properties=DRIVER)))


def test_append_and_snapshot(spark, url):
    df = spark.createDataFrame([("20260301", 3, 66.7)], "day string, total int, rate double")
    jdbc.jdbc_append(df, url, "REPORT", DRIVER)
    jdbc.jdbc_append(df, url, "REPORT", DRIVER)
    assert len(_read(spark, url, "REPORT")) == 2
    snap = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    jdbc.jdbc_snapshot(snap, url, "SNAP", DRIVER)
    jdbc.jdbc_snapshot(snap.where("k = 'b'"), url, "SNAP", DRIVER)
    assert _read(spark, url, "SNAP") == [("b", 2)]


def test_upsert_inserts_updates_and_replays(spark, url):
    jdbc.execute(spark, url, ["CREATE TABLE ORDERS_BY_ID (ID BIGINT PRIMARY KEY, NAME VARCHAR(64))"], DRIVER)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "ID long, NAME string")
    jdbc.jdbc_upsert(first, url, "ORDERS_BY_ID", ["ID"], properties=DRIVER)
    second = spark.createDataFrame([(1, "c"), (3, "d")], "ID long, NAME string")
    jdbc.jdbc_upsert(second, url, "ORDERS_BY_ID", ["ID"], properties=DRIVER)
    jdbc.jdbc_upsert(second, url, "ORDERS_BY_ID", ["ID"], properties=DRIVER)  # replayed batch
    assert _read(spark, url, "ORDERS_BY_ID") == [(1, "c"), (2, "b"), (3, "d")]


def test_a_batch_replaces_its_own_rows(spark, url):
    one, two = (spark.createDataFrame([(k, 1)], "k string, v int") for k in "ab")
    for rows, batch in ((one, 0), (two, 1), (two, 1), (two, 0)):
        jdbc.jdbc_replace_batch(rows, url, "LOG", batch, DRIVER)
    assert _read(spark, url, "LOG") == [("b", 1, 0), ("b", 1, 1)]


def test_stream_reports_in_sql_tables(spark, url, sf_small, scratch):
    """An interval spread over two batches is one row on read, and a replayed batch changes nothing."""
    records, provinces = read_table(spark, sf_small, "recharge_topic").distinct(), P.provinces(spark, sf_small)
    halves = [records.where(f"offset % 2 = {i}") for i in (0, 1)]
    sql = RS.SqlReports(url, DRIVER)
    for half, batch in ((halves[0], 0), (halves[1], 1), (halves[1], 1)):
        RS.process_batch(half, batch, provinces, RS.RechargeOutputs(scratch), sql=sql)
    expected = sorted(spark_rows(P.batch_province_success_log(spark, sf_small)))
    assert sorted(spark_rows(RS.read_sql_province_log(spark, sql))) == expected
    assert sorted(spark_rows(RS.read_province_log(spark, scratch))) == expected


def test_mysql_statement_shape():
    s = jdbc.merge_statement("orders_by_id", "orders_by_id_staging", ["id"], ["id", "name"], "mysql")
    assert s == ("INSERT INTO orders_by_id (id, name) SELECT id, name FROM orders_by_id_staging "
                 "ON DUPLICATE KEY UPDATE name = VALUES(name)")
