"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else round(v, 6))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):  # a struct: compare its field values in order
        return ("l", tuple(_norm(x) for x in v.values()))
    if isinstance(v, bytes | bytearray):
        return ("b", bytes(v))
    return ("v", v)


def spark_rows(df):
    """Rows as plain tuples; timestamps come back as naive UTC."""
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if hasattr(v, "asDict"):
                v = tuple(v)
            if isinstance(v, list):
                v = [tuple(x) if hasattr(x, "asDict") else x for x in v]
            vals.append(v)
        out.append(tuple(vals))
    return out


def assert_matches(spark, df, data_dir: str, sql: str):
    """Same column names and the same multiset of rows."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    cols, expected = duck(data_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows(df)), key=repr)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    if got != exp:
        gs, es = set(got), set(exp)
        missing = [r for r in exp if r not in gs][:5]
        extra = [r for r in got if r not in es][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected\nmissing: {missing}\nextra: {extra}")
