"""Relational sinks through Spark's JDBC writer.

Appends and snapshots are plain JDBC writes (the writer batches prepared
statements per partition). An upsert writes the batch to a staging table
and then runs one database-side MERGE, so the database applies it in one
statement instead of one round trip per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append ``df`` to a database table."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def jdbc_snapshot(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace the table's rows with ``df`` (keeps the table definition)."""
    (df.write.option("truncate", "true")
     .jdbc(url, table, mode="overwrite", properties=properties or {}))


def jdbc_replace_batch(df: DataFrame, url: str, table: str, batch_id: int, properties: dict | None = None) -> None:
    """Add one batch's rows to a table, in place of any that the same batch wrote before.

    Rows carry their ``batch_id``. They go to a staging table first and are moved
    from there in one transaction, so a batch that fails half way or runs again
    leaves each row once. The first batch creates the table.
    """
    rows, staging = df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{table}_staging"
    jdbc_snapshot(rows, url, staging, properties)
    jdbc_append(rows.limit(0), url, table, properties)
    dialect = df.sparkSession._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    cols = ", ".join(dialect.quoteIdentifier(c) for c in rows.columns)
    execute(df.sparkSession, url, [
        f"DELETE FROM {table} WHERE {dialect.quoteIdentifier('batch_id')} = {int(batch_id)}",
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}",
    ], properties)


def merge_statement(target: str, staging: str, key: list[str], cols: list[str], dialect: str) -> str:
    """The upsert statement for a dialect: ``mysql`` or standard ``merge``."""
    others = [c for c in cols if c not in key]
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in others)
        return (f"INSERT INTO {target} ({', '.join(cols)}) SELECT {', '.join(cols)} FROM {staging} "
                f"ON DUPLICATE KEY UPDATE {updates}")
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    sets = ", ".join(f"{c} = s.{c}" for c in others)
    vals = ", ".join(f"s.{c}" for c in cols)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({vals})")


def execute(spark, url: str, statements: list[str], properties: dict | None = None) -> None:
    """Run statements on the database from the driver, in one transaction."""
    props = spark._jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        if k != "driver":
            props.setProperty(k, v)
    if properties and "driver" in properties:
        spark._jvm.java.lang.Class.forName(properties["driver"])
    conn = spark._jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        for s in statements:
            st.execute(s)
        conn.commit()
        st.close()
    finally:
        conn.close()


def jdbc_upsert(df: DataFrame, url: str, target: str, key: list[str], staging: str | None = None,
                dialect: str = "merge", properties: dict | None = None) -> None:
    """Insert new keys and update known ones, replay-safe.

    ``df`` must hold one row per key (reduce it first, e.g. keep the latest
    version per key); the staging table is replaced on every call.
    """
    staging = staging or f"{target}_staging"
    jdbc_snapshot(df, url, staging, properties)
    execute(df.sparkSession, url, [merge_statement(target, staging, key, df.columns, dialect)], properties)
