"""Table sinks on a shared file system (Parquet).

* Batch logs: each batch's rows go to their own ``batch_id=N`` partition,
  replaced as a whole on replay (dynamic partition overwrite).
* Counters: per-batch deltas are stored the same way and summed on read,
  so a replayed batch replaces its delta instead of adding it twice.
* Versioned tables (snapshots and merged tables): version N is written to
  its own folder and becomes visible only once complete (``_SUCCESS``);
  readers take the newest complete version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_batch(df: DataFrame, root: str, batch_id: int, *groups: str) -> None:
    """Replace the rows of one batch under ``root/batch_id=N``, below folders by ``groups`` if given."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*groups, "batch_id").parquet(root))


def holds_rows(spark: SparkSession, root: str) -> bool:
    """Whether any batch has written rows under ``root``."""
    fs, path = file_system(spark, root)
    return fs.exists(path) and any(f.getPath().getName().startswith("batch_id=") for f in fs.listStatus(path))


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All batch rows written under ``root`` (with their ``batch_id``).

    With a ``schema``, a table to which no batch has written any row is empty
    rather than an error.
    """
    if schema is not None and not holds_rows(spark, root):
        return spark.createDataFrame([], f"{schema}, batch_id long")
    return spark.read.parquet(root)


def to_counters(df: DataFrame, key_col: str, fields: list[str]) -> DataFrame:
    """Wide rows to ``(key, field, value double)`` counter deltas."""
    return df.select(F.col(key_col).cast("string").alias("key"),
                     F.explode(F.array(*[F.struct(F.lit(f).alias("field"),
                                                  F.col(f).cast("double").alias("value"))
                                         for f in fields])).alias("_kv")) \
        .select("key", "_kv.field", "_kv.value")


def add_counters(deltas: DataFrame, root: str, batch_id: int) -> None:
    """Record one batch's counter deltas (``key, field, value``), replay-safe."""
    write_batch(deltas.select("key", "field", F.col("value").cast("double")), root, batch_id)


def read_counters(spark: SparkSession, root: str) -> DataFrame:
    """Current counter values: the newest compacted base (if any) plus the
    batch deltas recorded after it."""
    base_root = f"{root}_base"
    vs = versions(spark, base_root)
    deltas = read_batches(spark, root, "key string, field string, value double")
    if vs:
        base = spark.read.parquet(f"{base_root}/version={vs[-1]}")
        deltas = base.unionByName(deltas.where(F.col("batch_id") > vs[-1]).select("key", "field", "value"))
    return (deltas.groupBy("key", "field")
            .agg(F.sum("value").cast("double").alias("value")))


def compact_counters(spark: SparkSession, root: str, through_batch: int) -> None:
    """Fold the deltas of batches up to ``through_batch`` into a base table.

    Writes ``<root>_base/version=<through_batch>`` from the previous base
    and the deltas after it; running it again rebuilds the same version.
    Later reads add only deltas newer than the base, so reading counters
    does not grow with the age of the stream.
    """
    base_root = f"{root}_base"
    prior = [v for v in versions(spark, base_root) if v < through_batch]
    deltas = spark.read.parquet(root).where(F.col("batch_id") <= through_batch)
    if prior:
        deltas = deltas.where(F.col("batch_id") > prior[-1]).select("key", "field", "value").unionByName(
            spark.read.parquet(f"{base_root}/version={prior[-1]}"))
    summed = deltas.groupBy("key", "field").agg(F.sum("value").cast("double").alias("value"))
    write_version(summed, base_root, through_batch)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, ascending."""
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = re.fullmatch(r"version=(\d+)", st.getPath().getName())
        if m and st.isDirectory() and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


# Versions written by this process, per table root. Only these are ever
# pruned: a job removes old versions it made itself, never others' data.
_WRITTEN: dict[str, list[int]] = {}
KEEP_VERSIONS = 2


def write_version(df: DataFrame, root: str, version: int, keep: int | None = KEEP_VERSIONS) -> None:
    """Write version ``version`` of the table at ``root``.

    With ``keep``, versions older than the newest ``keep`` that this process
    wrote earlier are removed, so a long-running stream keeps a bounded
    number of versions.
    """
    df.write.mode("overwrite").parquet(f"{root}/version={version}")
    mine = _WRITTEN.setdefault(root, [])
    if version not in mine:
        mine.append(version)
    if keep:
        _prune(df.sparkSession, root, keep)


def _prune(spark: SparkSession, root: str, keep: int) -> None:
    mine = sorted(_WRITTEN.get(root, []))
    newest = versions(spark, root)[-keep:]
    for v in mine:
        if v not in newest and v < (newest[0] if newest else v + 1):
            fs, p = file_system(spark, f"{root}/version={v}")
            fs.delete(p, True)
            _WRITTEN[root].remove(v)


def read_version(spark: SparkSession, root: str, before: int | None = None,
                 schema=None) -> DataFrame | None:
    """The newest complete version (older than ``before`` when given), or None."""
    vs = [v for v in versions(spark, root) if before is None or v < before]
    if not vs:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root}/version={vs[-1]}")


def replace_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    """Publish ``df`` as the whole table after batch ``batch_id``."""
    write_version(df, root, batch_id)


def merge_version(updates: DataFrame, root: str, batch_id: int, merge) -> None:
    """Write version ``batch_id`` = merge(previous version, updates).

    The previous version is the newest one before this batch, so replaying a
    batch recomputes the same version from the same inputs.
    """
    spark = updates.sparkSession
    current = read_version(spark, root, before=batch_id, schema=updates.schema)
    merged = updates if current is None else merge(current, updates)
    write_version(merged, root, batch_id)
