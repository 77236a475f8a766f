"""Keyed tables on a shared file system, updated by small batches.

Keys are dealt into buckets by hash. A batch appends its rows as a small file of changes; every few
batches the changes are folded into the buckets that they belong to, and only those buckets
are written. Readers merge the buckets with the changes that came since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.sinks import tables
from logtally.sinks.groups import read_groups, replace_groups

BUCKETS = 256
FOLD_EVERY = 20

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def _pending(spark: SparkSession, root: str, schema: str, through: int | None = None) -> DataFrame:
    """Changes that no fold has taken yet."""
    folds = [v for v in tables.versions(spark, f"{root}/buckets_current") if through is None or v < through]
    changes = tables.read_batches(spark, f"{root}/changes", schema)
    changes = changes.where(F.col("batch_id") > (folds[-1] if folds else -1))
    return changes.where(F.col("batch_id") <= through) if through is not None else changes


def upsert(changes: DataFrame, root: str, batch_id: int, key: str, schema: str, merge: Merge, fold_every: int = FOLD_EVERY) -> None:
    """Insert new keys and update known ones. A batch that runs again replaces its own changes.

    changes: one row per key, with the columns of schema. merge(held, changes) makes one row per key out of both.
    """
    tables.write_batch(changes, f"{root}/changes", batch_id)
    if batch_id % fold_every == fold_every - 1:
        fold(changes.sparkSession, root, batch_id, key, schema, merge)


def fold(spark: SparkSession, root: str, batch_id: int, key: str, schema: str, merge: Merge) -> None:
    """Write all changes up to a batch into the buckets that they touch."""
    waiting = _pending(spark, root, schema, batch_id).drop("batch_id")
    whole = merge(waiting.limit(0), waiting)
    bucketed = whole.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("string"))

    def by_bucket(held: DataFrame, rows: DataFrame) -> DataFrame:
        merged = merge(held.drop("bucket"), rows.drop("bucket"))
        return merged.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("string")).repartition("bucket")

    replace_groups(bucketed, f"{root}/buckets", batch_id, "bucket", by_bucket)


def read_upserted(spark: SparkSession, root: str, schema: str, merge: Merge) -> DataFrame:
    """The whole table, one row per key."""
    held = read_groups(spark, f"{root}/buckets", schema, "bucket").drop("bucket")
    return merge(held, _pending(spark, root, schema).drop("batch_id"))
