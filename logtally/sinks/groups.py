"""Tables that change group by group, such as one date or one bucket of ids at a time.

A batch writes the groups it touches to files of their own and then publishes a small table that
tells which batch each group is to be read from. Files of all other groups stay as they are.
The table is published as a whole, so readers see all of a batch or nothing,
and a batch that runs again starts from what the batches before it left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.sinks import tables

# Batches written by this process, per table: only their files are ever removed.
_WRITTEN: dict[str, set[int]] = {}


def _current(spark: SparkSession, root: str, group: str, before: int | None = None) -> DataFrame | None:
    return tables.read_version(spark, f"{root}_current", before, f"{group} string, batch_id long")


def read_groups(spark: SparkSession, root: str, schema: str, group: str, before: int | None = None) -> DataFrame:
    """All groups as the newest batch left them, or the newest one below ``before``. schema: the stored columns without ``group``."""
    current = _current(spark, root, group, before)
    if current is None:
        return spark.createDataFrame([], f"{schema}, {group} string")
    rows = spark.read.schema(f"{schema}, {group} string, batch_id long").parquet(root)
    return rows.join(current, [group, "batch_id"], "left_semi").select([c for c in rows.columns if c != "batch_id"])


def replace_groups(rows: DataFrame, root: str, batch_id: int, group: str,
                   merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Put rows in place of the groups that they belong to; with ``merge``, ``merge(held rows, rows)``.

    ``group`` is a string column without nulls. Only the groups named in rows are read and written.
    """
    spark = rows.sparkSession
    rows = rows.persist()
    try:
        touched = rows.select(group).distinct()
        whole = rows
        if merge is not None:
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != group)
            whole = merge(read_groups(spark, root, schema, group, before=batch_id).join(touched, group, "left_semi"), rows)
        tables.write_batch(whole, root, batch_id, group)
        now = touched.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        earlier = _current(spark, root, group, before=batch_id)
        if earlier is not None:
            now = earlier.join(touched, group, "left_anti").unionByName(now)
        tables.write_version(now, f"{root}_current", batch_id)
        _drop_superseded(spark, root, batch_id, group, [r[0] for r in touched.collect()])
    finally:
        rows.unpersist()


def _drop_superseded(spark: SparkSession, root: str, batch_id: int, group: str, names: list[str]) -> None:
    """Remove this process's older files of some groups; the newest before this batch stay, as a repeated batch needs them."""
    mine = _WRITTEN.setdefault(root, set())
    mine.add(batch_id)
    for name in names:
        fs, folder = tables.file_system(spark, f"{root}/{group}={name}")
        if not fs.exists(folder):
            continue
        held = sorted(int(f.getPath().getName().split("=")[1]) for f in fs.listStatus(folder) if f.getPath().getName().startswith("batch_id="))
        for old in [x for x in held if x < batch_id][:-1]:
            if old in mine:
                fs.delete(tables.file_system(spark, f"{root}/{group}={name}/batch_id={old}")[1], True)
