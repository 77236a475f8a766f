"""Topic positions that a stream has read, kept as runs of offsets.

An archive can hold copies of a record in files that lie far apart. To count each position once, a
stream must know all it has read. Kept as runs of neighbouring offsets, that is one row for each
topic partition as long as no offset is missing, however many records it covers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.sinks import tables

#: Offsets are compared within spans of this many, so no task sees all of a partition's records.
SPAN = 1024
RUNS = "topic string, partition int, first long, last long"


def _span(offset: str) -> F.Column:
    return F.floor(F.col(offset) / SPAN)


def merged_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Join runs (keys, first, last) that overlap or follow each other without a gap."""
    order = Window.partitionBy(*keys).orderBy("first")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = runs.withColumn("begins", F.when(F.col("first") > reached + 1, 1).when(reached.isNull(), 1).otherwise(0))
    numbered = begins.withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def offset_runs(records: DataFrame) -> DataFrame:
    """The positions of records as runs: first within spans of offsets, then over each partition."""
    positions = records.select("topic", "partition", F.col("offset").alias("first"), F.col("offset").alias("last")).distinct()
    within = merged_runs(positions.withColumn("span", _span("first")), "topic", "partition", "span").drop("span")
    return merged_runs(within, "topic", "partition")


def without_read(records: DataFrame, read: DataFrame) -> DataFrame:
    """Records whose position lies in no run of ``read``.

    A span of offsets either lies inside a run, which one running maximum per partition tells, or
    is compared with the few runs that begin or end in it.
    """
    keys = ["topic", "partition", "span"]
    spans = records.select("topic", "partition", _span("offset").alias("span")).distinct()
    ends = read.select("topic", "partition", "first", "last", _span("first").alias("span"), _span("last").alias("last_span"))
    marks = spans.withColumn("last_span", F.lit(None).cast("bigint")).withColumn("asked", F.lit(True)).unionByName(
        ends.select(*keys, "last_span", F.lit(False).alias("asked")))
    earlier = Window.partitionBy("topic", "partition").orderBy("span").rangeBetween(Window.unboundedPreceding, -1)
    inside = marks.withColumn("whole", F.coalesce(F.max("last_span").over(earlier) > F.col("span"), F.lit(False))).where("asked")
    edges = ends.withColumn("span", F.explode(F.array_distinct(F.array("span", "last_span")))).groupBy(*keys).agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))
    known = inside.select(*keys, "whole").join(edges, keys, "left").where(F.col("whole") | F.col("runs").isNotNull())
    joined = records.withColumn("span", _span("offset")).join(known, keys, "left")
    held = F.exists("runs", lambda r: (r["first"] <= F.col("offset")) & (F.col("offset") <= r["last"]))
    return joined.where(~F.coalesce(F.col("whole") | held, F.lit(False))).select(*records.columns)


def save_positions(records: DataFrame, root: str, batch_id: int) -> None:
    """Add the positions of a batch's records to those that earlier batches read."""
    runs, read = offset_runs(records), tables.read_version(records.sparkSession, root, batch_id, RUNS)
    tables.write_version(runs if read is None else merged_runs(read.unionByName(runs), "topic", "partition"), root, batch_id)


def each_position_once(process: Callable[[DataFrame, int], None], root: str, saves: bool = False) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function so that it never sees a position that an earlier batch read.

    The runs are stored under ``root`` after the batch is processed, under its id: a batch that
    runs again sees the same records. Copies within one batch are left to ``process``.
    With ``saves``, ``process`` calls ``save_positions`` itself, on rows it has persisted, so that
    the batch is not read again for them.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        read = tables.read_version(batch.sparkSession, root, batch_id, RUNS)
        process(batch if read is None else without_read(batch, read), batch_id)
        if not saves:
            save_positions(batch, root, batch_id)
    return run
