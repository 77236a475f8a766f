"""Topic positions: per-batch offset ranges and the saved-offset table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.timecodes import bucket_start_millis, epoch_millis, millis_to_timestamp


def offset_ranges(records: DataFrame, width_seconds: int = 5000) -> DataFrame:
    """Half-open offset range per broker-time batch and partition.

    ``records`` counts distinct offsets, so copies stored twice count once and
    skipped offsets make ``records`` smaller than the range. Only the three
    position columns and the time are read.
    """
    b = millis_to_timestamp(bucket_start_millis(epoch_millis("timestamp"), width_seconds * 1000))
    pos = records.select(b.alias("batch_start"), "topic", "partition", "offset")
    distinct = pos.distinct()  # copies share position and broker time
    return distinct.groupBy("batch_start", "topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + F.lit(1)).alias("until_offset"),
        F.count(F.lit(1)).alias("records"))


def next_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: the offset after the last one consumed."""
    return records.groupBy("topic", F.col("partition").alias("partid")).agg(
        (F.max("offset") + F.lit(1)).alias("next_offset"))


def merge_offsets(saved: DataFrame, consumed: DataFrame, topic: str) -> DataFrame:
    """The saved-offset table after recording what a run consumed of ``topic``.

    Rows of other topics are kept; each partition of ``topic`` with a saved
    row or consumed records gets the greater of its saved offset and its
    next offset. Offsets never move backwards, so replaying a run is harmless.
    """
    own = saved.where(F.col("topic") == topic).groupBy("topic", "partid").agg(
        F.max("offset").alias("saved_offset"))
    nxt = next_offsets(consumed.where(F.col("topic") == topic))
    merged = own.join(nxt, ["topic", "partid"], "full").select(
        "topic", "partid",
        F.greatest(F.col("saved_offset"), F.col("next_offset")).alias("offset"))
    others = saved.where(F.col("topic") != topic).select("topic", "partid", "offset").distinct()
    return others.unionByName(merged)


def consumer_lag(records: DataFrame, saved: DataFrame) -> DataFrame:
    """Per topic partition: where a restarted consumer begins, the next offset to be written and what is unread.

    Partitions without a saved offset begin at their earliest record. Copies
    are merged while counting, so only positions and times are shuffled.
    """
    positions = records.select("topic", "partition", "offset", "timestamp").distinct()
    starts = saved.groupBy("topic", F.col("partid").alias("partition")).agg(F.max("offset").alias("saved_offset"))
    unread = F.col("saved_offset").isNull() | (F.col("offset") >= F.col("saved_offset"))
    seen = positions.join(starts, ["topic", "partition"], "full_outer")
    return seen.groupBy("topic", "partition").agg(
        F.coalesce(F.max("saved_offset"), F.min("offset")).alias("start_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.count_if(unread & F.col("offset").isNotNull()).alias("unread"),
        F.min(F.when(unread, F.col("timestamp"))).alias("oldest_unread"))
