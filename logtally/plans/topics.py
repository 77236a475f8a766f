"""Topic-position jobs: resuming from saved offsets, batch offset ranges,
saving offsets after a run, and decoding archived records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import offsets as off
from logtally.plans.folder import read_table
from logtally.sources.topics import decode_records, distinct_records, resume_filter


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records a restarted consumer of the recharge and click topics reads."""
    records = _union([read_table(spark, data_dir, t) for t in ("recharge_topic", "click_topic")])
    saved = read_table(spark, data_dir, "saved_offsets")
    kept = resume_filter(records, saved)
    return distinct_records(kept).select("topic", "partition", "offset", "key", "value", "timestamp")


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5000-second broker-time batch and partition of the recharge topic: the half-open offset range covered."""
    return off.offset_ranges(read_table(spark, data_dir, "recharge_topic"))


def offset_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved-offset table after consuming the recharge topic to its end."""
    return off.merge_offsets(read_table(spark, data_dir, "saved_offsets"),
                             read_table(spark, data_dir, "recharge_topic"), "recharge")


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the three topic archives once, key and payload as text."""
    records = _union([read_table(spark, data_dir, t)
                      for t in ("recharge_topic", "click_topic", "order_topic")])
    return decode_records(distinct_records(records))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where restarted consumers of the recharge and click topics begin, and how many records they have to read."""
    records = read_table(spark, data_dir, "recharge_topic").unionByName(read_table(spark, data_dir, "click_topic"))
    return off.consumer_lag(records, read_table(spark, data_dir, "saved_offsets"))
