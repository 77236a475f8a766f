"""Next offsets of a streaming job, recorded after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.offsets import next_offsets
from logtally.sinks import tables

OFFSETS = "topic string, partid int, offset long, saved_at timestamp"


def save_offsets(records: DataFrame, root: str, batch_id: int, topic: str, seed: DataFrame | None = None) -> None:
    """Move each partition's next offset past the batch. Offsets never move back; the first batch starts from ``seed``."""
    consumed = next_offsets(records.where(F.col("topic") == topic)).select("topic", "partid", F.col("next_offset").alias("offset"))
    current = tables.read_version(records.sparkSession, root, batch_id, OFFSETS)
    current = seed if current is None else current
    merged = consumed if current is None else current.select("topic", "partid", "offset").unionByName(consumed)
    newest = merged.groupBy("topic", "partid").agg(F.max("offset").alias("offset"))
    tables.write_version(newest.withColumn("saved_at", F.current_timestamp()), root, batch_id)
