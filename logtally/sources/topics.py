"""Topic records: archives stored as tables, and live topics.

A record is identified by (topic, partition, offset). Archives may store a
record twice at the same position; those copies are identical, so every
consumer here counts a position once. Dropping copies is a hash shuffle on
the three position columns, which spreads evenly however skewed the
payloads are; callers parse and project first so that only narrow rows
cross the shuffle.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.text import utf8_text
from logtally.schemas import TOPIC_RECORD


def read_topic_archive(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic archive (Parquet with the consumer's columns)."""
    return spark.read.schema(TOPIC_RECORD).parquet(path)


def stream_topic_archive(spark: SparkSession, folder: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic archive folder read as a stream: each new file joins the stream."""
    reader = spark.readStream.format("parquet").schema(TOPIC_RECORD)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def stream_live_topic(spark: SparkSession, bootstrap: str, topics: str,
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A live topic through Spark's Kafka source (needs the Kafka connector).

    ``starting_offsets`` is ``earliest``, ``latest`` or the JSON made by
    :func:`starting_offsets_json` to resume from saved positions. The stream
    fails when records it has not read are gone from the topic.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return distinct_copies(records)


def distinct_copies(rows: DataFrame) -> DataFrame:
    """Drop copies of a record stored twice at one topic position.

    Copies at one position are identical, and every column derived from a
    record is a deterministic function of it, so rows that carry the
    position are de-duplicated by all their columns. That plans as a hash
    aggregation keyed by the row (no per-column ``first`` buffers, which
    would force a sort-based aggregation), combining copies on the map side.
    """
    return rows.distinct()


def decode_records(records: DataFrame) -> DataFrame:
    """Key and payload bytes decoded as UTF-8 text (null stays null)."""
    return records.select(
        "topic", "partition", "offset",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "timestamp",
    )


def latest_saved_offsets(saved: DataFrame) -> DataFrame:
    """One saved position per (topic, partid): the greatest stored offset."""
    return saved.groupBy("topic", "partid").agg(F.max("offset").alias("saved_offset"))


def resume_filter(records: DataFrame, saved: DataFrame) -> DataFrame:
    """Records a restarted consumer reads.

    A partition with a saved offset resumes at that offset (inclusive); a
    partition without one starts at its earliest record. The saved-offset
    table has one row per topic partition (bounded by the partition count,
    not the data), so after a size check it is broadcast.
    """
    positions = latest_saved_offsets(saved)
    joined = records.join(
        positions,
        (records["topic"] == positions["topic"]) & (records["partition"] == positions["partid"]),
        "left",
    )
    kept = joined.where(F.col("saved_offset").isNull() | (records["offset"] >= F.col("saved_offset")))
    return kept.select(records["*"])


def starting_offsets_json(spark: SparkSession, saved: DataFrame, topic: str,
                          partitions: list[int]) -> str:
    """Kafka ``startingOffsets`` JSON seeded from the saved-offset table.

    ``partitions`` are all of the topic's, which the source requires: those
    without a saved row start at the earliest record (-2). The table holds one row per
    partition, so bringing it to the driver is bounded by the partition count.
    """
    rows = (latest_saved_offsets(saved.where(F.col("topic") == topic))
            .select("partid", "saved_offset").collect())
    positions = {str(r["partid"]): int(r["saved_offset"]) for r in rows}
    for p in partitions:
        positions.setdefault(str(p), -2)
    return json.dumps({topic: positions}, sort_keys=True)
