"""Publishing text lines as topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def lines_as_messages(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """One keyless message per line of the text file(s) at ``path``.

    Lines end at ``\\n``; the terminator is not part of the message and empty
    lines are published too. Partition, offset and time are the broker's.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                        F.encode("value", "UTF-8").alias("value"))


def publish(messages: DataFrame, bootstrap: str) -> None:
    """Write messages to a live topic (needs Spark's Kafka connector)."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap).save()


def publish_to_archive(messages: DataFrame, folder: str) -> None:
    """Append messages to a topic archive folder (Parquet)."""
    messages.write.mode("append").parquet(folder)
