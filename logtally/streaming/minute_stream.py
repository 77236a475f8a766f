"""Streaming per-minute top-up money with an event-time watermark.

Event time is the request time in the request id. Minutes are kept as
streaming state until the watermark (newest request time seen minus the
delay) passes their end; then each minute is appended once to the output
table and its state is dropped, so state stays bounded. Records for minutes
already past the watermark are dropped as late. Copies of a record stored
twice at one topic position share its event time, so they are dropped with
de-duplication state that also expires with the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.operators import recharge as rc
from logtally.streaming.common import Trigger


def minute_totals(records: DataFrame, provinces: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Streaming per-minute orders, paid orders and money with a ``delay`` watermark."""
    parsed = rc.parse_recharge_records(records.select("topic", "partition", "offset", "value", "timestamp"))
    notes = rc.parsed_where(parsed, F.col("reason").isNull() & rc.service_is(rc.NOTIFY_SERVICE)).select(
        *rc.PARSED_COLUMNS, "request_ms", "notify_ms")
    m = rc.recharge_measures(notes, provinces).withColumn("event_time", F.timestamp_millis("request_ms"))
    return (m.withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
            .groupBy(F.window("event_time", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("total"), F.sum("paid").cast("bigint").alias("paid_count"),
                 F.sum("fee").cast("decimal(18,2)").alias("money"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total", "paid_count", "money"))


def start(records: DataFrame, provinces: DataFrame, out_path: str, checkpoint: str,
          delay: str = "10 minutes", trigger: Trigger = Trigger(interval="1 minute")) -> StreamingQuery:
    """Append finished minutes to a Parquet table (exactly once via the file sink log)."""
    writer = (minute_totals(records, provinces, delay).writeStream.outputMode("append")
              .format("parquet").option("path", out_path).option("checkpointLocation", checkpoint))
    return trigger.apply(writer).start()
