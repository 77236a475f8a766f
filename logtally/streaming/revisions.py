"""Day reports of top-ups, revised whenever late records change them.

Each batch stores what it adds to every (request day, broker date). A revision
is the sum of all that arrived up to its date, so it does not depend on how the
stream is cut, and a batch that runs again replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.timecodes import utc_date_of_timestamp
from logtally.operators import recharge as rc
from logtally.operators.recharge_reports import MONEY, daily_overview
from logtally.sinks import tables
from logtally.sinks.jdbc import jdbc_replace_batch
from logtally.streaming.common import ALL_TIME, Trigger, write_batches

ARRIVALS = "day string, as_of date, total long, money decimal(18,2), success long, time_ms long"
SQL_TABLE = "recharge_arrivals"


def day_arrivals(records: DataFrame) -> DataFrame:
    """What topic records add to each request day, by the UTC date on which they arrived."""
    valid = rc.valid_recharge(rc.parse_recharge_records(records), services=[rc.NOTIFY_SERVICE], extra=["timestamp"])
    m = rc.notification_measures(valid).withColumn("as_of", utc_date_of_timestamp("timestamp"))
    return daily_overview(m, "day", "as_of")


def report_revisions(arrivals: DataFrame) -> DataFrame:
    """Each day's report as known at the end of every date on which records of that day arrived."""
    so_far = Window.partitionBy("day").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    sums = arrivals.groupBy("day", "as_of").agg(*[F.sum(c).alias(c) for c in ("total", "money", "success", "time_ms")])
    return sums.select("day", "as_of", F.sum("total").over(so_far).alias("total"),
                       F.sum("money").over(so_far).cast(MONEY).alias("money"),
                       F.sum("success").over(so_far).alias("success"), F.sum("time_ms").over(so_far).alias("time_ms"))


def start(records: DataFrame, out: str, checkpoint: str, trigger: Trigger = Trigger(interval="5 minutes"),
          dedup_delay: str | None = ALL_TIME, sql_url: str | None = None, sql_properties: dict[str, str] | None = None) -> StreamingQuery:
    """Keep the arrivals of a stream of topic records under ``out`` and, given an address, in a SQL table."""
    def store(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(day_arrivals(batch), out, batch_id)
        if sql_url:
            stored = tables.read_batches(batch.sparkSession, out, ARRIVALS).where(F.col("batch_id") == batch_id)
            jdbc_replace_batch(stored.drop("batch_id"), sql_url, SQL_TABLE, batch_id, sql_properties)

    return write_batches(records.select("topic", "partition", "offset", "value", "timestamp"), store,
                         f"{out}_read_positions", checkpoint, trigger, dedup_delay)


def read_revisions(spark: SparkSession, out: str) -> DataFrame:
    """The current revisions of all days."""
    return report_revisions(tables.read_batches(spark, out, ARRIVALS))


def read_sql_revisions(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The same revisions, read from the SQL table."""
    return report_revisions(spark.read.jdbc(url, SQL_TABLE, properties=properties or {}))
