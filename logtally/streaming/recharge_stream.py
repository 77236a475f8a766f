"""The streaming top-up job.

On each trigger the batch is parsed once and persisted, then it feeds every
report: the day counters (total, money, success, time) and the
hour-by-province failure counters, the per-batch province success log and
the per-batch hourly paid log, and the quarantine. Only after those writes
does the job record each partition's next offset. Every write is keyed by
the batch id, so a batch replayed after a failure replaces its own output
and the counters (summed over batch deltas on read) are not inflated. The two
per-batch logs can go to SQL tables as well, in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.operators import recharge as rc
from logtally.operators import recharge_reports as rr
from logtally.sinks import tables
from logtally.sinks.jdbc import jdbc_replace_batch
from logtally.sources.topics import resume_filter
from logtally.streaming.common import ALL_TIME, Trigger, write_batches
from logtally.streaming.offsets import save_offsets
from logtally.streaming.positions import save_positions

TOPIC = "recharge"


@dataclass
class RechargeOutputs:
    root: str

    @property
    def counters(self) -> str:
        return f"{self.root}/counters"

    @property
    def province_log(self) -> str:
        return f"{self.root}/batch_province_success_log"

    @property
    def hourly_log(self) -> str:
        return f"{self.root}/batch_hourly_recharge_log"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def offsets(self) -> str:
        return f"{self.root}/saved_offsets"

    @property
    def positions(self) -> str:
        return f"{self.root}/read_positions"


@dataclass
class SqlReports:
    """A database that takes the per-batch logs, and its two tables (created by the first batch)."""
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    province_table: str = "batch_province_success_log"
    hourly_table: str = "batch_hourly_recharge_log"


def counter_deltas(m: DataFrame) -> DataFrame:
    """Counter increments of one batch: day fields and hour/province failures."""
    day = rr.daily_overview(m).withColumnRenamed("time_ms", "time")
    day_kv = tables.to_counters(day, "day", ["total", "money", "success", "time"])
    hp = rr.hourly_province_failures(m).select(
        F.col("hour").alias("key"), F.col("province").alias("field"),
        F.col("failures").cast("double").alias("value"))
    return day_kv.unionByName(hp)


COMPACT_EVERY = 100  # batches between counter compactions


def process_batch(batch: DataFrame, batch_id: int, provinces: DataFrame,
                  out: RechargeOutputs, seed_offsets: DataFrame | None = None, sql: SqlReports | None = None,
                  remember: bool = False) -> None:
    """All of one trigger's work; safe to run again for the same batch id.

    With ``remember``, the positions read are stored too, so that later batches can leave out copies.
    """
    parsed = rc.parse_recharge_records(batch.select("topic", "partition", "offset", "value", "timestamp"))
    parsed = parsed.persist()
    try:
        valid = rc.valid_recharge(parsed, services=[rc.NOTIFY_SERVICE], extra=["timestamp"])
        m = rc.recharge_measures(valid, provinces).persist()
        try:
            tables.add_counters(counter_deltas(m), out.counters, batch_id)
            if batch_id and batch_id % COMPACT_EVERY == 0:
                tables.compact_counters(batch.sparkSession, out.counters, batch_id)
            tables.write_batch(rr.batch_province_counts(m), out.province_log, batch_id)
            tables.write_batch(rr.batch_hourly_recharge_log(m), out.hourly_log, batch_id)
            if sql is not None:
                jdbc_replace_batch(rr.batch_province_counts(m), sql.url, sql.province_table, batch_id, sql.properties)
                jdbc_replace_batch(rr.batch_hourly_recharge_log(m), sql.url, sql.hourly_table, batch_id, sql.properties)
            tables.write_batch(rc.recharge_rejects(parsed), out.rejects, batch_id)
        finally:
            m.unpersist()
        # progress is recorded only after every report of the batch is written
        save_offsets(parsed, out.offsets, batch_id, TOPIC, seed_offsets)
        if remember:
            save_positions(parsed, out.positions, batch_id)
    finally:
        parsed.unpersist()


def start(spark: SparkSession, records: DataFrame, provinces: DataFrame, saved_offsets: DataFrame,
          out_root: str, checkpoint: str, trigger: Trigger = Trigger(interval="5000 seconds"),
          dedup_delay: str | None = ALL_TIME, sql: SqlReports | None = None) -> StreamingQuery:
    """Start the job over a stream of topic records.

    ``records`` is read from the start; partitions with a saved offset resume
    at it (the saved offset itself is read). With Spark's Kafka source, pass
    ``startingOffsets`` from ``sources.topics.starting_offsets_json`` instead
    and the filter below keeps everything.
    """
    out = RechargeOutputs(out_root)
    provinces = provinces.cache()
    return write_batches(
        resume_filter(records, saved_offsets),
        lambda df, bid: process_batch(df, bid, provinces, out, saved_offsets, sql, remember=dedup_delay == ALL_TIME),
        out.positions, checkpoint, trigger, dedup_delay, f"recharge_reports_{abs(hash(out_root)) % 10**8}", saves=True)


def read_counters(spark: SparkSession, out_root: str) -> DataFrame:
    """The job's current counter table ``(key, field, value)``."""
    return tables.read_counters(spark, RechargeOutputs(out_root).counters)


def read_province_log(spark: SparkSession, out_root: str) -> DataFrame:
    """Orders and success percentage per broker-time batch and province, also for batches that span triggers."""
    return rr.success_log(tables.read_batches(
        spark, RechargeOutputs(out_root).province_log, "batch_start timestamp, province string, total long, successes long"))


def read_sql_province_log(spark: SparkSession, sql: SqlReports) -> DataFrame:
    """The same log, read from its SQL table."""
    return rr.success_log(spark.read.jdbc(sql.url, sql.province_table, properties=sql.properties))


def read_hourly_log(spark: SparkSession, out_root: str) -> DataFrame:
    """Paid orders and money per broker-time batch and request hour, also for batches that span triggers."""
    log = tables.read_batches(spark, RechargeOutputs(out_root).hourly_log,
                              "batch_start timestamp, hour string, paid_count long, money decimal(38,2)")
    return log.groupBy("batch_start", "hour").agg(
        F.sum("paid_count").cast("bigint").alias("paid_count"), F.sum("money").cast(log.schema["money"].dataType).alias("money"))
