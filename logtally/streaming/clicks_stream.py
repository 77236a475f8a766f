"""The streaming ad-click job.

Each micro-batch is parsed once. Its clicks are counted per (date, province, city, ad) and added to
the running totals; the top ads per (date, province) are ranked again from them. Both
tables are kept by click date, and a batch reads, ranks and writes only the dates it has
clicks of. Invalid lines go to a quarantine, and each partition's next offset is
recorded last. Every write is keyed by the batch id, so a batch replayed after a failure
changes nothing. Late clicks count on their own click date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.operators import clicks as ck
from logtally.sinks import tables
from logtally.sinks.groups import read_groups, replace_groups
from logtally.sources.topics import resume_filter
from logtally.streaming.common import ALL_TIME, Trigger, write_batches
from logtally.streaming.offsets import save_offsets

TOPIC = "adclick"
SNAPSHOT = "date string, province string, city string, ad string, clicks long"
TOP_ADS = "date string, province string, ad string, clicks long, rank int"


def _by_day(rows: DataFrame) -> DataFrame:
    """Name the stored group of each row: its click date, or `none` for times outside the calendar."""
    return rows.withColumn("day", F.coalesce("date", F.lit("none")))


def add_counts(current: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Running totals plus one batch's counts."""
    keys = ["day", "date", "province", "city", "ad"]
    both = current.select(*keys, "clicks").unionByName(batch_counts.select(*keys, "clicks"))
    return both.groupBy(*keys).agg(F.sum("clicks").cast("bigint").alias("clicks"))


def process_batch(batch: DataFrame, batch_id: int, out_root: str, n: int = 3, seed_offsets: DataFrame | None = None) -> None:
    """Add one batch to the running totals and rank its dates again; safe to replay."""
    spark = batch.sparkSession
    parsed = ck.parse_click_records(batch).persist()
    try:
        counts = _by_day(ck.running_clicks(ck.valid_clicks(parsed)))
        replace_groups(counts, f"{out_root}/snapshot", batch_id, "day", add_counts)
        changed = read_groups(spark, f"{out_root}/snapshot", SNAPSHOT, "day").join(counts.select("day").distinct(), "day", "left_semi")
        replace_groups(_by_day(ck.rank_ads(ck.ad_province_clicks_from_totals(changed), n)), f"{out_root}/top_ads", batch_id, "day")
        tables.write_batch(ck.click_rejects(parsed), f"{out_root}/rejects", batch_id)
        save_offsets(parsed, f"{out_root}/saved_offsets", batch_id, TOPIC, seed_offsets)
    finally:
        parsed.unpersist()


def start(records: DataFrame, out_root: str, checkpoint: str, trigger: Trigger = Trigger(interval="5 seconds"),
          dedup_delay: str | None = ALL_TIME, saved_offsets: DataFrame | None = None) -> StreamingQuery:
    """Start over a stream of click-topic records.

    Partitions with a row in ``saved_offsets`` resume at it, others at their earliest record.
    A record stored twice counts once, even if the copy comes in a later file;
    ``dedup_delay`` limits how long positions are remembered (see
    ``common.write_batches``; None for a live topic).
    """
    stream = records if saved_offsets is None else resume_filter(records, saved_offsets)
    return write_batches(stream, lambda df, bid: process_batch(df, bid, out_root, seed_offsets=saved_offsets),
                         f"{out_root}/read_positions", checkpoint, trigger, dedup_delay)


def read_snapshot(spark: SparkSession, out_root: str) -> DataFrame:
    """The running clicks after the newest batch."""
    return read_groups(spark, f"{out_root}/snapshot", SNAPSHOT, "day").drop("day")


def read_top_ads(spark: SparkSession, out_root: str) -> DataFrame:
    """The top ads of each date and province after the newest batch."""
    return read_groups(spark, f"{out_root}/top_ads", TOP_ADS, "day").drop("day")


def read_reports(spark: SparkSession, out_root: str) -> DataFrame:
    """Both reports joined: clicks per city beside the ad's clicks in the province, and its rank if it is among the top ads."""
    cities, top = read_snapshot(spark, out_root), read_top_ads(spark, out_root)
    provinces = cities.groupBy("date", "province", "ad").agg(F.sum("clicks").alias("province_clicks"))
    same = lambda a, b: a["date"].eqNullSafe(b["date"]) & (a["province"] == b["province"]) & (a["ad"] == b["ad"])
    with_total = cities.join(provinces, same(cities, provinces)).select(cities["*"], "province_clicks")
    return with_total.join(top, same(with_total, top), "left").select(with_total["*"], F.col("rank").alias("top_rank"))
