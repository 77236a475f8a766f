"""Top-up report jobs over a data folder holding ``recharge_topic`` and
``province_lines``.

The topic is parsed once per job. Each report names the measures it needs; they
are computed before copies at the same offset are dropped, so only positions and
these measures cross that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import outages
from logtally.operators import recharge as rc
from logtally.operators import recharge_reports as rr
from logtally.operators.dimension import province_names
from logtally.plans.folder import read_table
from logtally.sources.topics import distinct_copies


def parsed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of ``recharge_topic`` parsed, with its reject reason (null when valid)."""
    records = read_table(spark, data_dir, "recharge_topic").select(
        "topic", "partition", "offset", "value", "timestamp")
    return rc.parse_recharge_records(records)


def provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province lookup, one row per code."""
    return province_names(read_table(spark, data_dir, "province_lines"))


def _valid(spark: SparkSession, data_dir: str, *services: str) -> DataFrame:
    """Valid records of some services; copies at one position are still there."""
    wanted = F.lower("service_name").isin([s.lower() for s in services])
    return rc.parsed_where(parsed_topic(spark, data_dir), F.col("reason").isNull() & wanted)


def measures(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named measures (default: all) of each valid top-up notification, one row per topic position."""
    columns = columns or tuple(rc.MEASURE_COLUMNS[3:])
    m = rc.notification_measures(_valid(spark, data_dir, rc.NOTIFY_SERVICE))
    if "province" in columns:
        m = rc.with_province(m, provinces(spark, data_dir))
    return distinct_copies(m.select(*rc.MEASURE_COLUMNS[:3], *columns))


def _requests(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    requests = _valid(spark, data_dir, rc.REQUEST_SERVICE).withColumn("day", F.substring("request_id", 1, 8))
    if day is not None:
        requests = requests.where(F.col("day") == day)
    named = rc.with_province(requests, provinces(spark, data_dir))
    return distinct_copies(named.select("topic", "partition", "offset", "day", "province", "result"))


# -- parsing and quarantine -------------------------------------------------

def parse_recharge_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records as a typed table, one row per topic position."""
    parsed = parsed_topic(spark, data_dir)
    return rc.valid_recharge(parsed).select(*rc.PARSED_COLUMNS)


def recharge_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records per broker day and first failing check."""
    return rr.rejects_by_day(rc.recharge_rejects(parsed_topic(spark, data_dir)))


def recharge_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-notification measures every top-up report is built from, one row per topic position."""
    return measures(spark, data_dir)


def dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province code-to-name lookup built from the raw province lines (last line wins)."""
    return province_names(read_table(spark, data_dir, "province_lines"))


# -- reports ------------------------------------------------------------------

def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request day: notification orders, money, successes and total latency (ms)."""
    return rr.daily_overview(measures(spark, data_dir, "day", "fee", "success", "latency_ms"))


def daily_province_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request day and province: orders, successes, money, paid orders and latency."""
    return rr.daily_province_overview(
        measures(spark, data_dir, "day", "province", "fee", "success", "latency_ms", "paid"))


def hourly_province_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request hour and province: failed notifications, zero included."""
    return rr.hourly_province_failures(measures(spark, data_dir, "hour", "province", "success"))


def province_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: notification orders and success percentage (one decimal) over all input."""
    return rr.province_success_rate(measures(spark, data_dir, "province", "success"))


def top_provinces(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` provinces with the most notification orders, ranked, with their success rate."""
    return rr.top_provinces(province_success_rate(spark, data_dir), n)


def minute_recharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request minute: paid orders and money."""
    return rr.minute_recharge(measures(spark, data_dir, "minute", "paid", "fee"))


def hourly_recharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request hour, on the record's own date: paid orders and money."""
    return rr.hourly_recharge(measures(spark, data_dir, "hour", "paid", "fee"))


def batch_province_success_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5000-second broker-time batch and province: orders and success rate, as appended per batch."""
    return rr.batch_province_success_log(measures(spark, data_dir, "timestamp", "province", "success"))


def batch_hourly_recharge_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5000-second broker-time batch and request hour: paid orders and money, as appended per batch."""
    return rr.batch_hourly_recharge_log(measures(spark, data_dir, "timestamp", "hour", "paid", "fee"))


def daily_request_failures(spark: SparkSession, data_dir: str, day: str = "20260315") -> DataFrame:
    """Failed requests and failure rate per province for one request day."""
    check_day(day)
    out = rr.request_failures(_requests(spark, data_dir, day), by_day=False)
    return out.select(F.lit(day).alias("day"), "province", "failures", "fail_rate")


def all_days_request_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed top-up requests and failure percentage per request day and province."""
    return rr.request_failures(_requests(spark, data_dir), by_day=True)


def late_recharge_records(spark: SparkSession, data_dir: str, threshold_ms: int = 3_600_000) -> DataFrame:
    """Per request day: notifications that reached the topic more than ``threshold_ms`` late."""
    return rr.late_records(measures(spark, data_dir, "timestamp", "day", "request_ms"), threshold_ms)


def sliding_recharge_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, paid orders and money in one-hour windows sliding every five minutes of request time."""
    return rr.sliding_money(measures(spark, data_dir, "request_ms", "paid", "fee"))


def recharge_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile latency per day and province of successful notifications."""
    return rr.latency_quantiles(measures(spark, data_dir, "day", "province", "success", "latency_ms"))


def daily_overview_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily overview with producer retries removed (one row per request id)."""
    # copies at one offset are identical, so the earliest (timestamp,
    # partition, offset) per request id is the same with or without them:
    # skip the position shuffle and go straight to the request-id shuffle.
    m = rc.notification_measures(_valid(spark, data_dir, rc.NOTIFY_SERVICE))
    return rr.daily_overview(rr.first_per_request(m.select(
        "request_id", "timestamp", "partition", "offset", "day", "fee", "success", "latency_ms")))


def province_outages(spark: SparkSession, data_dir: str, min_failures: int = 3) -> DataFrame:
    """Stretches of at least ``min_failures`` notifications of a province that all failed, with start and recovery."""
    m = rc.notification_measures(_valid(spark, data_dir, rc.NOTIFY_SERVICE))
    requests = rr.first_per_request(m.select("request_id", "timestamp", "partition", "offset", "province_code", "success"))
    return outages.province_outages(rc.with_province(requests, provinces(spark, data_dir)), min_failures)


def watermarked_minute_recharge(spark: SparkSession, data_dir: str, delay_ms: int = 600_000,
                                batch_seconds: int = 300) -> DataFrame:
    """Per-minute paid orders and money as a stream with a ``delay_ms``
    watermark emits them when the topic is consumed in ``batch_seconds``
    broker-time batches (late records dropped)."""
    return rr.watermarked_minutes(
        measures(spark, data_dir, "timestamp", "request_ms", "paid", "fee"), delay_ms, batch_seconds)


def recharge_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day hourly orders and money per province."""
    from logtally.operators.forecast import next_day_forecast
    return next_day_forecast(measures(spark, data_dir, "day", "hour", "province", "fee"))


def unknown_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province codes of top-ups that the province table cannot name."""
    valid = distinct_copies(_valid(spark, data_dir, rc.NOTIFY_SERVICE, rc.REQUEST_SERVICE).select(
        "topic", "partition", "offset", "province_code"))
    known = provinces(spark, data_dir)
    unknown = valid.join(known, valid["province_code"] == known["code"], "left_anti")
    return unknown.groupBy("province_code").agg(F.count(F.lit(1)).alias("records"))


def duplicate_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids carried by two or more distinct topic records."""
    parsed = parsed_topic(spark, data_dir)
    carriers = (rc.parsed_where(parsed, F.col("request_id").isNotNull()
                                & ~F.coalesce(F.col("reason") == F.lit("not_json"), F.lit(False)))
                .select("topic", "partition", "offset", "request_id", "timestamp")
                .distinct())  # copies at one position are identical
    agg = carriers.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    return agg.where(F.col("records") >= 2)


def check_day(day: str | None) -> str:
    """Validates a ``yyyyMMdd`` day argument and returns it."""
    if not day or len(day) != 8 or not day.isdigit():
        raise ValueError(f"day must be yyyyMMdd, got {day!r}")
    return day
