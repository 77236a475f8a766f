"""Top-up reports over the per-record measures.

Every report is one declarative aggregation; Spark combines partial sums on
the map side, so the shuffle carries one row per key and task however
skewed the provinces or hours are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.rates import rate_percent
from logtally.functions.timecodes import bucket_start_millis, epoch_millis, millis_to_timestamp
from logtally.operators.recharge import SUCCESS_CODE

MONEY = "decimal(18,2)"


def _money_sum(c: str = "fee"):
    return F.sum(c).cast(MONEY)


def daily_overview(m: DataFrame, *keys: str) -> DataFrame:
    """Per request day, or other keys: orders, money, successes and total latency (ms)."""
    return m.groupBy(*(keys or ("day",))).agg(
        F.count(F.lit(1)).alias("total"),
        _money_sum().alias("money"),
        F.sum("success").cast("bigint").alias("success"),
        F.sum("latency_ms").cast("bigint").alias("time_ms"),
    )


def daily_province_overview(m: DataFrame) -> DataFrame:
    """Per request day and province: orders, successes, money, paid orders, latency."""
    return m.groupBy("day", "province").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("success").cast("bigint").alias("success"),
        _money_sum().alias("money"),
        F.sum("paid").cast("bigint").alias("paid_count"),
        F.sum("latency_ms").cast("bigint").alias("time_ms"),
    )


def hourly_province_failures(m: DataFrame) -> DataFrame:
    """Per request hour and province: failed notifications, zero included."""
    return m.groupBy("hour", "province").agg(
        (F.count(F.lit(1)) - F.sum("success")).cast("bigint").alias("failures"))


def province_success_rate(m: DataFrame) -> DataFrame:
    """Per province: orders and success percentage (one decimal)."""
    agg = m.groupBy("province").agg(F.count(F.lit(1)).alias("total"),
                                    F.sum("success").alias("_ok"))
    return agg.select("province", "total", rate_percent("_ok", "total", 1).alias("success_rate"))


def top_by(df: DataFrame, n: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a gap-free 1-based rank.

    ``orderBy(...).limit(n)`` plans as a distributed top-k (each task keeps
    its n best, the driver merges n per task); the rank is then numbered over
    at most n rows.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_provinces(rates: DataFrame, n: int = 10) -> DataFrame:
    """The n provinces with the most orders; ties by name in code point order."""
    ranked = top_by(rates, n, [F.desc("total"), F.asc("province")])
    return ranked.select("rank", "province", "total", "success_rate")


def minute_recharge(m: DataFrame) -> DataFrame:
    """Per request minute: paid orders and money."""
    return m.groupBy("minute").agg(F.sum("paid").cast("bigint").alias("paid_count"),
                                   _money_sum().alias("money"))


def hourly_recharge(m: DataFrame) -> DataFrame:
    """Per request hour on the record's own date: paid orders and money."""
    return m.groupBy("hour").agg(F.sum("paid").cast("bigint").alias("paid_count"),
                                 _money_sum().alias("money"))


def broker_batch_start(width_seconds: int, ts_col: str = "timestamp"):
    """Start of the epoch-aligned ``width_seconds`` interval of the broker time."""
    return millis_to_timestamp(bucket_start_millis(epoch_millis(ts_col), width_seconds * 1000))


def batch_province_success_log(m: DataFrame, width_seconds: int = 5000) -> DataFrame:
    """Per broker-time batch and province: orders and success percentage."""
    return success_log(batch_province_counts(m, width_seconds))


def batch_province_counts(m: DataFrame, width_seconds: int = 5000) -> DataFrame:
    """Per broker-time batch and province: orders and successes, which add up over parts of a batch."""
    return (m.withColumn("batch_start", broker_batch_start(width_seconds))
            .groupBy("batch_start", "province")
            .agg(F.count(F.lit(1)).alias("total"), F.sum("success").cast("bigint").alias("successes")))


def success_log(counts: DataFrame) -> DataFrame:
    """Success percentage per batch and province from any number of partial counts."""
    whole = counts.groupBy("batch_start", "province").agg(
        F.sum("total").cast("bigint").alias("total"), F.sum("successes").alias("_ok"))
    return whole.select("batch_start", "province", "total", rate_percent("_ok", "total", 1).alias("success_rate"))


def batch_hourly_recharge_log(m: DataFrame, width_seconds: int = 5000) -> DataFrame:
    """Per broker-time batch and request hour: paid orders and money."""
    return (m.withColumn("batch_start", broker_batch_start(width_seconds))
            .groupBy("batch_start", "hour")
            .agg(F.sum("paid").cast("bigint").alias("paid_count"), _money_sum().alias("money")))


def request_failures(requests: DataFrame, by_day: bool = True) -> DataFrame:
    """Failed requests and failure percentage (two decimals) per day and province.

    ``requests`` are valid top-up requests with ``day`` and ``province``.
    """
    keys = ["day", "province"] if by_day else ["province"]
    agg = requests.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("result") != F.lit(SUCCESS_CODE)).alias("failures"))
    return agg.select(*keys, F.col("failures").cast("bigint"),
                      rate_percent("failures", "_n", 2).alias("fail_rate"))


def late_records(m: DataFrame, threshold_ms: int = 3_600_000) -> DataFrame:
    """Per request day: rows, rows that reached the topic more than
    ``threshold_ms`` after their request time, and the largest lateness."""
    lateness = (epoch_millis("timestamp") - F.col("request_ms")).cast("bigint")
    return (m.withColumn("_late", lateness).groupBy("day").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("_late") > F.lit(threshold_ms)).alias("late"),
        F.max("_late").cast("bigint").alias("max_lateness_ms")))


def sliding_money(m: DataFrame, window_ms: int = 3_600_000, slide_ms: int = 300_000) -> DataFrame:
    """Orders, paid orders and money in windows of ``window_ms`` sliding by
    ``slide_ms`` on request time (epoch-aligned).

    Rows are first summed per slide-sized bucket (one row per bucket after
    map-side combining); only those partial sums are fanned out to the
    window_ms / slide_ms windows that contain each bucket. Nothing is dropped.
    """
    if window_ms % slide_ms:
        raise ValueError("window length must be a multiple of the slide")
    per = window_ms // slide_ms
    buckets = (m.withColumn("_b", bucket_start_millis("request_ms", slide_ms))
               .groupBy("_b").agg(F.count(F.lit(1)).alias("_n"),
                                  F.sum("paid").alias("_paid"), F.sum("fee").alias("_money")))
    fanned = buckets.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(per - 1))))
    start = (F.col("_b") - F.col("_k") * F.lit(slide_ms)).cast("bigint")
    out = (fanned.withColumn("_start", start).groupBy("_start").agg(
        F.sum("_n").cast("bigint").alias("total"),
        F.sum("_paid").cast("bigint").alias("paid_count"),
        F.sum("_money").cast(MONEY).alias("money")))
    return out.select(millis_to_timestamp("_start").alias("window_start"),
                      millis_to_timestamp(F.col("_start") + F.lit(window_ms)).alias("window_end"),
                      "total", "paid_count", "money")


def latency_quantiles(m: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p95 latency per day and province of successes.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    hot province is combined on the map side; each answer is a value of the
    group with rank error at most 1/accuracy of the group size.
    """
    ok = m.where(F.col("success") == 1)
    q = ok.groupBy("day", "province").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("latency_ms", [0.5, 0.95], accuracy).alias("_q"))
    return q.select("day", "province", "orders",
                    F.col("_q")[0].cast("bigint").alias("p50_ms"),
                    F.col("_q")[1].cast("bigint").alias("p95_ms"))


def first_per_request(m: DataFrame) -> DataFrame:
    """One row per request id: the one with the smallest (timestamp, partition, offset).

    Producer retries re-send a payload at a new offset; keeping the earliest
    copy removes them. ``min_by`` is a map-side-combinable aggregate, so this
    is one shuffle on the request id.
    """
    order = F.struct("timestamp", "partition", "offset")
    cols = [c for c in m.columns if c != "request_id"]
    picked = m.groupBy("request_id").agg(F.min_by(F.struct(*cols), order).alias("_r"))
    return picked.select("request_id", "_r.*")


def rejects_by_day(rejects: DataFrame) -> DataFrame:
    """Quarantined records per broker UTC day and reason."""
    from logtally.functions.timecodes import utc_date_of_timestamp
    return (rejects.withColumn("day", utc_date_of_timestamp("timestamp"))
            .groupBy("day", "reason").agg(F.count(F.lit(1)).alias("records")))


def watermarked_minutes(m: DataFrame, delay_ms: int = 600_000, batch_seconds: int = 300,
                        window_ms: int = 60_000) -> DataFrame:
    """Per request minute: what a watermarked stream emits when the topic is
    consumed in epoch-aligned ``batch_seconds`` batches of broker time.

    The rules are those of Spark's event-time watermark: after batch k the
    watermark is the greatest request time of batches 0..k minus
    ``delay_ms``. Late records are filtered with the watermark that was in
    force during the previous batch (Spark keeps separate watermarks for
    late-record filtering and for state eviction so that chained stateful
    operators agree), so a record of batch k is dropped when its minute ends
    at or before the watermark after batch k-2. A minute is emitted (append
    mode) once the final watermark reaches its end. Per-batch maxima form a table with one row
    per batch (bounded by the time span, not the data), which is broadcast
    after a size check.
    """
    b = bucket_start_millis(epoch_millis("timestamp"), batch_seconds * 1000)
    wend = bucket_start_millis("request_ms", window_ms) + F.lit(window_ms)
    # one pass over the records: partial sums per (broker batch, minute),
    # with the batch's newest request time; a (batch, minute) group is
    # either kept or dropped as a whole, so the rules need nothing finer.
    # The result is small (batches x minutes touched) and is checkpointed
    # to the shared folder so the steps below do not read the topic again.
    cells = (m.withColumn("_batch", b).withColumn("_wend", wend)
             .groupBy("_batch", "_wend")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("paid").alias("_paid"),
                  F.sum("fee").alias("_money"), F.max("request_ms").alias("_max"))
             .checkpoint(eager=True))
    per_batch = cells.groupBy("_batch").agg(F.max("_max").alias("_max"))
    earlier = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -2)
    marks = per_batch.withColumn("_wm", F.max("_max").over(earlier) - F.lit(delay_ms)) \
        .select("_batch", "_wm")
    final = per_batch.agg(F.max("_max")).first()[0]  # one number: the newest request time
    kept = (cells.join(marks, "_batch", "left")
            .where(F.col("_wm").isNull() | (F.col("_wend") > F.col("_wm"))))
    minutes = kept.groupBy("_wend").agg(
        F.sum("_n").cast("bigint").alias("total"), F.sum("_paid").cast("bigint").alias("paid_count"),
        F.sum("_money").cast(MONEY).alias("money"))
    if final is None:
        return minutes.select(F.lit(None).cast("timestamp").alias("window_start"),
                              F.lit(None).cast("timestamp").alias("window_end"),
                              "total", "paid_count", "money").where(F.lit(False))
    emitted = minutes.where(F.col("_wend") <= F.lit(final - delay_ms))
    return emitted.select(
        millis_to_timestamp(F.col("_wend") - F.lit(window_ms)).alias("window_start"),
        millis_to_timestamp("_wend").alias("window_end"), "total", "paid_count", "money")
