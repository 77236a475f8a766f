"""Ad clicks: parsing click lines and the click reports.

A click payload is ``ts_ms province city user ad`` separated by single
spaces. Lines are split exactly like the word-count jobs split text (so a
doubled space shifts the fields and such rows stay as they are); a line is
valid when it has at least five tokens and the first is an optional minus
sign and digits fitting a 64-bit integer.

The reports are keyed aggregations. Hot ads and hot users are absorbed by
map-side partial aggregation; the per-user blacklist logic runs on
pre-aggregated rows, never on raw clicks, so one heavy user cannot pin a
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.text import split_words, token, utf8_text
from logtally.functions.timecodes import (
    bucket_start_millis, epoch_millis, millis_to_timestamp, utc_date_of_millis, utc_date_of_timestamp,
)
from logtally.sources.topics import distinct_copies

CLICK_COLUMNS = ["topic", "partition", "offset", "ts_ms", "date", "province", "city", "user_id", "ad"]


def parse_click_records(records: DataFrame) -> DataFrame:
    """Every record with its tokens typed and ``valid`` set; nothing dropped."""
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    t = split_words(text)
    first = token(t, 1)
    ts_ms = F.when(first.rlike(r"^-?[0-9]+\z"), first.try_cast("bigint"))
    valid = F.coalesce((F.size(t) >= 5) & ts_ms.isNotNull(), F.lit(False))
    return records.select(
        *[c for c in records.columns if c != "value"],
        F.col("value"),
        valid.alias("valid"),
        F.when(valid, ts_ms).alias("ts_ms"),
        F.when(valid, utc_date_of_millis(ts_ms).cast("string")).alias("date"),
        F.when(valid, token(t, 2)).alias("province"),
        F.when(valid, token(t, 3)).alias("city"),
        F.when(valid, token(t, 4)).alias("user_id"),
        F.when(valid, token(t, 5)).alias("ad"),
    )


def valid_clicks(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid clicks, one row per topic position (narrow columns only)."""
    cols = CLICK_COLUMNS + list(extra or [])
    return distinct_copies(parsed.where("valid").select(*cols))


def click_rejects(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Lines that do not parse, with the raw payload, one per position."""
    return distinct_copies(parsed.where(~F.col("valid"))
                           .select("topic", "partition", "offset", "timestamp",
                                   utf8_text("value").alias("raw"), *(extra or [])))


def click_reject_counts(parsed: DataFrame) -> DataFrame:
    """Rejected lines per UTC broker day and first failing check, one per topic position."""
    text = F.col("value").cast("string")
    tokens = F.when(F.is_valid_utf8(text), F.size(split_words(text)))
    reason = (F.when(text.isNotNull() & ~F.is_valid_utf8(text), "not_utf8")
              .when(F.coalesce(tokens, F.lit(0)) < 5, "too_few_tokens").otherwise("bad_time"))
    rejects = distinct_copies(parsed.where(~F.col("valid")).select(
        "topic", "partition", "offset", utc_date_of_timestamp("timestamp").alias("day"), reason.alias("reason")))
    return rejects.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("records"))


def running_clicks(clicks: DataFrame) -> DataFrame:
    """Cumulative clicks per date, province, city and ad (user ignored)."""
    return clicks.groupBy("date", "province", "city", "ad").agg(F.count(F.lit(1)).alias("clicks"))


def ad_province_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (date, province, ad), summed across cities."""
    return clicks.groupBy("date", "province", "ad").agg(F.count(F.lit(1)).alias("clicks"))


def rank_ads(counts: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` ads per (date, province) by clicks, ties by ad text.

    A filtered ``row_number`` plans as a window group limit, so each task
    keeps only n rows per group before the window shuffle.
    """
    w = Window.partitionBy("date", "province").orderBy(F.desc("clicks"), F.asc("ad"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("date", "province", "ad", "clicks", "rank")


def top_ads_lists(ranked: DataFrame) -> DataFrame:
    """The ranked ads of each (date, province) as one ordered list."""
    grouped = ranked.groupBy("date", "province").agg(
        F.array_sort(F.collect_list(F.struct("rank", "ad", "clicks"))).alias("_l"))
    return grouped.select(
        "date", "province",
        F.transform("_l", lambda e: F.struct(e["ad"].alias("ad"), e["clicks"].alias("clicks")))
        .alias("top_ads"))


def daily_unique_users(clicks: DataFrame) -> DataFrame:
    """Exact distinct users and clicks per (date, ad)."""
    return clicks.groupBy("date", "ad").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"))


def daily_unique_users_approx(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users per (date, ad) from a HyperLogLog++ sketch.

    With ``rsd=0.01`` the sketch is about 16 KB per group and the standard
    error 1%, far inside a 10% bound; small groups are counted exactly by the
    sketch's sparse mode.
    """
    return clicks.groupBy("date", "ad").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users_est"))


def audience_overlap(clicks: DataFrame, min_users: int = 10) -> DataFrame:
    """Shared users of each pair of ads that have at least ``min_users`` users each, with both audiences and their Jaccard overlap.

    Users of the same set of ads are counted together before pairs are made, so the work
    follows the number of different sets. Every pair made is a row of the result.
    """
    visits = clicks.select("user_id", "ad").distinct()
    sizes = visits.groupBy("ad").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= min_users)
    sets = visits.join(sizes.select("ad"), "ad").groupBy("user_id").agg(F.array_sort(F.collect_list("ad")).alias("ads"))
    groups = sets.where(F.size("ads") > 1).groupBy("ads").agg(F.count(F.lit(1)).alias("n"))
    firsts = groups.select("n", "ads", F.posexplode("ads").alias("at", "ad_a"))
    pairs = firsts.select("n", "ad_a", F.explode(F.slice("ads", F.col("at") + 2, F.size("ads"))).alias("ad_b"))
    shared = pairs.groupBy("ad_a", "ad_b").agg(F.sum("n").alias("shared"))
    a, b = (sizes.select(F.col("ad").alias(f"ad_{x}"), F.col("users").alias(f"users_{x}")) for x in "ab")
    return shared.join(a, "ad_a").join(b, "ad_b").select(
        "ad_a", "ad_b", "users_a", "users_b", "shared",
        (F.col("shared") / (F.col("users_a") + F.col("users_b") - F.col("shared"))).alias("overlap"))


def user_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (date, user, ad)."""
    return clicks.groupBy("date", "user_id", "ad").agg(F.count(F.lit(1)).alias("clicks"))


def user_blacklist(clicks: DataFrame, max_clicks: int = 20) -> DataFrame:
    """(date, user, ad) with more than ``max_clicks`` clicks."""
    return user_ad_counts(clicks).where(F.col("clicks") > max_clicks)


def clicks_without_blacklisted(clicks: DataFrame, max_clicks: int = 20) -> DataFrame:
    """Running clicks after dropping every click of users blacklisted that date.

    Clicks are first reduced to one row per (date, user, province, city, ad);
    the per-user test then runs over those few rows per user (bounded by the
    number of places and ads, not by how much the user clicked), so neither a
    join against the blacklist nor a raw-click shuffle by user is needed. Both
    windows share one partitioning of them by date and user.
    """
    per = clicks.groupBy("date", "user_id", "province", "city", "ad").agg(
        F.count(F.lit(1)).alias("_n")).repartition("date", "user_id")
    by_ad = Window.partitionBy("date", "user_id", "ad")
    by_user = Window.partitionBy("date", "user_id")
    flagged = (per.withColumn("_ad_total", F.sum("_n").over(by_ad))
               .withColumn("_blocked", F.max(F.col("_ad_total") > max_clicks).over(by_user)))
    kept = flagged.where(~F.col("_blocked"))
    return kept.groupBy("date", "province", "city", "ad").agg(F.sum("_n").cast("bigint").alias("clicks"))


def windowed_clicks(clicks: DataFrame, width_ms: int = 600_000) -> DataFrame:
    """Clicks per ad in epoch-aligned tumbling windows of click time."""
    b = bucket_start_millis("ts_ms", width_ms)
    counts = clicks.withColumn("_w", b).groupBy("_w", "ad").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.select(millis_to_timestamp("_w").alias("window_start"),
                         millis_to_timestamp(F.col("_w") + F.lit(width_ms)).alias("window_end"),
                         "ad", "clicks")


BATCH_AD_COUNTS_SQL = """
SELECT batch_start, date, province, ad, count(*) AS clicks
FROM {clicks}
GROUP BY batch_start, date, province, ad
"""


def batch_ad_counts(clicks: DataFrame, width_seconds: int = 5) -> DataFrame:
    """Clicks by date, province and ad within each broker-time batch, by SQL.

    The same statement runs on one micro-batch in the streaming job; here the
    batch is the epoch-aligned ``width_seconds`` interval of the broker time.
    """
    tagged = clicks.withColumn(
        "batch_start",
        millis_to_timestamp(bucket_start_millis(epoch_millis("timestamp"), width_seconds * 1000)))
    return clicks.sparkSession.sql(BATCH_AD_COUNTS_SQL, clicks=tagged)


def ad_province_clicks_from_totals(totals: DataFrame) -> DataFrame:
    """Per-ad clicks per (date, province), summed across cities, from running totals."""
    return totals.groupBy("date", "province", "ad").agg(F.sum("clicks").cast("bigint").alias("clicks"))
