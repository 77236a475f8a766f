"""Ad-click report jobs over a data folder holding ``click_topic``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import clicks as ck
from logtally.plans.folder import read_table


def parsed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of ``click_topic`` split into typed fields, with a ``valid`` flag."""
    records = read_table(spark, data_dir, "click_topic").select(
        "topic", "partition", "offset", "value", "timestamp")
    return ck.parse_click_records(records)


def clicks(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Valid clicks, one row per topic position."""
    return ck.valid_clicks(parsed_clicks(spark, data_dir), extra)


def parse_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks as a typed table: time, UTC date, province, city, user and ad."""
    return clicks(spark, data_dir).select(*ck.CLICK_COLUMNS)


def click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click lines that do not parse, with their raw payload (the quarantine)."""
    return ck.click_rejects(parsed_clicks(spark, data_dir))


def ad_click_running_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative clicks per date, province, city and ad (the user is ignored)."""
    return ck.running_clicks(clicks(spark, data_dir))


def top_ads(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` ads per date and province by clicks summed across cities, ties by ad text."""
    return ck.rank_ads(ck.ad_province_clicks(clicks(spark, data_dir)), n)


def top_ads_list(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The top ads of each date and province as one ordered list of (ad, clicks)."""
    return ck.top_ads_lists(top_ads(spark, data_dir, n))


def batch_sql_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks by date, province and ad within each 5-second broker-time batch, computed by SQL."""
    return ck.batch_ad_counts(clicks(spark, data_dir, extra=["timestamp"]))


def ad_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and exact distinct users per date and ad."""
    return ck.daily_unique_users(clicks(spark, data_dir))


def ad_daily_unique_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and sketched (HyperLogLog++) distinct users per date and ad."""
    return ck.daily_unique_users_approx(clicks(spark, data_dir))


def ad_click_user_blacklist(spark: SparkSession, data_dir: str, max_clicks: int = 20) -> DataFrame:
    """(date, user, ad) with more than ``max_clicks`` clicks: users to block."""
    return ck.user_blacklist(clicks(spark, data_dir), max_clicks)


def ad_clicks_without_blacklisted(spark: SparkSession, data_dir: str, max_clicks: int = 20) -> DataFrame:
    """Cumulative clicks after removing every click of users blacklisted that date."""
    return ck.clicks_without_blacklisted(clicks(spark, data_dir), max_clicks)


def windowed_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per ad in ten-minute tumbling windows of click time."""
    return ck.windowed_clicks(clicks(spark, data_dir))


def click_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined click lines per broker day and first failing check, to watch the feed's quality."""
    return ck.click_reject_counts(parsed_clicks(spark, data_dir))


def ad_audience_overlap(spark: SparkSession, data_dir: str, min_users: int = 10) -> DataFrame:
    """For each pair of ads, how many users clicked both, so that the same audience is not bought twice."""
    return ck.audience_overlap(clicks(spark, data_dir), min_users)
