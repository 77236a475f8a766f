"""Ad-click and order reports against independent DuckDB SQL at sf0.01."""

import pytest
from pyspark.sql import functions as F

from logtally.plans import clicks as C
from logtally.plans import clicks_sql as S
from logtally.plans import streams
from tests.oracle import assert_matches, duck

CASES = [
    ("parse_click_log", S.PARSED_CLICKS_SQL),
    ("ad_click_running_snapshot", S.RUNNING_CLICKS_SQL),
    ("top_ads", S.TOP_ADS_SQL),
    ("batch_sql_ad_counts", S.BATCH_AD_COUNTS_SQL),
    ("ad_daily_unique_users", S.DAILY_UNIQUE_USERS_SQL),
    ("ad_click_user_blacklist", S.USER_BLACKLIST_SQL),
    ("ad_clicks_without_blacklisted", S.CLICKS_WITHOUT_BLACKLISTED_SQL),
    ("windowed_ad_clicks", S.WINDOWED_CLICKS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_click_report_matches_sql(spark, sf_mid, name, sql):
    assert_matches(spark, getattr(C, name)(spark, sf_mid), sf_mid, sql)


def test_top_ads_list_matches_sql(spark, sf_mid):
    got = {(r["date"], r["province"]): [(e["ad"], e["clicks"]) for e in r["top_ads"]]
           for r in C.top_ads_list(spark, sf_mid).collect()}
    _, rows = duck(sf_mid, S.TOP_ADS_LIST_SQL)
    exp = {(d, p): [(e["ad"], e["clicks"]) for e in lst] for d, p, lst in rows}
    assert got == exp


def test_approx_users_within_ten_percent(spark, sf_mid):
    exact = C.ad_daily_unique_users(spark, sf_mid)
    approx = C.ad_daily_unique_users_approx(spark, sf_mid).withColumnRenamed("clicks", "clicks_est")
    j = exact.join(approx, ["date", "ad"], "full")
    bad = j.where(F.col("users_est").isNull() | F.col("users").isNull()
                  | (F.abs(F.col("users_est") - F.col("users")) > F.round(F.col("users") * 0.1))
                  | (F.col("users_est") < 1) | (F.col("clicks") != F.col("clicks_est")))
    assert bad.count() == 0


def test_audience_overlap_matches_sql(spark, sf_mid):
    assert_matches(spark, C.ad_audience_overlap(spark, sf_mid), sf_mid, S.AUDIENCE_OVERLAP_SQL)


def test_click_stream_reports_match_sql(spark, sf_small):
    assert_matches(spark, streams.ad_click_stream_reports(spark, sf_small), sf_small, S.STREAM_REPORTS_SQL)
