"""Top-up reports against independent DuckDB SQL at sf0.01."""

import pytest

from logtally.plans import recharge as P
from logtally.plans import recharge_sql as S
from tests.oracle import assert_matches

CASES = [
    ("parse_recharge_log", S.PARSED_RECHARGE_SQL),
    ("recharge_measures", S.RECHARGE_MEASURES_SQL),
    ("dimension_load", S.PROVINCE_NAMES_SQL),
    ("recharge_rejects", S.REJECTS_BY_DAY_SQL),
    ("daily_overview", S.DAILY_OVERVIEW_SQL),
    ("daily_province_overview", S.DAILY_PROVINCE_OVERVIEW_SQL),
    ("hourly_province_failures", S.HOURLY_PROVINCE_FAILURES_SQL),
    ("province_success_rate", S.PROVINCE_SUCCESS_RATE_SQL),
    ("top_provinces", S.TOP_PROVINCES_SQL),
    ("minute_recharge", S.MINUTE_RECHARGE_SQL),
    ("hourly_recharge", S.HOURLY_RECHARGE_SQL),
    ("batch_province_success_log", S.BATCH_PROVINCE_SUCCESS_LOG_SQL),
    ("batch_hourly_recharge_log", S.BATCH_HOURLY_RECHARGE_LOG_SQL),
    ("daily_request_failures", S.DAILY_REQUEST_FAILURES_SQL),
    ("all_days_request_failures", S.ALL_DAYS_REQUEST_FAILURES_SQL),
    ("late_recharge_records", S.LATE_RECHARGE_RECORDS_SQL),
    ("sliding_recharge_money", S.SLIDING_RECHARGE_MONEY_SQL),
    ("daily_overview_dedup", S.DAILY_OVERVIEW_DEDUP_SQL),
    ("province_outages", S.PROVINCE_OUTAGES_SQL),
    ("unknown_province_codes", S.UNKNOWN_PROVINCE_CODES_SQL),
    ("duplicate_request_ids", S.DUPLICATE_REQUEST_IDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_mid, name, sql):
    assert_matches(spark, getattr(P, name)(spark, sf_mid), sf_mid, sql)
