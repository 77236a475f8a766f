"""Physical plan checks: broadcast lookups, no Python in report plans, each
payload parsed once, hash aggregation for copies, pruning on ingested data."""

import os

from logtally.plans import clicks as C
from logtally.plans import jobs
from logtally.plans import recharge as P
from logtally.plans import words as W


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_province_lookup_is_broadcast(spark, sf_small):
    text = plan(P.daily_province_overview(spark, sf_small))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_reports_stay_in_the_jvm(spark, sf_small):
    for df in [P.daily_overview(spark, sf_small), P.all_days_request_failures(spark, sf_small),
               C.top_ads(spark, sf_small), W.socket_word_count(spark, sf_small),
               C.ad_clicks_without_blacklisted(spark, sf_small)]:
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_payload_parsed_once(spark, sf_small):
    for df in [P.daily_overview(spark, sf_small), P.daily_request_failures(spark, sf_small),
               P.duplicate_request_ids(spark, sf_small)]:
        assert plan(df).count("from_json") == 1


def test_only_needed_measures_cross_the_shuffle(spark, sf_small):
    for df in [P.daily_overview(spark, sf_small), P.daily_province_overview(spark, sf_small),
               P.all_days_request_failures(spark, sf_small)]:
        shuffled = [line for line in plan(df).splitlines() if "Exchange hashpartitioning" in line and "offset#" in line]
        assert len(shuffled) == 1
        assert not any(name in shuffled[0] for name in ("request_id", "notify_time", "service_name", "province_code"))


def test_copies_dropped_by_hash_aggregation(spark, sf_small):
    text = plan(P.parse_recharge_log(spark, sf_small))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_blacklist_and_running_totals_work_on_preaggregated_rows(spark, sf_small):
    text = plan(C.ad_clicks_without_blacklisted(spark, sf_small))
    assert "Join" not in text
    assert text.count("Exchange") == 4  # copies, clicks per user and place, both windows, totals
    text = plan(W.running_total_per_record(spark, sf_small))
    assert "Window" in text


def test_one_day_report_reads_one_partition(spark, sf_small, scratch):
    valid, rejects = os.path.join(scratch, "valid"), os.path.join(scratch, "rejects")
    jobs.ingest_recharge(jobs.load_log(spark, os.path.join(sf_small, "recharge_topic.parquet")), valid, rejects)
    assert any(n.startswith("day=") for n in os.listdir(valid))
    day = "20260315"
    df = jobs.request_failures_from_ingested(spark, valid, P.provinces(spark, sf_small), day)
    assert "PartitionFilters: [isnotnull(day" in plan(df)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, P.daily_request_failures(spark, sf_small, day).collect()))
    assert spark.read.parquet(rejects).count() > 0


def test_click_quarantine_accounts_for_every_record(spark, sf_small, scratch):
    valid, rejects = os.path.join(scratch, "clicks"), os.path.join(scratch, "rejects")
    jobs.main(["ingest-clicks", "--log", os.path.join(sf_small, "click_topic.parquet"),
               "--out", valid, "--rejects", rejects])
    distinct = spark.read.parquet(os.path.join(sf_small, "click_topic.parquet")) \
        .select("topic", "partition", "offset").distinct().count()
    kept, bad = spark.read.parquet(valid).count(), spark.read.parquet(rejects).count()
    assert kept == C.parse_click_log(spark, sf_small).count()
    assert kept + bad == distinct and bad > 0
