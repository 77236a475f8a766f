"""Watermarked minute stream equals its batch statement; the forecast beats
a naive baseline on a held-out day."""

import os

from pyspark.sql import functions as F

from logtally.functions.timecodes import bucket_start_millis, epoch_millis
from logtally.operators import recharge_reports as rr
from logtally.operators.forecast import next_day_forecast
from logtally.plans import recharge as P
from logtally.plans.folder import read_table
from logtally.streaming import minute_stream
from logtally.streaming.common import Trigger, run_to_end
from tests.oracle import spark_rows

DAY_S = 86_400


def test_stream_emits_what_the_plan_states(spark, sf_small, scratch):
    topic = read_table(spark, sf_small, "recharge_topic")
    staged = os.path.join(scratch, "staged")
    (topic.withColumn("b", bucket_start_millis(epoch_millis("timestamp"), DAY_S * 1000))
     .repartition("b").write.partitionBy("b").parquet(staged))
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    parts = sorted(os.listdir(staged), key=lambda n: int(n.split("=")[1]) if "=" in n else -1)
    k = 0
    for p in parts:
        if not p.startswith("b="):
            continue
        for f in os.listdir(os.path.join(staged, p)):
            if f.endswith(".parquet"):
                dst = os.path.join(src, f"{k:05d}.parquet")
                os.link(os.path.join(staged, p, f), dst)
                os.utime(dst, (1_700_000_000 + k, 1_700_000_000 + k))
                k += 1
    records = spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", "1").parquet(src)
    out = os.path.join(scratch, "minutes")
    q = minute_stream.start(records, P.provinces(spark, sf_small), out, os.path.join(scratch, "ck"),
                            delay="10 minutes", trigger=Trigger(available_now=True))
    run_to_end(q)
    got = spark.read.parquet(out)
    expected = rr.watermarked_minutes(P.measures(spark, sf_small, "timestamp", "request_ms", "paid", "fee"),
                                      delay_ms=600_000, batch_seconds=DAY_S)
    assert sorted(spark_rows(got)) == sorted(spark_rows(expected))
    assert got.count() < P.minute_recharge(spark, sf_small).count()  # some records were late


def test_forecast_beats_previous_day_on_held_out_day(spark, sf_mid):
    m = P.measures(spark, sf_mid)
    held = "20260325"
    fc = next_day_forecast(m.where(F.col("day") < held))
    actual = m.where(F.col("day") == held).groupBy("province", "hour").agg(F.count(F.lit(1)).alias("n"))
    prev = (m.where(F.col("day") == "20260324")
            .groupBy("province", F.concat(F.lit(held), F.substring("hour", 9, 2)).alias("hour"))
            .agg(F.count(F.lit(1)).alias("p")))
    j = fc.join(actual, ["province", "hour"], "full").join(prev, ["province", "hour"], "full").fillna(0)
    ewma, naive = j.agg(F.sum(F.abs(F.col("orders_forecast") - F.col("n"))),
                        F.sum(F.abs(F.col("p") - F.col("n")))).first()
    assert ewma < naive
    assert fc.where(~F.col("hour").startswith(held)).count() == 0
