"""Outages of top-ups: stretches in which every notification of a province failed.

A stretch can be long and a province can hold a large share of all records, so
runs are found within each hour first. What is left open at an hour's edge, at
most two pieces per province and hour, is then joined across hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.timecodes import compact_time_millis, millis_to_timestamp


def _joined_runs(pieces: DataFrame, *group: str) -> DataFrame:
    """Pieces of a group in order, each joined with the next until one has ended.

    A piece holds failures from ``first`` to ``last`` and, once ended, the id of
    the success ``next`` to them. ``run`` numbers the joined pieces from 0.
    """
    earlier = Window.partitionBy(*group).orderBy(F.coalesce("first", "next")).rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("run", F.count("next").over(earlier)).groupBy(*group, "run").agg(
        F.sum("failures").alias("failures"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("next").alias("next"))


def province_outages(notifications: DataFrame, min_failures: int = 3) -> DataFrame:
    """Runs of at least ``min_failures`` failed notifications without a success between them.

    ``notifications`` holds ``province, request_id, success``, each request id
    once. Rows count in order of request id, which begins with the request time.
    ``recovered_at`` is null where no later notification of the province exists.
    """
    request, failed = F.col("request_id"), F.col("success") == 0
    pieces = notifications.select(
        "province", F.substring(request, 1, 10).alias("hour"), failed.cast("long").alias("failures"),
        F.when(failed, request).alias("first"), F.when(failed, request).alias("last"), F.when(~failed, request).alias("next"))
    hourly = _joined_runs(pieces, "province", "hour")
    at_edge = (F.col("run") == 0) | F.col("next").isNull()
    candidates = hourly.where(at_edge | (F.col("failures") >= min_failures)).withColumn("hour", F.when(~at_edge, F.col("hour")))
    runs = _joined_runs(candidates.drop("run"), "province", "hour").where(F.col("failures") >= min_failures)

    def time(column: str):
        return millis_to_timestamp(compact_time_millis(F.col(column)))

    return runs.select("province", F.col("first").alias("first_request_id"), time("first").alias("started_at"),
                       time("last").alias("last_failed_at"), time("next").alias("recovered_at"), "failures")
