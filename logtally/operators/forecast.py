"""Next-day hourly forecast of top-up orders and money per province.

For each (province, hour of day) the forecast is an exponentially weighted
average of that hour over the history: day d of N (the newest is N) has
weight a(1-a)^(N-d). Days without any order count as zero; because the
weights of all N days sum to 1 - (1-a)^N in closed form, no zero rows need
to be materialised and each group is a single aggregation over the days it
actually has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def hourly_history(m: DataFrame) -> DataFrame:
    """Orders and money per (province, request day, hour of day)."""
    return (m.withColumn("_day", F.try_to_date("day", "yyyyMMdd"))
            .withColumn("_h", F.substring("hour", 9, 2))
            .groupBy("province", "_day", "_h")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("fee").alias("money")))


def next_day_forecast(m: DataFrame, alpha: float = 0.1, history_days: int | None = None) -> DataFrame:
    """Forecast for the day after the newest request day in ``m``.

    Columns: province, hour (yyyyMMddHH of the forecast day), orders_forecast
    (double), money_forecast (decimal). ``history_days`` limits the history
    to that many days before the forecast day.
    """
    # the hourly history is small (provinces x days x 24) and is used twice:
    # checkpoint it to the shared folder so the records are read once
    hist = hourly_history(m).checkpoint(eager=True)
    first, last = hist.agg(F.min("_day"), F.max("_day")).first()  # two dates
    if last is None:
        return hist.select(F.col("province"), F.lit(None).cast("string").alias("hour"),
                           F.lit(None).cast("double").alias("orders_forecast"),
                           F.lit(None).cast(MONEY).alias("money_forecast")).where(F.lit(False))
    if history_days:
        first = max(first, last - dt.timedelta(days=history_days - 1))
    n_days = (last - first).days + 1
    norm = 1.0 - (1.0 - alpha) ** n_days
    in_span = hist.where((F.col("_day") >= F.lit(first)) & (F.col("_day") <= F.lit(last)))
    weight = F.lit(alpha) * F.pow(F.lit(1.0 - alpha), F.datediff(F.lit(last), F.col("_day")))
    agg = in_span.groupBy("province", "_h").agg(
        F.sum(weight * F.col("orders")).alias("_o"), F.sum(weight * F.col("money").cast("double")).alias("_mny"))
    agg = agg.withColumn("_norm", F.lit(norm)).withColumn("_last", F.lit(last))
    target = F.date_add("_last", 1)
    return agg.select(
        "province",
        F.concat(F.date_format(target, "yyyyMMdd"), F.col("_h")).alias("hour"),
        (F.col("_o") / F.col("_norm")).alias("orders_forecast"),
        (F.col("_mny") / F.col("_norm")).cast(MONEY).alias("money_forecast"))
