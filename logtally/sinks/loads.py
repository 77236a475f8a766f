"""Tables filled from logs that may be delivered more than once.

Each load adds files of its own and is then listed beside the logs it brought.
Readers take every log from its newest listed load, so a log that comes again, corrected or not,
replaces its earlier rows as a whole, also under keys it no longer holds. Nothing is
overwritten, and a load that fails half way is never seen.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _list_path(path: str) -> str:
    return f"{path.rstrip('/')}_loads"


def add_load(rows: DataFrame, logs: DataFrame, path: str, *keys: str) -> None:
    """Store rows, which name their `log`, in folders by keys, as the newest load of `logs`.

    logs: a column `log` with every log that was read, those without a row too.
    """
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows.withColumn("load", F.lit(load)).write.mode("append").partitionBy(*keys, "load").parquet(path)
    logs.select("log").distinct().withColumn("load", F.lit(load)).write.mode("append").parquet(_list_path(path))


def read_loads(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows of each log's newest load. schema: the stored columns, keys and `log` included."""
    rows = spark.read.schema(schema).parquet(path) if isinstance(schema, StructType) else spark.read.schema(f"{schema}, load string").parquet(path)
    newest = spark.read.schema("log string, load string").parquet(_list_path(path)).groupBy("log").agg(F.max("load").alias("load"))
    return rows.join(newest, ["log", "load"], "left_semi").drop("load")
