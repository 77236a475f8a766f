"""Per-batch processing on streams: a caller's DataFrame function or SQL on
each micro-batch, queued datasets replayed as batches, a keyed state fold,
and the order-table upsert.

Everything here writes through sinks keyed by the batch id, so a batch
replayed after a failure replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructField, StructType

from logtally.operators import orders as od
from logtally.schemas import QUEUED_NUMBERS
from logtally.sinks import tables
from logtally.sinks.upserts import read_upserted, upsert
from logtally.streaming.common import Trigger


def start_transform(stream: DataFrame, fn: Callable[[DataFrame], DataFrame], out_root: str,
                    checkpoint: str, trigger: Trigger = Trigger(interval="5 seconds")) -> StreamingQuery:
    """Apply ``fn`` to every micro-batch as a static DataFrame and append the
    result under the batch id (``fn`` may use any batch-only operation)."""
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: tables.write_batch(fn(df), out_root, bid))
              .option("checkpointLocation", checkpoint))
    return trigger.apply(writer).start()


def start_batch_sql(stream: DataFrame, sql: str, out_root: str, checkpoint: str,
                    trigger: Trigger = Trigger(interval="5 seconds"), view: str = "batch") -> StreamingQuery:
    """Run ``sql`` on each micro-batch alone; the batch is bound as ``{batch}``
    (or the name given in ``view``)."""
    def run(df: DataFrame) -> DataFrame:
        return df.sparkSession.sql(sql, **{view: df})
    return start_transform(stream, run, out_root, checkpoint, trigger)


def queued_stream(spark: SparkSession, folder: str, datasets_per_batch: int | None = 1) -> DataFrame:
    """Queued integer datasets stored as files in ``folder``, read as a stream.

    With ``datasets_per_batch=1`` each stored dataset (file) is its own
    batch; ``None`` takes everything queued since the last trigger as one
    batch (the datasets are then merged, repeats kept).
    """
    reader = spark.readStream.schema(QUEUED_NUMBERS)
    if datasets_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(datasets_per_batch))
    return reader.parquet(folder)


def start_value_counts(stream: DataFrame, keys: list[str], out_root: str, checkpoint: str,
                       trigger: Trigger = Trigger(interval="5 seconds")) -> StreamingQuery:
    """Count rows per ``keys`` within each batch only (nothing carries over)."""
    return start_transform(stream, lambda df: df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")),
                           out_root, checkpoint, trigger)


def stateful_fold(stream: DataFrame, key: str | list[str], value: str, fold: Callable[[Iterator, object], object],
                  state_type: str = "long") -> DataFrame:
    """Fold each key's new values into its state with a caller's function.

    ``fold(values, state)`` receives the batch's values for one key as an
    iterator, which is never held as a whole, and the previous state (None at first). It returns the new
    state, which is emitted beside the key, or None to forget the key. Keys are one or more
    columns of any type and keep it. Only keys with new rows are called.
    """
    keys = [key] if isinstance(key, str) else key
    types = StructType([*(stream.schema[k] for k in keys), StructField("state", StructType.fromDDL(f"state {state_type}")["state"].dataType)])

    def run(k: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = fold((v for pdf in pdfs for v in pdf[value]), state.get[0] if state.exists else None)
        if new is None:
            state.remove()
            return
        state.update((new,))
        yield pd.DataFrame({name: [part] for name, part in zip([*keys, "state"], [*k, new], strict=True)})

    return stream.groupBy(*keys).applyInPandasWithState(
        run, types, f"state {state_type}", "update", GroupStateTimeout.NoTimeout)


def start_order_upsert(records: DataFrame, table_root: str, rejects_root: str, checkpoint: str,
                       trigger: Trigger = Trigger(interval="5 seconds")) -> StreamingQuery:
    """Keep the order table keyed by id from a stream of order records.

    Each batch's valid records are reduced to the newest name per id and
    merged into the table (a new version per batch, built from the version
    before it, so replaying a batch changes nothing); rejected lines are
    set aside with their raw value.
    """
    def run(df: DataFrame, bid: int) -> None:
        parsed = od.parse_order_records(df).persist()
        try:
            upsert(od.latest_names(parsed), table_root, bid, "id", od.ORDER_TABLE, od.merge_latest)
            tables.write_batch(od.order_rejects(parsed), rejects_root, bid)
        finally:
            parsed.unpersist()
    writer = records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def read_orders(spark: SparkSession, table_root: str) -> DataFrame:
    """The order table: one name per id."""
    return read_upserted(spark, table_root, od.ORDER_TABLE, od.merge_latest).select("id", "name")
