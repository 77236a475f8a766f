"""Access to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally import schemas
from logtally.sources.topics import read_topic_archive

_SCHEMAS = {
    "province_lines": schemas.PROVINCE_LINES,
    "word_lines": schemas.WORD_LINES,
    "queued_numbers": schemas.QUEUED_NUMBERS,
    "saved_offsets": schemas.SAVED_OFFSETS,
}
TOPIC_TABLES = {"recharge": "recharge_topic", "adclick": "click_topic", "orders": "order_topic"}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table of the data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, with its declared schema when one is known."""
    if name.endswith("_topic"):
        return read_topic_archive(spark, table_path(data_dir, name))
    schema = _SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))
