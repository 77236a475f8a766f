"""Stored tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Files that one trigger of an archive replay takes, so that a batch stays bounded however long the archive is.
FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream, whether it is one file or a folder of part files."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    # a pattern that fits this one path: the file source takes a plain path for a folder
    return reader.load(f"{path[:-1]}[{path[-1]}]")
