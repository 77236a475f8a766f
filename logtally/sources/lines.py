"""Text line sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def placed_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """file, line_no, line: every line with its number in its file, from 0, however Spark splits the files.

    Without ``numbered`` there is a column ``block`` too, and line_no only tells the order of
    a block's lines until ``number_lines`` is applied.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    return number_lines(lines) if numbered else lines


def number_lines(rows: DataFrame, file: str = "file", line_no: str = "line_no") -> DataFrame:
    """Give each row its line's number in the file, and drop ``block``.

    ``rows`` come from lines read without numbers, one row for every line. They are
    counted first, so persist them: then the files are read once. The counts are collected,
    one row for each block that Spark's driver lists to plan the scan anyway.
    """
    blocks = rows.groupBy(file, "block").agg(F.min(line_no).alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy(file).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select(file, "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    # a local table of known size: Spark broadcasts it if it is small, instead of shuffling the lines
    known = rows.sparkSession.createDataFrame(shifts.toArrow())
    return rows.join(known, [file, "block"]).withColumn(line_no, F.col(line_no) + F.col("shift")).select([c for c in rows.columns if c != "block"])


def read_log_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """A text log, one record per line, with the topic record's columns.

    ``topic`` is the file path, ``partition`` 0 and ``offset`` the line's
    number in its file; the timestamp is unknown (null). Without ``numbered``, offsets wait for
    ``number_lines``, and the column ``block`` that it needs comes last.
    """
    return placed_lines(spark, path, numbered).select(
        F.col("file").alias("topic"), F.lit(0).alias("partition"), F.col("line_no").alias("offset"),
        F.col("line").alias("value"), F.lit(None).cast("timestamp").alias("timestamp"), *([] if numbered else ["block"]))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """line_no, line: the lines of one small text file in order."""
    return placed_lines(spark, path).select("line_no", "line")
