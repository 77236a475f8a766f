"""The province lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.text import split_words

def province_names(lines: DataFrame) -> DataFrame:
    """``code -> name`` from raw ``code name`` lines.

    A line is split at every single space; lines with fewer than two tokens
    are skipped and further tokens ignored. Nothing is trimmed. When a code
    appears on several lines, the line with the greatest ``line_no`` wins.
    """
    tokens = lines.select("line_no", split_words("line").alias("t"))
    pairs = tokens.where(F.size("t") >= 2).select(
        "line_no", F.col("t")[0].alias("code"), F.col("t")[1].alias("name"))
    return pairs.groupBy("code").agg(F.max_by("name", "line_no").alias("name"))
