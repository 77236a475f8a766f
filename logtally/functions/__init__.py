"""Column expressions shared by the operators. All are built-in Spark SQL
functions composed into expressions, so they stay inside whole-stage codegen."""

from logtally.functions.text import split_words, token, utf8_text, is_utf8
from logtally.functions.timecodes import (
    compact_time_millis, epoch_millis, bucket_start_millis, millis_to_timestamp,
    utc_date_of_millis, utc_date_of_timestamp, floor_div,
)
from logtally.functions.rates import rate_percent

__all__ = [
    "split_words", "token", "utf8_text", "is_utf8",
    "compact_time_millis", "epoch_millis", "bucket_start_millis", "millis_to_timestamp",
    "utc_date_of_millis", "utc_date_of_timestamp", "floor_div", "rate_percent",
]
