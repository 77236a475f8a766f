"""Time helpers, independent of the session time zone.

Request ids and notification times start with a compact local time
``yyyyMMddHHmmssSSS`` read as UTC. Spark's datetime parser does not accept
that pattern (the adjacent ``ssSSS`` fields fail to parse), so the 17 digits
are validated and turned into epoch milliseconds arithmetically: the date
part through ``try_to_date`` (which rejects impossible days) and the clock
part through range checks. Everything here is integer arithmetic on
built-in functions, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
# Largest |epoch ms| turned into a timestamp (year 9999); beyond it results are null.
_MAX_TS_MILLIS = 253_402_300_799_999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: int) -> Column:
    """Floor division of a bigint by a positive constant (rounds toward -inf), exact."""
    a = a.cast("bigint")
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b)).cast("bigint")


def compact_time_millis(text, whole: bool = False) -> Column:
    """Epoch ms of the time in the first 17 characters of ``text``.

    Null unless those characters are ASCII digits forming a real calendar
    time ``yyyyMMddHHmmssSSS``. With ``whole=True`` the text must be exactly
    17 digits.
    """
    c = _col(text)
    pattern = r"^[0-9]{17}\z" if whole else "^[0-9]{17}"
    head = F.substring(c, 1, 17)
    day = F.try_to_date(F.substring(head, 1, 8), "yyyyMMdd")
    hh = F.substring(head, 9, 2).try_cast("int")
    mi = F.substring(head, 11, 2).try_cast("int")
    ss = F.substring(head, 13, 2).try_cast("int")
    ms = F.substring(head, 15, 3).try_cast("bigint")
    valid = c.rlike(pattern) & day.isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
    millis = (F.unix_date(day).cast("bigint") * F.lit(MILLIS_PER_DAY)
              + hh.cast("bigint") * 3_600_000 + mi.cast("bigint") * 60_000
              + ss.cast("bigint") * 1_000 + ms)
    return F.when(valid, millis)


def epoch_millis(ts) -> Column:
    """Epoch milliseconds of a timestamp, sub-millisecond part truncated toward -inf."""
    return floor_div(F.unix_micros(_col(ts)), 1000)


def bucket_start_millis(millis, width_ms: int) -> Column:
    """Start (epoch ms) of the epoch-aligned bucket of ``width_ms`` holding ``millis``."""
    m = _col(millis).cast("bigint")
    return F.try_subtract(m, F.pmod(m, F.lit(width_ms))).cast("bigint")


def _dated(millis: Column) -> Column:
    """The value if it lies in the years that dates cover, else null, so later arithmetic cannot overflow."""
    return F.when(millis.between(-_MAX_TS_MILLIS, _MAX_TS_MILLIS), millis)


def millis_to_timestamp(millis) -> Column:
    """Timestamp of epoch ms; null outside years 0001..9999."""
    m = _col(millis).cast("bigint")
    return F.timestamp_millis(_dated(m))


def utc_date_of_millis(millis) -> Column:
    """UTC calendar date of epoch ms; null outside years 0001..9999."""
    m = _col(millis).cast("bigint")
    return F.date_from_unix_date(floor_div(_dated(m), MILLIS_PER_DAY).cast("int"))


def utc_date_of_timestamp(ts) -> Column:
    """UTC calendar date of a timestamp (instant), whatever the session zone."""
    return utc_date_of_millis(epoch_millis(ts))
