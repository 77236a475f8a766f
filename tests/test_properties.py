"""Property tests: splitting and compact-time parsing against plain Python."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.functions.text import split_words
from logtally.functions.timecodes import compact_time_millis


def java_split(s: str) -> list[str]:
    """``String.split(" ")``: split at each space, drop trailing empty tokens."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def expected_millis(s: str):
    if len(s) < 17 or not s[:17].isascii() or not s[:17].isdigit():
        return None
    try:
        t = dt.datetime.strptime(s[:14], "%Y%m%d%H%M%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int(t.timestamp()) * 1000 + int(s[14:17])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t\ré", max_size=12), min_size=50, max_size=200))
def test_split_matches_java(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r[0]: r[1] for r in df.select("i", split_words("line")).collect()}
    assert [got[i] for i in range(len(lines))] == [java_split(s) for s in lines]


digits = st.text(alphabet="0123456789", min_size=15, max_size=20)
plausible = st.builds(lambda y, mo, d, h, mi, s, ms, tail: f"{y:04d}{mo:02d}{d:02d}{h:02d}{mi:02d}{s:02d}{ms:03d}{tail}",
                      st.integers(1970, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
                      st.integers(0, 61), st.integers(0, 61), st.integers(0, 999), st.text(alphabet="0123x", max_size=15))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(digits, plausible), min_size=50, max_size=200))
def test_compact_time_matches_calendar(spark, codes):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(codes)], "i int, s string")
    got = {r[0]: r[1] for r in df.select("i", compact_time_millis("s")).collect()}
    assert [got[i] for i in range(len(codes))] == [expected_millis(s) for s in codes]
