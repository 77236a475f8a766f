"""Text helpers: UTF-8 decoding and line splitting.

The line-counting jobs split a line at every single space and then drop
trailing empty tokens, keeping leading and inner ones (the rule of Java's
``String.split(" ")``). Spark's ``split`` keeps trailing empties, so the
trailing spaces are removed first; a line of spaces only yields no token,
while an empty line yields one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(line) -> Column:
    """array<string> of the tokens of ``line`` split at single spaces.

    ``"a  b"`` -> ``["a", "", "b"]``; ``" a"`` -> ``["", "a"]``;
    ``"a "`` -> ``["a"]``; ``"   "`` -> ``[]``; ``""`` -> ``[""]``.
    Tabs, carriage returns and other characters stay inside tokens.
    """
    c = _col(line)
    trimmed = F.rtrim(c)  # removes trailing U+0020 only
    return (
        F.when(c.isNull(), F.lit(None))
        .when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def token(tokens: Column, i: int) -> Column:
    """The i-th token (1-based), null when the array is shorter."""
    return F.get(tokens, i - 1)


def is_utf8(binary) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null input)."""
    return F.is_valid_utf8(_col(binary).cast("string"))


def utf8_text(binary) -> Column:
    """UTF-8 decoding of bytes; malformed sequences become U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))
