"""Percentages as the reports print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_percent(part, whole, digits: int) -> Column:
    """``part / whole * 100`` in doubles, in that order, rounded half up.

    The order matters: 23/80 evaluated this way is 28.749999... and rounds to
    28.7. Null when ``whole`` is zero.
    """
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.round(F.try_divide(p.cast("double"), w.cast("double")) * F.lit(100.0), digits)
