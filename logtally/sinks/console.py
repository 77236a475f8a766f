"""Console preview of a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_preview(df: DataFrame, n: int = 10, header: str | None = None) -> None:
    """Print up to ``n`` rows (only those rows reach the driver)."""
    if header:
        print(header)
    df.show(n, truncate=False)
