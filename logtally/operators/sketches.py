"""Heavy hitters with bounded state (Misra-Gries summaries).

A Misra-Gries summary with k counters estimates every item's frequency with
an under-count of at most N/(k+1), where N is the number of items, and
summaries of disjoint parts merge into a summary of the whole with the same
bound (Agarwal et al., "Mergeable Summaries", 2012). Each task summarises its
partition in bounded memory, Spark shuffles only the summaries (at most k
rows per task), and the merged counters are reduced once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item string, count long, items long"


def reduce_counters(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest from all, drop <= 0."""
    if len(counts) <= k:
        return counts
    ordered = counts.sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[k]
    kept = ordered.iloc[:k] - cut
    return kept[kept > 0]


def _summarise(k: int, flush_at: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            vc = pdf["item"].value_counts(dropna=True)
            n += int(vc.sum())
            acc = acc.add(vc, fill_value=0).astype("int64")
            if len(acc) > flush_at:
                acc = reduce_counters(acc, k)
        acc = reduce_counters(acc, k)
        yield pd.DataFrame({"item": acc.index.astype(str), "count": acc.values.astype("int64"),
                            "items": 0})
        yield pd.DataFrame({"item": [None], "count": [0], "items": [n]})
    return run


def misra_gries(items: DataFrame, col: str, k: int) -> DataFrame:
    """Merged summary rows ``(item, count)`` and one row ``(null, 0, N)``."""
    return (items.select(F.col(col).alias("item"))
            .mapInPandas(_summarise(k, flush_at=4 * k), SUMMARY_SCHEMA))


def counters_for(slack: float) -> int:
    """Counters that keep every estimate at most slack/2 * N under the truth."""
    return int(round(2.0 / slack))


def merge_summaries(parts: DataFrame, k: int) -> DataFrame:
    """One summary of at most k counters from the rows of any number of summaries.

    ``parts`` is read three times, so it should be a stored or persisted table.
    """
    merged = (parts.where(F.col("item").isNotNull())
              .groupBy("item").agg(F.sum("count").alias("count")))
    top = [r[0] for r in merged.orderBy(F.desc("count")).limit(k + 1).select("count").collect()]
    cut = top[k] if len(top) > k else 0
    counters = merged.select("item", (F.col("count") - F.lit(cut)).alias("count"), F.lit(0).cast("bigint").alias("items"))
    total = parts.agg(F.lit(None).cast("string").alias("item"), F.lit(0).cast("bigint").alias("count"),
                      F.coalesce(F.sum("items"), F.lit(0)).alias("items"))
    return counters.where(F.col("count") > 0).unionByName(total)


def frequent_items(summary: DataFrame, share: float = 0.01, slack: float = 0.001, out_col: str = "item") -> DataFrame:
    """Items of a merged summary with frequency >= share*N, estimated within slack*N.

    Items whose estimate reaches (share - slack/2) * N are returned: all items
    at or above share*N qualify, and none below (share - slack) * N can.
    """
    n = summary.agg(F.sum("items")).first()[0] or 0
    return (summary.where(F.col("item").isNotNull() & (F.col("count") >= F.lit((share - slack / 2.0) * n)))
            .select(F.col("item").alias(out_col), F.col("count").alias("est_total")))


def heavy_hitters(items: DataFrame, col: str, share: float = 0.01, slack: float = 0.001,
                  out_col: str = "item") -> DataFrame:
    """Items with frequency >= share*N, estimated within slack*N (see :func:`frequent_items`)."""
    k = counters_for(slack)
    # at most k rows per task plus one count row each: checkpointed to the
    # shared folder so the scalars and the result below reuse one pass
    parts = misra_gries(items, col, k).checkpoint(eager=True)
    return frequent_items(merge_summaries(parts, k), share, slack, out_col)
