"""Mixing documents to target shares of tokens by source, language and topic.

Tokens are summed by source, language and topic. Iterative proportional fitting
rakes these cells in turn to each target marginal, never above the tokens that a
cell has, and the ratio of raked to present tokens is the probability with which
each of the cell's documents is drawn. Few cells are raked in memory, many as a
table, in the same way.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.plans.folder import read_table
from logtally.session import run_folder

DIMENSIONS = ("source", "lang", "topic")
#: Up to this many cells are raked in the driver's memory.
LOCAL_CELLS = 200_000
#: Topic by the first pattern that a text holds.
TOPIC_PATTERNS = {
    "legal": r"(?i)licen[cs]|copyright",
    "contact": r"[\w.]@[\w.]|\d{3}[- ]\d{4}",
    "table": r" \| ",
}


def topic_of(text: Column) -> Column:
    """A coarse topic from the text's wording; `general` if no pattern fits, also for null."""
    out = F.lit("general")
    for topic, pattern in reversed(TOPIC_PATTERNS.items()):
        out = F.when(text.rlike(pattern), topic).otherwise(out)
    return out


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text at four bytes each, rounded up; 0 for null."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def rake(tokens: np.ndarray, codes: np.ndarray, targets: list[np.ndarray], total: float, rounds: int = 200, tolerance: float = 1e-6) -> np.ndarray:
    """Tokens to take from each cell, at most those it has.

    codes: for each dimension the cells' value numbers; targets: for each
    dimension the wanted share of each value. Where a target asks for more than
    exists, everything there is taken and the rest of the total stays unfilled.
    """
    taken = tokens * min(1.0, total / max(tokens.sum(), 1.0))
    for _ in range(rounds):
        before = taken
        for code, target in zip(codes, targets, strict=True):
            now = np.bincount(code, taken, len(target))
            taken = np.minimum(tokens, taken * (target * total / np.maximum(now, 1e-12))[code])
        if np.abs(taken - before).sum() <= tolerance * max(total, 1.0):
            break
    return taken


def rake_table(cells: DataFrame, total: float, rounds: int = 200, tolerance: float = 1e-6) -> DataFrame:
    """rake() for any number of cells: adds `taken` to rows of `held` tokens with a value and its wanted share per dimension.

    Every step is checkpointed.
    """
    held = cells.agg(F.sum("held")).first()[0] or 0.0
    now = cells.withColumn("taken", F.col("held") * min(1.0, total / max(held, 1.0)))
    for _ in range(rounds):
        now = now.withColumn("before", F.col("taken"))
        for d in DIMENSIONS:
            sums = now.groupBy(f"__{d}").agg(F.greatest(F.sum("taken"), F.lit(1e-12)).alias("sum"))
            scaled = F.col("taken") * (F.col(f"goal_{d}") * total / F.col("sum"))
            now = now.join(sums, f"__{d}").withColumn("taken", F.least("held", scaled)).drop("sum").checkpoint()
        if (now.agg(F.sum(F.abs(F.col("taken") - F.col("before")))).first()[0] or 0.0) <= tolerance * max(total, 1.0):
            break
    return now


def _with_goals(cells: DataFrame, targets: dict[str, dict[str, float]], exponent: float) -> DataFrame:
    """cells with the wanted share of their value in each dimension."""
    for d in DIMENSIONS:
        values = cells.groupBy(f"__{d}").agg(F.sum("held").alias("n"))
        if d in targets:
            given = {"null" if k is None else f"={k}": float(v) for k, v in targets[d].items()}
            wanted = cells.sparkSession.createDataFrame(list(given.items()), f"__{d} string, weight double")
            values = values.join(wanted, f"__{d}", "left").select(f"__{d}", F.coalesce("weight", F.lit(0.0)).alias("weight"))
        else:
            # below 1, the exponent moves weight from large values to small ones
            values = values.select(f"__{d}", F.pow("n", F.lit(float(exponent))).alias("weight"))
        whole = max(values.agg(F.sum("weight")).first()[0] or 0.0, 1e-12)
        cells = cells.join(values.select(f"__{d}", (F.col("weight") / whole).alias(f"goal_{d}")), f"__{d}")
    return cells


def _named(column: Column) -> Column:
    # nulls are a value of their own, which no string equals
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit("null"))


def mixing_probabilities(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, exponent: float = 0.7, share: float = 0.7) -> DataFrame:
    """doc columns `source`, `lang`, `topic` and `tokens` with the probability to draw each document.

    targets: wanted token shares by value for any of the dimensions; without one,
    its shares are the present ones tempered by exponent. Every value counts by
    itself, however many there are. share: of all tokens, how many to take.
    """
    spark, keys = docs.sparkSession, [f"__{d}" for d in DIMENSIONS]
    folder = run_folder(spark, "mixing")
    named = docs.withColumns({f"__{d}": _named(F.col(d)) for d in DIMENSIONS})
    columns = ", ".join(f"{k} string" for k in keys)
    named.groupBy(*keys).agg(F.coalesce(F.sum("tokens"), F.lit(0)).cast("double").alias("held")).write.parquet(f"{folder}/cells")
    cells = spark.read.schema(f"{columns}, held double").parquet(f"{folder}/cells")
    count, held = cells.agg(F.count("*"), F.coalesce(F.sum("held"), F.lit(0.0))).first()
    cells = _with_goals(cells, targets or {}, exponent)
    if count > LOCAL_CELLS:
        drawn = rake_table(cells, share * held).select(*keys, F.when(F.col("held") > 0, F.col("taken") / F.col("held")).otherwise(share).alias("probability"))
    else:
        rows = sorted(cells.collect(), key=lambda r: [r[k] for k in keys])
        tokens, codes, wanted = np.array([r["held"] for r in rows]), [], []
        for d in DIMENSIONS:
            _, first, code = np.unique(np.array([r[f"__{d}"] for r in rows], dtype=object), return_index=True, return_inverse=True)
            codes.append(code)
            wanted.append(np.array([rows[i][f"goal_{d}"] for i in first]))
        taken = rake(tokens, codes, wanted, share * held) if rows else tokens
        drawn = spark.createDataFrame([(*[r[k] for k in keys], float(t / n) if n else float(share)) for r, t, n in zip(rows, taken, tokens, strict=True)], f"{columns}, probability double")
    # read from files, so that Spark knows the table's size and broadcasts it only if it is small
    drawn.write.parquet(f"{folder}/drawn")
    table = spark.read.schema(f"{columns}, probability double").parquet(f"{folder}/drawn")
    return named.drop("probability").join(table, keys, "left").drop(*keys)


def draw(key: str = "doc_id", seed: int = 1) -> Column:
    """Whether a document is drawn with its probability: decided by its id, so every run draws the same ones."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) < F.col("probability") * (1 << 30)


def described(docs: DataFrame) -> DataFrame:
    """docs with their topic and estimated tokens; columns of these names are replaced."""
    return docs.withColumns({"topic": topic_of(F.col("text")), "tokens": estimated_tokens(F.col("text"))})


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's source, language, topic, tokens, probability to be drawn and whether it is."""
    docs = described(read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")).drop("text")
    mixed = mixing_probabilities(docs)
    return mixed.select("doc_id", *DIMENSIONS, "tokens", "probability", draw().alias("sampled"))
