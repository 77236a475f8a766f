"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. Its result is
written to the cluster's shared folder and read again, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import language, mixing, neardup, packing, quality
from logtally.plans.folder import read_table
from logtally.session import run_folder

LEAST_LANGUAGE_CERTAINTY = 0.5
LEAST_GOOD_PROBABILITY = 0.5
TOKEN_SHARE = 0.7


def _packed(docs: DataFrame) -> DataFrame:
    """Whole rows in one column, so that no column a stage adds can meet one that the table has."""
    return docs.select(F.struct("*").alias("document"))


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those whose words cannot be told to be of known languages. Texts may mix languages."""
    model = language.fit_language_model(language.sample_passages(docs))
    labelled = language.add_language(_packed(docs), model, "document.text")
    return labelled.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_certainty") >= LEAST_LANGUAGE_CERTAINTY)).select("document.*")


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic texts and those of low quality, as learned from the rated documents."""
    model = quality.train_grades(docs, quality.graded_labels(read_table(spark, data_dir, "labels")))
    return quality.add_grade(_packed(docs), model, "document.text").where(F.col("top_probability") >= LEAST_GOOD_PROBABILITY).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that of smallest doc_id."""
    copies = neardup.near_duplicates(docs, percent=80).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that tokens meet tempered shares of sources, languages and topics."""
    fields = [F.col(f"document.{c}").alias(c) for c in ("doc_id", "source", "lang", "text")]
    described = mixing.described(_packed(docs).select("document", *fields)).drop("text")
    return mixing.mixing_probabilities(described, share=TOKEN_SHARE).where(mixing.draw()).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents in sequences of 2048."""
    return packing.pack_documents(docs, packing.read_ranks())


STAGES = [
    ("language", identify_language),
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
