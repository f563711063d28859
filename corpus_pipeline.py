"""Turns raw documents into packed training sequences, one written table after another.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame that is written as
Parquet and read back as the next stage's documents. All but the last keep the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    language,
    near_duplicates,
    packing,
    personal_data,
    repeated_lines,
)
from shelfwise.llm.common import saved, spare_name


def _with_text(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of `like`, with n_chars following the changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(like.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fills in the language of documents that have none; texts without letters go.

    The models are learnt from the labelled documents of this very table. Without any, no
    language can be recognised, and all texts with letters stay.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return (language.identify_language(docs, model)
            .filter(F.col("lang_pred") != language.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that an earlier document holds, and documents left without words by it."""
    cleaned = repeated_lines.drop_repeated_lines(docs)
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return _with_text(cleaned.filter((F.col("n_dropped") == 0) | has_words), docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its five-word shingles.

    It is the one with the smallest doc_id. Ids may repeat or be missing, so rows are told
    apart by a number of their own.
    """
    row = spare_name(docs, "row")
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = (groups.select(F.col("doc_id").alias(row), "component_id")
            .join(rows.select(row, "doc_id"), row)
            .groupBy("component_id").agg(first.alias("first")).select(F.col("first")[row].alias(row)))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind in brackets."""
    found = personal_data.find_personal_data(docs)
    return _with_text(found.withColumn("text", personal_data.redact(
        F.col("text"), F.col("personal_data"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in a sequence of at most 4096 tokens."""
    return packing.pack_documents(docs).drop("gap")


STAGES = [
    ("language identification", identify_languages),
    ("repeated line removal", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("personal data redaction", redact_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the `documents` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
