"""The operators applied to a folder of tables, with the settings used in production.

Each job takes a session and a folder with the tables `documents` (doc_id, text, lang,
source, n_chars), `labels` (doc_id, quality), `embeddings` (vec_id, embedding) and `benchmark`
(item_id, text), and returns one row for each document, piece, neighbour or search result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    language,
    near_duplicates,
    nearest,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    ranked_search,
    repeated_lines,
    repeated_strings,
    sharding,
    subwords,
)
from shelfwise.llm.common import fold

QUERY_STEP = 50  # every vector whose id it divides is a query
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 0
QUALITY_FOLDS, QUALITY_HELD_OUT = 3, 1


def _documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select(*columns)


def neighbours_of_sampled_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, root, "doc_id", "text"),
                                           shingle_words=4)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document and its place there, balanced by bytes."""
    placed = sharding.shard_documents(_documents(spark, root, "doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a digest of what stays."""
    cleaned = repeated_lines.drop_repeated_lines(_documents(spark, root, "doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each text, learnt from four fifths of the labelled documents."""
    docs = _documents(spark, root, "doc_id", "text", "lang").withColumn(
        "held_out", fold("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT)
    model = language.train_language_model(docs.filter("not held_out"))
    return language.identify_language(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of each text and whether the rules keep it."""
    return quality_rules.judge_quality(_documents(spark, root, "doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each text, learnt from two thirds of the documents."""
    docs = _documents(spark, root, "doc_id", "text").withColumn(
        "held_out", fold("doc_id", QUALITY_FOLDS) == QUALITY_HELD_OUT)
    trusted = (spark.read.parquet(f"{root}/labels.parquet").filter("quality = 1")
               .select("doc_id").distinct())
    known = docs.filter("not held_out")
    model = quality_model.train_quality_model(known.join(trusted, "doc_id", "left_semi"), known)
    return quality_model.score_quality(docs, model).select(
        "doc_id", "held_out", F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def document_subwords(spark: SparkSession, root: str) -> DataFrame:
    """The subword pieces of each text and whether they give the text back."""
    return subwords.encode_documents(_documents(spark, root, "doc_id", "text")).select(
        "doc_id", "n_pieces", "lossless", "piece_ids")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, and by how many
    sequences at most its partition may be above the fewest possible (gap)."""
    return packing.pack_documents(_documents(spark, root, "doc_id", "text"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and a digest of the personal data in each text."""
    spans = F.col("personal_data")
    certain = F.filter(spans, lambda span: span["certain"])

    def count(kind: str) -> Column:
        return F.size(F.filter(certain, lambda span: span["kind"] == kind)).cast("long")

    return personal_data.find_personal_data(_documents(spark, root, "doc_id", "text")).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        _sha256(personal_data.describe_spans(certain)).alias("base_sha256"),
        personal_data.describe_spans(spans).alias("spans"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that score highest for the words of each benchmark item."""
    items = spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text")
    return ranked_search.search_documents(_documents(spark, root, "doc_id", "text"), items)


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes each document shares with other places, and a digest of all others."""
    cleaned = repeated_strings.remove_repeated_strings(_documents(spark, root, "doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans",
                          F.sha2("kept", 256).alias("kept_sha256"))
