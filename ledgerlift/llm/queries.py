"""Corpus jobs with production settings. Each job reads a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from ledgerlift.llm.decontamination import find_contamination
from ledgerlift.llm.html_text import extract_text
from ledgerlift.llm.language_id import identify_languages, train_language_profiles
from ledgerlift.llm.language_model import score_documents, train_language_model
from ledgerlift.llm.line_frequency import evaluate_documents
from ledgerlift.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from ledgerlift.llm.packing import SEQUENCE_LENGTH, pack_documents
from ledgerlift.llm.token_counts import count_tokens


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in ``fold``, using a CRC32 of its id that any tool can reproduce."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def document_perplexity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a language model trained with one of seven folds held out."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(2, 7)
    model = train_language_model(documents.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's quality metrics, boilerplate removal and filter decision."""
    return evaluate_documents(read_table(spark, corpus_dir, "documents")).drop(
        "clean_text"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, along with the item and match position."""
    return find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving its layout."""
    return extract_text(read_table(spark, corpus_dir, "pages"))


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document segment's position in the training sequences and its token checksum."""
    segments = pack_documents(read_table(spark, corpus_dir, "documents"))
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% shingle similarity threshold."""
    return near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), SimilarityConfig(percent=85)
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding one of three folds out of training."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = identify_languages(
        documents, train_language_profiles(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the training sequence length."""
    counts = count_tokens(read_table(spark, corpus_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)
