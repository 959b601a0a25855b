"""Pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every
stage except the last preserves its input columns, regardless of their names. The first stage drops
null and empty texts, and the third removes duplicate rows. Empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerlift.llm.decontamination import remove_contaminated
from ledgerlift.llm.language_id import (
    filter_identified_documents,
    train_language_profiles,
)
from ledgerlift.llm.line_frequency import remove_boilerplate
from ledgerlift.llm.near_duplicates import remove_near_duplicates
from ledgerlift.llm.packing import pack_documents
from ledgerlift.llm.queries import read_table
from ledgerlift.scratch import ScratchSpace
from ledgerlift.session import build_session, materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language profiles on the input labels and drop documents with no dominant language.

    Texts with no letters are dropped. If the input has no labels, every document is dropped.
    """
    return filter_identified_documents(docs, train_language_profiles(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy documents.

    If the input has an ``n_chars`` column, it is recomputed from the cleaned text.
    """
    cleaned = remove_boilerplate(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the first per group."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or edited copy of a benchmark item from ``sf_dir``."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning each chunk's token ids and sequence position."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.store("documents", stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "corpus_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus_dir).write.parquet(
        arguments.output_dir
    )
