"""Consistency checks for data that loads successfully but distorts downstream reports."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, translate, trim

from ledgerlift.functions.amounts import total
from ledgerlift.operators.enrich import with_inherited_keys, with_lines
from ledgerlift.operators.joins import join_summary, anti_join
from ledgerlift.schemas import CODE_LIST_BY_COLUMN
from ledgerlift.sources.registry import (
    CURRENT_SLOT,
    read_databases,
    join_database_metadata,
)
from ledgerlift.sources.tables import Source


def unknown_item_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find item codes on document lines that have no matching stock card.

    Sales with these codes cannot be joined to any stock table. If a card's code differs only in
    ASCII case or surrounding spaces, it is returned as a suggestion.
    """
    source = Source(spark, source_dir)
    code_usage = (
        source.lines.where(isnotnull("kod"))
        .groupBy("db_id", "kod")
        .agg(count("*").alias("line_count"), total("kc").alias("amount"))
    )
    card_codes = source.cards.selectExpr("db_id", "ids AS kod")
    unmatched_codes = anti_join(code_usage, card_codes, ["db_id", "kod"]).withColumn(
        "plain", _normalized_code()
    )
    suggestions = card_codes.groupBy("db_id", _normalized_code().alias("plain")).agg(
        F.min("kod").alias("suggested")
    )
    return join_summary(unmatched_codes, suggestions, ["db_id", "plain"], "left").drop(
        "plain"
    )


def _normalized_code() -> Column:
    return translate(trim("kod"), ascii_lowercase, ascii_uppercase)


def repeated_document_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate document numbers within each database and document type (agenda).

    The published tables have no header id, so reports would treat the duplicates as one document.
    """
    return (
        Source(spark, source_dir)
        .headers.where(isnotnull("cislo"))
        .groupBy("db_id", "agenda", "cislo")
        .agg(
            count("*").alias("document_count"),
            F.min("id").alias("first_header_id"),
            F.max("id").alias("last_header_id"),
        )
        .where("document_count > 1")
    )


def renamed_cost_centres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cost centres and activities labelled differently in historical and current databases.

    Backfilled lines keep the old label, so reports grouped by label split one entry into two. Each
    row counts the affected lines in one historical database; entries with none are omitted.
    """
    source = Source(spark, source_dir)
    databases = read_databases(source)
    entries = join_database_metadata(source.code_lists, databases).withColumnRenamed(
        "id", "entry_id"
    )
    entry_key = ["tenant", "list_name", "entry_id"]
    current_labels = entries.where(col("slot") == CURRENT_SLOT).selectExpr(
        *entry_key, "stext AS new_label"
    )
    label_pairs = entries.selectExpr(*entry_key, "db_id", "stext AS old_label").join(
        current_labels, entry_key
    )

    historical_headers = join_database_metadata(
        source.headers, [db for db in databases if not db.is_current]
    )
    code_list_columns = [
        col(column).alias(CODE_LIST_BY_COLUMN[column])
        for column in ("refstr", "refcin")
    ]
    usage = (
        with_inherited_keys(with_lines(historical_headers, source.lines))
        .unpivot(["db_id", "kc"], code_list_columns, "list_name", "entry_id")
        .groupBy("db_id", "list_name", "entry_id")
        .agg(count("*").alias("line_count"), total("kc").alias("amount"))
    )
    return (
        label_pairs.where("old_label IS DISTINCT FROM new_label")
        .join(usage, ["db_id", "list_name", "entry_id"])
        .select("db_id", *entry_key, "old_label", "new_label", "line_count", "amount")
    )
