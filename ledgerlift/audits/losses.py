"""Data loss audits for rows that the load rules skip, leave stale or overwrite."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from ledgerlift.audits.stored import discrepancy_type
from ledgerlift.functions.accounting import changed_at, line_key
from ledgerlift.functions.amounts import TOTAL_TYPE, total
from ledgerlift.functions.conversion import nan_to_null
from ledgerlift.functions.dates import truncate_to_day, timestamp_ntz_literal
from ledgerlift.operators.compare import diff_by_key
from ledgerlift.operators.enrich import DOCUMENT_KEY, with_line_totals, with_lines
from ledgerlift.operators.filters import changed_since, in_databases, is_loadable_line
from ledgerlift.operators.joins import broadcast_if_small
from ledgerlift.settings import AS_OF, BACKFILL_DAYS_BACK, DAYS_BACK, cutoff
from ledgerlift.sources.registry import (
    CURRENT_SLOT,
    PREVIOUS_SLOT,
    read_current_databases,
    build_database_lookup,
    read_databases,
    join_database_metadata,
)
from ledgerlift.sources.tables import Source

_TARGET_KEY = ("id", "agenda", "tenant")


def reconcile_target_with_source(
    spark: SparkSession,
    source_dir: str,
    *,
    days_back: int = DAYS_BACK,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compare last year's tables after one incremental sync with a full reload of this year.

    Each differing line is reported as 'missing', 'extra' or 'stale' in the target. The sync upserts
    every line in its lookback window, so only differences outside that window count as drift.
    """
    source = Source(spark, source_dir)
    databases = read_databases(source)
    headers = source.headers.where(changed_since(cutoff(as_of, BACKFILL_DAYS_BACK)))

    def build_full_extract(slot: int) -> DataFrame:
        slot_headers = join_database_metadata(
            headers, [db for db in databases if db.slot == slot]
        )
        return with_lines(slot_headers, source.lines.where(is_loadable_line())).select(
            *_TARGET_KEY,
            "cislo",
            truncate_to_day("datum").alias("datum"),
            "kod",
            nan_to_null("mnozstvi").alias("mnozstvi"),
            "kc",
            changed_since(cutoff(as_of, days_back)).alias("synced"),
        )

    previous_df = build_full_extract(PREVIOUS_SLOT)
    current_df = build_full_extract(CURRENT_SLOT)
    drift = diff_by_key(
        previous_df,
        current_df,
        _TARGET_KEY,
        ("cislo", "datum", "kod", "mnozstvi", "kc"),
    )
    return drift.where("new.synced IS NOT TRUE").select(
        "tenant",
        line_key().alias("ID"),
        discrepancy_type().alias("finding"),
        col("old.kc").alias("target_kc"),
        col("new.kc").alias("source_kc"),
    )


def key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find keys that collide across a tenant's databases, where a backfill keeps only one line."""
    source = Source(spark, source_dir)
    document_numbers = source.headers.selectExpr(
        "db_id", "agenda", "id AS refag", "cislo"
    )
    lines = join_database_metadata(source.lines, read_databases(source))
    enriched_lines = lines.join(document_numbers, list(DOCUMENT_KEY), "left")

    collision_type = (
        when(_not_all_equal(struct("cislo")), "different_document")
        .when(_not_all_equal(struct("kod", nan_to_null("mnozstvi"), "kc")), "edited")
        .otherwise("identical")
    )
    retained_amount = coalesce(max_by("kc", "load_rank"), lit(0))
    key_stats = enriched_lines.groupBy(*_TARGET_KEY).agg(
        line_key().alias("line_key"),
        count("*").alias("database_count"),
        max_by("db_id", "load_rank").alias("winner_db_id"),
        collision_type.alias("kind"),
        (total("kc") - retained_amount).cast(TOTAL_TYPE).alias("overwritten_kc"),
    )
    return (
        key_stats.where("database_count > 1")
        .drop("id", "agenda")
        .withColumnRenamed("line_key", "ID")
    )


def _not_all_equal(struct_column: Column) -> Column:
    """Return an aggregate that checks whether a group's structs differ, using null-safe equality."""
    return F.min(struct_column) != F.max(struct_column)


def unloaded_lines(
    spark: SparkSession,
    source_dir: str,
    *,
    days_back: int = BACKFILL_DAYS_BACK,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Find source lines that even a full backfill excludes, with the first applicable reason."""
    source = Source(spark, source_dir)
    headers = source.headers.select(
        "db_id",
        "agenda",
        col("id").alias("refag"),
        lit(True).alias("has_header"),
        changed_at().alias("changed_at"),
    )
    lines = source.lines.join(headers, list(DOCUMENT_KEY), "left").join(
        build_database_lookup(spark, read_databases(source)), "db_id", "left"
    )
    exclusion_reason = (
        when(isnull("tenant"), "unknown_database")
        .when(isnull("has_header"), "no_header")
        .when(isnull("changed_at"), "no_change_time")
        .when(
            col("changed_at") < timestamp_ntz_literal(cutoff(as_of, days_back)),
            "too_old",
        )
        .when(~is_loadable_line(), "no_item_code")
    )
    extracted_rank = when(isnull("reason"), col("load_rank"))
    is_overwritten = col("load_rank") < F.max(extracted_rank).over(
        Window.partitionBy(*_TARGET_KEY)
    )
    return (
        lines.withColumn("reason", exclusion_reason)
        .withColumn("reason", coalesce("reason", when(is_overwritten, "overwritten")))
        .where("reason IS NOT NULL")
        .selectExpr("db_id", "agenda", "id AS line_id", "reason", "kc")
    )


def edits_missed_by_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find documents changed since the last sync that a date-based high-water mark would skip."""
    source = Source(spark, source_dir)
    databases = read_current_databases(source)
    high_water_marks = source.ledger.selectExpr(
        "tenant", "table_name AS agenda", "last_sync_timestamp", "last_max_date AS mark"
    ).dropna()
    missed_headers = (
        join_database_metadata(source.headers, databases)
        .join(broadcast_if_small(high_water_marks), ["tenant", "agenda"])
        .where(changed_at() > col("last_sync_timestamp"))
        .where(isnull("datum") | (truncate_to_day("datum") < col("mark")))
    )
    lines = source.lines.where(in_databases(db.db_id for db in databases))
    return with_line_totals(missed_headers, lines, "left").select(
        "tenant",
        "agenda",
        col("refag").alias("header_id"),
        "cislo",
        "datum",
        changed_at().alias("changed_at"),
        "mark",
        coalesce("line_count", lit(0)).alias("line_count"),
        coalesce("amount", lit(0)).cast(TOTAL_TYPE).alias("amount"),
    )
