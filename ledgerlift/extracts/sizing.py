"""Compute row counts for the built-in extracts without building their full output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from ledgerlift.extracts.documents import DOCUMENT_EXTRACTS
from ledgerlift.extracts.stock import STOCK_EXTRACTS
from ledgerlift.functions.accounting import AGENDAS, INVOICES
from ledgerlift.functions.dates import truncate_to_day, timestamp_ntz_literal
from ledgerlift.operators.enrich import with_line_totals
from ledgerlift.operators.filters import changed_since, in_databases, is_loadable_line
from ledgerlift.operators.joins import union_all
from ledgerlift.session import settings_table
from ledgerlift.settings import AS_OF, BACKFILL_DAYS_BACK, DAYS_BACK, cutoff
from ledgerlift.sources.registry import Database, read_current_databases, read_databases
from ledgerlift.sources.tables import Source


def measure_loads(
    source: Source,
    databases: Sequence[Database],
    tables: Sequence[str],
    changed_from: datetime,
) -> DataFrame:
    """Return row_count and latest_date per database and table, including empty loads."""
    db_filter = in_databases(database.db_id for database in databases)
    headers = source.headers.where(db_filter & col("agenda").isin(*AGENDAS))
    count_dfs = [
        _count_rows_per_document(
            headers.where(changed_since(changed_from)), source.lines
        )
    ]
    count_dfs += [
        extract.expand(source.cards.where(db_filter), source).select(
            "db_id", lit(extract.table).alias("table_name"), lit(1).alias("row_count")
        )
        for extract in STOCK_EXTRACTS
        if extract.table in tables
    ]
    load_stats = (
        union_all(count_dfs)
        .groupBy("db_id", "table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            truncate_to_day(F.max("datum")).alias("latest_date"),
        )
    )
    expected_loads = settings_table(
        source.spark,
        [
            (db.tenant, db.db_id, db.db_name, table)
            for db in databases
            for table in tables
        ],
        "tenant string, db_id bigint, db_name string, table_name string",
    )
    return expected_loads.join(load_stats, ["db_id", "table_name"], "left").fillna(
        {"row_count": 0}
    )


def _count_rows_per_document(headers: DataFrame, lines: DataFrame) -> DataFrame:
    headers_with_counts = with_line_totals(
        headers, lines.where(is_loadable_line()), "left"
    )
    return headers_with_counts.where(
        isnotnull("line_count") | (col("agenda") == INVOICES)
    ).select(
        "db_id",
        col("agenda").alias("table_name"),
        coalesce("line_count", lit(1)).alias("row_count"),
        "datum",
    )


def load_row_counts(
    spark: SparkSession,
    source_dir: str,
    *,
    days_back: int = BACKFILL_DAYS_BACK,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the number of rows a backfill would load per extract and database."""
    source = Source(spark, source_dir)
    tables = [extract.table for extract in DOCUMENT_EXTRACTS + STOCK_EXTRACTS]
    load_stats = measure_loads(
        source, read_databases(source), tables, cutoff(as_of, days_back)
    )
    return load_stats.select("tenant", "db_id", "db_name", "table_name", "row_count")


def document_marks(
    spark: SparkSession,
    source_dir: str,
    *,
    days_back: int = DAYS_BACK,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the watermark a sync would set per document table: its latest date, or the run date if none."""
    source = Source(spark, source_dir)
    load_stats = measure_loads(
        source, read_current_databases(source), AGENDAS, cutoff(as_of, days_back)
    )
    watermark = coalesce("latest_date", truncate_to_day(timestamp_ntz_literal(as_of)))
    return load_stats.select("tenant", "table_name", watermark.alias("last_max_date"))
