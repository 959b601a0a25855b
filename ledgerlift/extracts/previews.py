"""Preview extracts of the current databases as lazy DataFrames, for analysis without a warehouse."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.extracts import documents, stock
from ledgerlift.extracts.base import HELPER_COLUMNS, ChangeWindow, Extract, Scope
from ledgerlift.extracts.catalog import EXAMPLES_DIR
from ledgerlift.extracts.custom import SqlExtract
from ledgerlift.session import session_path
from ledgerlift.settings import AS_OF, DAYS_BACK
from ledgerlift.sources.registry import read_current_databases
from ledgerlift.sources.tables import Source


def preview_extract(
    extract: Extract,
    source: Source,
    *,
    days_back: int | None = DAYS_BACK,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the rows that a sync would stage for each tenant, before deduplication by key."""
    databases = read_current_databases(source)
    window = ChangeWindow(as_of, days_back)
    scopes = [Scope(database, window) for database in databases]
    scoped_source = extract.open(
        source, databases, lambda: session_path(source.spark, "source")
    )
    return extract.rows(scoped_source, scopes).drop(*HELPER_COLUMNS)


def invoice_lines(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the lines of recently changed invoices, with one row for each invoice without lines."""
    return preview_extract(
        documents.INVOICE_LINES, Source(spark, source_dir), **options
    )


def pos_sale_lines(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return lines with an item code from recently changed POS sales."""
    return preview_extract(
        documents.POS_SALE_LINES, Source(spark, source_dir), **options
    )


def goods_receipt_lines(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return lines with an item code from recently changed goods receipts."""
    return preview_extract(
        documents.GOODS_RECEIPT_LINES, Source(spark, source_dir), **options
    )


def goods_issue_lines(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return lines with an item code from recently changed goods issues. Quantities are not negated."""
    return preview_extract(
        documents.GOODS_ISSUE_LINES, Source(spark, source_dir), **options
    )


def stock_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every stock card with its balance, minimum level and store."""
    return preview_extract(stock.STOCK_LEVELS, Source(spark, source_dir))


def stock_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stock levels with five custom attributes, visibility and purchase cost."""
    return preview_extract(stock.STOCK_ATTRIBUTES, Source(spark, source_dir))


def stock_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each visible stock card's prices by price list."""
    return preview_extract(stock.STOCK_PRICES, Source(spark, source_dir))


def stock_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all lots that have a balance and an expiry date."""
    return preview_extract(stock.STOCK_LOTS, Source(spark, source_dir))


def preview_statement(
    spark: SparkSession,
    source_dir: str,
    *,
    sql_path: str | Path = EXAMPLES_DIR / "store_totals.sql",
    **options,
) -> DataFrame:
    """Preview a user-defined SQL extract. Defaults to the example that totals stock per store."""
    return preview_extract(
        SqlExtract.from_file(sql_path), Source(spark, source_dir), **options
    )
