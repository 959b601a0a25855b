"""Debug views of the source rows that pass each extract filter."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlift.operators.filters import (
    changed_since,
    has_balance,
    is_loadable_line,
    is_visible_card,
    is_on_or_after_watermark,
)
from ledgerlift.operators.joins import broadcast_if_small
from ledgerlift.plans.steps import Selection
from ledgerlift.settings import AS_OF, DAYS_BACK, cutoff
from ledgerlift.sources.registry import (
    read_current_databases,
    read_databases,
    join_database_metadata,
)
from ledgerlift.sources.tables import Source


def filter_documents_by_database(
    spark: SparkSession,
    source_dir: str,
    *,
    backfill: bool = True,
    db_name: str | None = None,
) -> DataFrame:
    """Return the headers from the databases selected for a run, with their load rank."""
    source = Source(spark, source_dir)
    selection = Selection(db_name=db_name, backfill=backfill)
    databases = [db for db in read_databases(source) if selection.takes_database(db)]
    return join_database_metadata(source.headers, databases).select(
        "tenant", "db_name", "load_rank", "db_id", "agenda", "id", "cislo"
    )


def filter_changed_documents(
    spark: SparkSession,
    source_dir: str,
    *,
    days_back: int = DAYS_BACK,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the headers changed within the lookback window, with their created and saved timestamps."""
    changed_headers = Source(spark, source_dir).headers.where(
        changed_since(cutoff(as_of, days_back))
    )
    return changed_headers.select(
        "db_id", "agenda", "id", "cislo", "datcreate", "datsave"
    )


def filter_documents_by_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return current-database headers on or after their table's watermark, or all if it has none."""
    source = Source(spark, source_dir)
    watermarks = source.ledger.selectExpr(
        "tenant", "table_name AS agenda", "last_max_date AS mark"
    )
    return (
        join_database_metadata(source.headers, read_current_databases(source))
        .join(broadcast_if_small(watermarks), ["tenant", "agenda"], "left")
        .where(is_on_or_after_watermark(col("mark")))
        .select("tenant", "agenda", "id", "cislo", "datum", "mark")
    )


def filter_loadable_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lines that are not filtered out for a missing item code."""
    lines = Source(spark, source_dir).lines
    return lines.where(is_loadable_line()).select(
        "db_id", "agenda", "id", "refag", "kod"
    )


def filter_visible_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stock cards whose prices are published."""
    cards = Source(spark, source_dir).cards
    return cards.where(is_visible_card()).select("db_id", "id", "ids", "nazev")


def filter_lots_with_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lots with a stock balance. Lots with no expiry date pass but are not published."""
    lots = Source(spark, source_dir).lots
    return lots.where(has_balance()).select(
        "db_id", "refag", "vcislo", "datexp", "stavvc"
    )
