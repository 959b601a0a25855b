"""Inventory reports: stock movements, valuation and reorder list."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from ledgerlift.functions.accounting import GOODS_ISSUES, GOODS_RECEIPTS
from ledgerlift.functions.amounts import (
    TOTAL_TYPE,
    to_decimal_quantity,
    safe_divide,
    total,
    compute_amount,
)
from ledgerlift.functions.dates import truncate_to_day
from ledgerlift.operators.enrich import look_up, with_lines
from ledgerlift.operators.filters import dated_between, is_uncancelled
from ledgerlift.operators.joins import join_summary
from ledgerlift.operators.subtotals import subtotals
from ledgerlift.settings import AS_OF, cutoff
from ledgerlift.sources.registry import read_current_databases, join_database_metadata
from ledgerlift.sources.tables import Source

ISSUE_RATE_DAYS = 30

_VALUE_GRAINS = {
    "store_category": ("tenant", "store_code", "category"),
    "store": ("tenant", "store_code"),
    "category": ("tenant", "category"),
    "tenant": ("tenant",),
}


def stock_movements(source: Source) -> DataFrame:
    """Return the lines of dated, uncancelled goods receipts and issues, with is_issue and quantity.

    Lines without an item code are excluded.
    """
    agenda = col("agenda")
    headers = source.headers.where(
        agenda.isin(GOODS_RECEIPTS, GOODS_ISSUES)
        & is_uncancelled()
        & isnotnull("datum")
    )
    return with_lines(headers, source.lines.where(isnotnull("kod"))).withColumns(
        {"is_issue": agenda == GOODS_ISSUES, "quantity": to_decimal_quantity()}
    )


def stock_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily receipts, issues and running net movement for each item and store.

    Lines are pre-aggregated by day, so even a high-volume item's window has one row per calendar day.
    """
    item_key = ("db_id", "refsklad", "kod")
    is_issue = col("is_issue")
    daily_movements = (
        stock_movements(Source(spark, source_dir))
        .groupBy(*item_key, truncate_to_day("datum").alias("move_date"))
        .agg(
            total(when(~is_issue, col("quantity"))).alias("received"),
            total(when(is_issue, col("quantity"))).alias("issued"),
        )
    )
    running_window = Window.partitionBy(*item_key).orderBy("move_date")
    return daily_movements.withColumn(
        "balance", F.sum(col("received") - col("issued")).over(running_window)
    )


def stock_below_minimum(
    spark: SparkSession, source_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the reorder list, with days of cover based on the issue rate of the last 30 full days."""
    source = Source(spark, source_dir)
    databases = read_current_databases(source)
    today = datetime.combine(as_of, time.min)
    issues = (
        join_database_metadata(stock_movements(source), databases)
        .where(col("is_issue") & dated_between(cutoff(today, ISSUE_RATE_DAYS), today))
        .groupBy("db_id", "refsklad", col("kod").alias("ids"))
        .agg(F.sum("quantity").alias("issued"))
    )
    cards = join_database_metadata(source.cards.where("stavz < minlim"), databases)
    cards = look_up(cards, source.code_lists, "refsklad", code="store_code")
    issued = col("issued")
    on_hand = greatest("stavz", lit(0))
    return join_summary(cards, issues, ["db_id", "refsklad", "ids"], "left").select(
        "tenant",
        col("id").alias("card_id"),
        "ids",
        "nazev",
        "store_code",
        (col("minlim") - col("stavz")).cast(TOTAL_TYPE).alias("shortfall"),
        coalesce(issued, lit(0)).cast(TOTAL_TYPE).alias("issued"),
        when(issued > 0, safe_divide(on_hand * ISSUE_RATE_DAYS, issued)).alias(
            "days_of_cover"
        ),
    )


def stock_value_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return current stock value at purchase cost by store and category, with subtotals for each."""
    source = Source(spark, source_dir)
    stock_value = compute_amount(col("stavz"), col("vnakup"))
    base_totals = (
        join_database_metadata(source.cards, read_current_databases(source))
        .groupBy("tenant", "db_id", "refsklad", "refvprzaskategor")
        .agg(
            count("*").alias("card_count"),
            count_if(isnull("stavz") | isnull("vnakup")).alias("unvalued_cards"),
            total(stock_value).alias("stock_value"),
        )
    )
    base_totals = look_up(base_totals, source.code_lists, "refsklad", code="store_code")
    base_totals = look_up(
        base_totals, source.code_lists, "refvprzaskategor", label="category"
    )
    measures = ["card_count", "unvalued_cards", "stock_value"]
    return subtotals(base_totals, _VALUE_GRAINS, measures).select(
        "tenant", "grain", "store_code", "category", *measures
    )
