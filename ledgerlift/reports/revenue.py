"""Revenue by period. Sales are uncancelled POS receipts, issued invoices and their corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, trunc

from ledgerlift.functions.accounting import INVOICES, POS_SALES, invoice_type
from ledgerlift.functions.amounts import safe_divide, total
from ledgerlift.functions.dates import truncate_to_day, truncate_to_month
from ledgerlift.operators.enrich import (
    look_up,
    with_inherited_keys,
    with_line_totals,
    with_lines,
    with_partner,
)
from ledgerlift.operators.filters import is_sale, is_uncancelled
from ledgerlift.operators.subtotals import subtotals
from ledgerlift.sources.tables import Source

_COST_GRAINS = {
    "activity": ("db_id", "month_start", "refstr", "refcin"),
    "centre": ("db_id", "month_start", "refstr"),
    "month": ("db_id", "month_start"),
    "database": ("db_id",),
}


def invoice_totals_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly invoice counts and amounts by document type and cancellation status."""
    source = Source(spark, source_dir)
    invoices = source.headers.where(col("agenda") == INVOICES)
    return (
        with_line_totals(invoices, source.lines, "left")
        .groupBy(
            "db_id",
            truncate_to_month("datum").alias("month_start"),
            invoice_type().alias("document_type"),
            (~is_uncancelled()).alias("cancelled"),
        )
        .agg(
            count("*").alias("document_count"),
            coalesce(F.sum("line_count"), lit(0)).alias("line_count"),
            total("amount").alias("amount"),
        )
    )


def revenue_by_cost_centre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly sales by cost centre and activity, with subtotals rolled up to database level."""
    source = Source(spark, source_dir)
    base_totals = (
        with_inherited_keys(with_lines(source.headers.where(is_sale()), source.lines))
        .withColumn("month_start", truncate_to_month("datum"))
        .groupBy(*_COST_GRAINS["activity"])
        .agg(count("*").alias("line_count"), total("kc").alias("amount"))
    )
    rollup = subtotals(base_totals, _COST_GRAINS, ["line_count", "amount"])
    rollup = look_up(rollup, source.code_lists, "refstr", code="centre_code")
    rollup = look_up(rollup, source.code_lists, "refcin", code="activity_code")
    return rollup.select(
        "db_id",
        "grain",
        "month_start",
        "refstr",
        "refcin",
        "centre_code",
        "activity_code",
        "line_count",
        "amount",
    )


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quarterly sales by customer country, split by whether the customer has a VAT ID."""
    source = Source(spark, source_dir)
    sales = with_line_totals(source.headers.where(is_sale()), source.lines)
    quarter = trunc(truncate_to_day("datum"), "quarter").alias("quarter_start")
    return (
        with_partner(sales, source.partners, source.code_lists)
        .groupBy("db_id", quarter, "country", "has_vat_id")
        .agg(
            count("*").alias("document_count"),
            F.sum("line_count").alias("line_count"),
            total("amount").alias("amount"),
        )
    )


def till_daily_takings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily POS sales, net of returns, by till and payment method for end-of-day closing."""
    source = Source(spark, source_dir)
    receipts = source.headers.where((col("agenda") == POS_SALES) & is_uncancelled())
    daily_sales = (
        with_line_totals(receipts, source.lines.where(isnotnull("kod")))
        .groupBy(
            "db_id", truncate_to_day("datum").alias("sale_date"), "refkasa", "relforuh"
        )
        .agg(
            count("*").alias("receipts"),
            F.sum("line_count").alias("line_count"),
            total("amount").alias("amount"),
        )
    )
    daily_sales = look_up(daily_sales, source.code_lists, "refkasa", code="till_code")
    daily_sales = look_up(
        daily_sales, source.code_lists, "relforuh", code="payment_code"
    )
    return daily_sales.withColumn(
        "average_receipt", safe_divide(col("amount"), col("receipts"))
    ).select(
        "db_id",
        "sale_date",
        "refkasa",
        "relforuh",
        "till_code",
        "payment_code",
        "receipts",
        "line_count",
        "amount",
        "average_receipt",
    )
