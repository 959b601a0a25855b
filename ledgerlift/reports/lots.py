"""Lot reports: expiry ageing and recall traceability."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from ledgerlift.functions.accounting import GOODS_ISSUES, GOODS_RECEIPTS
from ledgerlift.functions.amounts import to_decimal_quantity, total, compute_amount
from ledgerlift.functions.dates import truncate_to_day, timestamp_ntz_literal
from ledgerlift.operators.enrich import (
    DOCUMENT_KEY,
    look_up,
    with_card_details,
    with_lines,
)
from ledgerlift.operators.filters import is_active_lot, is_sale, is_uncancelled
from ledgerlift.operators.joins import join_summary
from ledgerlift.settings import AS_OF
from ledgerlift.sources.registry import read_current_databases, join_database_metadata
from ledgerlift.sources.tables import Source

_LOT_KEY = ("db_id", "kod", "vcislo")


def lot_expiry_ageing(
    spark: SparkSession, source_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the quantity and value of current stock per store, bucketed by days to expiry."""
    source = Source(spark, source_dir)
    cards = join_database_metadata(source.cards, read_current_databases(source))
    cards = look_up(cards, source.code_lists, "refsklad", code="store_code")
    days_to_expiry = datediff(
        truncate_to_day("datexp"), truncate_to_day(timestamp_ntz_literal(as_of))
    )
    expiry_band = (
        when(days_to_expiry < 0, "expired")
        .when(days_to_expiry <= 30, "within_30")
        .when(days_to_expiry <= 90, "within_90")
        .otherwise("later")
    )
    return (
        with_card_details(cards, source.lots.where(is_active_lot()))
        .groupBy("tenant", "store_code", expiry_band.alias("band"))
        .agg(
            count("*").alias("lot_count"),
            count_distinct("refag").alias("card_count"),
            total("stavvc").alias("quantity"),
            total(compute_amount(col("stavvc"), col("vnakup"))).alias("stock_value"),
            truncate_to_day(F.min("datexp")).alias("earliest_expiry"),
        )
    )


def lot_recall_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each lot's recipients and the supplier on its earliest goods receipt, for recalls."""
    source = Source(spark, source_dir)
    lines = source.lines.where(isnotnull("kod") & isnotnull("vcislo"))
    headers = source.headers.where(is_uncancelled())
    agenda = col("agenda")

    receipt_sort_key = struct(isnull("datum"), "datum", "refag")
    suppliers = (
        with_lines(headers.where(agenda == GOODS_RECEIPTS), lines)
        .groupBy(*_LOT_KEY)
        .agg(min_by("refad", receipt_sort_key).alias("supplier"))
    )
    outbound_headers = headers.where(
        (agenda == GOODS_ISSUES) | is_sale(corrections=False)
    )
    document_quantities = (
        lines.where(agenda != GOODS_RECEIPTS)
        .groupBy(*DOCUMENT_KEY, "kod", "vcislo")
        .agg(F.sum(to_decimal_quantity()).alias("quantity"))
    )
    deliveries = (
        with_lines(outbound_headers, document_quantities)
        .groupBy(*_LOT_KEY, "agenda", col("refad").alias("recipient"))
        .agg(
            count("*").alias("document_count"),
            total("quantity").alias("quantity"),
            truncate_to_day(F.min("datum")).alias("first_date"),
            truncate_to_day(F.max("datum")).alias("last_date"),
        )
    )
    return join_summary(deliveries, suppliers, _LOT_KEY, "left")
