"""Debug views of the extract joins. A non-null id with a null lookup value indicates a deleted record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlift.extracts import stock
from ledgerlift.extracts.documents import POS_SALE_LINES
from ledgerlift.functions.accounting import INVOICES, POS_SALES
from ledgerlift.operators.enrich import with_cost_allocation, with_lines, with_partner
from ledgerlift.sources.tables import Source


def join_invoices_to_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join invoices to their lines. An invoice with no lines appears once."""
    source = Source(spark, source_dir)
    invoices = source.headers.where(col("agenda") == INVOICES)
    return with_lines(invoices, source.lines, keep_lineless=True).selectExpr(
        "db_id", "refag AS header_id", "cislo", "id AS line_id", "kod", "kc"
    )


def join_cards_to_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join stock cards to their active lots, dropping cards that have none."""
    source = Source(spark, source_dir)
    return stock.cards_with_live_lots(source.cards, source).selectExpr(
        "db_id", "refag AS card_id", "ids", "vcislo", "datexp", "stavvc"
    )


def join_receipts_to_tills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each POS receipt to its till and payment method."""
    source = Source(spark, source_dir)
    receipts = source.headers.where(col("agenda") == POS_SALES)
    return POS_SALE_LINES.describe(receipts, source.code_lists).select(
        "db_id", "id", "refkasa", "till_code", "till", "relforuh", "payment_code"
    )


def join_lines_to_cost_centres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each line to its activity and cost centre, falling back to those of its header."""
    source = Source(spark, source_dir)
    return with_cost_allocation(
        with_lines(source.headers, source.lines), source.code_lists
    ).select(
        "db_id",
        "agenda",
        "id",
        "refcin",
        "activity_code",
        "activity",
        "refstr",
        "centre_code",
        "centre",
    )


def join_documents_to_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each document header to its partner and the partner's country."""
    source = Source(spark, source_dir)
    return with_partner(source.headers, source.partners, source.code_lists).select(
        "db_id", "agenda", "id", "refad", "company", "refzeme", "country"
    )


def join_cards_to_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each stock card to its five attributes, returning their ids and labels."""
    source = Source(spark, source_dir)
    cards = stock.with_attributes(source.cards, source)
    return cards.select("db_id", "id", *stock.ATTRIBUTES.values(), *stock.ATTRIBUTES)


def join_cards_to_price_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join visible stock cards to their prices and price lists. A card with no price appears once."""
    source = Source(spark, source_dir)
    prices = stock.visible_cards_with_prices(source.cards, source)
    return stock.with_price_list(prices, source).selectExpr(
        "db_id", "refag AS card_id", "refskceny", "price_list", "prodejc"
    )
