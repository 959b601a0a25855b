"""Margin reports: actual sales and list prices compared with purchase cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from ledgerlift.functions.amounts import (
    TOTAL_TYPE,
    to_decimal_quantity,
    safe_divide,
    total,
    compute_amount,
)
from ledgerlift.operators.enrich import look_up, with_card_details, with_lines
from ledgerlift.operators.filters import is_sale, is_visible_card
from ledgerlift.operators.joins import join_small_summary, join_summary
from ledgerlift.operators.ordered import OrderedGroups
from ledgerlift.sources.registry import read_current_databases, join_database_metadata
from ledgerlift.sources.tables import Source


def gross_margin_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, cost of goods sold and margin by brand and category.

    Stock cards are deduplicated per item, keeping the lowest id. Cost is rounded per line, so lines
    are pre-aggregated by item and quantity, reducing a high-volume item to a few rows before the join.
    """
    source = Source(spark, source_dir)
    item_sales = (
        with_lines(
            source.headers.where(is_sale()), source.lines.where(isnotnull("kod"))
        )
        .groupBy("db_id", "kod", "mnozstvi")
        .agg(count("*").alias("lines"), F.sum("kc").alias("amount"))
    )
    card_details = struct("vnakup", "refvprzasznacka", "refvprzaskategor")
    cards = (
        source.cards.groupBy("db_id", col("ids").alias("kod"))
        .agg(min_by(card_details, "id").alias("card"))
        .select("db_id", "kod", "card.*")
    )
    cards = look_up(cards, source.code_lists, "refvprzasznacka", label="brand")
    cards = look_up(cards, source.code_lists, "refvprzaskategor", label="category")
    return (
        join_summary(item_sales, cards, ["db_id", "kod"], "left")
        .groupBy("db_id", "brand", "category")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(when(isnull("vnakup"), col("lines")).otherwise(0)).alias(
                "uncosted_lines"
            ),
            total("amount").alias("revenue"),
            total(
                compute_amount(to_decimal_quantity(), col("vnakup")) * col("lines")
            ).alias("cost"),
        )
        .withColumn("margin", (col("revenue") - col("cost")).cast(TOTAL_TYPE))
    )


def price_list_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize margins and below-cost prices of visible stock cards for each current price list.

    The median is exact. It is computed by rank because ``median`` would collect an entire price
    list in a single task.
    """
    source = Source(spark, source_dir)
    cards_with_cost = source.cards.where(is_visible_card() & isnotnull("vnakup"))
    cards = join_database_metadata(cards_with_cost, read_current_databases(source))
    price_list_key = struct("tenant", "db_id", "refskceny").alias("list")
    margin = safe_divide(col("prodejc") - col("vnakup"), col("prodejc")).alias("margin")
    prices = (
        with_card_details(cards, source.prices.where("prodejc > 0"))
        .groupBy(price_list_key, margin, "refag")
        .agg(count("*").alias("copies"))
    )
    ordered_prices = OrderedGroups.by_range(prices, ["list"], ["margin", "refag"])
    list_stats = ordered_prices.rows.groupBy("list").agg(
        F.sum("copies").alias("price_count"),
        count_distinct("refag").alias("card_count"),
        F.sum(when(col("margin") < 0, col("copies")).otherwise(0)).alias("below_cost"),
        F.min("margin").alias("min_margin"),
        F.max("margin").alias("max_margin"),
    )
    stats_with_median = (
        join_small_summary(
            ordered_prices.running_totals({"so_far": col("copies")}),
            list_stats,
            ["list"],
        )
        .where("price_count BETWEEN 2 * (so_far - copies) AND 2 * so_far")
        .groupBy(list_stats.columns)
        .agg(avg("margin").alias("median_margin"))
        .select("list.*", "*")
    )
    return look_up(
        stats_with_median, source.code_lists, "refskceny", code="price_list"
    ).select(
        "tenant",
        "refskceny",
        "price_list",
        "price_count",
        "card_count",
        "below_cost",
        "min_margin",
        "median_margin",
        "max_margin",
    )
