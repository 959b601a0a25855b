"""Item reports: ABC classification by revenue and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, isnotnull, lit, when

from ledgerlift.functions.accounting import POS_SALES
from ledgerlift.functions.amounts import safe_divide, total
from ledgerlift.operators.cooccurrence import frequent_pairs
from ledgerlift.operators.enrich import with_lines
from ledgerlift.operators.filters import is_sale, is_uncancelled
from ledgerlift.operators.joins import join_small_summary
from ledgerlift.operators.ordered import OrderedGroups
from ledgerlift.session import materialize
from ledgerlift.sources.tables import Source

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def item_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank each database's items with positive sales and assign ABC classes.

    An item's class depends on the cumulative sales share of the items ranked above it.
    """
    source = Source(spark, source_dir)
    item_sales = (
        with_lines(
            source.headers.where(is_sale()), source.lines.where(isnotnull("kod"))
        )
        .groupBy("db_id", "kod")
        .agg(total("kc").alias("amount"))
        .where("amount > 0")
    )
    ordered_items = OrderedGroups.by_range(
        item_sales, ["db_id"], [desc("amount"), "kod"]
    )
    ranked_items = ordered_items.running_totals(
        {"place": lit(1), "cumulative": col("amount")}
    )
    db_totals = ordered_items.rows.groupBy("db_id").agg(
        F.sum("amount").alias("overall")
    )

    preceding_sales_x100 = (col("cumulative") - col("amount")) * 100
    abc_class = (
        when(preceding_sales_x100 < col("overall") * CLASS_A_PERCENT, "A")
        .when(preceding_sales_x100 < col("overall") * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return join_small_summary(ranked_items, db_totals, ["db_id"]).select(
        "db_id",
        "kod",
        "place",
        "amount",
        safe_divide(col("cumulative"), col("overall")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def basket_pairs(
    spark: SparkSession, source_dir: str, *, at_least: int = 3
) -> DataFrame:
    """Return item pairs that co-occur on ``at_least`` or more uncancelled POS receipts, with their lift."""
    source = Source(spark, source_dir)
    receipts = source.headers.where((col("agenda") == POS_SALES) & is_uncancelled())
    basket_items = materialize(
        with_lines(receipts, source.lines.where(isnotnull("kod")))
        .selectExpr("db_id AS market", "refag AS basket", "kod AS item")
        .distinct()
    )
    basket_counts = basket_items.groupBy("market").agg(
        count_distinct("basket").alias("baskets")
    )
    return join_small_summary(
        frequent_pairs(basket_items, at_least), basket_counts, ["market"]
    ).selectExpr(
        "market AS db_id",
        "a AS kod_a",
        "b AS kod_b",
        "together",
        "baskets_a",
        "baskets_b",
        "double(together) * baskets / (double(baskets_a) * baskets_b) AS lift",
    )
