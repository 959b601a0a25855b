"""Customer reports: top customers by sales and active customer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    month,
    row_number,
    year,
)

from ledgerlift.functions.accounting import company_name
from ledgerlift.functions.amounts import safe_divide, total
from ledgerlift.functions.dates import truncate_to_month
from ledgerlift.functions.sketches import distinct_sketch
from ledgerlift.operators.enrich import with_line_totals
from ledgerlift.operators.filters import is_sale
from ledgerlift.session import materialize
from ledgerlift.sources.registry import read_databases, join_database_metadata
from ledgerlift.sources.tables import Source


def top_partners(
    spark: SparkSession, source_dir: str, *, places: int = 10
) -> DataFrame:
    """Return each database's top ``places`` customers by sales, with their share of its total sales."""
    source = Source(spark, source_dir)
    sales = materialize(
        with_line_totals(source.headers.where(is_sale()), source.lines)
        .groupBy("db_id", "refad")
        .agg(count("*").alias("document_count"), total("amount").alias("amount"))
    )
    db_totals = sales.groupBy("db_id").agg(F.sum("amount").alias("overall"))
    rank_window = Window.partitionBy("db_id").orderBy(desc("amount"), "refad")
    partner_names = source.partners.withColumns(
        {"refad": col("id"), "company": company_name()}
    )
    return (
        sales.where(isnotnull("refad"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .join(db_totals, "db_id")
        .join(partner_names, ["db_id", "refad"], "left")
        .withColumn("share", safe_divide(col("amount"), col("overall")))
        .select(
            "db_id", "place", "refad", "company", "document_count", "amount", "share"
        )
    )


def active_partner_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct purchasing customers per month and over the trailing twelve months.

    One HyperLogLog sketch is built per month across all of a tenant's databases. The yearly
    estimate unions twelve monthly sketches.
    """
    source = Source(spark, source_dir)
    sales = source.headers.where(is_sale(corrections=False)).dropna(
        subset=["datum", "refad"]
    )
    monthly_sketches = (
        join_database_metadata(sales, read_databases(source))
        .groupBy("tenant", truncate_to_month("datum").alias("month_start"))
        .agg(
            count("*").alias("header_count"),
            distinct_sketch("refad").alias("customers"),
        )
    )
    month_number = year("month_start") * 12 + month("month_start")
    trailing_year_window = (
        Window.partitionBy("tenant").orderBy(month_number).rangeBetween(-11, 0)
    )
    trailing_year_sketch = hll_union_agg("customers").over(trailing_year_window)
    return monthly_sketches.select(
        "tenant",
        "month_start",
        "header_count",
        hll_sketch_estimate("customers").alias("month_partners"),
        hll_sketch_estimate(trailing_year_sketch).alias("year_partners"),
    )
