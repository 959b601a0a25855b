"""Forecast weekly demand per item to support purchasing."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, floor, greatest, isnotnull, lit

from ledgerlift.functions.amounts import to_decimal_quantity, total
from ledgerlift.functions.dates import truncate_to_day, timestamp_ntz_literal
from ledgerlift.operators.enrich import with_lines
from ledgerlift.operators.filters import dated_between, is_sale
from ledgerlift.settings import AS_OF
from ledgerlift.sources.registry import read_current_databases, join_database_metadata
from ledgerlift.sources.tables import Source


def item_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = AS_OF,
    weeks: int = 25,
    weeks_ahead: int = 4,
) -> DataFrame:
    """Fit a linear trend to each item's last ``weeks`` full weeks of sales and forecast ``weeks_ahead``.

    Weeks start on Monday, and weeks without sales count as 0. All items share the same week indices,
    so least squares needs only two exact sums per item and no time series is materialized.
    """
    if weeks < 2:
        raise ValueError("a trend needs at least two weeks")
    source = Source(spark, source_dir)
    end = datetime.combine(as_of, time.min) - timedelta(days=as_of.weekday())
    start = end - timedelta(weeks=weeks)
    sales = source.headers.where(is_sale() & dated_between(start, end))
    lines = with_lines(
        join_database_metadata(sales, read_current_databases(source)),
        source.lines.where(isnotnull("kod")),
    )

    week_index = (
        floor(
            datediff(
                truncate_to_day("datum"), truncate_to_day(timestamp_ntz_literal(start))
            )
            / 7
        )
        + 1
    )
    half_weeks_from_midpoint = (2 * week_index - (weeks + 1)).cast("int")
    item_sums = (
        lines.withColumn("quantity", to_decimal_quantity())
        .groupBy("tenant", "kod")
        .agg(
            total("quantity").alias("total_quantity"),
            F.sum(col("quantity") * half_weeks_from_midpoint).alias("moment"),
        )
    )
    slope = col("moment").cast("double") * 6 / (weeks**3 - weeks)
    intercept = col("total_quantity").cast("double") / weeks - slope * (weeks + 1) / 2
    fitted = item_sums.withColumns(
        {"intercept": intercept, "weekly_trend": slope}
    ).drop("moment")
    weekly_forecasts = [
        greatest(col("intercept") + col("weekly_trend") * (weeks + horizon), lit(0.0))
        for horizon in range(1, weeks_ahead + 1)
    ]
    return fitted.withColumn("forecast", sum(weekly_forecasts, lit(0.0)))
