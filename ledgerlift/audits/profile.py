"""Source data profiling for load planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    trim,
)
from pyspark.sql.types import StringType

from ledgerlift.functions.accounting import changed_at
from ledgerlift.functions.dates import SECONDS_PER_DAY, seconds_between
from ledgerlift.functions.sketches import distinct_sketch
from ledgerlift.sources.registry import read_databases, join_database_metadata
from ledgerlift.sources.tables import Source

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_LAG_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def profile_columns(
    df: DataFrame, group_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute row, null, blank and approximate distinct counts per group and column in one pass."""

    def build_metrics(name: str) -> Column:
        is_string = df.schema[name].dataType == StringType()
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(trim(name) == "" if is_string else lit(False)).alias(
                "blank_count"
            ),
            hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
        )

    metrics = df.groupBy(*group_columns).agg(
        array(*map(build_metrics, columns)).alias("measures")
    )
    return metrics.select(*group_columns, inline("measures"))


def profile_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the main columns of the document line tables, the largest tables in the source."""
    columns = ("refag", "kod", "stext", "vcislo", "kcjedn", "aucet")
    return profile_columns(
        Source(spark, source_dir).lines, ("db_id", "agenda"), columns
    )


def edit_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate quantiles of days from document date to last change, to size the lookback window."""
    source = Source(spark, source_dir)
    lag_days = (
        seconds_between(col("datum"), changed_at()).cast("double") / SECONDS_PER_DAY
    )
    headers = join_database_metadata(source.headers, read_databases(source))
    lags = headers.where(isnotnull("datum") & changed_at().isNotNull()).withColumn(
        "lag", lag_days
    )
    quantiles = percentile_approx(
        "lag", list(_LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return lags.groupBy("tenant", "agenda").agg(
        count("*").alias("document_count"),
        count_if(col("lag") > 7).alias("over_7_days"),
        *(quantiles[index].alias(name) for index, name in enumerate(_LAG_QUANTILES)),
    )
