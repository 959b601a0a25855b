"""Predict load duration from the run logs of all installations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_intercept, regr_slope, sqrt

from ledgerlift.operators.joins import join_small_summary
from ledgerlift.runlog.loads import table_loads
from ledgerlift.session import materialize
from ledgerlift.sources.log_files import read_log


def load_time_model(
    spark: SparkSession,
    source_dir: str | None,
    *,
    log_dir: str | None = None,
    planned_rows: int = 100_000,
) -> DataFrame:
    """Fit a linear regression of seconds on row count per table, and predict for ``planned_rows``.

    RMSE is computed in a second pass, because sums of squares suffer catastrophic cancellation
    when the fit is close.
    """
    examples = materialize(
        table_loads(read_log(spark, source_dir, log_dir))
        .where("seconds >= 0 AND row_count IS NOT NULL")
        .select("table_name", "row_count", "seconds")
    )
    coefficients = (
        examples.groupBy("table_name")
        .agg(
            count("*").alias("examples"),
            regr_intercept("seconds", "row_count").alias("base_seconds"),
            regr_slope("seconds", "row_count").alias("seconds_per_row"),
            (F.min("row_count") < F.max("row_count")).alias("sizes_differ"),
        )
        .where("sizes_differ")
        .drop("sizes_differ")
    )
    intercept = col("base_seconds")
    slope = col("seconds_per_row")
    residual = col("seconds") - (intercept + slope * col("row_count"))
    return (
        join_small_summary(examples, coefficients, ["table_name"])
        .groupBy(coefficients.columns)
        .agg(sqrt(avg(residual * residual)).alias("rmse"))
        .withColumn("predicted_seconds", intercept + slope * planned_rows)
    )
