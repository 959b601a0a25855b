"""Table load durations and lookback gaps that can cause missed source changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from ledgerlift.functions.dates import SECONDS_PER_DAY, seconds_between
from ledgerlift.functions.log_markers import (
    START,
    TABLE_LOADED,
    TABLE_STARTED,
    parse_log_timestamp,
)
from ledgerlift.runlog.order import LINE_KEY, in_log_order
from ledgerlift.settings import INCREMENTAL
from ledgerlift.sources.log_files import read_log


def table_loads(log: DataFrame) -> DataFrame:
    """Return one row per started table load.

    A load is finished if the next run start or table event is ``TABLE_LOADED`` for the same table.
    """
    events = log.where(
        START.found() | TABLE_STARTED.found() | TABLE_LOADED.found()
    ).select(
        *LINE_KEY,
        parse_log_timestamp().alias("started_at"),
        TABLE_STARTED.field("table").alias("table_name"),
        TABLE_STARTED.field("tenant").alias("tenant"),
        TABLE_STARTED.field("db").alias("db_name"),
        TABLE_STARTED.field("mode").alias("mode"),
        TABLE_STARTED.field("days").alias("days_back"),
        TABLE_LOADED.field("table").alias("loaded_table"),
        TABLE_LOADED.field("rows").alias("loaded_rows"),
    )
    end_event = struct("loaded_table", "loaded_rows", col("started_at").alias("time"))
    loads = (
        in_log_order(events)
        .with_next("closing", end_event)
        .where("table_name IS NOT NULL")
    )

    is_finished = col("closing.loaded_table").eqNullSafe(col("table_name"))
    return loads.withColumns(
        {
            "finished": is_finished,
            "seconds": when(is_finished, _whole_seconds("started_at", "closing.time")),
            "row_count": when(is_finished, col("closing.loaded_rows")),
        }
    ).drop("closing", "loaded_table", "loaded_rows")


def lookback_gaps(log: DataFrame) -> DataFrame:
    """Return incremental loads where the time since the previous one exceeds the lookback window."""
    target_key = ("tenant", "db_name", "table_name")
    loads = (
        table_loads(log)
        .where(col("finished") & (col("mode") == INCREMENTAL) & isnotnull("started_at"))
        .select(*LINE_KEY, *target_key, "started_at", "days_back")
    )
    loads_with_previous = in_log_order(loads, *target_key).with_previous(
        "previous_at", col("started_at")
    )
    gap_seconds = (
        _whole_seconds("previous_at", "started_at") - col("days_back") * SECONDS_PER_DAY
    )
    return loads_with_previous.where(gap_seconds > 0).select(
        *LINE_KEY,
        *target_key,
        "previous_at",
        "started_at",
        "days_back",
        gap_seconds.alias("uncovered_seconds"),
    )


def _whole_seconds(start_column: str, end_column: str) -> Column:
    return seconds_between(col(start_column), col(end_column)).cast("bigint")


def log_table_loads(
    spark: SparkSession, source_dir: str | None, *, log_dir: str | None = None
) -> DataFrame:
    """Return the duration, row count and throughput of every table load started by any installation."""
    throughput = when(col("seconds") > 0, col("row_count") / col("seconds"))
    return table_loads(read_log(spark, source_dir, log_dir)).select(
        *LINE_KEY,
        "table_name",
        "started_at",
        "finished",
        "seconds",
        "row_count",
        throughput.alias("rows_per_second"),
    )


def log_lookback_gaps(
    spark: SparkSession, source_dir: str | None, *, log_dir: str | None = None
) -> DataFrame:
    """Return gaps between loads that exceeded the lookback window, leaving source changes unextracted."""
    return lookback_gaps(read_log(spark, source_dir, log_dir))
