"""Sessionize log lines into runs.

A run extends from a start line up to the installation's next start line and can span log files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from ledgerlift.functions.log_markers import (
    ERROR,
    FAILURE,
    START,
    SUCCESS,
    TABLE_LOADED,
    TABLE_STARTED,
    parse_log_timestamp,
)
from ledgerlift.operators.merge import latest_per_key
from ledgerlift.operators.ordered import OrderedGroups
from ledgerlift.runlog.order import LINE_KEY, in_log_order, log_position
from ledgerlift.sources.log_files import read_log

SUCCEEDED = "success"
FAILED = "failed"
UNFINISHED = "unfinished"
NO_RUN = "no_run"


def run_outcome() -> Column:
    """Parse a success or failure line into an outcome struct, or null for any other line.

    The struct sorts by log position, so ``max`` selects the last outcome logged.
    """
    is_failure = FAILURE.found()
    outcome = struct(
        log_position().alias("position"),
        when(is_failure, FAILED).otherwise(SUCCEEDED).alias("status"),
        parse_log_timestamp().alias("ended_at"),
        coalesce(FAILURE.field("seconds"), SUCCESS.field("seconds")).alias("seconds"),
    )
    return when(is_failure | SUCCESS.found(), outcome)


def _group_lines_by_run(log: DataFrame) -> GroupedData:
    """Parse log lines and group them by run, dropping those before an installation's first start."""
    start_event = struct(
        START.field("tenant").alias("tenant"), parse_log_timestamp().alias("started_at")
    )
    parsed_lines = log.select(
        *LINE_KEY,
        when(START.found(), start_event).alias("opening"),
        run_outcome().alias("outcome"),
        TABLE_STARTED.found().alias("starts_table"),
        TABLE_LOADED.field("table").alias("loaded_table"),
        TABLE_LOADED.field("rows").alias("row_count"),
        ERROR.found().alias("is_error"),
    )
    lines_with_run_no = in_log_order(parsed_lines).running_totals(
        {"run_no": isnotnull("opening").cast("int")}
    )
    return lines_with_run_no.where("run_no > 0").groupBy("install_id", "run_no")


def run_outcomes(log: DataFrame) -> DataFrame:
    """Return each run's tenant, status, loaded tables in log order and total rows loaded."""
    load_event = when(isnotnull("loaded_table"), struct(log_position(), "loaded_table"))
    return _group_lines_by_run(log).agg(
        F.max("opening")["tenant"].alias("tenant"),
        coalesce(F.max("outcome")["status"], lit(UNFINISHED)).alias("status"),
        concat_ws(",", sort_array(collect_list(load_event))["loaded_table"]).alias(
            "tables_loaded"
        ),
        coalesce(F.sum("row_count"), lit(0)).alias("rows_loaded"),
        bool_or("is_error").alias("has_error"),
    )


def last_runs_by_tenant(log: DataFrame) -> DataFrame:
    """Return the summary of the latest run for each installation and tenant."""
    return latest_per_key(summarize_runs(log), ["install_id", "tenant"], ["run_no"])


def summarize_runs(log: DataFrame) -> DataFrame:
    """Return one summary row per run."""
    summaries = _group_lines_by_run(log).agg(
        F.max("opening").alias("opening"),
        F.max("outcome").alias("outcome"),
        count("*").alias("line_count"),
        count_if("starts_table").alias("tables_started"),
        count("loaded_table").alias("tables_loaded"),
        F.sum("row_count").alias("rows_loaded"),
        count_if("is_error").alias("error_count"),
    )
    status = coalesce("outcome.status", lit(UNFINISHED)).alias("status")
    return summaries.select(
        "install_id",
        "run_no",
        "opening.tenant",
        status,
        "opening.started_at",
        "outcome.ended_at",
        "outcome.seconds",
        "line_count",
        "tables_started",
        "tables_loaded",
        "rows_loaded",
        "error_count",
    )


def failure_streaks(log: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive unsuccessful runs for each installation and tenant.

    Uses gaps-and-islands grouping: the runs in a streak and the success that ends it share the
    same count of preceding successes.
    """
    runs = summarize_runs(log.where(START.found() | SUCCESS.found() | FAILURE.found()))
    is_success = col("status") == SUCCEEDED
    ordered_runs = OrderedGroups.by_range(
        runs.select("install_id", "tenant", "run_no", "started_at", "status"),
        ["install_id", "tenant"],
        ["run_no"],
    )
    runs_with_counts = ordered_runs.running_totals(
        {"successes": is_success.cast("int")}
    )
    streaks = runs_with_counts.groupBy(
        "install_id", "tenant", col("successes") - is_success.cast("int")
    ).agg(
        F.min("run_no").alias("first_run_no"),
        count_if(~is_success).alias("run_count"),
        min_by("started_at", "run_no").alias("began_at"),
        bool_or(is_success).alias("recovered"),
        F.max(when(is_success, col("started_at"))).alias("recovered_at"),
    )
    return streaks.where("run_count > 0").select(
        "install_id",
        "first_run_no",
        "tenant",
        "run_count",
        "began_at",
        "recovered",
        "recovered_at",
    )


def log_runs(
    spark: SparkSession, source_dir: str | None, *, log_dir: str | None = None
) -> DataFrame:
    """Return every run across all installations, with its outcome and load metrics."""
    return summarize_runs(read_log(spark, source_dir, log_dir))


def log_failure_streaks(
    spark: SparkSession, source_dir: str | None, *, log_dir: str | None = None
) -> DataFrame:
    """Return each tenant's streaks of unsuccessful runs, with their length and recovery time."""
    return failure_streaks(read_log(spark, source_dir, log_dir))
