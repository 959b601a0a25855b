"""Status report: the latest run of each installation and its errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    substring,
    when,
)

from ledgerlift.functions.log_markers import (
    ERROR,
    FAILURE,
    START,
    SUCCESS,
    TABLE_STARTED,
    parse_log_timestamp,
)
from ledgerlift.operators.joins import join_summary
from ledgerlift.runlog.order import LINE_KEY, log_position
from ledgerlift.runlog.runs import NO_RUN, UNFINISHED, run_outcome
from ledgerlift.schemas import SCHEMAS
from ledgerlift.session import settings_table
from ledgerlift.sources.log_files import list_installations, read_log

MAX_ERRORS_SHOWN = 5
MAX_MESSAGE_LENGTH = 100


def find_last_starts(log_df: DataFrame) -> DataFrame:
    """Return each installation with the position and timestamp of its last start line, if any.

    Uses an aggregation to avoid sorting the log.
    """
    start = struct(
        log_position().alias("start"), parse_log_timestamp().alias("started_at")
    )
    latest_df = log_df.groupBy("install_id").agg(
        F.max(when(START.found(), start)).alias("last")
    )
    return latest_df.select("install_id", "last.*")


def filter_to_last_runs(events_df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Keep the events of each installation's last run. Events are pre-parsed to avoid shuffling raw log text."""
    return join_summary(events_df, starts_df, ["install_id"]).where(
        log_position() >= col("start")
    )


def last_runs(log_df: DataFrame) -> DataFrame:
    """Return one row per installation with its last run's status, timing, started tables and error count."""
    has_marker = (
        TABLE_STARTED.found() | SUCCESS.found() | FAILURE.found() | ERROR.found()
    )
    events_df = log_df.where(has_marker).select(
        *LINE_KEY,
        run_outcome().alias("outcome"),
        TABLE_STARTED.field("table").alias("name"),
        ERROR.found().alias("is_error"),
    )
    starts_df = find_last_starts(log_df)
    table_entry = when(isnotnull("name"), struct(log_position(), "name"))
    summary_df = (
        filter_to_last_runs(events_df, starts_df)
        .groupBy("install_id")
        .agg(
            F.max("outcome").alias("outcome"),
            sort_array(collect_list(table_entry)).alias("tables"),
            count_if("is_error").alias("error_count"),
        )
    )
    status = when(isnull("start"), NO_RUN).otherwise(
        coalesce("outcome.status", lit(UNFINISHED))
    )
    return starts_df.join(summary_df, "install_id", "left").select(
        "install_id",
        status.alias("status"),
        "started_at",
        "outcome.ended_at",
        "outcome.seconds",
        concat_ws(",", "tables.name").alias("tables_started"),
        coalesce("error_count", lit(0)).alias("error_count"),
    )


def recent_errors(log_df: DataFrame, max_errors: int = MAX_ERRORS_SHOWN) -> DataFrame:
    """Return the last ``max_errors`` errors of each installation's last run, and the number omitted."""
    message = substring(ERROR.field("text"), 1, MAX_MESSAGE_LENGTH).alias("message")
    events_df = log_df.where(ERROR.found()).select(*LINE_KEY, message)
    errors_df = filter_to_last_runs(
        events_df, find_last_starts(log_df.where(START.found()))
    )
    counts_df = errors_df.groupBy("install_id").agg(count("*").alias("error_count"))
    newest_first = Window.partitionBy("install_id").orderBy("rotation", desc("line_no"))
    ranked_df = errors_df.withColumn("age", row_number().over(newest_first))
    latest_df = ranked_df.where(col("age") <= max_errors)
    return latest_df.join(counts_df, "install_id").select(
        "install_id",
        (col("error_count") - col("age") + 1).alias("error_no"),
        "message",
        "error_count",
        greatest(col("error_count") - max_errors, lit(0)).alias("left_out"),
    )


def log_last_run(
    spark: SparkSession, source_dir: str | None, *, log_dir: str | None = None
) -> DataFrame:
    """Return the status of every installation. A missing or empty log is reported as 'no_run'."""
    log_df = read_log(spark, source_dir, log_dir)
    if log_dir is not None:
        blank_lines = [
            (install_id, 0, 0, "")
            for install_id in list_installations(spark, str(log_dir))
        ]
        log_df = log_df.unionByName(
            settings_table(spark, blank_lines, SCHEMAS["run_log"])
        )
    return last_runs(log_df)


def log_recent_errors(
    spark: SparkSession, source_dir: str | None, *, log_dir: str | None = None
) -> DataFrame:
    """Return the last five errors of each installation's latest run, truncated for display."""
    return recent_errors(read_log(spark, source_dir, log_dir))
