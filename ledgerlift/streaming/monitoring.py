"""Streaming aggregations over the run logs. Results don't depend on the order in which lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from ledgerlift.functions.dates import truncate_to_hour
from ledgerlift.functions.log_markers import (
    ERROR,
    FAILURE,
    START,
    SUCCESS,
    parse_log_timestamp,
)
from ledgerlift.runlog.order import log_position
from ledgerlift.runlog.runs import NO_RUN, UNFINISHED, run_outcome
from ledgerlift.settings import DEFAULT_TENANT
from ledgerlift.sinks.warehouse import Warehouse
from ledgerlift.sinks.writes import Load, Upsert, publish
from ledgerlift.streaming.increments import StreamConfig, start_foreach_batch

RUN_STATUS = "run_status"
HOURLY_COUNTS = "hourly_log_counts"

_COUNTED_MARKERS = {
    "starts": START,
    "successes": SUCCESS,
    "failures": FAILURE,
    "errors": ERROR,
}


def run_status(log: DataFrame) -> DataFrame:
    """Return each installation's current run status.

    The state per installation is a run count and the latest start, outcome and success markers.
    """
    log_event = struct(
        log_position().alias("position"), parse_log_timestamp().alias("time")
    )
    latest_df = log.groupBy("install_id").agg(
        count_if(START.found()).alias("run_count"),
        F.max(when(START.found(), log_event)).alias("start"),
        F.max(run_outcome()).alias("outcome"),
        F.max(when(SUCCESS.found(), log_event)).alias("success"),
    )
    has_ended = col("outcome.position") >= col("start.position")
    status = when(isnull("start"), NO_RUN).when(has_ended, col("outcome.status"))
    return latest_df.select(
        "install_id",
        "run_count",
        status.otherwise(UNFINISHED).alias("status"),
        col("start.time").alias("started_at"),
        when(has_ended, col("outcome.ended_at")).alias("ended_at"),
        col("success.time").alias("last_success_at"),
    )


def hourly_counts(log: DataFrame) -> DataFrame:
    """Count log lines, markers and distinct failing installations per clock hour.

    Structured Streaming doesn't support exact distinct counts, so failures are deduplicated by hour
    and installation, then unioned with the log lines before aggregating. The deduplication state is
    one row per hour and failing installation.
    """
    lines_df = log.select(
        "install_id",
        truncate_to_hour(parse_log_timestamp()).alias("hour_start"),
        *(marker.found().alias(name) for name, marker in _COUNTED_MARKERS.items()),
    ).where("hour_start IS NOT NULL")
    failures_df = lines_df.where("failures").selectExpr(
        "hour_start", "install_id AS failing"
    )
    return (
        lines_df.unionByName(failures_df.dropDuplicates(), allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            count("install_id").alias("line_count"),
            *(count_if(name).alias(name) for name in _COUNTED_MARKERS),
            count("failing").alias("failing_installations"),
        )
    )


def follow_run_status(
    log: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Start a streaming query that upserts each installation's run status."""
    return _start_aggregate_upsert(
        run_status(log), RUN_STATUS, "install_id", warehouse, schedule
    )


def follow_hourly_counts(
    log: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Start a streaming query that upserts hourly run, failure and error counts."""
    return _start_aggregate_upsert(
        hourly_counts(log), HOURLY_COUNTS, "hour_start", warehouse, schedule
    )


def _start_aggregate_upsert(
    aggregated_df: DataFrame,
    table: str,
    key: str,
    warehouse: Warehouse,
    schedule: StreamConfig,
) -> StreamingQuery:
    def publish_batch(batch_df: DataFrame) -> None:
        publish(
            warehouse,
            Load(table, batch_df, [DEFAULT_TENANT]),
            Upsert((key,), unique=True),
        )

    with_tenant_df = aggregated_df.withColumn("tenant", lit(DEFAULT_TENANT))
    return start_foreach_batch(with_tenant_df, publish_batch, schedule)
