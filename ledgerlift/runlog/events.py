"""Parse raw log lines into typed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from ledgerlift.functions.log_markers import MARKERS, LogMarker, parse_log_timestamp
from ledgerlift.runlog.order import LINE_KEY
from ledgerlift.sources.log_files import read_log

# Maps each event column to the marker field that populates it.
_DETAIL_FIELDS = {
    "tenant": "tenant",
    "db_name": "db",
    "table_name": "table",
    "days_back": "days",
    "row_count": "rows",
    "seconds": "seconds",
    "message": "text",
}


def parse_events(log: DataFrame) -> DataFrame:
    """Return one row per log line and matching marker. Malformed lines are silently skipped."""
    candidate_events = array(*map(_event_if_matched, MARKERS))
    matched_events = log.select("*", inline(candidate_events)).where(
        "event IS NOT NULL"
    )
    detail_columns = [
        _extract_detail(field).alias(name) for name, field in _DETAIL_FIELDS.items()
    ]
    return matched_events.select(
        *LINE_KEY, "event", parse_log_timestamp().alias("event_time"), *detail_columns
    )


def _event_if_matched(marker: LogMarker) -> Column:
    event = struct(
        lit(marker.event).alias("event"), marker.packed_fields().alias("fields")
    )
    return when(marker.found(), event)


def _extract_detail(field: str) -> Column:
    values = [
        when(col("event") == marker.event, marker.field(field, col("fields")))
        for marker in MARKERS
        if field in marker.fields
    ]
    return coalesce(*values)


def log_events(
    spark: SparkSession, source_dir: str | None, *, log_dir: str | None = None
) -> DataFrame:
    """Return events for all installations from the run_log table or the files in ``log_dir``."""
    return parse_events(read_log(spark, source_dir, log_dir))
