"""Streaming jobs for fetched order lines: the current-state table, the archive and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerlift.functions.conversion import parse_number
from ledgerlift.operators.joins import join_summary, anti_join
from ledgerlift.operators.merge import latest_per_key
from ledgerlift.plans.batches import FETCH_ORDER, ORDER_LINES, order_lines
from ledgerlift.session import map_concurrently
from ledgerlift.settings import VERSION_COLUMN
from ledgerlift.sinks.warehouse import Warehouse
from ledgerlift.sinks.writes import Append, Load, Replace, Upsert, publish
from ledgerlift.streaming.increments import StreamConfig, start_foreach_batch

REJECTED_ORDER_LINES = "rejected_order_lines"
ORDER_LINE_ARCHIVE = "order_line_archive"
ORDER_LINE_STATES = "order_line_states"
OPEN_ORDER_TOTALS = "open_order_totals"


def follow_order_lines(
    fetched: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert order lines, keeping the latest fetched row per key regardless of arrival order.

    Rows with a null key go to the rejected table, since every replay would insert them again.
    """

    def process_batch(batch_df: DataFrame) -> None:
        has_null_key = isnull("id")
        valid_df = batch_df.where(~has_null_key).withColumn(
            VERSION_COLUMN, struct(*FETCH_ORDER)
        )
        conformed_df = order_lines(valid_df, keep=[VERSION_COLUMN])
        writes = [
            lambda: _upsert_by_version(
                warehouse, Load(ORDER_LINES, conformed_df), "ID"
            ),
            lambda: append_new_rows(
                warehouse, REJECTED_ORDER_LINES, batch_df.where(has_null_key)
            ),
        ]
        map_concurrently(warehouse.spark, lambda write: write(), writes)

    return start_foreach_batch(fetched, process_batch, schedule)


def archive_order_lines(
    fetched: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Archive every fetched row unchanged and exactly once, no matter how late a duplicate arrives."""
    return start_foreach_batch(
        fetched,
        lambda batch_df: append_new_rows(warehouse, ORDER_LINE_ARCHIVE, batch_df),
        schedule,
    )


def total_open_orders(
    fetched: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain open order totals per delivery day as lines are updated or completed.

    Each micro-batch recomputes the old and new delivery days of its lines from a narrow state table.
    Applying deltas instead would accumulate rounding errors and double-count replayed batches.
    Totals are written before state, so a replay between the two writes still finds the old days.
    """

    def process_batch(batch_df: DataFrame) -> None:
        updates_df = select_order_states(batch_df)
        tenants = [
            row.tenant for row in updates_df.select("tenant").distinct().collect()
        ]
        if not tenants:
            return
        state_df = warehouse.read(
            ORDER_LINE_STATES, tenants, if_absent=updates_df.schema
        )
        with warehouse.staging() as staging:
            matched_df = state_df.join(updates_df, ["tenant", "id"], "left_semi")
            candidates_df = staging.store(matched_df.unionByName(updates_df))
            totals_df = warehouse.read(
                OPEN_ORDER_TOTALS, tenants, aggregate_open_totals(updates_df).schema
            )
            updated_totals_df = _apply_state_deltas(totals_df, state_df, candidates_df)
            publish(
                warehouse,
                Load(OPEN_ORDER_TOTALS, updated_totals_df, tenants),
                Replace(),
            )
        _upsert_by_version(warehouse, Load(ORDER_LINE_STATES, updates_df), "id")

    return start_foreach_batch(fetched, process_batch, schedule)


def select_order_states(fetched: DataFrame) -> DataFrame:
    """Select the state columns needed for the totals, dropping rows with a null key.

    ``fetched_at`` is included so that keys that no longer change end up in separate files.
    """
    return fetched.where(isnotnull("id")).select(
        "tenant",
        "id",
        "fetched_at",
        expr("vyrizeno IS NOT TRUE AS is_open"),
        "datdod",
        parse_number(col("kc")).alias("amount"),
        struct(*FETCH_ORDER).alias(VERSION_COLUMN),
    )


def aggregate_open_totals(state_df: DataFrame) -> DataFrame:
    """Aggregate open lines by tenant and delivery day: line count, null amount count and total amount."""
    return (
        state_df.where("is_open")
        .groupBy("tenant", "datdod")
        .agg(
            count("*").alias("open_lines"),
            count_if(isnull("amount")).alias("unreadable"),
            coalesce(F.sum("amount"), lit(0.0)).alias("amount"),
        )
    )


def _apply_state_deltas(
    totals_df: DataFrame, state_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return the totals with the delivery days affected by a micro-batch recomputed.

    ``candidates_df`` holds both the existing and the incoming states of the keys in the batch.
    """
    key_cols = ["tenant", "id"]
    day_key = struct("tenant", "datdod").alias("day")
    affected_days_df = candidates_df.select(day_key).distinct()
    min_date, max_date = candidates_df.agg(F.min("datdod"), F.max("datdod")).first()
    in_range_df = state_df.where(
        col("is_open") & (isnull("datdod") | col("datdod").between(min_date, max_date))
    )
    affected_state_df = join_summary(
        in_range_df.select("*", day_key), affected_days_df, ["day"], "left_semi"
    ).drop("day")
    latest_df = latest_per_key(candidates_df, key_cols, [VERSION_COLUMN])
    recomputed_df = aggregate_open_totals(
        anti_join(affected_state_df, candidates_df, key_cols).unionByName(latest_df)
    )
    return (
        anti_join(totals_df.select("*", day_key), affected_days_df, ["day"])
        .drop("day")
        .unionByName(recomputed_df)
    )


def append_new_rows(warehouse: Warehouse, table_name: str, fetched: DataFrame) -> None:
    """Append the rows whose row_id is not already in the target table.

    Deduplicating against the target itself avoids streaming state that would grow or expire.
    Only its row_id column is read, and only from files whose statistics overlap the batch's range.
    """
    min_id, max_id = fetched.agg(F.min("row_id"), F.max("row_id")).first()
    if min_id is None:
        return
    existing_ids_df = warehouse.read(table_name, if_absent=fetched.schema).select(
        "row_id"
    )
    in_range_df = existing_ids_df.where(col("row_id").between(min_id, max_id))
    publish(
        warehouse,
        Load(table_name, anti_join(fetched.distinct(), in_range_df, ["row_id"])),
        Append(),
    )


def _upsert_by_version(warehouse: Warehouse, load: Load, key: str) -> None:
    """Upsert rows, keeping the highest version per key regardless of arrival order."""
    publish(
        warehouse, load, Upsert((key,), order=(VERSION_COLUMN,), version=VERSION_COLUMN)
    )
