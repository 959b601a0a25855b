"""Type conversion, merging and load statistics for rows already fetched by nightly runs.

A batch is all rows with the same tenant and ``fetched_at``. Lookback windows overlap, so a key
(``id``) can appear in several batches. The latest batch takes precedence, then the highest
``row_id`` within it. Rows with the same ``row_id`` are redelivered duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from ledgerlift.functions.conversion import parse_timestamp
from ledgerlift.functions.dates import truncate_to_day
from ledgerlift.operators.conform import conform, find_unparseable_values
from ledgerlift.operators.joins import join_small_summary
from ledgerlift.operators.merge import latest_per_key
from ledgerlift.settings import KEY_COLUMN
from ledgerlift.sinks.warehouse import Warehouse
from ledgerlift.sinks.writes import (
    Append,
    Load,
    Replace,
    Upsert,
    WriteStrategy,
    publish_and_read,
    require_key_columns,
)
from ledgerlift.sources.tables import Source

ORDER_LINES = "order_lines"
ORDER_LINE_HISTORY = "order_line_history"
CONVERSION_REJECTS = "conversion_rejects"

# Published names of the fetched columns. These names determine the warehouse data types.
PUBLISHED_COLUMNS = (
    "ID",
    "GUID",
    "Datum",
    "Kod",
    "Pozn",
    "Mnozstvi",
    "Pocet",
    "Cena",
    "Sleva",
    "Kc",
    "RelStorn",
    "Vyrizeno",
    "DatDod",
    "DatSave",
)
MAIN_COLUMNS = ("tenant", "ID", "row_id", "Kod", "Pozn", "Cena", "Sleva")

FETCH_ORDER = ("fetched_at", "row_id")

_BATCH_KEY = ("tenant", "fetched_at")
_TRACKED_COLUMNS = ("datum", "kod", "pozn", "mnozstvi", "cena", "kc", "vyrizeno")


def with_published_names(fetched: DataFrame) -> DataFrame:
    """Rename the fetched columns to match the warehouse schema."""
    name_mapping = {name.lower(): name for name in PUBLISHED_COLUMNS}
    return fetched.toDF(*(name_mapping.get(name, name) for name in fetched.columns))


def order_lines(fetched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply the published column names and types, leaving the columns in ``keep`` unconverted."""
    return conform(with_published_names(fetched), keep=keep)


def conform_fetched_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert all fetched rows to warehouse types: timestamps, numbers and normalized strings."""
    return order_lines(Source(spark, source_dir).fetched_rows)


def conversion_rejects(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the raw dates and numbers that fail to parse, so they can be fixed at the source."""
    fetched = with_published_names(Source(spark, source_dir).fetched_rows)
    unparseable = find_unparseable_values(
        fetched, ["row_id", "tenant", "fetched_at", "ID"]
    ).distinct()
    rejects = unparseable.selectExpr(
        "row_id", "column_name", *_BATCH_KEY, "ID AS id", "raw_value"
    )
    warehouse = Warehouse(spark, warehouse_dir)
    load = Load(CONVERSION_REJECTS, rejects, warehouse.tenants(CONVERSION_REJECTS))
    return publish_and_read(warehouse, load, Replace())


def deduplicate_per_batch(fetched: DataFrame, *columns: str) -> DataFrame:
    """For each batch and key, return ``columns`` from the highest row_id, plus the row count."""
    key = (*_BATCH_KEY, "id")
    rows = fetched.select(*key, "row_id", *columns)
    return latest_per_key(rows, key, ["row_id"], {"copies": count("*")})


def dedupe_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate each batch to one row per key, as required for an upsert."""
    fetched = Source(spark, source_dir).fetched_rows
    return deduplicate_per_batch(
        fetched, "datum", "kod", "pozn", "mnozstvi", "cena", "kc"
    )


def publish_order_lines(
    warehouse: Warehouse, fetched: DataFrame, strategy: WriteStrategy
) -> DataFrame:
    """Convert and publish fetched rows, then return the stored order line table."""
    return publish_and_read(
        warehouse, Load(ORDER_LINES, order_lines(fetched)), strategy
    )


def upsert_order_lines(
    warehouse: Warehouse,
    fetched: DataFrame,
    *,
    batch_by_batch: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert the latest row per key, optionally limited to ``columns``, and return the table.

    Rows with a null key are deduplicated to one per tenant, or one per batch with
    ``batch_by_batch``. That is the only difference that upserting the batches sequentially would
    make. Type conversion runs after deduplication.
    """
    rows = with_published_names(fetched)
    key = KEY_COLUMN
    require_key_columns([key], columns or rows.columns, ORDER_LINES)
    null_key_batch = when(isnull(key) & lit(batch_by_batch), col("fetched_at"))
    batched = rows.withColumn("batch", null_key_batch)
    latest = latest_per_key(batched, ["tenant", key, "batch"], FETCH_ORDER)
    changes = latest.select(*(columns or rows.columns))
    return publish_order_lines(warehouse, changes, Upsert((key,), unique=True))


def upsert_batches(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Process a backlog in a single merge, equivalent to upserting each batch sequentially."""
    warehouse = Warehouse(spark, warehouse_dir)
    fetched = Source(spark, source_dir).fetched_rows
    return upsert_order_lines(warehouse, fetched, batch_by_batch=True).select(
        *MAIN_COLUMNS
    )


def upsert_as_one_load(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all batches as a single load, keeping at most one null-key row per tenant."""
    warehouse = Warehouse(spark, warehouse_dir)
    fetched = Source(spark, source_dir).fetched_rows
    return upsert_order_lines(warehouse, fetched).select(*MAIN_COLUMNS)


def append_batches(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Append all fetched rows, so the table retains every fetched version."""
    warehouse = Warehouse(spark, warehouse_dir)
    fetched = Source(spark, source_dir).fetched_rows
    return publish_order_lines(warehouse, fetched, Append()).select(*MAIN_COLUMNS)


def publish_latest_batches(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite each tenant's rows and schema with its latest batch, without deduplicating."""
    warehouse = Warehouse(spark, warehouse_dir)
    fetched = Source(spark, source_dir).fetched_rows
    latest_batch_keys = fetched.groupBy("tenant").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    latest_rows = join_small_summary(
        fetched, latest_batch_keys, _BATCH_KEY, "left_semi"
    ).select(fetched.columns)
    return publish_order_lines(warehouse, latest_rows, Replace()).select(*MAIN_COLUMNS)


def high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each batch's latest valid document date, falling back to its fetch date."""
    fetched = Source(spark, source_dir).fetched_rows
    document_date = truncate_to_day(parse_timestamp(col("datum"))).alias("day")
    return (
        fetched.select(*_BATCH_KEY, "row_id", document_date)
        .distinct()
        .groupBy(*_BATCH_KEY)
        .agg(
            count("*").alias("row_count"),
            count("day").alias("valid_dates"),
            coalesce(F.max("day"), truncate_to_day("fetched_at")).alias(
                "last_max_date"
            ),
        )
    )


def merge_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows each batch stages, inserts, updates and drops as duplicates.

    No upsert is replayed: a key is inserted by its first batch and updated by every later one.
    Keys are counted per batch first, so the window processes at most one row per key and run.
    """
    fetched = Source(spark, source_dir).fetched_rows
    key_counts = fetched.groupBy(*_BATCH_KEY, "id").agg(count("*").alias("copies"))
    first_fetched_at = F.min("fetched_at").over(Window.partitionBy("tenant", "id"))
    batch_stats = (
        key_counts.withColumn(
            "known", isnotnull("id") & (col("fetched_at") > first_fetched_at)
        )
        .groupBy(*_BATCH_KEY)
        .agg(
            F.sum("copies").alias("staged"),
            count_if(~col("known")).alias("inserted"),
            count_if("known").alias("updated"),
        )
    )
    target_row_count = F.sum("inserted").over(
        Window.partitionBy("tenant").orderBy("fetched_at")
    )
    dropped_count = expr("staged - inserted - updated")
    return batch_stats.withColumns(
        {"dropped": dropped_count, "target_rows": target_row_count}
    )


def build_version_history(fetched: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per period in which a key's tracked values are unchanged.

    Batches are deduplicated first, so the windows process at most one row per key and run.
    """
    snapshots = deduplicate_per_batch(fetched.where(isnotnull("id")), *_TRACKED_COLUMNS)
    key_window = Window.partitionBy("tenant", "id")
    ordered_window = key_window.orderBy("fetched_at")
    tracked_values = struct(*_TRACKED_COLUMNS)
    version_starts = snapshots.withColumns(
        {
            "position": row_number().over(ordered_window),
            "end_position": count("*").over(key_window) + 1,
            "unchanged": tracked_values.eqNullSafe(
                lag(tracked_values).over(ordered_window)
            ),
        }
    ).where("NOT unchanged")
    next_version_position = coalesce(
        lead("position").over(ordered_window), "end_position"
    )
    return version_starts.select(
        "tenant",
        "id",
        row_number().over(ordered_window).alias("version_no"),
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(ordered_window).alias("valid_to"),
        (next_version_position - col("position")).alias("times_fetched"),
        *_TRACKED_COLUMNS,
    )


def row_version_history(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return the row version history that upserts would otherwise discard."""
    load = Load(
        ORDER_LINE_HISTORY,
        build_version_history(Source(spark, source_dir).fetched_rows),
    )
    return publish_and_read(Warehouse(spark, warehouse_dir), load, Replace())
