"""Load documents continuously from a stream of changed headers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct
from pyspark.sql.streaming import StreamingQuery

from ledgerlift.extracts.base import HELPER_COLUMNS, Scope
from ledgerlift.extracts.documents import DOCUMENT_EXTRACTS
from ledgerlift.functions.accounting import changed_at
from ledgerlift.operators.filters import in_databases
from ledgerlift.operators.merge import latest_per_key, deduplicate_where
from ledgerlift.session import map_concurrently
from ledgerlift.settings import KEY_COLUMN, VERSION_COLUMN
from ledgerlift.sinks.staging import FileLayout, StagingArea
from ledgerlift.sinks.warehouse import Warehouse
from ledgerlift.sinks.writes import Load, Upsert, publish
from ledgerlift.sources.registry import Database, read_current_databases
from ledgerlift.sources.tables import Source
from ledgerlift.streaming.increments import StreamConfig, start_foreach_batch

_EXTRACTS = {extract.table: extract for extract in DOCUMENT_EXTRACTS}


def sync_documents(
    headers: DataFrame, warehouse: Warehouse, schedule: StreamConfig, *, source_dir: str
) -> StreamingQuery:
    """Upsert the lines of incoming headers from current databases into the four document tables.

    The other source tables are re-read for each micro-batch to pick up the lines that arrived with
    its headers. For each key, the row with the highest header ID is kept, with ties broken by the
    latest change. The scan of document lines is filtered to the micro-batch's families, databases
    and header ID range, and only lines matching its headers are shuffled.
    """

    def publish_batch(batch_df: DataFrame) -> None:
        source = Source(warehouse.spark, source_dir)
        version = struct(col("id").alias("header_id"), changed_at().alias("changed_at"))
        databases = read_current_databases(source)
        current_df = batch_df.where(
            in_databases(database.db_id for database in databases)
        )
        versioned_df = current_df.withColumn(VERSION_COLUMN, version)
        with warehouse.staging() as staging:
            latest_df = staging.store(
                latest_per_key(
                    versioned_df, ["db_id", "agenda", "id"], [VERSION_COLUMN]
                )
            )
            families_df = latest_df.groupBy("agenda").agg(
                collect_set("db_id").alias("db_ids"),
                F.min("id").alias("low"),
                F.max("id").alias("high"),
            )
            supported_families = [
                family for family in families_df.collect() if family.agenda in _EXTRACTS
            ]
            upsert = partial(
                _upsert_document_family,
                warehouse,
                staging,
                source,
                databases,
                latest_df,
            )
            map_concurrently(warehouse.spark, upsert, supported_families)

    return start_foreach_batch(headers, publish_batch, schedule)


def _upsert_document_family(
    warehouse: Warehouse,
    staging: StagingArea,
    source: Source,
    databases: Sequence[Database],
    headers: DataFrame,
    family: Row,
) -> None:
    extract = _EXTRACTS[family.agenda]
    scopes = [
        Scope(database) for database in databases if database.db_id in family.db_ids
    ]
    candidate_lines_df = source.lines.where(
        col("refag").between(family.low, family.high)
    )
    lines_df = extract.needed_lines(headers, candidate_lines_df, scopes, staging.store)
    extracted_df = extract.rows_of(
        headers, lines_df, source, scopes, carried=[VERSION_COLUMN]
    )
    keep_latest = partial(
        latest_per_key, key=["tenant", KEY_COLUMN], order=[VERSION_COLUMN]
    )
    deduplicated_df = deduplicate_where(
        extracted_df, extract.repeats(KEY_COLUMN), keep_latest
    ).drop(*HELPER_COLUMNS)
    tenants = [scope.database.tenant for scope in scopes]
    load = Load(
        extract.table,
        deduplicated_df,
        tenants,
        layout=FileLayout(volatile=extract.volatile),
    )
    publish(warehouse, load, Upsert((KEY_COLUMN,), unique=True, version=VERSION_COLUMN))
