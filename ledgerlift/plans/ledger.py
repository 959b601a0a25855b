"""Sync ledger: tracks the last sync time and document date watermark per tenant and table.

Regular loads are stateless. The ledger supports monitoring and the two load strategies that
resume from the previous run instead of relying only on overlapping lookback windows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number
from pyspark.sql.types import StructType

from ledgerlift.extracts.base import ChangeWindow
from ledgerlift.extracts.catalog import DOCUMENT_FILES
from ledgerlift.plans.loader import Loader
from ledgerlift.plans.report import RunReport
from ledgerlift.plans.runner import run_steps
from ledgerlift.plans.steps import (
    Selection,
    Step,
    Task,
    build_configured_steps,
    list_steps,
    build_uniform_steps,
)
from ledgerlift.plans.sync import read_tables
from ledgerlift.schemas import SCHEMAS
from ledgerlift.session import settings_table
from ledgerlift.settings import AS_OF, DAYS_BACK, FULL, INCREMENTAL
from ledgerlift.sinks.warehouse import Warehouse
from ledgerlift.sinks.writes import Load, Replace, Upsert, publish
from ledgerlift.sources.registry import read_current_databases
from ledgerlift.sources.tables import Source

LEDGER_TABLE = "sync_metadata"

_LOAD_SCHEMA = """
    tenant string, table_name string, latest_date date, row_count bigint, sync_mode string"""

ResumeRule = Callable[[ChangeWindow, Row], ChangeWindow]


def from_mark(window: ChangeWindow, entry: Row) -> ChangeWindow:
    """Limit the lookback to documents dated on or after the watermark. Misses edits to older ones."""
    return replace(window, dated_from=entry.last_max_date)


def from_last_run(window: ChangeWindow, entry: Row) -> ChangeWindow:
    """Return a window covering all changes since the last sync, regardless of the lookback."""
    return replace(window, changed_after=entry.last_sync_timestamp)


class Ledger:
    """Reads and writes the sync ledger, stored as a table in each tenant's warehouse namespace."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[LEDGER_TABLE])
        return self._warehouse.read(LEDGER_TABLE, if_absent=schema)

    def adopt(self, legacy_df: DataFrame) -> Ledger:
        """Import entries from a previous installation for tenants that have no ledger yet."""
        new_entries_df = legacy_df.where(
            ~col("tenant").isin(self._warehouse.tenants(LEDGER_TABLE))
        )
        publish(self._warehouse, Load(LEDGER_TABLE, new_entries_df), Replace())
        return self

    def _record(self, loads_df: DataFrame, as_of: datetime) -> None:
        """Upsert one entry per input row (tenant, table_name, latest_date, row_count, sync_mode).

        The watermark defaults to the run date when a load has no document dates.
        """
        run_timestamp_sql = f"TIMESTAMP_NTZ '{as_of}'"
        entries_df = loads_df.selectExpr(
            "tenant",
            "table_name",
            f"{run_timestamp_sql} AS last_sync_timestamp",
            f"coalesce(latest_date, to_date({run_timestamp_sql})) AS last_max_date",
            "row_count AS records_synced",
            "sync_mode",
            f"{run_timestamp_sql} AS created_at",
            f"{run_timestamp_sql} AS updated_at",
        )
        upsert = Upsert(key=("table_name",), unique=True, insert_only=("created_at",))
        publish(self._warehouse, Load(LEDGER_TABLE, entries_df), upsert)

    def record_run(self, report: RunReport, as_of: datetime) -> None:
        """Record each table's last published step on a current database.

        Entries are left unchanged for tables that failed or only had history backfilled.
        """
        loads = {}
        for result in report.loaded:
            if result.step.database.is_current:
                task = result.step.task
                metrics = (result.latest_date, result.rows_extracted)
                loads[task.tenant, task.table] = (
                    task.tenant,
                    task.table,
                    *metrics,
                    task.load_mode,
                )
        self._record(
            settings_table(self._warehouse.spark, loads.values(), _LOAD_SCHEMA), as_of
        )

    def resume(self, steps: Sequence[Step], rule: ResumeRule) -> list[Step]:
        """Apply ``rule`` to the window of each non-backfill incremental step with a ledger entry."""
        entries = {
            (entry.tenant, entry.table_name): entry for entry in self.read().collect()
        }

        def apply_rule(step: Step) -> Step:
            entry = entries.get((step.tenant, step.task.table))
            if entry is None or step.backfill or step.write_mode != INCREMENTAL:
                return step
            return replace(step, window=rule(step.window, entry))

        return [apply_rule(step) for step in steps]

    def reset(self, table_name: str, tenant: str | None = None) -> None:
        """Delete a table's entry for one or all tenants, so its next load has no saved state."""
        entries_df = self.read()
        if tenant is not None:
            entries_df = entries_df.where(col("tenant") == tenant)
        matches_table = col("table_name") == table_name
        tenants = [
            row.tenant
            for row in entries_df.where(matches_table).select("tenant").collect()
        ]
        remaining_df = entries_df.where(~matches_table & col("tenant").isin(tenants))
        publish(self._warehouse, Load(LEDGER_TABLE, remaining_df, tenants), Replace())


def run_and_record_steps(
    loader: Loader,
    steps: Sequence[Step],
    as_of: datetime,
    rule: ResumeRule | None = None,
    *,
    separately: bool = False,
) -> RunReport:
    """Run steps with an optional resume ``rule`` and record the published ones in the ledger."""
    ledger = Ledger(loader.warehouse).adopt(loader.source.ledger)
    report = run_steps(
        loader, ledger.resume(steps, rule) if rule else steps, separately=separately
    )
    ledger.record_run(report, as_of)
    return report


def sync_and_record(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    tenant: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the configured loads and return the ledger. Entries for failed tables are unchanged."""
    source = Source(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    steps = build_configured_steps(source, Selection(tenant), as_of)
    run_and_record_steps(Loader(source, warehouse), steps, as_of)
    return Ledger(warehouse).read()


def sync_documents_by_ledger(
    spark: SparkSession,
    source_dir: str,
    rule: ResumeRule,
    *,
    warehouse_dir: str | None = None,
    tenant: str | None = None,
    days_back: int | None = DAYS_BACK,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert the four document tables, resuming according to ``rule``, then update the ledger.

    Returns the main columns of the target tables. Insert and update counts go to the run log.
    """
    source = Source(spark, source_dir)
    loader = Loader(source, Warehouse(spark, warehouse_dir))
    steps = build_uniform_steps(
        source, DOCUMENT_FILES, Selection(tenant), days_back=days_back, as_of=as_of
    )
    run_and_record_steps(loader, steps, as_of, rule).raise_on_failure()
    return read_tables(loader, DOCUMENT_FILES, tenant).select(
        "tenant", "table_name", "ID", "CisloDokladu", "Datum", "Kod", "Mnozstvi", "Kc"
    )


def sync_since_mark(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Load only recently changed documents dated on or after each table's watermark."""
    return sync_documents_by_ledger(spark, source_dir, from_mark, **options)


def sync_since_last_run(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Catch up after an outage: load every document changed since its table's last sync."""
    return sync_documents_by_ledger(spark, source_dir, from_last_run, **options)


def ledger_update(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    days_back: int = DAYS_BACK,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run and record a standard sync: incremental document loads and a full stock level load.

    Returns the ledger. Only published loads are recorded, because later runs resume from them.
    """
    loader = Loader(Source(spark, source_dir), Warehouse(spark, warehouse_dir))
    load_specs = [
        *((sql_file, INCREMENTAL) for sql_file in DOCUMENT_FILES),
        ("SKz.sql", FULL),
    ]
    databases = read_current_databases(loader.source)
    tasks = [
        Task(database.tenant, task_no, sql_file, mode, days_back=days_back)
        for database in databases
        for task_no, (sql_file, mode) in enumerate(load_specs, start=1)
    ]
    run_and_record_steps(
        loader, list_steps(databases, tasks, as_of=as_of), as_of
    ).raise_on_failure()
    return Ledger(loader.warehouse).read()


def ledger_reset(
    spark: SparkSession,
    source_dir: str,
    *,
    table_name: str = "FA",
    tenant: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Delete a table's ledger entry without modifying the table, and return the ledger."""
    ledger = Ledger(Warehouse(spark, warehouse_dir)).adopt(
        Source(spark, source_dir).ledger
    )
    ledger.reset(table_name, tenant)
    return ledger.read()


def ledger_status(
    spark: SparkSession, source_dir: str | None, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return ledger entries ranked per tenant, most recently updated first.

    Reads from the warehouse if ``warehouse_dir`` is set, otherwise from the source.
    """
    if warehouse_dir is None:
        entries_df = Source(spark, source_dir).ledger
    else:
        entries_df = Ledger(Warehouse(spark, warehouse_dir)).read()
    recency_window = Window.partitionBy("tenant").orderBy(
        desc_nulls_last("updated_at"), "table_name"
    )
    return entries_df.withColumn("list_no", row_number().over(recency_window)).select(
        "tenant",
        "list_no",
        "table_name",
        "last_sync_timestamp",
        "last_max_date",
        "records_synced",
        "sync_mode",
        "updated_at",
    )
