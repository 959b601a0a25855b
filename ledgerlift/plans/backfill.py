"""Backfill jobs: run extracts against each tenant's historical databases, then its current one.

A backfill never replaces a target table. Incremental tables are upserted, with later databases
taking precedence. Full-mode tables are appended to, so rerunning their backfill creates duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.extracts.catalog import DOCUMENT_FILES
from ledgerlift.operators.joins import union_all
from ledgerlift.plans.loader import Loader
from ledgerlift.plans.steps import Selection
from ledgerlift.plans.sync import load_tables, run_all_tenants
from ledgerlift.settings import AS_OF, BACKFILL_DAYS_BACK, FULL, INCREMENTAL
from ledgerlift.sinks.warehouse import Warehouse
from ledgerlift.sources.tables import Source


def backfill_all_tenants(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Backfill with ``run_all_tenants`` and return a report with one row per database and task.

    Tenants with no selected database are skipped and omitted from the report.
    """
    report = run_all_tenants(spark, source_dir, backfill=True, **options)
    return report.where("db_id IS NOT NULL").select(
        "tenant",
        "step_no",
        "db_id",
        "db_name",
        "task_no",
        "sql_file",
        "write_mode",
        "days_back",
        "status",
        "rows_extracted",
    )


def backfill_extracts(
    spark: SparkSession,
    source_dir: str,
    sql_files: Sequence[str],
    *,
    warehouse_dir: str | None = None,
    tenant: str | None = None,
    db_name: str | None = None,
    mode: str = INCREMENTAL,
    days_back: int | None = BACKFILL_DAYS_BACK,
    as_of: datetime = AS_OF,
    keep_databases_apart: bool = False,
) -> DataFrame:
    """Backfill the named extracts for every tenant and return the union of their target tables.

    If ``db_name`` is set, only databases with that name are loaded, and their rows overwrite newer
    ones.
    """
    source = Source(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    loader = Loader(source, warehouse, keep_databases_apart=keep_databases_apart)
    selection = Selection(tenant, db_name, backfill=True)
    load_tables(
        loader, sql_files, selection, mode=mode, days_back=days_back, as_of=as_of
    )
    return union_all([loader.read_back(sql_file, tenant) for sql_file in sql_files])


def backfill_invoice_lines(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Upsert invoice lines from every database and return the invoice table with all its columns."""
    return backfill_extracts(spark, source_dir, ["FA.sql"], **options)


def backfill_stock_lots(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Append the active stock lots from every database to the lot table."""
    return backfill_extracts(spark, source_dir, ["SKzSarze.sql"], mode=FULL, **options)


def backfill_document_lines(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Upsert all four document families from every database and return their main columns."""
    return backfill_extracts(spark, source_dir, DOCUMENT_FILES, **options).select(
        "tenant",
        "ID",
        "CisloDokladu",
        "Datum",
        "Stredisko",
        "Kod",
        "Mnozstvi",
        "Kc",
        "Firma",
    )


def backfill_keep_databases_apart(
    spark: SparkSession,
    source_dir: str,
    *,
    sql_files: Sequence[str] = ("SKPP.sql", "SKPV.sql"),
    **options,
) -> DataFrame:
    """Backfill stock movements keyed by database and ID, so no rows are lost when IDs are reused."""
    targets = backfill_extracts(
        spark, source_dir, sql_files, keep_databases_apart=True, **options
    )
    return targets.select(
        "tenant",
        "db_id",
        "db_name",
        "load_rank",
        "ID",
        "CisloDokladu",
        "Datum",
        "Sklad",
        "Kod",
        "Mnozstvi",
        "Kc",
    )
