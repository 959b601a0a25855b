"""Regular sync jobs that load each tenant's current database into its warehouse tables.

Each job takes the source directory and returns a DataFrame: either the contents of the target
tables or the run report. The jobs share these options:

``warehouse_dir``
    Location of the target tables. Defaults to a new directory under the session's shared directory.
``tenant``
    Load only this tenant. An unknown name raises an error.
``days_back``, ``as_of``
    The lookback window in days and the reference time it is measured from.
``state``
    Read the accounting tables named ``<state>_<table>``, if the directory holds several snapshots.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgerlift.extracts.catalog import DOCUMENT_FILES, EXAMPLES_DIR
from ledgerlift.functions.accounting import AGENDAS
from ledgerlift.operators.joins import broadcast_if_small, union_all
from ledgerlift.plans.journal import MAX_LOG_FILE_BYTES, log_in_folder, log_tag
from ledgerlift.plans.loader import Loader
from ledgerlift.plans.report import RunReport
from ledgerlift.plans.runner import run_steps
from ledgerlift.plans.steps import (
    Selection,
    build_configured_steps,
    build_uniform_steps,
)
from ledgerlift.runlog.runs import run_outcomes
from ledgerlift.session import session_path
from ledgerlift.settings import (
    AS_OF,
    BACKFILL_DAYS_BACK,
    DAYS_BACK,
    FULL,
    INCREMENTAL,
    KEY_COLUMN,
    LATER_STATE,
    NEXT_NIGHT,
)
from ledgerlift.sinks.warehouse import Warehouse
from ledgerlift.sinks.writes import CHANGE_FEED_SUFFIX
from ledgerlift.sources.config_file import read_config_blocks
from ledgerlift.sources.log_files import read_log_files
from ledgerlift.sources.tables import Source


def load_tables(
    loader: Loader,
    sql_files: Sequence[str],
    selection: Selection = Selection(),
    **options,
) -> RunReport:
    """Run the loads and raise if any tenant fails. ``options`` are passed to ``build_uniform_steps``."""
    steps = build_uniform_steps(loader.source, sql_files, selection, **options)
    return run_steps(loader, steps).raise_on_failure()


def read_tables(
    loader: Loader, sql_files: Sequence[str], tenant: str | None = None
) -> DataFrame:
    """Union the target tables of several extracts by column name, adding a table_name column."""
    return union_all(
        [
            loader.read_back(sql_file, tenant).withColumn(
                "table_name", lit(Path(sql_file).stem)
            )
            for sql_file in sql_files
        ]
    )


def run_all_tenants(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    tenant: str | None = None,
    db_name: str | None = None,
    files: Collection[str] | None = None,
    backfill: bool = False,
    sql_dir: str | None = None,
    as_of: datetime = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Run the configured loads for the selected tenants, databases and files and return the report.

    Failures are reported with status 'failed' and the error. With ``strict``, ``RunFailed`` is
    also raised once all other tenants have finished.
    """
    loader = Loader(
        Source(spark, source_dir), Warehouse(spark, warehouse_dir), sql_dir=sql_dir
    )
    selection = Selection(tenant, db_name, files, backfill)
    report = run_steps(loader, build_configured_steps(loader.source, selection, as_of))
    if strict:
        report.raise_on_failure()
    return report.to_table(spark)


def sync_all_tenants(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Run the nightly sync of the current databases via ``run_all_tenants`` and report per task."""
    return run_all_tenants(spark, source_dir, backfill=False, **options).select(
        "tenant",
        "task_no",
        "sql_file",
        "load_mode",
        "days_back",
        "status",
        "rows_extracted",
        "rows_published",
    )


def sync_logged_run(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    log_dir: str | None = None,
    log_file_bytes: int = MAX_LOG_FILE_BYTES,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run each nightly load separately and return each tenant's outcome, parsed from the run log.

    ``log_dir`` is a new directory for the rotating log files, which any run log report can read.
    """
    loader = Loader(Source(spark, source_dir), Warehouse(spark, warehouse_dir))
    steps = build_configured_steps(loader.source, as_of=as_of)
    log_path = str(log_dir or session_path(spark, "log"))
    with log_in_folder(spark, log_path, log_file_bytes) as log:
        run_steps(loader, steps, separately=True, log=log)
    identifiable_tenants = {
        step.tenant for step in steps if log_tag(step.tenant) == step.tenant
    }
    outcomes = run_outcomes(read_log_files(spark, log_path)).where(
        col("tenant").isin(identifiable_tenants)
    )
    return outcomes.drop("install_id", "run_no")


def sync_configuration(
    spark: SparkSession,
    source_dir: str,
    config_file: str,
    *,
    warehouse_dir: str | None = None,
    sql_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Sync each block of a JSON config file into its own dataset and return the report.

    A missing, invalid or empty file is rejected before anything is written. A failed block does
    not stop the others.
    """
    source = Source(spark, source_dir, config_file)
    steps = build_configured_steps(source, as_of=as_of)
    report = run_steps(
        Loader(source, Warehouse(spark, warehouse_dir), sql_dir=sql_dir), steps
    )
    return with_block_names(report.to_table(spark), config_file)


def with_block_names(df: DataFrame, config_file: str) -> DataFrame:
    """Inner join to the config blocks on tenant to add block_name, then rename tenant to dataset."""
    blocks = read_config_blocks(df.sparkSession, config_file).select(
        "tenant", "block_name"
    )
    return (
        broadcast_if_small(blocks)
        .join(df, "tenant")
        .withColumnRenamed("tenant", "dataset")
    )


def sync_document_tables(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    tenant: str | None = None,
    state: str | None = None,
    sql_files: Sequence[str] = DOCUMENT_FILES,
    days_back: int | None = DAYS_BACK,
    as_of: datetime = AS_OF,
    change_feed: bool = False,
    delete_missing: bool = False,
) -> DataFrame:
    """Upsert the document tables, passing ``change_feed`` and ``delete_missing`` to ``Loader``.

    Return a report of rows inserted, updated, extracted unchanged and deleted, per tenant and table.
    """
    source = Source(spark, source_dir, state=state)
    warehouse = Warehouse(spark, warehouse_dir)
    loader = Loader(
        source, warehouse, change_feed=change_feed, delete_missing=delete_missing
    )
    report = load_tables(
        loader, sql_files, Selection(tenant), days_back=days_back, as_of=as_of
    )
    return report.to_table(spark)


def read_document_changes(warehouse: Warehouse) -> DataFrame:
    """Read the change feeds of the four document tables, with each row's old and new date and amount."""
    value_type = "struct<Datum: timestamp_ntz, Kc: double>"
    metadata_ddl = (
        "tenant string, ID string, change_kind string, changed_columns string"
    )
    schema = StructType.fromDDL(f"{metadata_ddl}, old {value_type}, new {value_type}")
    feeds = [
        warehouse.read(agenda + CHANGE_FEED_SUFFIX, if_absent=schema).selectExpr(
            "tenant",
            f"'{agenda}' AS table_name",
            "ID",
            "change_kind",
            "changed_columns",
            "old.Datum AS old_datum",
            "new.Datum AS new_datum",
            "old.Kc AS old_kc",
            "new.Kc AS new_kc",
        )
        for agenda in AGENDAS
    ]
    return union_all(feeds)


def sync_extract(
    spark: SparkSession,
    source_dir: str,
    sql_file: str,
    *,
    warehouse_dir: str | None = None,
    tenant: str | None = None,
    state: str | None = None,
    sql_dir: str | Path | None = None,
    mode: str = INCREMENTAL,
    key: str = KEY_COLUMN,
    days_back: int | None = DAYS_BACK,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load one extract for every tenant and return the target rows. Row counts go to the run log."""
    source = Source(spark, source_dir, state=state)
    loader = Loader(source, Warehouse(spark, warehouse_dir), sql_dir=sql_dir)
    load_tables(
        loader,
        [sql_file],
        Selection(tenant),
        mode=mode,
        key=key,
        days_back=days_back,
        as_of=as_of,
    )
    return loader.read_back(sql_file, tenant)


def sync_invoice_lines(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Upsert recently changed invoice lines, with type, activity, cost centre and partner."""
    return sync_extract(spark, source_dir, "FA.sql", **options)


def sync_pos_sale_lines(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Upsert recently changed point-of-sale lines, with till, payment method, notes and buyer."""
    return sync_extract(spark, source_dir, "PH.sql", **options)


def sync_goods_receipt_lines(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Upsert recently changed inbound stock lines, with store, account and partner."""
    return sync_extract(spark, source_dir, "SKPP.sql", **options)


def sync_goods_issue_lines(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Upsert recently changed outbound stock lines, with store, account and partner."""
    return sync_extract(spark, source_dir, "SKPV.sql", **options)


def refresh_invoice_lines(
    spark: SparkSession,
    source_dir: str,
    *,
    days_back: int | None = BACKFILL_DAYS_BACK,
    **options,
) -> DataFrame:
    """Overwrite the invoice table using a long lookback window, removing rows deleted at the source."""
    return sync_extract(
        spark, source_dir, "FA.sql", mode=FULL, days_back=days_back, **options
    )


def refresh_stock_levels(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Overwrite the stock table with each stock card's balance, minimum level and store."""
    return sync_extract(spark, source_dir, "SKz.sql", mode=FULL, **options)


def refresh_stock_attributes(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Overwrite the extended stock table, which adds attributes, visibility and purchase cost."""
    return sync_extract(spark, source_dir, "SKzExtended.sql", mode=FULL, **options)


def refresh_stock_prices(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Overwrite the price table with each visible stock card's prices by price list."""
    return sync_extract(spark, source_dir, "SKzCeny.sql", mode=FULL, **options)


def refresh_stock_lots(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Overwrite the lot table with all lots that have a balance and an expiry date."""
    return sync_extract(spark, source_dir, "SKzSarze.sql", mode=FULL, **options)


def upsert_stock_levels(
    spark: SparkSession, source_dir: str, *, key: str = "EAN", **options
) -> DataFrame:
    """Upsert the latest stock card for each barcode, retaining rows whose cards were deleted."""
    return sync_extract(spark, source_dir, "SKz.sql", key=key, **options)


def sync_custom_extract(
    spark: SparkSession,
    source_dir: str,
    *,
    sql_path: str | Path = EXAMPLES_DIR / "invoice_items.sql",
    mode: str = FULL,
    days_back: int | None = 14,
    **options,
) -> DataFrame:
    """Load a user-defined SQL extract. Defaults to the example that lists recent invoice items."""
    path = Path(sql_path)
    if not path.is_file():
        raise FileNotFoundError(path)
    return sync_extract(
        spark,
        source_dir,
        path.name,
        sql_dir=path.parent,
        mode=mode,
        days_back=days_back,
        **options,
    )


def sync_custom_receivables(
    spark: SparkSession,
    source_dir: str,
    *,
    state: str | None = LATER_STATE,
    as_of: datetime = NEXT_NIGHT,
    **options,
) -> DataFrame:
    """Load the example receivables ageing extract, which reads columns no built-in extract uses."""
    path = EXAMPLES_DIR / "receivables.sql"
    return sync_custom_extract(
        spark,
        source_dir,
        sql_path=path,
        days_back=None,
        state=state,
        as_of=as_of,
        **options,
    )
