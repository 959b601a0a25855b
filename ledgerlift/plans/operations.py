"""Warehouse maintenance jobs: dry runs, table inventory and compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ledgerlift.functions.names import unused_name
from ledgerlift.operators.joins import union_all
from ledgerlift.plans.loader import Loader
from ledgerlift.plans.report import RunReport
from ledgerlift.plans.steps import Selection, build_uniform_steps
from ledgerlift.plans.sync import load_tables
from ledgerlift.session import settings_table
from ledgerlift.settings import KEY_COLUMN
from ledgerlift.sinks.staging import FileLayout
from ledgerlift.sinks.warehouse import (
    TENANT_EXPR,
    TableChange,
    Warehouse,
    group_by_schema,
)
from ledgerlift.sources.tables import Source


def rehearse_load(
    spark: SparkSession,
    source_dir: str,
    *,
    sql_file: str = "FA.sql",
    warehouse_dir: str | None = None,
    tenant: str | None = None,
    **options,
) -> DataFrame:
    """Dry-run a load: stage it fully, discard it and return the row counts for each tenant.

    ``options`` are passed to ``build_uniform_steps``.
    """
    loader = Loader(Source(spark, source_dir), Warehouse(spark, warehouse_dir))
    planned_steps = build_uniform_steps(
        loader.source, [sql_file], Selection(tenant), **options
    )
    steps = [step for step in planned_steps if step.database is not None]
    for step in steps:
        loader.validate(step)
    with loader.warehouse.staging() as staging:
        staged_targets = loader.stage(steps, staging) if steps else []
    report_df = RunReport(
        [result for target in staged_targets for result in target.results]
    ).to_table(spark)
    return report_df.select("tenant", "rows_extracted", "rows_inserted", "rows_updated")


def build_table_inventory(warehouse: Warehouse) -> DataFrame:
    """List each tenant's tables with their version, column count and row count."""
    targets = [
        warehouse.target(tenant, table)
        for tenant in warehouse.tenants()
        for table in warehouse.tables(tenant)
    ]
    entries = [(t.tenant, t.table, t.version, len(t.schema)) for t in targets]
    inventory_df = settings_table(
        warehouse.spark,
        entries,
        "tenant string, table_name string, version int, column_count int",
    )
    if not entries:
        return inventory_df.withColumn("row_count", lit(0).cast("bigint"))
    all_rows_df = union_all(
        [
            warehouse.scan(
                [target for target in targets if target.table == table],
                [f"{TENANT_EXPR} AS tenant"],
            ).withColumn("table_name", lit(table))
            for table in sorted({target.table for target in targets})
        ]
    )
    counts_df = all_rows_df.groupBy("tenant", "table_name").agg(
        count("*").alias("row_count")
    )
    return inventory_df.join(counts_df, ["tenant", "table_name"], "left").fillna(
        {"row_count": 0}
    )


def compact(warehouse: Warehouse, table: str, max_loads: int = 1) -> list[str]:
    """Compact targets whose files come from more than ``max_loads`` loads, e.g. after streaming.

    Rows and schemas are unchanged. If a load commits concurrently, the compaction fails rather
    than overwriting it. Returns the tenants whose table was rewritten.
    """
    targets = (warehouse.target(tenant, table) for tenant in warehouse.tenants())
    fragmented_targets = [target for target in targets if len(target.loads) > max_loads]
    for schema, schema_targets in group_by_schema(fragmented_targets).items():
        tenant_column = unused_name("owner", schema.names)
        df = warehouse.scan(schema_targets, ["*", f"{TENANT_EXPR} AS {tenant_column}"])
        layout = FileLayout(
            tenant_column, order=[name for name in schema.names if name == KEY_COLUMN]
        )
        with warehouse.staging() as staging:
            staged = staging.write(df, schema, layout)
            for target in schema_targets:
                warehouse.commit(
                    TableChange(target, schema, (), staged.folders_of(target.tenant)),
                    staging,
                )
    return [target.tenant for target in fragmented_targets]


def first_load(
    spark: SparkSession,
    source_dir: str,
    *,
    sql_files: Sequence[str] = ("SKPP.sql",),
    warehouse_dir: str | None = None,
    tenant: str | None = None,
    **options,
) -> DataFrame:
    """Run the initial load, creating each tenant's namespace and tables even if they are empty.

    Returns the table inventory. ``options`` are passed to ``build_uniform_steps``.
    """
    loader = Loader(Source(spark, source_dir), Warehouse(spark, warehouse_dir))
    load_tables(loader, sql_files, Selection(tenant), **options)
    return build_table_inventory(loader.warehouse)
