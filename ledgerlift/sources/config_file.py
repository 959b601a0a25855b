"""Read tenant configuration from a JSON file as the source_databases and sync_tasks tables.

The file contains one block per tenant, either as a single object or in an array::

    {"name": "shop",
     "target": {"dataset": "shop_reports"},
     "databases": {"current": {"linked_server": "live", "database": "erp_2025"},
                   "history": [{"linked_server": "archive", "database": "erp_2024"}]},
     "sync": {"days_back": 14, "batch_size": 20000,
              "queries": [{"file": "FA.sql"}, {"file": "SKz.sql", "mode": "full"}]}}

The namespace for a block's tables is its ``dataset``, which may appear in a section with any name,
and defaults to the block's ``name``. Namespaces must be unique across blocks.

A database may set its ``db_id`` explicitly. The default is a hash of its tenant, server and name,
so the ID is stable when the database moves to ``history``. Other settings in the file are ignored.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlift.functions.names import quoted
from ledgerlift.settings import DEFAULT_TENANT

_DATABASE_SCHEMA = "struct<db_id: bigint, linked_server: string, database: string>"
_TENANT_SCHEMA = f"""
    name string,
    databases struct<current: {_DATABASE_SCHEMA}, history: array<{_DATABASE_SCHEMA}>>,
    sync struct<
        batch_size: int,
        days_back: int,
        backfill_days_back: int,
        queries: array<struct<file: string, mode: string, key: string, days_back: int>>>"""


def configured_databases(spark: SparkSession, config_file: str) -> DataFrame:
    """Return each tenant's databases, with the current one in slot 0 and historical ones after it."""
    databases_sql = (
        "array_prepend(coalesce(databases.history, array()), databases.current)"
    )
    return (
        _read_tenant_configs(spark, config_file)
        .selectExpr("tenant", f"posexplode({databases_sql}) AS (slot, db)")
        .where("db IS NOT NULL")
        .selectExpr(
            "coalesce(db.db_id, xxhash64(tenant, db.linked_server, db.database)) AS db_id",
            "tenant",
            "slot",
            f"{_required_setting_sql('db.linked_server')} AS linked_server",
            f"{_required_setting_sql('db.database')} AS db_name",
        )
    )


def configured_tasks(spark: SparkSession, config_file: str) -> DataFrame:
    """Return each tenant's queries, numbered in the order they are listed."""
    return (
        _read_tenant_configs(spark, config_file)
        .selectExpr("tenant", "sync", "posexplode(sync.queries) AS (place, query)")
        .selectExpr(
            "tenant",
            "place + 1 AS task_no",
            f"{_required_setting_sql('query.file')} AS sql_file",
            "query.mode AS load_mode",
            "query.key AS key_column",
            "query.days_back",
            "sync.days_back AS tenant_days_back",
            "sync.backfill_days_back",
        )
    )


def read_config_blocks(spark: SparkSession, config_file: str) -> DataFrame:
    """Return each block's namespace (as ``tenant``), name and optional fetch size."""
    return _read_tenant_configs(spark, config_file).select(
        "tenant", "block_name", "sync.batch_size"
    )


CONFIGURED_TABLES = {
    "source_databases": configured_databases,
    "sync_tasks": configured_tasks,
}


def _read_tenant_configs(spark: SparkSession, config_file: str) -> DataFrame:
    """Read the tenant blocks. Raise if the file is missing, invalid, empty or has duplicate namespaces."""
    reader = spark.read.options(multiLine=True, mode="FAILFAST")
    dataset_sections = [
        quoted(section.name)
        for section in reader.json(str(config_file)).schema
        if isinstance(section.dataType, StructType)
        and "dataset" in section.dataType.names
    ]
    schema = ", ".join(
        [
            _TENANT_SCHEMA,
            *(f"{section} struct<dataset: string>" for section in dataset_sections),
        ]
    )
    name_sql = f"coalesce(name, '{DEFAULT_TENANT}')"
    namespace_sql = f"coalesce({', '.join([*(f'{section}.dataset' for section in dataset_sections), name_sql])})"
    blocks_df = reader.json(str(config_file), schema).where(
        "databases IS NOT NULL OR sync IS NOT NULL"
    )
    blocks_df = blocks_df.selectExpr(
        f"{namespace_sql} AS tenant", f"{name_sql} AS block_name", "databases", "sync"
    )

    namespace_counts = Counter(block.tenant for block in blocks_df.collect())
    if not namespace_counts:
        raise ValueError(f"{config_file} configures nothing")
    if duplicates := [
        tenant for tenant, count in namespace_counts.items() if count > 1
    ]:
        raise ValueError(
            f"blocks share the namespace {duplicates[0]!r}; give each a name or a dataset"
        )
    return blocks_df


def _required_setting_sql(setting: str) -> str:
    return f"coalesce({setting}, raise_error('{setting} is missing for tenant ' || tenant))"
