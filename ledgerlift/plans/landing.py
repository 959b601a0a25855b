"""Copy a source, usually a live system, to a landing zone that all jobs can read in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlift.operators.enrich import DOCUMENT_KEY
from ledgerlift.schemas import STACKED_TABLES
from ledgerlift.session import map_concurrently
from ledgerlift.sources.config_file import CONFIGURED_TABLES
from ledgerlift.sources.tables import CATALOG_PREFIX, Source

NUM_BUCKETS = 256

_TABLES = (*CONFIGURED_TABLES, *STACKED_TABLES)
_SMALL_TABLES = (*CONFIGURED_TABLES, "code_lists")

# Join keys between document headers and lines.
_DOCUMENT_KEYS = {"doc_lines": DOCUMENT_KEY, "doc_headers": ("id", *DOCUMENT_KEY[1:])}


def land_tables(source: Source, destination: str, buckets: int = NUM_BUCKETS) -> None:
    """Copy the configuration and all accounting tables to a new folder, or to ``catalog:<name>``.

    In a folder, tables are partitioned by database and document family to allow partition pruning.
    In a catalog, headers and lines are bucketed by their join key, so joining them needs no
    shuffle. A bucket cannot be split, so bucketing suits sources without very large documents.
    """
    spark = source.spark
    if destination.startswith(CATALOG_PREFIX):
        namespace = destination.removeprefix(CATALOG_PREFIX)
        spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", args=[namespace])
        map_concurrently(
            spark,
            lambda name: _write_to_catalog(source, name, namespace, buckets),
            _TABLES,
        )
    else:
        map_concurrently(
            spark, lambda name: _write_to_folder(source, name, destination), _TABLES
        )


def _read_full_table(source: Source, name: str) -> DataFrame:
    return source.whole_table(name) if name in STACKED_TABLES else source.table(name)


def _write_to_folder(source: Source, name: str, folder: str) -> None:
    rows = _read_full_table(source, name)
    partition_columns = [
        column for column in ("db_id", "agenda") if column in rows.columns
    ]
    writer = (
        rows.write
        if name in _SMALL_TABLES
        else rows.write.partitionBy(partition_columns)
    )
    writer.parquet(f"{folder}/{name}.parquet")


def _write_to_catalog(source: Source, name: str, namespace: str, buckets: int) -> None:
    """Save a table to the catalog, bucketing document tables by their join key.

    Each bucket is one file, sorted so Parquet statistics allow data skipping by family and database.
    """
    rows = _read_full_table(source, name)
    writer = rows.write
    if join_key := _DOCUMENT_KEYS.get(name):
        writer = rows.repartition(buckets, *join_key).write.bucketBy(buckets, *join_key)
        writer = writer.sortBy("agenda", "db_id", join_key[0])
    writer.saveAsTable(f"{namespace}.{name}", format="parquet")
