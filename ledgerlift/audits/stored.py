"""Reconcile a warehouse table against the current source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, expr, lit, when, xxhash64

from ledgerlift.extracts.documents import DocumentExtract
from ledgerlift.extracts.previews import preview_extract
from ledgerlift.operators.compare import ADDED, REMOVED
from ledgerlift.settings import KEY_COLUMN
from ledgerlift.sinks.warehouse import Warehouse
from ledgerlift.sources.tables import Source


def discrepancy_type() -> Column:
    """Classify each row of a target-to-source diff as missing, extra or stale in the target."""
    change_kind = col("change_kind")
    return (
        when(change_kind == ADDED, "missing")
        .when(change_kind == REMOVED, "extra")
        .otherwise("stale")
    )


def verify_target(
    source: Source, warehouse: Warehouse, extract: DocumentExtract
) -> DataFrame:
    """Find lines that differ in any column between a target document table and current databases.

    Incremental loads only detect changes when a header is saved. This check catches lines edited or
    deleted without a header update, and labels and partner names that changed after a line was
    loaded. Lines backfilled from historical databases are reported as 'extra'.

    A key is 'repeated' if it has more rows in the target than in the source. Otherwise it is 'stale'
    if any of its target rows matches no source row. ``changed_columns`` then lists the columns that
    differ, except for the key shared by all invoices without lines.
    """
    source_df = preview_extract(extract, source, days_back=None)
    target_df = warehouse.read(extract.table, if_absent=source_df.schema)
    key_columns = ["tenant", KEY_COLUMN]
    value_columns = [name for name in source_df.columns if name not in key_columns]

    def hash_value_columns(df: DataFrame, is_target: bool) -> DataFrame:
        hashes = (xxhash64(name).alias(name) for name in value_columns)
        return df.select(*key_columns, *hashes, lit(is_target).alias("is_stored"))

    version_counts = (
        hash_value_columns(target_df, True)
        .unionByName(hash_value_columns(source_df, False))
        .groupBy(*key_columns, *value_columns)
        .agg(
            expr("count_if(is_stored) AS stored"),
            expr("count_if(NOT is_stored) AS fresh"),
        )
    )
    changed_columns = (when(F.min(name) != F.max(name), name) for name in value_columns)
    key_stats = version_counts.groupBy(*key_columns).agg(
        F.sum("stored").alias("stored"),
        F.sum("fresh").alias("fresh"),
        bool_or(col("fresh") == 0).alias("is_stale"),
        concat_ws(",", *changed_columns).alias("differing"),
    )
    is_comparable = f"is_stale AND fresh > 0 AND {KEY_COLUMN} <> '{extract.table}-'"
    return key_stats.selectExpr(
        *key_columns,
        """CASE WHEN stored = 0 THEN 'missing' WHEN fresh = 0 THEN 'extra'
                WHEN stored > fresh THEN 'repeated' WHEN is_stale THEN 'stale' END AS finding""",
        f"if({is_comparable}, differing, NULL) AS changed_columns",
    ).where("finding IS NOT NULL")
