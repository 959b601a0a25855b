"""Detect changes between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, isnull, struct, when

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"


def diff_by_key(
    old: DataFrame, new: DataFrame, key: Sequence[str], compare_columns: Sequence[str]
) -> DataFrame:
    """Return one row per added, removed or changed key. Keys must be unique and non-null.

    Comparison is exact and null-safe. Each row has the key, ``change_kind``, ``changed_columns``
    (comma-separated names) and each side's non-key columns in the structs ``old`` and ``new``.
    """

    def nest_value_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, struct(*df.drop(*key).columns).alias(name))

    joined = nest_value_columns(old, "old").join(
        nest_value_columns(new, "new"), list(key), "full"
    )
    column_diffs = [
        when(expr(f"NOT old.{name} <=> new.{name}"), name) for name in compare_columns
    ]
    change_kind = (
        when(isnull("old"), ADDED).when(isnull("new"), REMOVED).otherwise(CHANGED)
    )
    changed_columns = when(change_kind == CHANGED, concat_ws(",", *column_diffs))
    diff = joined.withColumns(
        {"change_kind": change_kind, "changed_columns": changed_columns}
    )
    return diff.where("changed_columns IS DISTINCT FROM ''")
