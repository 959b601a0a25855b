"""Deduplication by key and upsert logic, expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, isnotnull, max_by, struct, when, xxhash64
from pyspark.sql.types import ArrayType, DataType, StructType

from ledgerlift.functions.names import quoted
from ledgerlift.operators.joins import join_summary, anti_join


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
    summaries: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values (nulls sort lowest).

    Null keys are grouped together. Ties are broken by a row hash, so reruns are deterministic.
    ``summaries`` maps output column names to aggregates over all rows of the key.
    Uses an aggregation rather than a window, so each task shuffles only one row for a hot key.
    """
    summaries = summaries or {}
    value_columns = [
        quoted(name) for name in rows.columns if name not in (*key, *summaries)
    ]
    latest_row = max_by(
        struct(*value_columns), struct(*map(quoted, order), xxhash64("*"))
    )
    aggregated = rows.groupBy(*map(quoted, key)).agg(
        latest_row.alias("__row"),
        *(expr.alias(name) for name, expr in summaries.items()),
    )
    output_columns = dict.fromkeys([*rows.columns, *summaries])
    return aggregated.select("*", "__row.*").select(*map(quoted, output_columns))


def deduplicate_where(
    rows: DataFrame,
    needs_dedup: bool | str,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate all rows (True), no rows (False), or those flagged by the named boolean column."""
    if isinstance(needs_dedup, bool):
        return deduplicate(rows) if needs_dedup else rows
    return rows.where(~F.col(needs_dedup)).unionByName(
        deduplicate(rows.where(needs_dedup))
    )


def is_superseded(key: Sequence[str], batch_column: str) -> Column:
    """Return whether the row's key also appears in a later batch. Null keys never match.

    Keys must be unique within each batch, which bounds the window size by the number of batches.
    """
    key_columns = [quoted(name) for name in key]
    batch = F.col(quoted(batch_column))
    key_not_null = reduce(and_, map(isnotnull, key_columns))
    return key_not_null & (batch < F.max(batch).over(Window.partitionBy(key_columns)))


@dataclass(frozen=True)
class MergeRule:
    """Rules for upserting changes into a target. Non-null keys must be unique in the changes.

    Every matching target row is updated by column name, including with nulls, so duplicate keys
    and target-only columns are preserved. Unmatched changes are inserted. Null keys never match,
    and nothing is deleted.

    If ``version`` names a column, a row is not overwritten by one with a lower version.
    ``insert_only`` columns are set when a row is inserted and never updated.
    """

    key: Sequence[str]
    version: str | None = None
    insert_only: Sequence[str] = ()

    def merge(
        self,
        target: DataFrame,
        changes: DataFrame,
        existing_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert the changes. For a partial target, pass the full table's keys as ``existing_keys``."""
        inserts = anti_join(
            changes, target if existing_keys is None else existing_keys, self.key
        )
        return self.update(target, changes).unionByName(
            inserts, allowMissingColumns=True
        )

    def update(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the target with matching rows updated, without inserting new rows."""
        updated_columns = self._updated_columns(changes)

        def build_update_expr(name: str) -> str:
            col = quoted(name)
            return (
                f"IF({self._applies}, __new.{col}, {col}) AS {col}"
                if name in updated_columns
                else col
            )

        return self.paired(target, changes, "left").selectExpr(
            *map(build_update_expr, target.columns)
        )

    def digests(self, changes: DataFrame) -> list[Column]:
        """Build two 64-bit hashes of the updated columns, for use on the changes or the target."""
        hash_inputs = [
            expr
            for name in self._updated_columns(changes)
            for expr in _null_safe_hash_inputs(
                quoted(name), changes.schema[name].dataType
            )
        ]
        return [
            F.expr(f"xxhash64({', '.join([seed, *hash_inputs])}) AS __digest_{seed}")
            for seed in "12"
        ]

    def paired(
        self, target: DataFrame, changes: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the target to the changes by key, adding the matching change as the struct ``__new``."""
        new_values = changes.selectExpr(*map(quoted, self.key), "struct(*) AS __new")
        return join_summary(target, new_values, self.key, how)

    def changes_row(self, changes: DataFrame) -> Column:
        """Return whether the update modifies a row from ``paired``, using null-safe comparison."""
        any_changed = (
            " OR ".join(map(_column_changed_sql, self._updated_columns(changes)))
            or "false"
        )
        return F.expr(f"{self._applies} AND ({any_changed})")

    def real_changes(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the key, change_kind, changed_columns, old and new of each inserted or modified row."""
        old_rows = target.select(*map(quoted, changes.columns)).selectExpr(
            "*", "struct(*) AS __old"
        )
        is_matched = isnotnull("__old")
        changed_columns = [
            when(F.expr(_column_changed_sql(name)), name)
            for name in self._updated_columns(changes)
        ]
        changed_rows = self.paired(old_rows, changes, "right").where(
            ~is_matched | self.changes_row(changes)
        )
        return changed_rows.select(
            *map(quoted, self.key),
            when(is_matched, "updated").otherwise("inserted").alias("change_kind"),
            when(is_matched, concat_ws(",", *changed_columns)).alias("changed_columns"),
            F.col("__old").alias("old"),
            F.col("__new").alias("new"),
        )

    @property
    def _applies(self) -> str:
        if self.version is None:
            return "__new IS NOT NULL"
        version = quoted(self.version)
        return f"__new IS NOT NULL AND (__new.{version} < {version}) IS NOT TRUE"

    def _updated_columns(self, changes: DataFrame) -> list[str]:
        return [
            name
            for name in changes.columns
            if name not in (*self.key, *self.insert_only)
        ]


def _column_changed_sql(name: str) -> str:
    return f"NOT __new.{quoted(name)} <=> {quoted(name)}"


def _null_safe_hash_inputs(expr: str, data_type: DataType) -> list[str]:
    """Build hash inputs with null flags.

    Spark's hash functions skip nulls, so without the flags (x, null) and (null, x) would collide.
    """
    parts = [expr]
    if isinstance(data_type, StructType):
        parts = [
            part
            for f in data_type
            for part in _null_safe_hash_inputs(f"{expr}.{quoted(f.name)}", f.dataType)
        ]
    elif isinstance(data_type, ArrayType):
        element_inputs = ", ".join(
            _null_safe_hash_inputs("__item", data_type.elementType)
        )
        parts = [
            f"size({expr})",
            f"transform({expr}, __item -> xxhash64({element_inputs}))",
        ]
    return [f"isnull({expr})", *parts]
