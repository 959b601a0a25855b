"""Running totals and lag/lead over ordered groups of any size.

A window partitioned only by group sorts each group in a single task. To avoid that, each group is
split into blocks of consecutive rows. Windows run within blocks, and only one or two rows per block
take part in the group-wide window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from ledgerlift.session import materialize

_BLOCK = "__block"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows whose ``order`` has no ties. Create with ``by_position`` or ``by_range``."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def by_position(
        cls,
        rows: DataFrame,
        group: Sequence[str],
        order: Sequence[Column | str],
        block_id: Column,
    ) -> OrderedGroups:
        """Split groups into blocks by ``block_id``, which must be non-decreasing in sort order."""
        return cls(rows.withColumn(_BLOCK, block_id), group, order)

    @classmethod
    def by_range(
        cls, rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Range-partition into similarly sized blocks, for sort keys with an unknown distribution.

        Range boundaries are sampled, so the rows are materialized to keep their block ids stable.
        """
        partitioned = rows.repartitionByRange(*group, *order).withColumn(
            _BLOCK, spark_partition_id()
        )
        return cls(materialize(partitioned), group, order)

    def running_totals(self, amounts: Mapping[str, Column]) -> DataFrame:
        """Add a cumulative sum, including the current row, for each named non-null amount."""
        join_keys = [*self.group, _BLOCK]
        running_window = self._within_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        with_local_totals = self.rows.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        join_condition = [
            col(key).eqNullSafe(col(f"__carried.{key}")) for key in join_keys
        ]
        totals = {
            name: col(name) + coalesce(f"__carried.{name}", lit(0)) for name in amounts
        }
        joined = with_local_totals.join(
            self._carried_into_blocks(amounts), join_condition, "left"
        )
        return joined.withColumns(totals).drop("__carried", _BLOCK)

    def with_previous(self, name: str, value: Column) -> DataFrame:
        """Add ``value`` from the previous row in the group (lag), or null for the first row."""
        return self._with_neighbour(name, value, offset=1)

    def with_next(self, name: str, value: Column) -> DataFrame:
        """Add ``value`` from the next row in the group (lead), or null for the last row."""
        return self._with_neighbour(name, value, offset=-1)

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.group, _BLOCK).orderBy(*self.order)

    def _carried_into_blocks(self, amounts: Mapping[str, Column]) -> DataFrame:
        """Return the totals of all preceding blocks for each block except the first in its group."""
        block_totals = self.rows.groupBy(*self.group, _BLOCK).agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        group_window = Window.partitionBy(*self.group).orderBy(_BLOCK)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_sums = block_totals.withColumns(
            {name: F.sum(name).over(preceding_window) for name in amounts}
        )
        return prefix_sums.dropna(how="all", subset=list(amounts)).selectExpr(
            "struct(*) AS __carried"
        )

    def _with_neighbour(self, name: str, value: Column, offset: int) -> DataFrame:
        """Add a lag/lead column. Only each block's first and last rows need the group-wide window."""
        block_window = self._within_block()
        lagged = self.rows.withColumn(
            "__own", struct(value.alias("value"))
        ).withColumns(
            {
                "__near": lag("__own", offset).over(block_window),
                "__opposite": lead(lit(True), offset).over(block_window),
            }
        )
        is_boundary = isnull("__near") | isnull("__opposite")
        cross_block_lag = lag("__own", offset).over(
            Window.partitionBy(*self.group).orderBy(*self.order)
        )
        boundary_rows = lagged.where(is_boundary).withColumn(
            "__near", coalesce("__near", cross_block_lag)
        )
        result = (
            lagged.where(~is_boundary)
            .unionByName(boundary_rows)
            .withColumn(name, col("__near.value"))
        )
        return result.drop("__own", "__near", "__opposite", _BLOCK)
