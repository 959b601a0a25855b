"""Subtotals at several grains in one table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, grouping_id, when


def subtotals(
    pre_aggregated: DataFrame,
    grains: Mapping[str, Sequence[str]],
    measures: Sequence[str],
) -> DataFrame:
    """Roll up additive ``measures`` to each named grain, identified by the ``grain`` column.

    Grouping sets duplicate every input row once per grain, so pre-aggregate the input to the finest
    grain. Columns outside a row's grain are null.
    """
    dimensions = list(
        dict.fromkeys(name for grain in grains.values() for name in grain)
    )

    def compute_grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in grain
        )

    grain_labels = [
        when(grouping_id() == compute_grouping_id(grain), name)
        for name, grain in grains.items()
    ]
    return pre_aggregated.groupingSets(
        [list(grain) for grain in grains.values()], *dimensions
    ).agg(
        coalesce(*grain_labels).alias("grain"),
        *(F.sum(name).alias(name) for name in measures),
    )
