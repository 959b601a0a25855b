"""Join helpers that handle skewed keys.

A side is broadcast only after its size has been checked, here or by Spark. All other joins shuffle,
and these helpers structure them so that Spark can split a skewed key across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from ledgerlift.functions.names import quoted
from ledgerlift.session import materialize

MAX_BROADCAST_BYTES = 8 * 1024 * 1024


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a plain scan or settings table if its stored size is within the threshold.

    Many clusters disable automatic broadcast joins. A lookup would then shuffle a large table on a
    low-cardinality key.
    """
    return broadcast(table) if is_small(table) else table


def is_small(table: DataFrame) -> bool:
    """Return whether a plain scan or settings table is small enough to broadcast."""
    return estimated_bytes(table) <= MAX_BROADCAST_BYTES


def estimated_bytes(table: DataFrame) -> int:
    """Estimate the size of a scan or settings table from plan statistics, without running a job."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total stored size of a plan's input tables. Spark treats unknown sizes as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def left_join_children(
    parents: DataFrame, children: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return one row per child, plus one with null child columns for each unmatched parent.

    This is a left join built from an inner and an anti join. Spark never splits skewed partitions on
    the right side of a left join, so a parent with many children would be processed by one task.
    An inner join can be split on both sides.

    ``on`` is the parents' primary key and is never null. The explicit not-null filter lets both
    joins reuse the same shuffle.
    """
    keyed_parents = parents.where(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in on)
    )
    unmatched_parents = anti_join(keyed_parents, children, on)
    return keyed_parents.join(children, list(on)).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def anti_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other``, deduplicating its keys before the shuffle."""
    keys = other.select([quoted(name) for name in on]).distinct()
    return rows.join(keys, list(on), "left_anti")


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a table with one row per key, such as an aggregate of those rows.

    Spark's skew join optimization applies only if the join does not share its shuffles with an
    upstream or downstream aggregate or window on the same key. Adding one bit of the key's hash to
    the join key keeps those shuffles separate without changing the result.
    """
    hash_bit = F.hash(*map(quoted, on)) > 0
    left = rows.withColumn("__bit", hash_bit)
    right = summary.withColumn("__bit", hash_bit)
    return left.join(right, [*on, "__bit"], how).drop("__bit")


def join_small_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply ``join_summary`` to likely low-cardinality keys, where a shuffle would limit parallelism.

    The summary is materialized first, then broadcast if its stored size is within the threshold.
    """
    return join_summary(rows, broadcast_if_small(materialize(summary)), on, how)


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, using a balanced tree to keep planning fast with many inputs."""
    if len(tables) == 1:
        return tables[0]
    middle = len(tables) // 2
    left = union_all(tables[:middle])
    right = union_all(tables[middle:])
    return left.unionByName(right, allowMissingColumns=True)
