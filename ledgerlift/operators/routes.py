"""Co-partition parent and child rows directly into the tasks that write them.

Joining by key and then clustering for output shuffles every child row twice, the second time with
all its parent's columns. A broadcast index of parent ids lets one shuffle serve both the join and
the write.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, lit, size

from ledgerlift.operators.id_sets import (
    BLOCK,
    ID_COUNT,
    BITMAP_WORDS,
    block_index,
    is_in_block,
    pack_ids,
)
from ledgerlift.session import settings_table

# A task can join and sort this many rows without spilling, so the task count scales with row count.
ROWS_PER_TASK = 250_000

# A cell is one block of ids within one cluster. It is never split across tasks.
MAX_CELL_ROWS = 1_000_000
MAX_DIRECTORY_BYTES = 32 * 1024 * 1024

_CLUSTER = "__cluster_no"
_TASK = "__task"
_ROWS = "__rows"
_CELL_KEY = ["db_id", _CLUSTER, BLOCK]

# Joins between routed rows must include these columns in the join key to avoid another shuffle.
ROUTE_COLUMNS = (_CLUSTER, _TASK)


@dataclass(frozen=True)
class PartitionRoutes:
    """Mapping of cells to tasks. Each task handles adjacent clusters from a single database.

    Parents are keyed by ``db_id`` and ``id``; children reference them by the foreign key ``refag``.
    """

    cells: DataFrame
    cluster: Column
    tasks: int

    def send_parents(self, parents: DataFrame) -> DataFrame:
        """Repartition parent rows by their assigned task, adding ``ROUTE_COLUMNS``."""
        with_cell_key = parents.withColumns(
            {_CLUSTER: self.cluster, BLOCK: block_index("id")}
        )
        return self._sent(
            with_cell_key.join(broadcast(self.cells.drop(BITMAP_WORDS)), _CELL_KEY)
        )

    def send_children(self, children: DataFrame) -> DataFrame:
        """Co-partition child rows with their parents, adding ``ROUTE_COLUMNS`` and dropping orphans."""
        return self._sent(_join_to_cells(children, self.cells))

    def _sent(self, rows: DataFrame) -> DataFrame:
        return rows.drop(BLOCK, BITMAP_WORDS).repartitionById(self.tasks, _TASK)


def plan_routes(
    parents: DataFrame,
    children: DataFrame,
    cluster: Column,
    materialize: Callable[[DataFrame], DataFrame],
) -> PartitionRoutes | None:
    """Assign cells to tasks in order of ``cluster``, an integer expression over the parent rows.

    Return None if there are no parent ids, if the ids are too sparse to broadcast, or if the
    children are so skewed that they need a regular join, whose partitions Spark can split.
    """
    cluster = coalesce(cluster, lit(0))
    id_bitmaps = materialize(
        pack_ids(parents.withColumn(_CLUSTER, cluster), ["db_id", _CLUSTER], "id")
    )
    # Estimate the in-memory size: 9 bytes per bitmap word plus about 100 bytes of overhead per cell.
    [estimated_bytes] = id_bitmaps.select(F.sum(9 * size(BITMAP_WORDS) + 100)).first()
    if estimated_bytes is None or estimated_bytes > MAX_DIRECTORY_BYTES:
        return None

    cells = materialize(_assign_cell_tasks(id_bitmaps, children))
    db_stats = cells.groupBy("db_id").agg(F.max(_TASK) + 1, F.max(_ROWS)).collect()
    db_ids, task_counts, max_cell_sizes = zip(*db_stats, strict=True)
    if max(max_cell_sizes) > MAX_CELL_ROWS:
        return None
    first_task_ids = zip(db_ids, accumulate(task_counts[:-1], initial=0), strict=True)
    offsets = settings_table(
        parents.sparkSession, first_task_ids, "db_id bigint, __first int"
    )
    assignments = cells.join(broadcast(offsets), "db_id").withColumn(
        _TASK, col(_TASK) + col("__first")
    )
    return PartitionRoutes(
        assignments.select(*_CELL_KEY, BITMAP_WORDS, _TASK), cluster, sum(task_counts)
    )


def _assign_cell_tasks(id_bitmaps: DataFrame, children: DataFrame) -> DataFrame:
    """Count each cell's parent and child rows and assign it a task index within its database."""
    child_counts = (
        _join_to_cells(children.select("db_id", "refag"), id_bitmaps)
        .groupBy(_CELL_KEY)
        .count()
    )
    row_count = col(ID_COUNT) + coalesce("count", lit(0))
    cells = id_bitmaps.join(broadcast(child_counts), _CELL_KEY, "left").withColumn(
        _ROWS, row_count
    )
    row_offset = F.sum(_ROWS).over(
        Window.partitionBy("db_id").orderBy(_CLUSTER, BLOCK)
    ) - col(_ROWS)
    return cells.select(
        *_CELL_KEY,
        BITMAP_WORDS,
        _ROWS,
        floor(row_offset / ROWS_PER_TASK).cast("int").alias(_TASK),
    )


def _join_to_cells(children: DataFrame, cells: DataFrame) -> DataFrame:
    candidates = children.withColumn(BLOCK, block_index("refag")).join(
        broadcast(cells), ["db_id", BLOCK]
    )
    return candidates.where(is_in_block("refag"))
