"""Log ordering: oldest rotated file first, then by line number.

Timestamps are never used for ordering because they can tie or go backwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from ledgerlift.operators.ordered import OrderedGroups

LINE_KEY = ("install_id", "rotation", "line_no")

# Maximum number of an installation's consecutive lines sorted by one task, regardless of log size.
BLOCK_LINES = 16_384


def log_position() -> Column:
    """Return a sort key for a line's position within its installation's log."""
    return expr("struct(-bigint(rotation) AS recency, line_no)")


def in_log_order(lines: DataFrame, *group_columns: str) -> OrderedGroups:
    """Group lines by installation and any extra ``group_columns``, ordered by log position."""
    block = expr(
        f"struct(-bigint(rotation) AS recency, line_no DIV {BLOCK_LINES} AS part)"
    )
    order_by = [desc("rotation"), "line_no"]
    return OrderedGroups.by_position(
        lines, ["install_id", *group_columns], order_by, block
    )
