"""Mark rows of stored or staged files by position, so that unmarked rows need no shuffle."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlift.operators.id_sets import ID_COUNT, IdSet, pack_ids
from ledgerlift.sinks.staging import StagingArea
from ledgerlift.sinks.warehouse import FILE, FILE_EXPR

# Scan expressions for a row's position: its file and row index. Files are immutable, so positions are stable.
ROW_INDEX = "__row_no"
POSITION_COLUMNS = (FILE_EXPR, f"_metadata.row_index AS {ROW_INDEX}")
ALL_COLUMNS_WITH_POSITION = ("*", *POSITION_COLUMNS)


@dataclass
class MatchStats:
    """The number of matched rows or keys in one target, and the files that contain them."""

    count: int = 0
    files: set[str] = field(default_factory=set)

    def add(self, file: str, count: int) -> None:
        self.files.add(file)
        self.count += count


def mark_rows(df: DataFrame, kind: str) -> DataFrame:
    """Select each row's tenant and position columns and tag them with ``kind``, as input for ``RowMarks``."""
    return df.select("tenant", lit(kind).alias("kind"), FILE, ROW_INDEX)


def drop_position_columns(df: DataFrame) -> DataFrame:
    return df.drop(FILE, ROW_INDEX)


class RowMarks:
    """Materialized (tenant, kind, FILE, ROW_INDEX) marks. Only file names and counts reach the driver."""

    def __init__(self, positions_df: DataFrame, staging: StagingArea):
        group_cols = ("tenant", "kind", FILE)
        self._packed = staging.store(pack_ids(positions_df, group_cols, ROW_INDEX))
        self._hits = defaultdict(lambda: defaultdict(MatchStats))
        self._blocks = Counter()
        counts_df = self._packed.groupBy(*group_cols).agg(F.sum(ID_COUNT), F.count("*"))
        for tenant, kind, file, row_count, block_count in counts_df.collect():
            self._hits[kind][tenant].add(file, row_count)
            self._blocks[kind] += block_count

    def hits(self, kind: str) -> defaultdict[str, MatchStats]:
        """Return per-tenant match stats for the rows marked as ``kind``."""
        return self._hits[kind]

    def keep(self, df: DataFrame, kind: str) -> DataFrame:
        """Keep only the rows marked as ``kind``. ``df`` must include POSITION_COLUMNS."""
        return self._of_kind(kind).keep(df, ROW_INDEX)

    def remove(self, df: DataFrame, kind: str) -> DataFrame:
        """Filter out the rows marked as ``kind``. ``df`` must include POSITION_COLUMNS."""
        return self._of_kind(kind).remove(df, ROW_INDEX)

    def _of_kind(self, kind: str) -> IdSet:
        return IdSet(
            self._packed.where(col("kind") == kind),
            ("tenant", FILE),
            self._blocks[kind],
        )
