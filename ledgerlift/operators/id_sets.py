"""Bitmap-based semi and anti joins on integer ids that avoid shuffling the filtered rows.

Ids and row numbers are usually dense, so at one bit each, hundreds of millions can be broadcast.
Sparse ids fall back to a regular shuffle join with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, broadcast, expr, isnotnull, shiftright

from ledgerlift.functions.names import quoted

# A block covers 4096 ids in at most 64 bitmap words, or about 700 bytes including its key.
MAX_BROADCAST_BLOCKS = 50_000

BLOCK = "__block"
BITMAP_WORDS = "__words"
ID_COUNT = "__id_count"


def pack_ids(df: DataFrame, group_columns: Sequence[str], column: str) -> DataFrame:
    """Pack the ids in ``column`` into one bitmap row per group and block, with their count in ID_COUNT."""
    quoted_id = quoted(column)
    quoted_keys = list(map(quoted, group_columns))
    bitmap_words = (
        df.where(isnotnull(quoted_id))
        .groupBy(*quoted_keys, shiftright(quoted_id, 6).alias("__word"))
        .agg(expr(f"bit_or(shiftleft(1L, int({quoted_id} & 63))) AS __bits"))
    )
    return bitmap_words.groupBy(*quoted_keys, shiftright("__word", 6).alias(BLOCK)).agg(
        expr(
            "map_from_entries(collect_list(struct(tinyint(__word & 63), __bits)))"
        ).alias(BITMAP_WORDS),
        F.sum(bit_count("__bits")).alias(ID_COUNT),
    )


def block_index(column: str) -> Column:
    """Return the index of the block that covers an id."""
    return shiftright(quoted(column), 12)


def is_in_block(column: str) -> Column:
    """Check whether an id's bit is set in BITMAP_WORDS. The row must already be joined to its block."""
    quoted_id = quoted(column)
    word_expr = (
        f"try_element_at({BITMAP_WORDS}, tinyint(shiftright({quoted_id}, 6) & 63))"
    )
    return expr(f"(getbit({word_expr}, int({quoted_id} & 63)) = 1) IS TRUE")


@dataclass(frozen=True)
class IdSet:
    """Materialized output of ``pack_ids`` (one row per group and block) and its row count."""

    packed: DataFrame
    group: Sequence[str]
    blocks: int

    @property
    def is_small(self) -> bool:
        return self.blocks <= MAX_BROADCAST_BLOCKS

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose group and id are in the set (semi join)."""
        return self._filter(df, column, is_in_block(column))

    def remove(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows not in the set (anti join), including those with a null group or id."""
        return self._filter(df, column, ~is_in_block(column)) if self.blocks else df

    def _filter(self, df: DataFrame, column: str, predicate: Column) -> DataFrame:
        join_keys = [*self.group, BLOCK]
        blocks = self.packed.select(*map(quoted, join_keys), BITMAP_WORDS)
        return (
            df.withColumn(BLOCK, block_index(column))
            .join(broadcast(blocks) if self.is_small else blocks, join_keys, "left")
            .where(predicate)
            .select(*map(quoted, df.columns))
        )
