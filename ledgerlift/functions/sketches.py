"""Fixed-size sketches for approximate distinct counts, mergeable across tasks and groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnotnull, when, xxhash64

# 2^14 HyperLogLog registers: at most 16 kB per sketch and a standard error of 0.8 percent.
LOG2_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch does not support decimals and ignores empty strings.
    """
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), LOG2_REGISTERS)
