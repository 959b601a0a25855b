"""Helpers for running vectorised code in Spark tasks on bounded-size chunks of text."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlift.filesystem import FileSystem
from ledgerlift.llm.ragged import run_starts
from ledgerlift.session import session_path

Columns = Mapping[str, object]

CHUNK_BYTES = 4 * 2**20

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip file so executors can import it without installing it."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = session_path(spark, f"{package_dir.name}-{uuid.uuid4().hex}.zip")
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(FileSystem(spark, path).qualified(path))
    _contexts_with_library.add(spark.sparkContext)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the Unicode replacement character."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def select_id_and_text(
    rows: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Select only the id and sanitized text to avoid name collisions with an operator's columns."""
    return rows.select(
        col(id_column).cast("bigint").alias(id_column), sanitize_text(text)
    )


def estimate_row_bytes() -> Column:
    """Estimate a row's size in bytes, including a fixed overhead so that empty texts count."""
    row_overhead = 32
    return octet_length("text").cast("bigint") + row_overhead


def estimate_partition_count(texts: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions are needed for each to hold about ``partition_bytes``."""
    total_bytes = texts.agg(F.sum(estimate_row_bytes())).first()[0]
    return (total_bytes or 0) // partition_bytes + 1


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each exceeding ``chunk_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    starts = run_starts((sizes.cumsum(dtype="int64") - sizes) // chunk_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release unused memory to the operating system on entry and exit.

    Spark reuses Python workers. Arrow and NumPy have separate allocators that each retain their
    peak allocation, so a worker would otherwise grow to the combined peaks of unrelated jobs.
    """

    def release() -> None:
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    release()
    try:
        yield
    finally:
        release()


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``function`` to chunks of rows, sized by the byte length of the ``text`` column."""
    arrow_schema = _prepare_arrow_task(rows, schema)

    def process_partition(batches):
        with releasing_memory():
            for batch in batches:
                for chunk in iter_chunk_slices(batch["text"], chunk_bytes):
                    yield from _table(function(batch[chunk]), arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, schema)


def map_rows(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``function`` to one row at a time. Intended for rows that contain large arrays."""
    arrow_schema = _prepare_arrow_task(rows, schema)

    def process_partition(batches):
        with releasing_memory():
            for batch in batches:
                for row in range(batch.num_rows):
                    yield from _table(
                        function(batch.slice(row, 1)), arrow_schema
                    ).to_batches()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_task(rows, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: _table(function(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``function``. Group sizes must be bounded."""
    arrow_schema = _prepare_arrow_task(left, schema)
    cogroups = left.groupBy(key).cogroup(right.toDF(*right.columns).groupBy(key))
    return cogroups.applyInArrow(
        lambda lhs, rhs: _table(function(lhs, rhs), arrow_schema), schema
    )


def _prepare_arrow_task(rows: DataFrame, schema: str) -> pa.Schema:
    ship_library(rows.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    return pa.table(
        {name: columns[name] for name in arrow_schema.names}, schema=arrow_schema
    )
