"""Spark session setup and helpers for shared scratch space and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlift.filesystem import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions in user-supplied SQL too, at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One run generates more classes than the default codegen cache holds, and streams reuse them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A load stages one folder per tenant and database. A few dozen are faster to list on the driver than in a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Streaming queries run in a cloned session, where an isolated class loader would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the full plan description after every stage, even if it is never read.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of each column expression takes several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Stack of previous values per session and config key. Contexts in different threads may exit in any order.
_saved_settings: dict[tuple[SparkSession, str], list[str]] = {}
_settings_lock = threading.Lock()


def build_session(app_name: str = "ledgerlift") -> SparkSession:
    """Get or create a session tuned for the jobs. Master, memory and partitions come from the cluster config."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config, restoring it when the last context that overrides it exits."""
    with _settings_lock:
        _saved_settings.setdefault((spark, name), []).append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(name, _saved_settings[spark, name].pop())
            if not _saved_settings[spark, name]:
                del _saved_settings[spark, name]


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlift-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def session_path(spark: SparkSession, name: str) -> str:
    """Return a new path in the shared directory for session-scoped data."""
    root = get_shared_dir(spark)
    return f"{FileSystem(spark, root).session_folder(f'{root}/session-')}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to session-scoped shared storage and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = session_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settings_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a DataFrame of job settings for joins. Spark knows its exact size and needs no job to read it."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return empty_table(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from joins and unions."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select().limit(0).to(struct_type.toNullable())


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply a blocking ``action`` to the items in a thread pool, so that their jobs share the cluster."""
    if len(items) <= 1:
        return [action(item) for item in items]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def is_cancellation(error: Exception) -> bool:
    """Return whether the error comes from a cancelled Spark job, which must not be retried."""
    return "[SPARK_JOB_CANCELLED]" in str(error)
