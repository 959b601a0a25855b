"""Temporary intermediate tables scoped to a single job."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.filesystem import FileSystem
from ledgerlift.session import session_setting, get_shared_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """Context manager that keeps a job's intermediate tables in shared storage and deletes them on exit.

    Shuffle files are not needed once a step's output is stored, so eager shuffle cleanup is enabled
    within the context. Use ``materialize`` for results that must outlive the context.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = get_shared_dir(spark)
        self._files = FileSystem(spark, self._root)
        self._folders: dict[str, ExitStack] = {}
        self._exit = ExitStack()

    def __enter__(self) -> ScratchSpace:
        self._exit.enter_context(
            session_setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true")
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._exit.close()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete any previous table of that name, which ``df`` may read from."""
        cleanup_stack = self._exit.enter_context(ExitStack())
        folder = cleanup_stack.enter_context(
            self._files.temporary_folder(f"{self._root}/{name}-")
        )
        df.write.parquet(f"{folder}/rows")
        self.release(name)
        self._folders[name] = cleanup_stack
        return self._spark.read.schema(df.schema).parquet(f"{folder}/rows")

    def release(self, name: str) -> None:
        """Delete a table that no downstream step reads."""
        if name in self._folders:
            self._folders.pop(name).close()
