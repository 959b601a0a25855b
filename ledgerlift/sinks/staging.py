"""Staging: a load is fully written before any target table is modified."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, pmod, split, when, xxhash64
from pyspark.sql.types import StructType, TimestampNTZType

from ledgerlift.filesystem import FileSystem
from ledgerlift.functions.dates import truncate_to_month
from ledgerlift.functions.names import quoted
from ledgerlift.session import session_setting

# Partition folders are named x<tenant in hex>-<volatile flag>-<batch in hex>-<label>. The x prefix keeps
# an empty tenant name valid.
_FOLDER = "__folder"
_FOLDER_PREFIX = f"{_FOLDER}=x"

# Expression for ``StagedFiles.ready_for`` that decodes a row's batch as a string.
BATCH_EXPR = f"string(unhex(split_part({_FOLDER}, '-', 3)))"

_SPREAD = 16

# Rows are about 15x larger in memory than in Parquet. A task can sort a partition of this size without spilling.
_COPY_PARTITION_SIZE_CONF = ("spark.sql.files.maxPartitionBytes", "16m")


@dataclass(frozen=True)
class FileLayout:
    """Partitioning, clustering and sort order of the written files.

    ``owner`` is the tenant column. ``label`` is a short, low-cardinality string column encoded in
    the partition folder names. Neither has to be part of the stored schema.
    ``order`` lists the sort columns, which enable data skipping for key range scans.
    ``volatile`` is a SQL predicate for rows that most upserts change. They are written to separate
    files so that updating them does not rewrite the other rows.
    Unless ``clustered`` is set, a partition is a single file until it is large enough for Spark to split.
    ``batch`` is an additional column to partition by, also encoded in the folder names.
    ``arranged`` skips the rebalance for input that is already clustered into suitably sized tasks.
    """

    owner: str = "tenant"
    label: str | None = None
    order: Sequence[str] = ()
    volatile: str | None = None
    clustered: bool = True
    batch: str | None = None
    arranged: bool = False


@dataclass(frozen=True)
class StagedFiles:
    """A load's staged files and the names of each tenant's publishable partition folders."""

    path: str
    files: DataFrame
    folders: dict[str, list[str]]

    def labelled(self, label_col: str) -> DataFrame:
        """Return all rows, including those excluded from publishing, with their label in ``label_col``."""
        return self.files.withColumn(label_col, split(_FOLDER, "-", 4)[3]).drop(_FOLDER)

    def folders_of(self, tenant: str) -> tuple[str, ...]:
        return tuple(
            f"{self.path}/{_FOLDER}={name}" for name in self.folders.get(tenant, ())
        )

    def ready_for(
        self, tenants: Iterable[str], select_exprs: Iterable[str] = ("*",)
    ) -> DataFrame:
        """Select SQL expressions from the given tenants' publishable partitions."""
        folder_names = [
            name for tenant in tenants for name in self.folders.get(tenant, ())
        ]
        return (
            self.files.where(col(_FOLDER).isin(folder_names))
            .selectExpr(*select_exprs)
            .drop(_FOLDER)
        )

    def holding(self, files: Iterable[str]) -> StagedFiles:
        """Return a copy limited to the publishable partitions containing any of ``files``, given as folder/name."""
        selected_folders = {file.partition("/")[0].partition("=")[2] for file in files}
        folders = {
            tenant: sorted(selected_folders.intersection(names))
            for tenant, names in self.folders.items()
        }
        return replace(self, folders=folders)


class StagingArea:
    """A folder for the files of in-progress loads, created and deleted by ``Warehouse.staging``."""

    def __init__(self, spark: SparkSession, files: FileSystem, folder: str):
        self._spark = spark
        self._files = files
        self._folder = folder

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for reuse by later steps of the load."""
        path = self.new_path()
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def write(
        self,
        rows: DataFrame,
        schema: StructType,
        layout: FileLayout = FileLayout(),
        exclude_condition: Column | None = None,
        copied: Sequence[DataFrame] = (),
    ) -> StagedFiles:
        """Write files that match ``schema`` exactly and can be published without a rewrite.

        Rows matching ``exclude_condition`` are staged but not assigned to a tenant. Rebalancing splits
        large tenants or clusters across tasks and coalesces small ones. ``copied`` holds additional
        rows from files that are already clustered, which are written without a shuffle.
        """
        tenant_expr = f"coalesce({layout.owner}, raise_error('every published row needs a tenant'))"
        tenant_prefix = expr(f"'x' || hex({tenant_expr})")
        if exclude_condition is not None:
            tenant_prefix = when(exclude_condition, "none").otherwise(tenant_prefix)
        is_volatile = expr(f"({layout.volatile or 'false'}) IS TRUE")
        batch = expr(
            f"coalesce(hex(string({quoted(layout.batch) if layout.batch else 'NULL'})), 'none')"
        )
        label = layout.label or lit("")
        partition_col = concat_ws(
            "-", tenant_prefix, is_volatile.cast("int"), batch, label
        ).alias(_FOLDER)
        cluster_key = when(
            ~is_volatile & lit(layout.clustered), _clustering_key(schema)
        )

        def prepare_for_write(df: DataFrame) -> DataFrame:
            existing_cols = set(df.columns)
            missing_cols = {
                f.name: lit(None).cast(f.dataType)
                for f in schema
                if f.name not in existing_cols
            }
            columns = [
                *map(quoted, schema.names),
                partition_col,
                cluster_key.alias("__cluster"),
            ]
            return df.withColumns(missing_cols).select(columns)

        output_df = (
            prepare_for_write(rows)
            if layout.arranged
            else prepare_for_write(rows).hint("rebalance", _FOLDER, "__cluster")
        )
        for copied_df in copied:
            output_df = output_df.union(prepare_for_write(copied_df))
        sorted_df = output_df.drop("__cluster").sortWithinPartitions(
            _FOLDER, *map(quoted, layout.order)
        )
        path = self.new_path()
        with (
            session_setting(self._spark, *_COPY_PARTITION_SIZE_CONF)
            if copied
            else nullcontext()
        ):
            sorted_df.write.partitionBy(_FOLDER).parquet(path)

        folders = defaultdict(list)
        for name in self._files.names(path):
            if name.startswith(_FOLDER_PREFIX):
                tenant = bytes.fromhex(
                    name.removeprefix(_FOLDER_PREFIX).partition("-")[0]
                ).decode()
                folders[tenant].append(name.partition("=")[2])
        return StagedFiles(
            path, self._spark.read.schema(sorted_df.schema).parquet(path), dict(folders)
        )

    def substitute(
        self, staged: StagedFiles, old: StagedFiles, new: StagedFiles
    ) -> StagedFiles:
        """Return a copy of ``staged`` with the partitions in ``old`` replaced by those in ``new``.

        The new folders are moved under ``staged.path``. ``staged`` still reads its original files.
        """
        folders = defaultdict(list)
        for tenant, names in staged.folders.items():
            for name in sorted(set(names).difference(old.folders.get(tenant, ()))):
                folders[tenant].append(name)
        suffix = uuid.uuid4().hex
        for tenant, names in new.folders.items():
            for name in names:
                self._files.move(
                    f"{new.path}/{_FOLDER}={name}",
                    f"{staged.path}/{_FOLDER}={name}{suffix}",
                )
                folders[tenant].append(name + suffix)
        staged_df = self._spark.read.schema(staged.files.schema).parquet(staged.path)
        return StagedFiles(staged.path, staged_df, dict(folders))


def _clustering_key(schema: StructType) -> Column:
    """Return the expression used to cluster a tenant's rows into files.

    Uses the month of the first timestamp_ntz column, so that upserts of recent rows touch few files.
    Tables without such a column are hash-bucketed just to parallelize the write.
    """
    timestamp_cols = [
        field.name for field in schema if field.dataType == TimestampNTZType()
    ]
    if timestamp_cols:
        return truncate_to_month(quoted(timestamp_cols[0]))
    return pmod(xxhash64(*map(quoted, schema.names)), _SPREAD)
