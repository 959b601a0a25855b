"""Target tables stored as plain Parquet, with one namespace per tenant.

::

    <root>/tenant=<name>/<table>/<load id>/*.parquet    immutable data files
    <root>/tenant=<name>/<table>/_versions/<n>.json     manifest of version n (schema and paths)
    <root>/_staging-<id>/                               a load in progress
    <root>/_catalog_prefix                              present once catalog views are enabled

Overwriting a Parquet folder deletes the old table before the new one is complete. Instead, a load
adds files and then lists them in a new manifest, so readers see either the old or the new version.
One writer per table is assumed. Superseded files are listed for a retention job, never deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlift.filesystem import FileSystem
from ledgerlift.operators.joins import union_all
from ledgerlift.session import empty_table, scratch_path
from ledgerlift.sinks.staging import StagingArea
from ledgerlift.sinks.views import namespace_name, publish_view

_NAMESPACE_PREFIX = "tenant="
_STAGING_PREFIX = "_staging-"
_VERSIONS = "_versions"
_CATALOG_PREFIX = "_catalog_prefix"

# Expressions for ``Warehouse.scan``: a row's file path relative to its target, and the tenant parsed from the full path.
FILE = "__file"
FILE_EXPR = f"substring_index(_metadata.file_path, '/', -2) AS {FILE}"
TENANT_EXPR = "url_decode(url_decode(split_part(split_part(_metadata.file_path, '/', -4), '=', 2)))"


@dataclass(frozen=True)
class Target:
    """A snapshot of one tenant's table. Version 0 means the table does not exist yet.

    ``paths`` are relative to ``folder`` and refer to load folders or individual data files.
    """

    tenant: str
    folder: str
    version: int = 0
    schema: StructType | None = None
    paths: tuple[str, ...] = ()

    @property
    def loads(self) -> set[str]:
        """The IDs of the loads that have files in this version."""
        return {path.partition("/")[0] for path in self.paths}

    @property
    def table(self) -> str:
        return unquote(self.folder.rpartition("/")[2])

    def only(self, files: Iterable[str]) -> Target:
        """Return a copy of the target limited to the given files."""
        return replace(self, paths=tuple(sorted(files)))


@dataclass(frozen=True)
class TableChange:
    """A pending version of a target, made up of the ``kept`` paths and the ``staged`` folders.

    ``followers`` are dependent changes to other tables, committed only after this one.
    """

    target: Target
    schema: StructType
    kept: tuple[str, ...]
    staged: tuple[str, ...]
    matched_keys: int = 0
    changed_keys: int = 0
    deleted_rows: int = 0
    followers: tuple[TableChange, ...] = ()


def group_by_schema(targets: Iterable[Target]) -> dict[StructType, list[Target]]:
    """Group targets by schema so that each group can be read and written together."""
    groups = defaultdict(list)
    for target in targets:
        groups[target.schema].append(target)
    return groups


class Warehouse:
    """Versioned tables under ``root``, which defaults to a new path in the session's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark, "warehouse")
        self._files = FileSystem(spark, self.root)

    def tenants(self, table: str | None = None) -> list[str]:
        """List the tenants that have a namespace, optionally only those that have ``table``."""
        tenants = [
            unquote(name.removeprefix(_NAMESPACE_PREFIX))
            for name in self._files.names(self.root)
            if name.startswith(_NAMESPACE_PREFIX)
        ]
        return [
            name
            for name in tenants
            if table is None or self.target(name, table).version
        ]

    def tables(self, tenant: str) -> list[str]:
        """List the tables in a tenant's namespace."""
        names = map(unquote, self._files.names(self._namespace(tenant)))
        return [name for name in names if self.target(tenant, name).version]

    def target(self, tenant: str, table: str) -> Target:
        """Return the latest version of a tenant's table."""
        if not table.strip("."):
            raise ValueError(f"{table!r} is not a table name")
        folder = f"{self._namespace(tenant)}/{quote(table, safe='')}"
        manifest_files = self._versions(folder)
        if not manifest_files:
            return Target(tenant, folder)
        manifest = json.loads(
            self._files.read_text(f"{folder}/{_VERSIONS}/{manifest_files[-1]}")
        )
        schema = StructType.fromJson(manifest["schema"])
        return Target(
            tenant, folder, manifest["version"], schema, tuple(manifest["paths"])
        )

    def read(
        self,
        table: str,
        tenants: Iterable[str] | None = None,
        if_absent: StructType | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table for the given tenants (default: all). Later loads don't affect it.

        If no tenant has the table, return an empty DataFrame with the ``if_absent`` schema, or raise
        ``LookupError`` if none is given.
        """
        selected_tenants = self.tenants() if tenants is None else sorted(set(tenants))
        targets = [
            target
            for name in selected_tenants
            if (target := self.target(name, table)).version
        ]
        if targets:
            return self.scan(targets)
        if if_absent is None:
            raise LookupError(f"no table {table!r} in {self.root}")
        return empty_table(self.spark, if_absent)

    def scan(
        self, targets: Iterable[Target], select_exprs: Iterable[str] = ("*",)
    ) -> DataFrame:
        """Select SQL expressions from existing targets, using one scan per distinct schema."""
        scans = []
        for schema, group in group_by_schema(targets).items():
            paths = [
                f"{target.folder}/{path}" for target in group for path in target.paths
            ]
            scans.append(
                self.spark.read.schema(schema).parquet(*paths).selectExpr(*select_exprs)
            )
        return union_all(scans)

    def data_files(self, target: Target) -> list[str]:
        """List the target's data files, expanding load folders into individual files."""
        return [file for path in target.paths for file in self._files_at(target, path)]

    def paths_without(self, target: Target, files: Collection[str]) -> tuple[str, ...]:
        """Return the target's paths excluding ``files``. Unaffected load folders are not expanded."""
        affected_loads = target.only(files).loads
        unaffected_paths = [
            path
            for path in target.paths
            if path not in files and path not in affected_loads
        ]
        affected_target = target.only(
            path for path in target.paths if path in affected_loads
        )
        return (
            *unaffected_paths,
            *(file for file in self.data_files(affected_target) if file not in files),
        )

    def superseded_files(self, tenant: str, table: str) -> list[str]:
        """List data and manifest files unused by the latest version. Call only while no load is running."""
        target = self.target(tenant, table)
        loads = [name for name in self._files.names(target.folder) if name != _VERSIONS]
        stored_files = {file for load in loads for file in self._files_at(target, load)}
        unused_files = sorted(stored_files - set(self.data_files(target)))
        old_manifests = self._versions(target.folder)[:-1]
        unused_files += [f"{_VERSIONS}/{name}" for name in old_manifests]
        return [f"{target.folder}/{file}" for file in unused_files]

    def staging_folders(self) -> list[str]:
        """List the staging folders. If no load is running, they were orphaned by a machine failure."""
        names = self._files.names(self.root)
        return [
            f"{self.root}/{name}" for name in names if name.startswith(_STAGING_PREFIX)
        ]

    @contextmanager
    def staging(self) -> Iterator[StagingArea]:
        """Yield a dedicated staging area for one load, deleted on both success and failure."""
        with self._files.temporary_folder(f"{self.root}/{_STAGING_PREFIX}") as folder:
            yield StagingArea(self.spark, self._files, folder)

    def expose(self, prefix: str) -> None:
        """Register every table as the view ``<prefix>_<tenant>.<table>`` in the session's catalog.

        The prefix is persisted in the warehouse, so every later load refreshes its table's view.
        """
        if not re.fullmatch("[a-z][a-z0-9]*", prefix):
            raise ValueError(
                "a catalog prefix is made of lower-case letters and digits"
            )
        if self._catalog_prefix() is None:
            self._files.write_text(f"{self.root}/{_CATALOG_PREFIX}", prefix)
        elif self._catalog_prefix() != prefix:
            raise ValueError(
                f"the tables already have the prefix {self._catalog_prefix()!r}"
            )
        for tenant in self.tenants():
            for table in self.tables(tenant):
                self._name_in_catalog(self.target(tenant, table))

    def require_writable(self, target: Target) -> None:
        """Raise if the folders a commit needs are not writable. The check leaves no files behind."""
        table_folders = (f"{target.folder}/{_VERSIONS}", target.folder)
        folders_to_check = (
            table_folders
            if self._files.exists(target.folder)
            else [self._namespace(target.tenant)]
        )
        for folder in filter(self._files.exists, folders_to_check):
            with self._files.temporary_folder(f"{folder}/_probe-"):
                pass

    def commit(self, change: TableChange, staging: StagingArea) -> None:
        """Commit a change as a new table version, creating the namespace and table if needed.

        The commit point is the manifest rename, which fails if another load committed that version first.
        """
        target, paths = change.target, list(change.kept)
        is_unchanged = (change.schema, change.kept) == (target.schema, target.paths)
        if target.version and is_unchanged and not change.staged:
            return
        self._files.make_folder(f"{target.folder}/{_VERSIONS}")
        for folder in change.staged:
            paths.append(uuid.uuid4().hex)
            self._files.move(folder, f"{target.folder}/{paths[-1]}")

        version = target.version + 1
        temp_path = staging.new_path()
        manifest = {
            "version": version,
            "schema": change.schema.jsonValue(),
            "paths": paths,
        }
        self._files.write_text(temp_path, json.dumps(manifest))
        self._files.move(temp_path, f"{target.folder}/{_VERSIONS}/{version:012d}.json")
        for dependent_change in change.followers:
            self.commit(dependent_change, staging)
        self._name_in_catalog(replace(target, schema=change.schema, paths=tuple(paths)))

    def revert(self, change: TableChange, staging: StagingArea) -> None:
        """Roll back ``change`` and its dependent changes by recommitting each target's previous contents."""
        for applied in (*change.followers, change):
            previous = applied.target
            current = self.target(applied.target.tenant, applied.target.table)
            self.commit(
                TableChange(
                    current, previous.schema or applied.schema, previous.paths, ()
                ),
                staging,
            )

    def _catalog_prefix(self) -> str | None:
        path = f"{self.root}/{_CATALOG_PREFIX}"
        return self._files.read_text(path) if self._files.exists(path) else None

    def _name_in_catalog(self, target: Target) -> None:
        if prefix := self._catalog_prefix():
            view_identifier = namespace_name(prefix, target.tenant), target.table
            publish_view(
                self.spark, *view_identifier, target.schema, target.folder, target.paths
            )

    def _versions(self, folder: str) -> list[str]:
        return [
            name
            for name in self._files.names(f"{folder}/{_VERSIONS}")
            if name.endswith(".json")
        ]

    def _namespace(self, tenant: str) -> str:
        return f"{self.root}/{_NAMESPACE_PREFIX}{quote(tenant, safe='')}"

    def _files_at(self, target: Target, path: str) -> list[str]:
        if path.endswith(".parquet"):
            return [path]
        names = self._files.names(f"{target.folder}/{path}")
        return [f"{path}/{name}" for name in names if name.endswith(".parquet")]
