"""Replace, append and upsert write strategies.

Each write processes all tenants in the same Spark jobs, distinguishing rows by their ``tenant``
column. Writes have two phases: ``prepare`` runs every step that can fail on bad data in the staging
area, and the subsequent commit only performs renames.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerlift.functions.dates import timestamp_ntz_literal
from ledgerlift.functions.names import quoted
from ledgerlift.operators.joins import estimated_bytes, scanned_bytes, anti_join
from ledgerlift.operators.merge import MergeRule, is_superseded, latest_per_key
from ledgerlift.session import map_concurrently, empty_table
from ledgerlift.sinks.marks import (
    POSITION_COLUMNS,
    ALL_COLUMNS_WITH_POSITION,
    MatchStats,
    RowMarks,
    mark_rows,
    drop_position_columns,
)
from ledgerlift.sinks.matches import (
    CHANGED,
    DELETED,
    MATCHED,
    OUTDATED,
    exceeds_shuffle_limit,
    find_matches,
    collect_match_stats,
    match_positions,
)
from ledgerlift.sinks.staging import BATCH_EXPR, FileLayout, StagedFiles, StagingArea
from ledgerlift.sinks.warehouse import TableChange, Target, Warehouse, group_by_schema

CHANGE_FEED_SUFFIX = "_changes"

# Batches from larger sources are staged first, so deduplicating across batches shuffles only keys.
MAX_BYTES_RANKED_AT_ONCE = 32 * 1024 * 1024

# Keys compress so well that partitions sized by shuffle bytes are too large for a task to sort.
STAGED_BYTES_RANKED_PER_TASK = 8 * 1024 * 1024

_SUPERSEDED = "superseded"


class SchemaMismatch(ValueError):
    """Raised when a load lacks a key column or is incompatible with the target schema."""


@dataclass(frozen=True)
class Load:
    """Rows to be written to ``table``.

    Each tenant in ``tenants`` gets a target even if it has no rows. ``helpers`` are auxiliary
    columns, such as those used for deduplication order or by ``layout``, and are not published.
    """

    table: str
    rows: DataFrame
    tenants: Sequence[str] = ()
    helpers: Sequence[str] = ()
    layout: FileLayout = FileLayout()

    @cached_property
    def schema(self) -> StructType:
        fields = [field for field in self.rows.schema if field.name not in self.helpers]
        return StructType(fields).toNullable()


@dataclass(frozen=True)
class PreparedLoad:
    """A load's staged files and the per-tenant changes that publish them."""

    staged: StagedFiles
    changes: list[TableChange]


@dataclass(frozen=True)
class Replace:
    """Overwrite the target's rows and schema. An empty load truncates the target."""

    def prepare(
        self, load: Load, warehouse: Warehouse, staging: StagingArea
    ) -> PreparedLoad:
        staged = staging.write(load.rows, load.schema, load.layout)
        changes = [
            TableChange(target, load.schema, (), staged.folders_of(target.tenant))
            for target in _resolve_targets(load, warehouse, staged)
        ]
        return PreparedLoad(staged, changes)


@dataclass(frozen=True)
class Append:
    """Append all rows, including duplicates. Existing files are neither read nor rewritten."""

    def prepare(
        self, load: Load, warehouse: Warehouse, staging: StagingArea
    ) -> PreparedLoad:
        staged = staging.write(load.rows, load.schema, load.layout)
        targets = [
            _resolve_target_schema(target, load)
            for target in _resolve_targets(load, warehouse, staged)
        ]
        wider_targets = [
            target for target in targets if _has_missing_columns(target, load, staged)
        ]
        restaged = _restage(
            wider_targets, lambda group: staged.ready_for(_tenant_names(group)), staging
        )
        changes = [
            TableChange(
                t,
                t.schema,
                t.paths,
                restaged.get(t.tenant, staged).folders_of(t.tenant),
            )
            for t in targets
        ]
        return PreparedLoad(staged, changes)


@dataclass(frozen=True)
class Upsert:
    """Deduplicate the load by key, then update matching rows and insert the rest.

    The cost scales with the actual changes: incoming rows identical to stored rows are skipped, and
    only files containing a changed row are rewritten. If no keys match, the staged files are
    appended as is.

    ``order``
        Columns that rank rows with the same key. The row with the highest values is kept.
    ``unique``
        Declares that keys are already unique, which avoids the deduplication shuffle.
    ``batch``
        A column that splits the load into batches. The result is the same as upserting them in
        ascending order. ``order`` and ``unique`` then apply within each batch.
    ``version``, ``insert_only``
        See ``MergeRule``. If a target lacks the version column, it is added and the existing rows
        are treated as older.
    ``surviving``
        The tenants and keys of all rows that still exist. If set, all other stored rows are deleted
        in the same commit.
    ``feed_time``
        If set, inserted and updated rows are also appended to the change feed ``<table>_changes``,
        with their old and new values and this timestamp.
    """

    key: tuple[str, ...]
    order: tuple[str, ...] = ()
    unique: bool = False
    batch: str | None = None
    version: str | None = None
    insert_only: tuple[str, ...] = ()
    surviving: DataFrame | None = None
    feed_time: datetime | None = None

    def prepare(
        self, load: Load, warehouse: Warehouse, staging: StagingArea
    ) -> PreparedLoad:
        require_key_columns(self.key, load.schema.names, load.table)
        rule, (extracted, staged) = self._rule, self._stage(load, staging)
        targets = [
            _resolve_target_schema(self._versioned(t, load), load)
            for t in _resolve_targets(load, warehouse, staged)
        ]
        existing_targets = [target for target in targets if target.paths]
        merge_cls = (
            _MergeByPosition
            if existing_targets
            and exceeds_shuffle_limit(warehouse.scan(existing_targets), staged.files)
            else _MergeByKey
        )
        merge = merge_cls(
            rule, warehouse, targets, staged, self._gone(targets, warehouse), staging
        )
        matched = merge.matched
        changed = merge.changed
        deleted = merge.deleted
        files_to_rewrite = {
            tenant: changed[tenant].files | deleted[tenant].files
            for tenant in _tenant_names(targets)
        }
        affected_targets = [
            t.only(files_to_rewrite[t.tenant])
            for t in targets
            if matched[t.tenant].count
            or files_to_rewrite[t.tenant]
            or _has_missing_columns(t, load, staged)
        ]
        layout = replace(load.layout, label=None, order=self.key, arranged=False)
        restaged = _restage(
            affected_targets, merge.rewritten, staging, layout, merge.copied
        )
        change_feeds = {}
        if self.feed_time and targets:
            change_feeds = self._feeds(
                replace(load, rows=merge.real_changes()), warehouse, staging
            )

        def build_change(target: Target) -> TableChange:
            tenant = target.tenant
            return TableChange(
                target,
                target.schema,
                kept=warehouse.paths_without(target, files_to_rewrite[tenant]),
                staged=restaged.get(tenant, staged).folders_of(tenant),
                matched_keys=matched[tenant].count,
                changed_keys=changed[tenant].count,
                deleted_rows=deleted[tenant].count,
                followers=change_feeds.get(tenant, ()),
            )

        return PreparedLoad(extracted, list(map(build_change, targets)))

    @property
    def _rule(self) -> MergeRule:
        return MergeRule(["tenant", *self.key], self.version, self.insert_only)

    def _stage(
        self, load: Load, staging: StagingArea
    ) -> tuple[StagedFiles, StagedFiles]:
        """Stage the load. Return the files for all batches and those whose ready rows are unique by key."""
        df = load.rows
        key = self._rule.key
        layout = replace(load.layout, order=self.key)
        if not self.unique:
            df = latest_per_key(
                df, [*key, self.batch] if self.batch else key, self.order
            )
            layout = replace(layout, arranged=False)
        if self.batch and (
            layout.arranged or scanned_bytes(df) > MAX_BYTES_RANKED_AT_ONCE
        ):
            staged = staging.write(df, load.schema, replace(layout, batch=self.batch))
            return staged, self._last_batches(
                replace(load, layout=layout), staged, staging
            )
        superseded = is_superseded(key, self.batch) if self.batch else None
        staged = staging.write(df, load.schema, layout, superseded)
        return staged, staged

    def _last_batches(
        self, load: Load, staged: StagedFiles, staging: StagingArea
    ) -> StagedFiles:
        """Deduplicate staged rows across batches, keeping the row from each key's latest batch.

        Only directories containing superseded rows are rewritten, so the last batch never is.
        """
        key = self._rule.key
        batch_type = load.rows.schema[self.batch].dataType.simpleString()
        columns = [
            *map(quoted, key),
            f"CAST({BATCH_EXPR} AS {batch_type}) AS __batch",
            *POSITION_COLUMNS,
        ]
        num_partitions = (
            1 + estimated_bytes(staged.files) // STAGED_BYTES_RANKED_PER_TASK
        )
        keys_df = staged.ready_for(staged.folders, columns).repartition(
            num_partitions, *map(quoted, key)
        )
        superseded_df = keys_df.withColumn(
            "__lost", is_superseded(key, "__batch")
        ).where("__lost")
        marks = RowMarks(mark_rows(superseded_df, _SUPERSEDED), staging)
        if not marks.hits(_SUPERSEDED):
            return staged
        affected_files = staged.holding(
            file for stats in marks.hits(_SUPERSEDED).values() for file in stats.files
        )
        latest_df = marks.remove(
            affected_files.ready_for(affected_files.folders, ALL_COLUMNS_WITH_POSITION),
            _SUPERSEDED,
        )
        empty_df = empty_table(latest_df.sparkSession, load.schema)
        rewritten_files = staging.write(
            empty_df, load.schema, replace(load.layout, label=None), copied=[latest_df]
        )
        return staging.substitute(staged, affected_files, rewritten_files)

    def _feeds(
        self, changes_load: Load, warehouse: Warehouse, staging: StagingArea
    ) -> dict[str, tuple[TableChange]]:
        feed_df = changes_load.rows.withColumn(
            "synced_at", timestamp_ntz_literal(self.feed_time)
        )
        feed = Append().prepare(
            Load(
                changes_load.table + CHANGE_FEED_SUFFIX, feed_df, changes_load.tenants
            ),
            warehouse,
            staging,
        )
        return {change.target.tenant: (change,) for change in feed.changes}

    def _gone(
        self, targets: Sequence[Target], warehouse: Warehouse
    ) -> DataFrame | None:
        """Return the keys and positions of stored rows to delete. Rows with a null key are never deleted."""
        if self.surviving is None or not targets:
            return None
        key = list(map(quoted, self._rule.key))
        stored_keys_df = warehouse.scan(targets, [*key, *POSITION_COLUMNS]).dropna()
        return anti_join(stored_keys_df, self.surviving, self._rule.key)

    def _versioned(self, target: Target, load: Load) -> Target:
        if (
            self.version is None
            or target.schema is None
            or self.version in target.schema.names
        ):
            return target
        return replace(
            target, schema=StructType([*target.schema, load.schema[self.version]])
        )


WriteStrategy = Replace | Append | Upsert


@dataclass
class _Merge:
    """An upsert's output rows and its per-tenant ``matched``, ``changed`` and ``deleted`` statistics.

    ``rewritten`` and ``copied`` take targets restricted to their affected files, and together return
    the rows that replace those files.
    """

    rule: MergeRule
    warehouse: Warehouse
    targets: Sequence[Target]
    staged: StagedFiles
    gone: DataFrame | None
    staging: StagingArea


class _MergeByKey(_Merge):
    """Merge by joining full rows, which requires the fewest Spark jobs."""

    def __init__(self, *args):
        super().__init__(*args)
        if self.gone is not None:
            self.gone = self.staging.store(self.gone)
        self.matched, self.changed = find_matches(
            self.warehouse, self.targets, self.staged, self.rule
        )
        self.deleted = (
            defaultdict(MatchStats)
            if self.gone is None
            else collect_match_stats(self.gone)
        )

    def rewritten(self, affected_targets: Sequence[Target]) -> DataFrame:
        existing_df = self.warehouse.scan(affected_targets)
        remaining_df = (
            existing_df
            if self.gone is None
            else anti_join(existing_df, self.gone, self.rule.key)
        )
        incoming_df = self.staged.ready_for(_tenant_names(affected_targets))
        return self.rule.merge(
            remaining_df, incoming_df, self._holding_keys(affected_targets)
        )

    def copied(self, affected_targets: Sequence[Target]) -> list[DataFrame]:
        return []

    def real_changes(self) -> DataFrame:
        incoming_df = self.staged.ready_for(_tenant_names(self.targets))
        return self.rule.real_changes(self._holding_keys(self.targets), incoming_df)

    def _holding_keys(self, targets: Sequence[Target]) -> DataFrame:
        return self.warehouse.scan(
            target.only(self.matched[target.tenant].files) for target in targets
        )


class _MergeByPosition(_Merge):
    """Merge by joining only changed rows. Unchanged and new rows are copied directly between files."""

    def __init__(self, *args):
        super().__init__(*args)
        positions_df = match_positions(
            self.warehouse, self.targets, self.staged, self.rule
        )
        if self.gone is not None:
            positions_df = positions_df.union(mark_rows(self.gone, DELETED))
        self._marks = RowMarks(positions_df, self.staging)
        self.matched = self._marks.hits(MATCHED)
        self.changed = defaultdict(MatchStats)
        for tenant, stats in self._marks.hits(CHANGED).items():
            self.changed[tenant] = MatchStats(
                stats.count, self._marks.hits(OUTDATED)[tenant].files
            )
        self.deleted = self._marks.hits(DELETED)

    def rewritten(self, affected_targets: Sequence[Target]) -> DataFrame:
        outdated_df = self._marks.keep(self._remaining(affected_targets), OUTDATED)
        return self.rule.update(
            drop_position_columns(outdated_df), self._changing(affected_targets)
        )

    def copied(self, affected_targets: Sequence[Target]) -> list[DataFrame]:
        incoming_df = self.staged.ready_for(
            _tenant_names(affected_targets), ALL_COLUMNS_WITH_POSITION
        )
        return [
            self._marks.remove(self._remaining(affected_targets), OUTDATED),
            self._marks.remove(incoming_df, MATCHED),
        ]

    def real_changes(self) -> DataFrame:
        affected_targets = [
            target.only(self.changed[target.tenant].files) for target in self.targets
        ]
        outdated_df = self._marks.keep(
            self.warehouse.scan(affected_targets, ALL_COLUMNS_WITH_POSITION), OUTDATED
        )
        return self.rule.real_changes(
            drop_position_columns(outdated_df), self._altering()
        )

    def _remaining(self, affected_targets: Sequence[Target]) -> DataFrame:
        return self._marks.remove(
            self.warehouse.scan(affected_targets, ALL_COLUMNS_WITH_POSITION), DELETED
        )

    def _changing(self, targets: Sequence[Target]) -> DataFrame:
        incoming_df = self.staged.ready_for(
            _tenant_names(targets), ALL_COLUMNS_WITH_POSITION
        )
        return drop_position_columns(self._marks.keep(incoming_df, CHANGED))

    def _altering(self) -> DataFrame:
        incoming_df = self.staged.ready_for(
            _tenant_names(self.targets), ALL_COLUMNS_WITH_POSITION
        )
        return self._changing(self.targets).union(
            drop_position_columns(self._marks.remove(incoming_df, MATCHED))
        )


def publish(
    warehouse: Warehouse, load: Load, strategy: WriteStrategy
) -> list[TableChange]:
    """Stage a load and commit it for every tenant. If staging fails, no target is modified."""
    with warehouse.staging() as staging:
        changes = strategy.prepare(load, warehouse, staging).changes
        map_concurrently(
            warehouse.spark, lambda change: warehouse.commit(change, staging), changes
        )
    return changes


def publish_and_read(
    warehouse: Warehouse, load: Load, strategy: WriteStrategy
) -> DataFrame:
    """Publish a load and return the full table after the commit."""
    publish(warehouse, load, strategy)
    return warehouse.read(load.table, if_absent=load.schema)


def require_key_columns(key: Iterable[str], columns: Sequence[str], table: str) -> None:
    """Raise ``SchemaMismatch`` if any key column is missing from ``columns`` (case-sensitive)."""
    if missing := [name for name in key if name not in columns]:
        raise SchemaMismatch(
            f"{table} has no key column {', '.join(map(repr, missing))}"
        )


def _resolve_targets(
    load: Load, warehouse: Warehouse, staged: StagedFiles
) -> list[Target]:
    return [
        warehouse.target(tenant, load.table)
        for tenant in sorted({*load.tenants, *staged.folders})
    ]


def _tenant_names(targets: Iterable[Target]) -> list[str]:
    return [target.tenant for target in targets]


def _resolve_target_schema(target: Target, load: Load) -> Target:
    """Assign the load's schema to a new target, or validate it against an existing target's schema."""
    if target.schema is None:
        return replace(target, schema=load.schema)
    target_types = {field.name: field.dataType for field in target.schema}
    if mismatched_columns := [
        field.name
        for field in load.schema
        if target_types.get(field.name) != field.dataType
    ]:
        raise SchemaMismatch(
            f"{load.table} of tenant {target.tenant!r} has no column {', '.join(mismatched_columns)} of the "
            "loaded type; only a full load changes the schema"
        )
    return target


def _has_missing_columns(target: Target, load: Load, staged: StagedFiles) -> bool:
    """Return whether the staged files lack target columns. Other readers need all columns in every file."""
    return target.tenant in staged.folders and len(target.schema) > len(load.schema)


def _restage(
    targets: Sequence[Target],
    get_rows: Callable[[Sequence[Target]], DataFrame],
    staging: StagingArea,
    layout: FileLayout = FileLayout(),
    get_copied_rows: Callable[
        [Sequence[Target]], Sequence[DataFrame]
    ] = lambda group: (),
) -> dict[str, StagedFiles]:
    """Stage replacement rows using each target's schema, with one job per distinct schema."""
    restaged = {}
    for schema, group in group_by_schema(targets).items():
        staged = staging.write(
            get_rows(group), schema, layout, copied=get_copied_rows(group)
        )
        restaged |= dict.fromkeys(_tenant_names(group), staged)
    return restaged
