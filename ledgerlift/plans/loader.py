"""Load one table for multiple tenants and databases using shared Spark jobs."""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    get,
    lit,
    split,
    struct,
    unix_date,
    when,
)

from ledgerlift.extracts.base import (
    DB_ID,
    HELPER_COLUMNS,
    PARENT_ID,
    STEP_NO,
    ChangeWindow,
    Extract,
)
from ledgerlift.extracts.catalog import find_extract
from ledgerlift.functions.dates import truncate_to_day
from ledgerlift.functions.names import quoted
from ledgerlift.operators.joins import scanned_bytes
from ledgerlift.operators.merge import latest_per_key, deduplicate_where
from ledgerlift.plans.report import LOADED, StepResult
from ledgerlift.plans.steps import APPEND, Step
from ledgerlift.settings import FULL, INCREMENTAL
from ledgerlift.sinks.staging import FileLayout, StagingArea
from ledgerlift.sinks.warehouse import TableChange, Warehouse
from ledgerlift.sinks.writes import (
    Append,
    Load,
    Replace,
    SchemaMismatch,
    Upsert,
    WriteStrategy,
    require_key_columns,
)
from ledgerlift.sources.registry import build_database_lookup
from ledgerlift.sources.tables import Source

# Backfill files are partitioned by database. Also splitting a small backfill by month creates tiny files.
SMALL_BACKFILL_BYTES = 128 * 1024 * 1024

# Per-row metrics: the number of extracted rows each row represents and their latest document date.
_SOURCE_ROW_COUNT = "_copies"
_LATEST_DATE = "_latest_date"
_LABEL = "_label"

_EMPTY_STEP_METRICS = {"rows_extracted": 0, "rows_published": 0}


@dataclass(frozen=True)
class StagedTarget:
    """One tenant's staged table change and the step results to report after it is committed."""

    change: TableChange
    results: list[StepResult]

    @property
    def tenant(self) -> str:
        return self.change.target.tenant


class Loader:
    """Validates steps and stages their rows.

    ``sql_dir`` holds user-defined extracts. ``keep_databases_apart`` adds db_id, db_name and
    load_rank columns and includes db_id in the upsert key, for tenants whose IDs reset yearly.

    Two options extend upserts. ``change_feed`` also appends rows that actually changed to
    ``<table>_changes``. ``delete_missing`` deletes target rows that the current database no longer
    returns, regardless of age, so it is unsuitable for tables that hold previous years.
    """

    def __init__(
        self,
        source: Source,
        warehouse: Warehouse,
        *,
        sql_dir: str | Path | None = None,
        keep_databases_apart: bool = False,
        change_feed: bool = False,
        delete_missing: bool = False,
    ):
        self.source = source
        self.warehouse = warehouse
        self._sql_dir = sql_dir
        self._keep_apart = keep_databases_apart
        self._change_feed = change_feed
        self._delete_missing = delete_missing
        self._extracts: dict[str, Extract] = {}
        self._columns: dict[str, list[str]] = {}

    def extract(self, sql_file: str) -> Extract:
        if sql_file not in self._extracts:
            self._extracts[sql_file] = find_extract(sql_file, self._sql_dir)
        return self._extracts[sql_file]

    def validate(self, step: Step) -> None:
        """Raise if the step's SQL file, load mode or key is invalid. Does not read any rows."""
        task = step.task
        extract = self.extract(task.sql_file)
        if step.write_mode is None:
            raise ValueError(f"unknown load mode {task.load_mode!r}")
        if self._delete_missing and (step.backfill or self._keep_apart):
            raise ValueError(
                "only a regular load of the current database can delete missing rows"
            )
        if step.write_mode == INCREMENTAL:
            if task.sql_file not in self._columns:
                source = extract.open(self.source, [step.database])
                self._columns[task.sql_file] = extract.columns(source)
            require_key_columns(
                [task.key_column], self._columns[task.sql_file], task.table
            )

    def stage(self, steps: Sequence[Step], staging: StagingArea) -> list[StagedTarget]:
        """Stage steps that share a SQL file, mode and key. A tenant's later steps take precedence."""
        began_at = time.time()
        steps_by_tenant = defaultdict(list)
        for step in steps:
            steps_by_tenant[step.tenant].append(step)
        extract = self.extract(steps[0].task.sql_file)
        source = extract.open(
            self.source, [step.database for step in steps], staging.new_path
        )
        df, arranged = extract.rows_to_load(
            source, [step.scope for step in steps], staging.store
        )
        df = self._tagged(df, steps).withColumns(
            {_SOURCE_ROW_COUNT: lit(1), _LATEST_DATE: _document_date(df)}
        )
        strategy = self._write(extract, source, steps)
        dedup_condition = False
        if isinstance(strategy, Upsert):
            dedup_condition = extract.repeats(steps[0].task.key_column)
            df = _deduplicate_per_step(df, strategy.key, dedup_condition)

        # Read metrics from files, because counters updated during a write overcount on task retries.
        # Encode them in the staged directory names, unless every row could have distinct metrics.
        if dedup_condition is True:
            df = staging.store(df)
            layout = FileLayout(volatile=extract.volatile)
        else:
            clustered = (
                len(steps) == len(steps_by_tenant)
                or scanned_bytes(df) > SMALL_BACKFILL_BYTES
            )
            layout = FileLayout(
                label=_LABEL,
                volatile=extract.volatile,
                clustered=clustered,
                arranged=arranged,
            )
            df = _encode_label(df)
        helper_columns = (*HELPER_COLUMNS, _SOURCE_ROW_COUNT, _LATEST_DATE, _LABEL)
        load = Load(extract.table, df, list(steps_by_tenant), helper_columns, layout)
        prepared = strategy.prepare(load, self.warehouse, staging)
        _require_same_key_space(load, prepared.changes)
        step_metrics = _collect_step_metrics(
            _decode_label(prepared.staged.labelled(_LABEL)) if layout.label else df
        )

        def build_results(change: TableChange) -> list[StepResult]:
            tenant_steps = steps_by_tenant[change.target.tenant]
            merge_metrics = {
                "rows_updated": change.matched_keys,
                "rows_changed": change.changed_keys,
                "rows_deleted": change.deleted_rows,
            }
            return [
                StepResult(
                    step,
                    LOADED,
                    **step_metrics.get(
                        (step.tenant, step.step_no), _EMPTY_STEP_METRICS
                    ),
                    **(merge_metrics if len(tenant_steps) == 1 else {}),
                    began_at=began_at,
                )
                for step in tenant_steps
            ]

        return [
            StagedTarget(change, build_results(change)) for change in prepared.changes
        ]

    def read_back(self, sql_file: str, tenant: str | None = None) -> DataFrame:
        """Read an extract's target table for one or all tenants; empty if it does not exist."""
        extract = self.extract(sql_file)
        try:
            return self.warehouse.read(
                extract.table, None if tenant is None else [tenant]
            )
        except LookupError:
            return self._tagged(
                extract.rows(extract.open(self.source, []), []), []
            ).drop(*HELPER_COLUMNS)

    def _tagged(self, df: DataFrame, steps: Sequence[Step]) -> DataFrame:
        if not self._keep_apart:
            return df
        databases_df = build_database_lookup(
            self.source.spark, list({step.database for step in steps})
        )
        tagged_df = df.withColumn("db_id", col(DB_ID)).join(
            databases_df, ["tenant", "db_id"]
        )
        return tagged_df.select(
            *map(quoted, df.columns), "db_id", "db_name", "load_rank"
        )

    def _write(
        self, extract: Extract, source: Source, steps: Sequence[Step]
    ) -> WriteStrategy:
        if steps[0].write_mode == FULL:
            return Replace()
        if steps[0].write_mode == APPEND:
            return Append()
        key_column = steps[0].task.key_column
        key_spaces = {
            step.database if self._keep_apart else step.tenant for step in steps
        }
        full_history_scopes = [
            replace(step.scope, window=ChangeWindow(step.window.as_of))
            for step in steps
        ]
        return Upsert(
            key=("db_id", key_column) if self._keep_apart else (key_column,),
            unique=True,
            batch=STEP_NO if len(steps) > len(key_spaces) else None,
            surviving=(
                extract.keys(source, full_history_scopes, key_column)
                if self._delete_missing
                else None
            ),
            feed_time=steps[0].window.as_of if self._change_feed else None,
        )


def _require_same_key_space(load: Load, changes: Sequence[TableChange]) -> None:
    """Raise if only the target is keyed by database, as the load would overwrite every year's row."""
    for change in changes:
        if "load_rank" in change.schema.names and "load_rank" not in load.schema.names:
            raise SchemaMismatch(
                f"{load.table} keeps databases apart, so its loads must too"
            )


def _document_date(df: DataFrame) -> Column:
    return truncate_to_day("Datum" if "Datum" in df.columns else lit(None))


def _encode_label(df: DataFrame) -> DataFrame:
    """Encode the step number and row metrics in a single string column.

    Only rows merged from duplicates need an encoded date; the rest use their own document date.
    """
    epoch_day = when(col(_SOURCE_ROW_COUNT) > 1, unix_date(_LATEST_DATE))
    return df.withColumn(_LABEL, concat_ws("_", STEP_NO, _SOURCE_ROW_COUNT, epoch_day))


def _decode_label(staged_df: DataFrame) -> DataFrame:
    step_no, row_count, epoch_day = (
        get(split(_LABEL, "_"), i).cast("bigint") for i in range(3)
    )
    latest_date = coalesce(date_from_unix_date(epoch_day), _document_date(staged_df))
    return staged_df.withColumns(
        {STEP_NO: step_no, _SOURCE_ROW_COUNT: row_count, _LATEST_DATE: latest_date}
    )


def _deduplicate_per_step(
    df: DataFrame, key: Sequence[str], dedup_condition: bool | str
) -> DataFrame:
    """Deduplicate by key within each step, shuffling only rows that may have duplicates.

    Keeps the row with the highest parent (header or card) ID, with metrics aggregated over the key.
    """
    aggregations = {_SOURCE_ROW_COUNT: count("*"), _LATEST_DATE: F.max(_LATEST_DATE)}
    dedup_key = ["tenant", STEP_NO, *key]
    deduplicate = partial(
        latest_per_key, key=dedup_key, order=[PARENT_ID], summaries=aggregations
    )
    return deduplicate_where(df, dedup_condition, deduplicate)


def _collect_step_metrics(staged_df: DataFrame) -> dict[tuple[str, int], dict]:
    """Return the extracted row count, published row count and latest document date per step."""
    metrics_struct = struct(
        F.sum(_SOURCE_ROW_COUNT).alias("rows_extracted"),
        count("*").alias("rows_published"),
        F.max(_LATEST_DATE).alias("latest_date"),
    )
    metric_rows = staged_df.groupBy("tenant", STEP_NO).agg(metrics_struct).collect()
    return {
        (tenant, step_no): metrics.asDict() for tenant, step_no, metrics in metric_rows
    }
