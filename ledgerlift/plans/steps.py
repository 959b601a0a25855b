"""Build run steps from configuration: one per task and selected database for each tenant."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import product
from pathlib import PurePath

from pyspark.sql.functions import coalesce, lit

from ledgerlift.extracts.base import ChangeWindow, Scope
from ledgerlift.settings import (
    AS_OF,
    BACKFILL_DAYS_BACK,
    DAYS_BACK,
    FULL,
    INCREMENTAL,
    KEY_COLUMN,
)
from ledgerlift.sources.registry import Database, read_databases
from ledgerlift.sources.tables import Source

APPEND = "append"


@dataclass(frozen=True)
class Task:
    """A configured load for one tenant. ``days_back=None`` disables the lookback filter."""

    tenant: str
    task_no: int
    sql_file: str
    load_mode: str = INCREMENTAL
    key_column: str = KEY_COLUMN
    days_back: int | None = DAYS_BACK
    backfill_days_back: int | None = BACKFILL_DAYS_BACK

    @property
    def table(self) -> str:
        return PurePath(self.sql_file).stem


@dataclass(frozen=True)
class Selection:
    """Tenant, database and file filters for a run. Names match exactly; ``None`` selects all.

    A normal run reads only current databases. A backfill reads historical databases first.
    """

    tenant: str | None = None
    db_name: str | None = None
    files: Collection[str] | None = None
    backfill: bool = False

    def takes_database(self, database: Database) -> bool:
        names_match = self.tenant in (None, database.tenant) and self.db_name in (
            None,
            database.db_name,
        )
        return names_match and (self.backfill or database.is_current)

    def takes_task(self, task: Task) -> bool:
        file_matches = self.files is None or task.sql_file in self.files
        return file_matches and self.tenant in (None, task.tenant)


@dataclass(frozen=True)
class Step:
    """One task on one database; ``database`` is ``None`` if the tenant has no matching database."""

    task: Task
    database: Database | None
    step_no: int
    window: ChangeWindow
    backfill: bool

    @property
    def tenant(self) -> str:
        return self.task.tenant

    @property
    def scope(self) -> Scope:
        return Scope(self.database, self.window, self.step_no)

    @property
    def write_mode(self) -> str | None:
        """The write mode, or ``None`` for an unknown load mode. Full loads append during a backfill."""
        modes = {INCREMENTAL: INCREMENTAL, FULL: APPEND if self.backfill else FULL}
        return modes.get(self.task.load_mode)


def read_tasks(source: Source) -> list[Task]:
    """Read the configured tasks, applying defaults to unset options."""
    tasks_df = source.tasks.select(
        "tenant",
        "task_no",
        "sql_file",
        coalesce("load_mode", lit(INCREMENTAL)),
        coalesce("key_column", lit(KEY_COLUMN)),
        coalesce("days_back", "tenant_days_back", lit(DAYS_BACK)),
        coalesce("backfill_days_back", lit(BACKFILL_DAYS_BACK)),
    )
    return [Task(*row) for row in tasks_df.collect()]


def list_steps(
    databases: Sequence[Database],
    tasks: Sequence[Task],
    selection: Selection = Selection(),
    as_of: datetime = AS_OF,
) -> list[Step]:
    """Return the steps of a run, sorted by tenant, database load order and task number."""
    known_tenants = {entry.tenant for entry in (*databases, *tasks)}
    if selection.tenant is not None and selection.tenant not in known_tenants:
        raise LookupError(f"unknown tenant {selection.tenant!r}")

    databases_by_tenant = defaultdict(list)
    tasks_by_tenant = defaultdict(list)
    for database in sorted(
        filter(selection.takes_database, databases), key=lambda d: d.load_rank
    ):
        databases_by_tenant[database.tenant].append(database)
    for task in sorted(
        filter(selection.takes_task, tasks), key=lambda t: (t.tenant, t.task_no)
    ):
        tasks_by_tenant[task.tenant].append(task)

    def build_window(task: Task) -> ChangeWindow:
        days_back = task.backfill_days_back if selection.backfill else task.days_back
        return ChangeWindow(as_of, days_back)

    return [
        Step(task, database, step_no, build_window(task), selection.backfill)
        for tenant, tenant_tasks in tasks_by_tenant.items()
        for step_no, (database, task) in enumerate(
            product(databases_by_tenant[tenant] or [None], tenant_tasks), 1
        )
    ]


def build_configured_steps(
    source: Source, selection: Selection = Selection(), as_of: datetime = AS_OF
) -> list[Step]:
    """Build steps from each tenant's configured tasks."""
    return list_steps(read_databases(source), read_tasks(source), selection, as_of)


def build_uniform_steps(
    source: Source,
    sql_files: Sequence[str],
    selection: Selection = Selection(),
    *,
    mode: str = INCREMENTAL,
    key: str = KEY_COLUMN,
    days_back: int | None = DAYS_BACK,
    as_of: datetime = AS_OF,
) -> list[Step]:
    """Build steps with the same extracts and options for all tenants, ignoring configured tasks."""
    databases = read_databases(source)
    tasks = [
        Task(
            tenant,
            task_no,
            sql_file,
            mode,
            key,
            days_back,
            backfill_days_back=days_back,
        )
        for tenant in {database.tenant for database in databases}
        for task_no, sql_file in enumerate(sql_files, start=1)
    ]
    return list_steps(databases, tasks, selection, as_of)
