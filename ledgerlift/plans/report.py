"""Run reports with per-step status and metrics."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.plans.steps import Step
from ledgerlift.session import settings_table

LOADED = "loaded"
FAILED = "failed"
NOT_RUN = "not_run"
SKIPPED = "skipped"


@dataclass(frozen=True)
class StepResult:
    """The outcome of a step. All counts are ``None`` unless it was loaded.

    ``rows_published`` is ``rows_extracted`` after deduplication by key. ``rows_updated`` counts
    published rows that matched an existing key, and ``rows_changed`` those whose values differed.
    The merge counts are also ``None`` if several steps were merged into the target at once.
    ``began_at`` and ``ended_at`` are in seconds since the epoch.
    """

    step: Step
    status: str
    rows_extracted: int | None = None
    rows_published: int | None = None
    rows_updated: int | None = None
    rows_changed: int | None = None
    rows_deleted: int | None = None
    latest_date: date | None = None
    error: Exception | None = None
    began_at: float = field(default_factory=time.time)
    ended_at: float = field(default_factory=time.time)

    @property
    def rows_inserted(self) -> int | None:
        return (
            None
            if self.rows_updated is None
            else self.rows_published - self.rows_updated
        )

    @property
    def rows_unchanged(self) -> int | None:
        return (
            None if self.rows_updated is None else self.rows_updated - self.rows_changed
        )


class RunFailed(RuntimeError):
    """Raised when at least one tenant fails. ``report`` shows which steps were still published."""

    def __init__(self, report: RunReport):
        messages = (
            f"{r.step.tenant}/{r.step.task.table}: {r.error}" for r in report.failures
        )
        super().__init__("; ".join(messages))
        self.report = report


@dataclass(frozen=True)
class RunReport:
    """The results of all steps in a run, in step order. ``ok`` is true if no tenant failed."""

    results: Sequence[StepResult]

    @property
    def loaded(self) -> list[StepResult]:
        return [result for result in self.results if result.status == LOADED]

    @property
    def failures(self) -> list[StepResult]:
        return [result for result in self.results if result.status == FAILED]

    @property
    def ok(self) -> bool:
        return not self.failures

    def raise_on_failure(self) -> RunReport:
        if self.failures:
            raise RunFailed(self) from self.failures[0].error
        return self

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per step."""
        return settings_table(spark, map(_to_report_row, self.results), _REPORT_SCHEMA)


_REPORT_SCHEMA = """
    tenant string, step_no int, task_no int, sql_file string, load_mode string,
    db_id bigint, db_name string, write_mode string, days_back int, status string,
    rows_extracted bigint, rows_published bigint, rows_inserted bigint, rows_updated bigint,
    rows_changed bigint, rows_unchanged bigint, rows_deleted bigint, error string"""


def _to_report_row(result: StepResult) -> tuple:
    step = result.step
    task = result.step.task
    database = result.step.database
    return (
        *(task.tenant, step.step_no, task.task_no, task.sql_file, task.load_mode),
        *((database.db_id, database.db_name) if database else (None, None)),
        *(step.write_mode, step.window.days_back, result.status),
        *(
            result.rows_extracted,
            result.rows_published,
            result.rows_inserted,
            result.rows_updated,
        ),
        *(result.rows_changed, result.rows_unchanged, result.rows_deleted),
        None if result.error is None else str(result.error),
    )
