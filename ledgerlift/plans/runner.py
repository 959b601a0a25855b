"""Run steps for multiple tenants in batches, with the same outcome as sequential execution.

Each tenant's steps are applied in order. A failure stops that tenant's remaining steps without
affecting other tenants. One Spark job per step would scan the sources once per tenant and database,
so steps with the same table and write strategy share jobs, and nothing is committed until they have
all been staged. A load is split only if it fails, to isolate the failing step.
"""

from __future__ import annotations

import logging
import time
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import partial
from itertools import pairwise
from operator import attrgetter
from typing import TypeVar

from ledgerlift.plans.journal import RunLogger, logger
from ledgerlift.plans.loader import Loader, StagedTarget
from ledgerlift.plans.report import FAILED, NOT_RUN, SKIPPED, RunReport, StepResult
from ledgerlift.plans.steps import Step
from ledgerlift.session import map_concurrently, is_cancellation
from ledgerlift.settings import FULL, INCREMENTAL
from ledgerlift.sinks.staging import StagingArea

Item = TypeVar("Item")

_GET_TENANT = attrgetter("tenant")
_GET_STEP_NO = attrgetter("step.step_no")


def run_steps(
    loader: Loader,
    steps: Sequence[Step],
    *,
    separately: bool = False,
    log: logging.Logger = logger,
) -> RunReport:
    """Run the steps. Failures are recorded in the report; only interrupts and cancellations raise.

    With ``separately``, steps do not share Spark jobs, so the log has per-step timings. This scans
    the source once per step, which suits live databases and sources partitioned by database.
    """
    run_logger = RunLogger(steps, log)
    try:
        return _Run(loader, steps, run_logger).execute(separately)
    finally:
        run_logger.close()


class _Run:
    def __init__(self, loader: Loader, steps: Sequence[Step], run_logger: RunLogger):
        self._loader = loader
        self._spark = loader.source.spark
        self._journal = run_logger
        self._results = {step: StepResult(step, NOT_RUN) for step in steps}
        self._stopped: set[str] = set()

    def execute(self, separately: bool) -> RunReport:
        runnable, rejected = self._screen(list(self._results))
        if separately:
            map_concurrently(
                self._spark,
                self._run_in_turn,
                list(_group_by(runnable, _GET_TENANT).values()),
            )
        else:
            for batch in _split_into_batches(runnable):
                self._run_together(batch)
        for result in rejected:
            if result.step.tenant not in self._stopped:
                self._record(StepResult(result.step, result.status, error=result.error))
        self._journal.run_ended()
        return RunReport(list(self._results.values()))

    def _screen(self, steps: Sequence[Step]) -> tuple[list[Step], list[StepResult]]:
        """Validate each tenant's steps, stopping at its first invalid one.

        Returns the runnable steps and the results for skipped or invalid steps.
        """
        runnable, rejected = [], []
        for tenant_steps in _group_by(steps, _GET_TENANT).values():
            for step in tenant_steps:
                if step.database is None:
                    rejected.append(StepResult(step, SKIPPED))
                    continue
                try:
                    self._loader.validate(step)
                except Exception as error:
                    rejected.append(StepResult(step, FAILED, error=error))
                    break
                runnable.append(step)
        return runnable, rejected

    def _run_in_turn(self, steps: Sequence[Step]) -> None:
        for step in steps:
            self._run_together([step])

    def _run_together(self, batch: Sequence[Step]) -> None:
        """Stage and commit a batch, then bisect and retry the steps of any tenant that failed."""
        steps = [step for step in batch if step.tenant not in self._stopped]
        if not steps:
            return
        began_at = time.time()
        with self._loader.warehouse.staging() as staging:
            staged, errors = self._stage(steps, staging)
            targets_by_tenant = _group_by(
                (target for target in staged if target.tenant not in errors),
                _GET_TENANT,
            )
            commit = partial(self._commit, staging=staging)
            outcomes = map_concurrently(
                self._spark, commit, list(targets_by_tenant.values())
            )
        for tenant, outcome in zip(targets_by_tenant, outcomes, strict=True):
            if isinstance(outcome, Exception):
                errors[tenant] = outcome
            else:
                for result in outcome:
                    self._record(result)

        for tenant, error in errors.items():
            tenant_steps = [step for step in steps if step.tenant == tenant]
            if len(tenant_steps) == 1:
                self._record(
                    StepResult(tenant_steps[0], FAILED, error=error, began_at=began_at)
                )
            else:
                for sub_batch in _split_in_half(tenant_steps):
                    self._run_together(sub_batch)

    def _stage(
        self, steps: Sequence[Step], staging: StagingArea
    ) -> tuple[list[StagedTarget], dict[str, Exception]]:
        """Stage all loads, bisecting failed loads until each error is isolated to one tenant."""
        staged, errors = [], {}
        pending = list(_group_by(steps, _load_group_key).values())
        while pending:
            load_groups, pending = pending, []
            outcomes = map_concurrently(
                self._spark, partial(self._try_staging, staging=staging), load_groups
            )
            for load_group, outcome in zip(load_groups, outcomes, strict=True):
                tenants = sorted({step.tenant for step in load_group})
                if not isinstance(outcome, Exception):
                    staged += outcome
                elif len(tenants) == 1:
                    errors[tenants[0]] = outcome
                else:
                    for tenant_subset in map(set, _split_in_half(tenants)):
                        pending.append(
                            [
                                step
                                for step in load_group
                                if step.tenant in tenant_subset
                            ]
                        )
        return staged, errors

    def _try_staging(
        self, steps: list[Step], staging: StagingArea
    ) -> list[StagedTarget] | Exception:
        try:
            return self._loader.stage(steps, staging)
        except Exception as error:
            if is_cancellation(error):
                raise
            return error

    def _commit(
        self, targets: Sequence[StagedTarget], staging: StagingArea
    ) -> list[StepResult] | Exception:
        """Commit one tenant's targets in step order, stopping at the first failure.

        A backfill commit covers a table's steps across all databases, so it may include steps that
        follow the failing one. In that case all commits are rolled back and the error is returned.
        """
        warehouse, committed = self._loader.warehouse, []
        sorted_targets = sorted(
            targets, key=lambda target: _GET_STEP_NO(target.results[0])
        )
        try:
            for earlier, target in pairwise(sorted_targets):
                if _steps_overlap(earlier, target):
                    warehouse.require_writable(target.change.target)
        except Exception as error:
            return error

        results = []
        for target in sorted_targets:
            try:
                warehouse.commit(target.change, staging)
            except Exception as error:
                if any(_steps_overlap(earlier, target) for earlier in committed):
                    for earlier in committed:
                        warehouse.revert(earlier.change, staging)
                    return error
                first_result = target.results[0]
                results.append(
                    StepResult(
                        first_result.step,
                        FAILED,
                        error=error,
                        began_at=first_result.began_at,
                    )
                )
                break
            committed.append(target)
            results += target.results
        return sorted(results, key=_GET_STEP_NO)

    def _record(self, result: StepResult) -> None:
        self._results[result.step] = result
        self._journal.step_ended(result)
        if result.status == FAILED:
            self._stopped.add(result.step.tenant)


def _steps_overlap(earlier: StagedTarget, later: StagedTarget) -> bool:
    return _GET_STEP_NO(earlier.results[-1]) > _GET_STEP_NO(later.results[0])


def _split_into_batches(steps: Sequence[Step]) -> list[list[Step]]:
    """Split steps into the fewest consecutive batches that can each be staged at once.

    A tenant needs a new batch only when it writes to the same table again and the writes cannot be
    combined. Appends can be combined, as can upserts on the same key.
    """
    batches = defaultdict(list)
    for tenant_steps in _group_by(steps, _GET_TENANT).values():
        batch_no, group_key_by_table = 0, {}
        for step in tenant_steps:
            previous_key = group_key_by_table.get(step.task.table)
            group_key = _load_group_key(step)
            if previous_key and (previous_key != group_key or step.write_mode == FULL):
                batch_no, group_key_by_table = batch_no + 1, {}
            group_key_by_table[step.task.table] = group_key
            batches[batch_no].append(step)
    return [batches[batch_no] for batch_no in sorted(batches)]


def _load_group_key(step: Step) -> tuple:
    key = step.task.key_column if step.write_mode == INCREMENTAL else None
    return step.task.sql_file, step.write_mode, key


def _group_by(
    items: Iterable[Item], key: Callable[[Item], Hashable]
) -> dict[Hashable, list[Item]]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _split_in_half(items: Sequence[Item]) -> tuple[Sequence[Item], Sequence[Item]]:
    midpoint = len(items) // 2
    return items[:midpoint], items[midpoint:]
