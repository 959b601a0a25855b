"""Run logging for load jobs, in the format that ``ledgerlift.runlog`` parses."""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from logging.handlers import RotatingFileHandler
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import SparkSession

from ledgerlift.filesystem import FileSystem
from ledgerlift.plans.report import FAILED, SKIPPED, StepResult
from ledgerlift.plans.steps import Step
from ledgerlift.sources.log_files import LOG_FILE

logger = logging.getLogger("ledgerlift")
logger.addHandler(logging.NullHandler())

LINE_FORMAT = "%(asctime)s - %(name)s - %(levelname)s - %(message)s"
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
MAX_LOG_FILE_BYTES = 10 * 1024 * 1024

# Message templates for run progress. Monitoring of existing installations depends on their wording.
RUN_STARTED = "START (backfill={backfill})"
TABLE_STARTED = "{db} / {table} (mode={mode}, backfill={backfill}, days_back={days})"
TABLE_LOADED = "✓ {db} / {table}: {rows} řádků ({write_mode})"
TABLE_FAILED = "{db} / {table} failed: {reason}"
RUN_SUCCEEDED = "✓ Hotovo za {seconds:.1f}s"
RUN_FAILED = "✗ Selhalo po {seconds:.1f}s: {table} failed"


def log_tag(tenant: str) -> str:
    """Return the tenant's log tag, URL-encoding names that would break the bracketed prefix."""
    return (
        tenant
        if re.fullmatch(r"[^\[\]\r\n]+", tenant)
        else f"tenant={quote(tenant, safe='')}"
    )


class RunLogger:
    """Logs one run per tenant: a start, each load, and an outcome.

    Log parsers treat everything from one start message to the next as one run. Tenants load
    concurrently, so with multiple tenants the records are buffered until ``close``, keeping their
    original timestamps. Failed tenants are written last, so that an installation's latest run shows
    a failure if there was one.
    """

    def __init__(self, steps: Sequence[Step], log: logging.Logger = logger):
        self._log, self._began = log, time.time()
        self._lines = {step.tenant: [] for step in steps if step.database is not None}
        self._last: dict[str, StepResult] = {}
        start_message = RUN_STARTED.format(
            backfill=any(step.backfill for step in steps)
        )
        for tenant in self._lines:
            self._note(tenant, logging.INFO, start_message, self._began)

    def step_ended(self, result: StepResult) -> None:
        step = result.step
        if result.status == SKIPPED:
            return
        fields = {
            "db": re.sub(r"\s", "_", step.database.db_name) or "_",
            "table": step.task.table,
            "mode": step.task.load_mode,
            "write_mode": step.write_mode,
            "backfill": step.backfill,
            "days": max(step.window.days_covered, 0),
            "rows": result.rows_extracted,
        }
        self._last[step.tenant] = result
        self._note(
            step.tenant, logging.INFO, TABLE_STARTED.format(**fields), result.began_at
        )
        if result.status == FAILED:
            level = logging.ERROR
            message = TABLE_FAILED.format(**fields, reason=result.error)
        else:
            level = logging.INFO
            message = TABLE_LOADED.format(**fields) + _format_merge_counts(result)
        self._note(step.tenant, level, message, result.ended_at)

    def run_ended(self) -> None:
        for tenant, last_result in self._last.items():
            failed = last_result.status == FAILED
            level, template = (
                (logging.ERROR, RUN_FAILED) if failed else (logging.INFO, RUN_SUCCEEDED)
            )
            message = template.format(
                seconds=last_result.ended_at - self._began,
                table=last_result.step.task.table,
            )
            self._note(tenant, level, message, last_result.ended_at)

    def close(self) -> None:
        """Flush the buffered records. Interrupted runs are left without an outcome message."""
        failed_tenants = {
            tenant
            for tenant, last_result in self._last.items()
            if last_result.status == FAILED
        }
        for tenant in sorted(self._lines, key=failed_tenants.__contains__):
            for record in self._lines[tenant]:
                self._log.handle(record)
            self._lines[tenant] = []

    def _note(self, tenant: str, level: int, message: str, timestamp: float) -> None:
        if self._log.isEnabledFor(level):
            line = f"[{log_tag(tenant)}] {' '.join(message.splitlines())}"
            record = self._log.makeRecord(
                self._log.name, level, __file__, 0, line, (), None
            )
            record.created = timestamp
            self._lines[tenant].append(record)
        if len(self._lines) == 1:
            self.close()


@contextmanager
def logging_to(
    log_file: Path | None, file_bytes: int = MAX_LOG_FILE_BYTES
) -> Iterator[None]:
    """Write the run log to standard error and, if one is given, to a rotating local file."""
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if log_file:
        log_file.parent.mkdir(parents=True, exist_ok=True)
        handlers.append(
            _UnboundedRotatingHandler(log_file, "a", file_bytes, encoding="utf-8")
        )
    logger.setLevel(logging.INFO)
    for handler in handlers:
        handler.setFormatter(logging.Formatter(LINE_FORMAT, TIME_FORMAT))
        logger.addHandler(handler)
    try:
        yield
    finally:
        for handler in handlers:
            logger.removeHandler(handler)
            handler.close()


@contextmanager
def log_in_folder(
    spark: SparkSession, folder: str, file_bytes: int = MAX_LOG_FILE_BYTES
) -> Iterator[logging.Logger]:
    """Yield a standalone logger and write its output to ``folder`` as rotated files on exit.

    The folder can be on any filesystem that Spark supports and must not already contain a log.
    """
    fs = FileSystem(spark, folder)
    handler = _LogChunker(file_bytes)
    if fs.exists(f"{folder}/{LOG_FILE}"):
        raise FileExistsError(f"{folder} already holds a log")
    log = logging.Logger(logger.name, logging.INFO)
    handler.setFormatter(logging.Formatter(LINE_FORMAT, TIME_FORMAT))
    log.addHandler(handler)
    try:
        yield log
    finally:
        for index, chunk in enumerate(reversed(handler.contents)):
            fs.write_bytes(
                f"{folder}/{LOG_FILE}{f'.{index}' if index else ''}", bytes(chunk)
            )


class _UnboundedRotatingHandler(RotatingFileHandler):
    """Rotates log files without deleting old backups; retention is left to the operator."""

    def doRollover(self) -> None:
        self.backupCount = next(
            n for n in count(1) if not Path(f"{self.baseFilename}.{n}").exists()
        )
        super().doRollover()


class _LogChunker(logging.Handler):
    """Buffers the log in size-limited chunks, since not all shared filesystems support appends."""

    def __init__(self, file_bytes: int):
        super().__init__()
        self._file_bytes = file_bytes
        self.contents = [bytearray()]

    def emit(self, record: logging.LogRecord) -> None:
        line = f"{self.format(record)}\n".encode()
        if self.contents[-1] and len(self.contents[-1]) + len(line) > self._file_bytes:
            self.contents.append(bytearray())
        self.contents[-1] += line


def _format_merge_counts(result: StepResult) -> str:
    if result.rows_updated is None:
        return ""
    unchanged = f" ({result.rows_unchanged} unchanged)" if result.rows_unchanged else ""
    deleted = f", {result.rows_deleted} deleted" if result.rows_deleted else ""
    return f", {result.rows_inserted} inserted, {result.rows_updated} updated{unchanged}{deleted}"
