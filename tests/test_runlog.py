"""Tests for log file reading and run analysis, using synthetic logs."""

from datetime import datetime

import pytest

from ledgerlift.runlog.events import log_events
from ledgerlift.runlog.loads import log_lookback_gaps
from ledgerlift.runlog.runs import log_failure_streaks
from ledgerlift.runlog.status import log_last_run, log_recent_errors
from ledgerlift.sources.log_files import read_log_files
from tests.comparison import assert_same_rows

START = "[a] START (backfill=False)"
SUCCESS = "[a] ✓ Hotovo za 1.5s"
NO_RUN = ("no_run", None, None, None, "", 0)


def make_log_line(day, message, level="INFO"):
    return f"2025-06-{day:02d} 02:00:00 - sync - {level} - {message}"


def make_timestamp(day):
    return datetime(2025, 6, day, 2)


def write_log(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_preserves_line_order_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        "" if line_no % 7 == 0 else f"řádek {line_no}" for line_no in range(1, 400)
    ]
    files = {"3/sync.log": (3, 0), "3/sync.log.10": (3, 10), "12/sync.log.2": (12, 2)}
    for name in (*files, "3/sync.log.bak", "3/other.log", "notes/sync.log"):
        write_log(tmp_path / name, *lines)
    expected = [
        (*file_key, *numbered_line)
        for file_key in files.values()
        for numbered_line in enumerate(lines, 1)
    ]
    assert_same_rows(read_log_files(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("folder", ["", "absent"])
def test_missing_log_is_reported_as_no_run(spark, tmp_path, folder):
    assert_same_rows(
        log_last_run(spark, None, log_dir=tmp_path / folder), [(0, *NO_RUN)]
    )
    assert log_recent_errors(spark, None, log_dir=tmp_path / folder).isEmpty()


def test_last_run_handles_rotated_and_empty_logs(spark, tmp_path):
    write_log(tmp_path / "1/sync.log.10", make_log_line(9, "START synchronizace"))
    write_log(tmp_path / "1/sync.log.2", make_log_line(8, "Synchronizace tabulky: PH"))
    write_log(
        tmp_path / "1/sync.log",
        make_log_line(7, "Synchronizace tabulky: FA"),
        make_log_line(7, SUCCESS),
    )
    write_log(tmp_path / "2/sync.log")
    assert_same_rows(
        log_last_run(spark, None, log_dir=tmp_path),
        [
            (1, "success", make_timestamp(9), make_timestamp(7), 1.5, "PH,FA", 0),
            (2, *NO_RUN),
        ],
    )


def test_unfinished_run_excludes_events_from_earlier_runs(spark, tmp_path):
    errors = [
        make_log_line(2, f"error {error_no}", "ERROR") for error_no in range(1, 8)
    ]
    earlier_lines = [
        make_log_line(1, "before any run", "ERROR"),
        make_log_line(1, START),
        make_log_line(1, SUCCESS),
    ]
    write_log(tmp_path / "sync.log", *earlier_lines, make_log_line(2, START), *errors)
    assert_same_rows(
        log_last_run(spark, None, log_dir=tmp_path),
        [(0, "unfinished", make_timestamp(2), None, None, "", 7)],
    )
    assert_same_rows(
        log_recent_errors(spark, None, log_dir=tmp_path),
        [(0, error_no, f"error {error_no}", 7, 2) for error_no in range(3, 8)],
    )


def test_tolerates_invalid_bytes_and_parses_multiple_events_per_line(spark, tmp_path):
    failure_line = make_log_line(1, "[a] ✗ Selhalo po 2s: x", "ERROR")
    (tmp_path / "sync.log").write_bytes(b"\xff\xfe\x00\r\n" + failure_line.encode())
    assert_same_rows(
        log_events(spark, None, log_dir=tmp_path).select(
            "line_no", "event", "seconds", "message"
        ),
        [(2, "failure", 2.0, None), (2, "error", None, "[a] ✗ Selhalo po 2s: x")],
    )


def test_other_tenant_success_does_not_end_failure_streak(spark, tmp_path):
    other_tenant_run = ["[b] START (backfill=False)", "[b] ✓ Hotovo za 1s"]
    messages = [START, *other_tenant_run, START, START, SUCCESS, START]
    write_log(
        tmp_path / "sync.log",
        *(make_log_line(day, message) for day, message in enumerate(messages, 1)),
    )
    assert_same_rows(
        log_failure_streaks(spark, None, log_dir=tmp_path),
        [
            (0, 1, "a", 2, make_timestamp(1), True, make_timestamp(5)),
            (0, 5, "a", 1, make_timestamp(7), False, None),
        ],
    )


def test_reports_gap_only_when_load_interval_exceeds_lookback(spark, tmp_path):
    messages = [
        "[a] db / FA (mode=incremental, backfill=False, days_back=7)",
        "[a] ✓ db / FA: 1 řádků",
    ]
    write_log(
        tmp_path / "sync.log",
        *(make_log_line(day, message) for day in (1, 8, 16) for message in messages),
    )
    assert_same_rows(
        log_lookback_gaps(spark, None, log_dir=tmp_path),
        [(0, 0, 5, "a", "db", "FA", make_timestamp(8), make_timestamp(16), 7, 86_400)],
    )
