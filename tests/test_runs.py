"""End-to-end run tests covering step selection, load order and state after a failure."""

import logging
import threading
import time
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest

from ledgerlift.audits.stored import verify_target
from ledgerlift.extracts.documents import INVOICE_LINES
from ledgerlift.plans.backfill import backfill_extracts
from ledgerlift.plans.landing import land_tables
from ledgerlift.plans.loader import Loader
from ledgerlift.plans.operations import rehearse_load
from ledgerlift.plans.report import RunFailed
from ledgerlift.plans.runner import run_steps
from ledgerlift.plans.steps import Selection, Task, build_configured_steps, list_steps
from ledgerlift.plans.sync import (
    refresh_invoice_lines,
    run_all_tenants,
    sync_invoice_lines,
    sync_logged_run,
)
from ledgerlift.runlog.loads import log_table_loads
from ledgerlift.runlog.runs import log_runs
from ledgerlift.settings import AS_OF
from ledgerlift.sinks.warehouse import Warehouse
from ledgerlift.sinks.writes import Load, Replace, publish
from ledgerlift.sources.registry import read_databases
from ledgerlift.sources.tables import Source
from tests.comparison import assert_same_rows, rows_of
from tests.sources import database, make_header, make_line, task, write_source

# Tenant 'a' lists 2024 before 2023, so 2023 loads after 2024.
DATABASES = [
    database(1, "a"),
    database(2, "a", 1),
    database(3, "a", 2),
    database(4, "b"),
]
TASKS = [
    task(tenant, task_no, sql_file, load_mode=mode)
    for tenant in "ab"
    for task_no, sql_file, mode in [
        (1, "SKz.sql", "full"),
        (2, "FA.sql", None),
        (3, "PH.sql", None),
    ]
]


def write_shop_source(source_dir, tasks=TASKS):
    """Write a source with invoice line 1 in every database and line 2 in both historical ones."""
    line_keys = [(1, 1), (2, 1), (3, 1), (4, 1), (2, 2), (3, 2)]
    return write_source(
        source_dir,
        source_databases=DATABASES,
        sync_tasks=tasks,
        doc_headers=[make_header(db_id, "FA", 1) for db_id in range(1, 5)],
        doc_lines=[
            make_line(db_id, "FA", line_id, 1, kod=f"from {db_id}")
            for db_id, line_id in line_keys
        ],
        stock_cards=[
            dict(db_id=db_id, id=1, ids=f"from {db_id}") for db_id in range(1, 5)
        ],
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_shop_source(tmp_path_factory.mktemp("shop"))


@pytest.fixture
def run(spark, shop, warehouse):
    """Provide a function that runs the configured tasks and returns per-tenant statuses in step order."""

    def run_tasks(source=shop, **options):
        report = run_all_tenants(
            spark, source, warehouse_dir=warehouse.root, **options
        ).collect()
        return {
            r.tenant: [step.status for step in report if step.tenant == r.tenant]
            for r in report
        }

    return run_tasks


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, ["erp_2025"]),
        ({"backfill": True}, ["erp_2024", "erp_2023", "erp_2025"]),
        ({"backfill": True, "db_name": "erp_2024"}, ["erp_2024"]),
        ({"db_name": "erp_2024"}, [None]),
    ],
)
def test_loads_historical_databases_in_listed_order_then_current(
    spark, shop, options, expected
):
    steps = build_configured_steps(
        Source(spark, shop), Selection("a", files=["FA.sql"], **options)
    )
    assert [step.database and step.database.db_name for step in steps] == expected


def test_lookback_falls_back_to_tenant_and_backfill_uses_separate_setting(
    spark, tmp_path
):
    tasks = [
        task("b", 1, "FA.sql", days_back=0, tenant_days_back=30),
        task("b", 2, "FA.sql", tenant_days_back=30, backfill_days_back=90),
        task("b", 3, "FA.sql"),
    ]
    source = Source(spark, write_shop_source(tmp_path, tasks))
    for backfill, expected in ((False, [0, 30, 7]), (True, [4000, 90, 4000])):
        steps = build_configured_steps(source, Selection(backfill=backfill))
        assert [step.window.days_back for step in steps] == expected


def test_unknown_tenant_raises(run):
    with pytest.raises(LookupError, match="'A'"):
        run(tenant="A")


def test_skips_tenant_without_requested_database(run, warehouse):
    statuses = run(backfill=True, db_name="erp_2024", files=["SKz.sql"], strict=True)
    assert statuses == {"a": ["loaded"], "b": ["skipped"]}
    assert warehouse.tenants() == ["a"]


def test_backfill_upserts_in_database_order_and_appends_full_load_tables(
    run, warehouse
):
    for _ in range(2):
        run(tenant="a", backfill=True)
    assert_same_rows(
        warehouse.read("FA").select("ID", "Kod"),
        [("FA-1", "from 1"), ("FA-2", "from 3")],
    )
    assert_same_rows(
        warehouse.read("SKz").select("IDS"),
        [(f"from {db_id}",) for db_id in (1, 2, 3)] * 2,
    )


def test_backfill_of_single_historical_database_overwrites_newer_rows(
    spark, shop, warehouse
):
    options = {"warehouse_dir": warehouse.root, "tenant": "a"}
    sync_invoice_lines(spark, shop, **options)
    target_df = backfill_extracts(
        spark, shop, ["FA.sql"], db_name="erp_2024", **options
    )
    assert_same_rows(target_df.select("Kod"), [("from 2",)] * 2)


def test_keep_databases_apart_preserves_all_rows_and_is_idempotent(
    spark, shop, warehouse
):
    options = {"warehouse_dir": warehouse.root, "keep_databases_apart": True}
    counts = [
        backfill_extracts(spark, shop, ["FA.sql"], **options).count() for _ in range(2)
    ]
    assert counts == [6, 6]
    with pytest.raises(RunFailed, match="keeps databases apart"):
        sync_invoice_lines(spark, shop, warehouse_dir=warehouse.root, tenant="a")


def test_only_full_load_propagates_source_deletes(spark, shop, warehouse, tmp_path):
    empty_source = write_source(tmp_path / "emptied", source_databases=DATABASES)
    sync_invoice_lines(spark, shop, warehouse_dir=warehouse.root)
    assert (
        sync_invoice_lines(spark, empty_source, warehouse_dir=warehouse.root).count()
        == 2
    )
    assert (
        refresh_invoice_lines(spark, empty_source, warehouse_dir=warehouse.root).count()
        == 0
    )


def test_invoices_without_lines_do_not_trigger_full_rewrite(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    days = [AS_OF - timedelta(days=15 * n) for n in range(24)]
    source = write_source(
        tmp_path / "source",
        source_databases=[database(1, "a")],
        doc_headers=[
            make_header(1, "FA", n, datum=day, datsave=day)
            for n, day in enumerate(days)
        ],
        doc_lines=[make_line(1, "FA", n, n) for n in range(1, 24, 2)],
    )
    files_before = set(
        refresh_invoice_lines(spark, source, warehouse_dir=warehouse.root).inputFiles()
    )
    files_after = set(
        sync_invoice_lines(spark, source, warehouse_dir=warehouse.root).inputFiles()
    )
    assert len(files_before) > 3 and len(files_before - files_after) == 1
    assert_same_rows(
        spark.read.parquet(*files_before - files_after).select("ID"), [("FA-",)] * 12
    )


@pytest.mark.parametrize("is_small", [True, False])
def test_only_large_backfill_partitions_database_by_month(
    spark, tmp_path, configure, monkeypatch, is_small
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    if not is_small:
        monkeypatch.setattr("ledgerlift.plans.loader.SMALL_BACKFILL_BYTES", 0)
    days = [AS_OF - timedelta(days=30 * n) for n in range(24)]
    source = write_source(
        tmp_path / "source",
        source_databases=DATABASES[:2],
        doc_headers=[
            make_header(1 + n // 12, "FA", n, datum=day) for n, day in enumerate(days)
        ],
        doc_lines=[make_line(1 + n // 12, "FA", n, n) for n in range(24)],
    )
    target_df = backfill_extracts(spark, source, ["FA.sql"])
    assert_same_rows(target_df.select("ID"), [(f"FA-{n}",) for n in range(24)])
    assert (
        len(target_df.inputFiles()) == 2
        if is_small
        else len(target_df.inputFiles()) > 4
    )


def test_sync_is_idempotent(spark, awkward_dir, warehouse):
    first_run_rows = rows_of(
        sync_invoice_lines(spark, awkward_dir, warehouse_dir=warehouse.root)
    )
    assert_same_rows(
        sync_invoice_lines(spark, awkward_dir, warehouse_dir=warehouse.root),
        first_run_rows,
    )


def test_tasks_on_same_table_are_applied_in_order(run, warehouse, tmp_path):
    tasks = [
        task("a", 1, "FA.sql"),
        task("a", 2, "FA.sql", load_mode="full", days_back=0),
        task("b", 1, "FA.sql", load_mode="full", days_back=0),
        task("b", 2, "FA.sql"),
    ]
    run(
        write_shop_source(tmp_path / "source", tasks),
        as_of=AS_OF + timedelta(hours=1),
        strict=True,
    )
    assert_same_rows(warehouse.read("FA").select("tenant", "ID"), [("b", "FA-1")])


@pytest.mark.parametrize("backfill", [False, True])
def test_batched_steps_match_sequential_execution(spark, awkward_dir, backfill):
    source = Source(spark, awkward_dir)
    tasks = [
        Task("plain", 1, "FA.sql", days_back=14),
        Task("plain", 2, "SKzCeny.sql", key_column="EAN"),
        Task("plain", 3, "FA.sql", days_back=0, backfill_days_back=0),
        Task("", 1, "FA.sql", "full"),
        Task("", 2, "FA.sql", key_column="Kod"),
    ]
    steps = list_steps(read_databases(source), tasks, Selection(backfill=backfill))
    batched_loader = Loader(source, Warehouse(spark))
    sequential_loader = Loader(source, Warehouse(spark))
    run_steps(batched_loader, steps).raise_on_failure()
    for step in steps:
        run_steps(sequential_loader, [step]).raise_on_failure()
    for sql_file in ("FA.sql", "SKzCeny.sql"):
        assert_same_rows(
            batched_loader.read_back(sql_file),
            rows_of(sequential_loader.read_back(sql_file)),
        )


def test_corrupt_source_file_fails_only_dependent_step(spark, shop, run, tmp_path):
    land_tables(Source(spark, shop), str(tmp_path / "landed"))
    [corrupt_file] = (tmp_path / "landed/doc_lines.parquet/db_id=3").rglob("*.parquet")
    # Deliberately corrupted for the test.
    corrupt_file.write_bytes(b"not parquet")
    assert run(tmp_path / "landed", backfill=True, files=["SKz.sql", "FA.sql"]) == {
        "a": ["loaded", "loaded", "loaded", "failed", "not_run", "not_run"],
        "b": ["loaded", "loaded"],
    }


def test_all_tenants_and_databases_share_one_load_per_table(run, monkeypatch):
    loads, original_stage = [], Loader.stage

    def spy_stage(self, steps, staging):
        loads.append((steps[0].task.table, len(steps)))
        return original_stage(self, steps, staging)

    monkeypatch.setattr(Loader, "stage", spy_stage)
    run(backfill=True, strict=True)
    assert sorted(loads) == [("FA", 4), ("PH", 4), ("SKz", 4)]


@pytest.mark.parametrize(("backfill", "later_steps"), [(False, 1), (True, 7)])
def test_shared_load_failure_stops_only_affected_tenant(
    run, table, warehouse, backfill, later_steps
):
    missing_columns_df = table("tenant string, ID string", ("a", "FA-1"))
    publish(warehouse, Load("FA", missing_columns_df), Replace())

    assert run(backfill=backfill) == {
        "a": ["loaded", "failed", *["not_run"] * later_steps],
        "b": ["loaded"] * 3,
    }
    assert warehouse.tables("a") == ["FA", "SKz"]
    assert_same_rows(warehouse.read("FA", ["a"]), [("a", "FA-1")])
    assert [warehouse.read("SKz", [tenant]).count() for tenant in "ab"] == [1, 1]
    assert not any(Path(warehouse.root).glob("_staging*"))


def test_commit_failure_stops_tenant_and_raises_in_strict_mode(
    run, warehouse, monkeypatch
):
    original_commit = Warehouse.commit

    def failing_commit(self, change, staging):
        if change.target.folder.endswith("=a/FA"):
            raise OSError("quota exceeded")
        original_commit(self, change, staging)

    monkeypatch.setattr(Warehouse, "commit", failing_commit)
    with pytest.raises(RunFailed, match="a/FA: quota exceeded") as exc_info:
        run(strict=True)
    statuses = [result.status for result in exc_info.value.report.results]
    assert statuses == ["loaded", "failed", "not_run", "loaded", "loaded", "loaded"]
    assert warehouse.tables("a") == ["SKz"]


@pytest.mark.parametrize("fault", ["unwritable", "at commit"])
def test_backfill_does_not_publish_steps_after_target_failure(
    run, warehouse, monkeypatch, fault
):
    original_commit = Warehouse.commit

    def failing_commit(self, change, staging):
        if change.target.table == "PH":
            raise OSError("quota exceeded")
        original_commit(self, change, staging)

    if fault == "unwritable":
        Path(warehouse.root, "tenant=a").mkdir(parents=True)
        Path(warehouse.root, "tenant=a", "PH").touch()
    else:
        monkeypatch.setattr(Warehouse, "commit", failing_commit)
    statuses = run(tenant="a", backfill=True, files=["FA.sql", "PH.sql"])
    assert statuses == {"a": ["loaded", "failed", *["not_run"] * 4]}
    assert_same_rows(warehouse.read("FA").select("Kod"), [("from 2",)] * 2)
    assert fault == "at commit" or warehouse.target("a", "FA").version == 1


@pytest.mark.parametrize("file_bytes", [1, 10**6])
def test_logs_separate_run_per_tenant_and_timings_per_load(spark, tmp_path, file_bytes):
    tasks = [*TASKS[:2], task("a", 3, "absent\n.sql"), *TASKS[3:]]
    log_dir = tmp_path / "logs"
    outcomes_df = sync_logged_run(
        spark,
        write_shop_source(tmp_path, tasks),
        log_dir=log_dir,
        log_file_bytes=file_bytes,
    )
    assert_same_rows(
        outcomes_df,
        [("a", "failed", "SKz,FA", 2, True), ("b", "success", "SKz,FA,PH", 2, False)],
    )
    runs_df = log_runs(spark, None, log_dir=log_dir).select(
        "run_no", "tenant", "line_count"
    )
    assert_same_rows(runs_df, [(1, "b", 8), (2, "a", 8)])
    assert len(list(log_dir.glob("sync.log*"))) == (16 if file_bytes == 1 else 1)

    loads = log_table_loads(spark, None, log_dir=log_dir).collect()
    first_run_loads = sorted(loads, key=lambda load: (-load.rotation, load.line_no))[:3]
    for earlier, later in pairwise(first_run_loads):
        assert (
            earlier.started_at + timedelta(seconds=earlier.seconds) <= later.started_at
        )


def test_interrupt_after_staging_publishes_nothing_and_rerun_succeeds(
    run, warehouse, monkeypatch
):
    def interrupted_commit(self, change, staging):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "commit", interrupted_commit)
        run(backfill=True)
    assert not any(Path(warehouse.root).iterdir())
    run(backfill=True, strict=True)
    assert warehouse.read("SKz").count() == 4


def test_dry_run_reports_counts_without_publishing(spark, shop, warehouse):
    sync_invoice_lines(spark, shop, warehouse_dir=warehouse.root, tenant="a")
    counts_df = rehearse_load(spark, shop, warehouse_dir=warehouse.root)
    assert_same_rows(counts_df, [("a", 1, 0, 1), ("b", 1, 1, 0)])
    assert warehouse.tenants() == ["a"]


def test_run_logs_start_loads_and_outcome(run, caplog):
    with caplog.at_level(logging.INFO, logger="ledgerlift"):
        run(tenant="b", files=["FA.sql"])
    *progress, outcome = [
        r.getMessage() for r in caplog.records if r.name == "ledgerlift"
    ]
    assert progress == [
        "[b] START (backfill=False)",
        "[b] erp_2025 / FA (mode=incremental, backfill=False, days_back=7)",
        "[b] ✓ erp_2025 / FA: 1 řádků (incremental), 1 inserted, 0 updated",
    ]
    assert outcome.startswith("[b] ✓ Hotovo za ")


def test_cancelled_job_aborts_run_without_retry(spark, run, monkeypatch):
    attempts, sc = [], spark.sparkContext

    def cancel_once_running():
        while not sc.statusTracker().getJobIdsForGroup("endless"):
            time.sleep(0.05)
        sc.cancelAllJobs()

    def cancelled_stage(self, steps, staging):
        attempts.append(steps)
        threading.Thread(target=cancel_once_running).start()
        sc.setJobGroup("endless", "runs until it is cancelled")
        spark.range(0, 10**13, 1, 2).selectExpr("max(xxhash64(id))").collect()

    monkeypatch.setattr(Loader, "stage", cancelled_stage)
    with pytest.raises(Exception, match="cancelled"):
        run(files=["FA.sql"])
    assert len(attempts) == 1


def test_verify_target_detects_line_changes_without_header_update(
    spark, warehouse, tmp_path
):
    def write_snapshot(name, *lines):
        return write_source(
            tmp_path / name,
            source_databases=DATABASES,
            doc_headers=[make_header(1, "FA", 1), make_header(1, "FA", 2)],
            doc_lines=[
                make_line(1, "FA", line_id, 1, kc=amount) for line_id, amount in lines
            ],
        )

    sync_invoice_lines(
        spark,
        write_snapshot("then", (1, 5), (2, 5), (3, 5)),
        warehouse_dir=warehouse.root,
    )
    current_source = Source(spark, write_snapshot("now", (1, 5), (2, 6), (4, 5)))
    assert_same_rows(
        verify_target(current_source, warehouse, INVOICE_LINES).drop("tenant"),
        [("FA-2", "stale", "Kc"), ("FA-3", "extra", None), ("FA-4", "missing", None)],
    )


def test_verify_target_reports_duplicates_and_their_stale_columns(
    spark, warehouse, tmp_path
):
    for amount in (5, 6):
        source = write_source(
            tmp_path / str(amount),
            source_databases=DATABASES[:1],
            doc_headers=[make_header(1, "FA", 1), make_header(1, "FA", 2)],
            doc_lines=[make_line(1, "FA", 1, 1), make_line(1, "FA", 2, 1, kc=amount)],
        )
        backfill_extracts(
            spark, source, ["FA.sql"], warehouse_dir=warehouse.root, mode="full"
        )
    assert_same_rows(
        verify_target(Source(spark, source), warehouse, INVOICE_LINES).drop("tenant"),
        [
            ("FA-", "repeated", None),
            ("FA-1", "repeated", None),
            ("FA-2", "repeated", "Kc"),
        ],
    )
