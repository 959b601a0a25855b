"""Tests that streaming results match batch results despite out-of-order data, restarts and replays."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlift.definitions import load_sql_definition
from ledgerlift.functions.accounting import AGENDAS
from ledgerlift.operators.joins import union_all
from ledgerlift.plans.batches import ORDER_LINES
from ledgerlift.settings import AS_OF, cutoff
from ledgerlift.sinks.warehouse import Warehouse
from ledgerlift.streaming import monitoring, orders
from ledgerlift.streaming.documents import sync_documents
from ledgerlift.streaming.increments import StreamConfig, read_stream
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.sources import (
    generate_edge_case_tables,
    database,
    make_header,
    make_line,
    write_source,
    write_table,
)

TABLES = generate_edge_case_tables(seed=1)


class StreamHarness:
    """Writes input files for a streaming job and runs it until all available data is processed."""

    def __init__(self, warehouse: Warehouse, base_dir: Path, table: str, job):
        self._inbox = base_dir / "inbox"
        self._table = table
        self._inbox.mkdir()
        stream_df = read_stream(
            warehouse.spark, table, self._inbox, files_per_increment=1
        )
        self._start = lambda: job(
            stream_df, warehouse, StreamConfig(base_dir / "checkpoint")
        )

    def deliver(self, *micro_batches: list[dict]) -> None:
        for rows in micro_batches:
            write_table(
                self._inbox / f"{len(list(self._inbox.iterdir()))}.parquet",
                self._table,
                rows,
            )
        self._start().awaitTermination()


@pytest.fixture
def run_roughly(warehouse, tmp_path, monkeypatch):
    """Provide a function that streams a table in three randomly ordered micro-batches.

    The job crashes once, right after a commit in the second micro-batch, forcing a replay.
    """

    def run_with_crash(table, job):
        rows = random.Random(5).sample(TABLES[table], len(TABLES[table]))
        harness = StreamHarness(warehouse, tmp_path, table, job)
        original_commit = Warehouse.commit

        def commit_and_crash(self, change, staging):
            original_commit(self, change, staging)
            raise OSError("connection lost")

        harness.deliver(rows[0::3])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Warehouse, "commit", commit_and_crash)
            harness.deliver(rows[1::3])
        harness.deliver(rows[2::3])

    return run_with_crash


def test_keeps_latest_order_lines_and_quarantines_null_keys(
    run_roughly, warehouse, awkward_dir
):
    run_roughly("fetched_rows", orders.follow_order_lines)
    columns = ("tenant", "ID", "row_id", "fetched_at", "Kod", "Pozn", "Cena", "Sleva")
    target_df = warehouse.read(ORDER_LINES).select(*columns)
    assert_matches_sql(
        target_df, load_sql_definition("current_order_lines"), awkward_dir
    )
    null_key_row_ids = {
        (row["row_id"],) for row in TABLES["fetched_rows"] if row["id"] is None
    }
    assert_same_rows(
        warehouse.read(orders.REJECTED_ORDER_LINES).select("row_id"), null_key_row_ids
    )


def test_archives_each_row_exactly_once(run_roughly, warehouse, awkward_dir):
    run_roughly("fetched_rows", orders.archive_order_lines)
    archive_df = warehouse.read(orders.ORDER_LINE_ARCHIVE)
    assert set(archive_df.columns) == set(TABLES["fetched_rows"][0])
    columns = (
        "row_id",
        "tenant",
        "fetched_at",
        "id",
        "datum",
        "kod",
        "mnozstvi",
        "cena",
        "kc",
    )
    assert_matches_sql(
        archive_df.select(*columns),
        load_sql_definition("archived_order_lines"),
        awkward_dir,
    )


def test_query_with_trigger_interval_stays_active_and_ingests_new_files(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    config = StreamConfig(tmp_path / "checkpoint", every="100 milliseconds")
    query = orders.archive_order_lines(
        read_stream(spark, "fetched_rows", input_dir), warehouse, config
    )
    try:
        for count, row in enumerate(TABLES["fetched_rows"][:2], start=1):
            write_table(tmp_path / "draft", "fetched_rows", [row])
            (tmp_path / "draft").rename(input_dir / f"{count}.parquet")
            query.processAllAvailable()
            assert (
                query.isActive
                and warehouse.read(orders.ORDER_LINE_ARCHIVE).count() == count
            )
    finally:
        query.stop()


def test_open_order_totals(run_roughly, warehouse, awkward_dir):
    run_roughly("fetched_rows", orders.total_open_orders)
    totals_df = warehouse.read(orders.OPEN_ORDER_TOTALS)
    assert_matches_sql(totals_df, load_sql_definition("open_order_totals"), awkward_dir)


def test_completing_last_open_line_removes_its_total(warehouse, tmp_path):
    harness = StreamHarness(
        warehouse, tmp_path, "fetched_rows", orders.total_open_orders
    )
    order = dict(tenant="a", id="1", fetched_at=AS_OF, kc="2.5")
    harness.deliver([order | dict(row_id=1)])
    assert_same_rows(warehouse.read(orders.OPEN_ORDER_TOTALS), [("a", None, 1, 0, 2.5)])
    harness.deliver([order | dict(row_id=2, vyrizeno=True)])
    assert warehouse.read(orders.OPEN_ORDER_TOTALS).isEmpty()


def test_synced_documents_match_sql_definition(run_roughly, warehouse, awkward_dir):
    run_roughly("doc_headers", partial(sync_documents, source_dir=awkward_dir))
    columns = (
        "tenant",
        "ID",
        "CisloDokladu",
        "Datum",
        "Kod",
        "Mnozstvi",
        "Kc",
        "Firma",
        "KodZeme",
    )
    documents_df = union_all(
        [warehouse.read(agenda).select(*columns) for agenda in AGENDAS]
    )
    assert_matches_sql(
        documents_df, load_sql_definition("current_documents"), awkward_dir
    )


def test_joins_header_to_new_lines_and_ignores_late_older_version(warehouse, tmp_path):
    source = write_source(tmp_path / "source", source_databases=[database(1, "a")])
    harness = StreamHarness(
        warehouse, tmp_path, "doc_headers", partial(sync_documents, source_dir=source)
    )
    write_table(
        Path(source, "doc_lines.parquet"), "doc_lines", [make_line(1, "PH", 1, 1)]
    )
    newer_header = make_header(1, "PH", 1, cislo="newer")
    harness.deliver(
        [newer_header], [newer_header | dict(cislo="older", datsave=cutoff(AS_OF, 1))]
    )
    assert_same_rows(
        warehouse.read("PH").select("ID", "CisloDokladu"), [("PH-1", "newer")]
    )


def test_micro_batch_pushes_down_header_filters_to_line_scan(
    warehouse, tmp_path, awkward_dir, executed_plans, configure
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    harness = StreamHarness(
        warehouse,
        tmp_path,
        "doc_headers",
        partial(sync_documents, source_dir=awkward_dir),
    )
    harness.deliver([make_header(5, "PH", 17)])
    scans = [
        scan for scan in executed_plans().splitlines() if "doc_lines.parquet" in scan
    ]
    pushed_filters = (
        "EqualTo(agenda,PH)",
        "EqualTo(db_id,5)",
        "GreaterThanOrEqual(refag,17)",
    )
    assert scans and all(
        predicate in scan for scan in scans for predicate in pushed_filters
    )


@pytest.mark.parametrize(
    ("job", "table", "definition"),
    [
        (monitoring.follow_run_status, monitoring.RUN_STATUS, "run_status"),
        (monitoring.follow_hourly_counts, monitoring.HOURLY_COUNTS, "hourly_counts"),
    ],
)
def test_live_monitoring(run_roughly, warehouse, awkward_dir, job, table, definition):
    run_roughly("run_log", job)
    assert_matches_sql(
        warehouse.read(table).drop("tenant"),
        load_sql_definition(definition),
        awkward_dir,
    )
