"""Tests for the next nightly sync: upserts, change feed, deletes, relabelling and catalog reads."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerlift.filesystem import FileSystem
from ledgerlift.plans.backfill import backfill_extracts
from ledgerlift.plans.relabel import relabel_targets
from ledgerlift.plans.report import RunFailed
from ledgerlift.plans.sync import (
    read_document_changes,
    refresh_stock_levels,
    sync_document_tables,
)
from ledgerlift.reports.published import sales_and_stock
from ledgerlift.settings import AS_OF, LATER_STATE, NEXT_NIGHT
from ledgerlift.sources.tables import Source
from tests.comparison import assert_same_rows, rows_of
from tests.sources import database, make_header, make_line, write_source, write_table

LONG_AGO = AS_OF - timedelta(days=100)
DAY = datetime(2025, 6, 30)
COUNT_COLUMNS = ("rows_inserted", "rows_changed", "rows_unchanged", "rows_deleted")


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write invoices 1 (recent), 2 (outside the lookback window) and 3 (no lines, later deleted)."""
    recent_header = make_header(1, "FA", 1, datum=DAY, reltpfak=1, refstr=1)
    old_header = make_header(1, "FA", 2, datsave=LONG_AGO, refad=1, refcin=1)
    initial_lines = [(1, 1, 10), (2, 1, 20), (3, 1, 30), (5, 2, 50), (6, 2, 60)]
    updated_lines = [(1, 1, 10), (2, 1, 21), (4, 1, 40), (5, 2, 51), (7, 2, 70)]
    cost_centre = dict(db_id=1, list_name="sStr", id=1, stext="shop")
    return write_source(
        tmp_path_factory.mktemp("source"),
        source_databases=[database(1, "a")],
        doc_headers=[recent_header, old_header, make_header(1, "FA", 3)],
        doc_lines=[
            make_line(1, "FA", line_id, header_id, kc=amount)
            for line_id, header_id, amount in initial_lines
        ],
        code_lists=[
            cost_centre,
            dict(db_id=1, list_name="sCin", id=1, stext="deleted later"),
        ],
        partners=[dict(db_id=1, id=1, dic="CZ1", firma="Old name")],
        stock_cards=[
            dict(db_id=1, id=n, ids=code, stavz=2)
            for n, code in enumerate(["item", "", None])
        ],
        later_doc_headers=[recent_header, old_header],
        later_doc_lines=[
            make_line(1, "FA", line_id, header_id, kc=amount)
            for line_id, header_id, amount in updated_lines
        ],
        later_code_lists=[
            cost_centre,
            dict(db_id=1, list_name="sZeme", id=7, ids="SK"),
        ],
        later_partners=[dict(db_id=1, id=1, dic="SK1", firma="New name", refzeme=7)],
    )


@pytest.fixture
def night(spark, source, warehouse):
    """Run the initial load and provide a function that runs the next sync and returns its row counts."""
    sync_options = {"warehouse_dir": warehouse.root, "sql_files": ["FA.sql"]}
    sync_document_tables(spark, source, days_back=None, **sync_options)

    def run_sync(state=LATER_STATE, **kwargs):
        report_df = sync_document_tables(
            spark, source, state=state, as_of=NEXT_NIGHT, **sync_options, **kwargs
        )
        return tuple(report_df.select(*COUNT_COLUMNS).first())

    return run_sync


def read_invoice_amounts(warehouse):
    return dict(rows_of(warehouse.read("FA").select("ID", "Kc")))


def test_change_feed_excludes_unchanged_rows_and_rerun_publishes_nothing(
    night, warehouse
):
    assert night(change_feed=True) == (1, 1, 1, 0)
    published_paths = set(Path(warehouse.root).rglob("*"))
    assert night(change_feed=True) == (0, 0, 3, 0)
    assert set(Path(warehouse.root).rglob("*")) == published_paths

    assert_same_rows(
        read_document_changes(warehouse).drop("tenant", "table_name"),
        [
            ("FA-2", "updated", "Kc", DAY, DAY, 20.0, 21.0),
            ("FA-4", "inserted", None, None, DAY, None, 40.0),
        ],
    )
    assert (
        warehouse.read("FA_changes").select("old.*").columns
        == warehouse.read("FA").columns
    )
    assert len(read_invoice_amounts(warehouse)) == 7


def test_delete_missing_applies_outside_lookback_without_updating_stale_rows(
    night, warehouse
):
    assert night(delete_missing=True) == (1, 1, 1, 3)
    assert read_invoice_amounts(warehouse) == {
        "FA-1": 10.0,
        "FA-2": 21.0,
        "FA-4": 40.0,
        "FA-5": 50.0,
    }
    assert night(delete_missing=True) == (0, 0, 3, 0)


def test_failed_publish_or_unreadable_source_leaves_warehouse_unchanged(
    night, warehouse, monkeypatch
):
    def raise_disk_full(*args):
        raise OSError("disk full")

    amounts_before = read_invoice_amounts(warehouse)
    with pytest.raises(RunFailed, match="PATH_NOT_FOUND"):
        night(state="absent", delete_missing=True)
    monkeypatch.setattr(FileSystem, "write_text", raise_disk_full)
    with pytest.raises(RunFailed, match="disk full"):
        night(change_feed=True, delete_missing=True)
    assert (
        read_invoice_amounts(warehouse) == amounts_before
        and read_document_changes(warehouse).isEmpty()
    )
    assert warehouse.staging_folders() == []


def test_relabelling_needs_only_code_lists_and_partners(
    spark, night, source, warehouse, tmp_path
):
    write_table(
        tmp_path / "source_databases.parquet", "source_databases", [database(1, "a")]
    )
    for name in ("code_lists", "partners"):
        (tmp_path / f"{name}.parquet").write_bytes(
            Path(source, f"later_{name}.parquet").read_bytes()
        )
    amounts_before = read_invoice_amounts(warehouse)
    schema = warehouse.read("FA").schema
    for changed_count in (2, 0):
        assert_same_rows(
            relabel_targets(Source(spark, tmp_path), warehouse),
            [("a", "FA", changed_count)],
        )

    target_df = warehouse.read("FA")
    assert_same_rows(
        target_df.select(
            "Cinnost", "Stredisko", "Firma", "RefZeme", "KodZeme"
        ).distinct(),
        [
            (None, "shop", None, None, "CZ"),
            (None, None, "New name", "7", "SK"),
            (*[None] * 4, "CZ"),
        ],
    )
    assert (
        read_invoice_amounts(warehouse),
        target_df.schema,
        warehouse.target("a", "FA").version,
    ) == (amounts_before, schema, 2)


def test_report_reads_current_rows_by_table_name(spark, night, source, warehouse):
    warehouse.expose("night")
    refresh_stock_levels(spark, source, warehouse_dir=warehouse.root)
    night()
    assert_same_rows(
        spark.sql("SELECT * FROM night_a.FA"), rows_of(warehouse.read("FA"))
    )
    report_df = sales_and_stock(spark, "night").selectExpr(
        "* EXCEPT (stock)", "int(stock)"
    )
    assert_same_rows(
        report_df,
        [("a", "item", 4, 101.0, DAY.date(), 1, 2), ("a", "", 0, 0.0, None, 1, 2)],
    )


def test_parquet_file_columns_match_target_columns(spark, night, source, warehouse):
    night()
    backfill_extracts(
        spark, source, ["FA.sql"], warehouse_dir=warehouse.root, mode="full"
    )
    files = list(Path(warehouse.root).rglob("*.parquet"))
    assert len(files) > 2
    assert {tuple(pq.read_schema(file).names) for file in files} == {
        tuple(warehouse.read("FA").columns)
    }
