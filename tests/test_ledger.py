from datetime import date, datetime, timedelta

import pytest

from ledgerlift.plans.ledger import (
    Ledger,
    from_last_run,
    from_mark,
    ledger_reset,
    ledger_update,
    run_and_record_steps,
    sync_and_record,
    sync_since_last_run,
    sync_since_mark,
)
from ledgerlift.plans.loader import Loader
from ledgerlift.plans.steps import build_uniform_steps
from ledgerlift.settings import AS_OF
from ledgerlift.sources.tables import Source
from tests.comparison import assert_same_rows
from tests.sources import database, make_header, make_line, task, write_source

NEXT_MONTH = AS_OF + timedelta(days=30)


def write_receipt_source(source_dir, *documents):
    """Write a source with one POS receipt per (document date, save time) pair."""
    return write_source(
        source_dir,
        source_databases=[database(1, "a")],
        doc_headers=[
            make_header(1, "PH", doc_id, datum=doc_date, datsave=saved_at)
            for doc_id, (doc_date, saved_at) in enumerate(documents)
        ],
        doc_lines=[
            make_line(1, "PH", doc_id, doc_id) for doc_id in range(len(documents))
        ],
    )


def test_missing_source_ledger_reads_as_empty(spark, tmp_path):
    assert Source(spark, tmp_path).ledger.isEmpty()


def test_watermark_excludes_older_documents_until_reset(spark, warehouse, tmp_path):
    initial_doc = (datetime(2025, 6, 30, 15), AS_OF)
    backdated_doc = (datetime(2025, 6, 29), AS_OF)
    same_day_doc = (datetime(2025, 6, 30), AS_OF)
    sync_since_mark(
        spark,
        write_receipt_source(tmp_path / "before", initial_doc),
        warehouse_dir=warehouse.root,
    )

    updated_dir = write_receipt_source(
        tmp_path / "after", initial_doc, backdated_doc, same_day_doc
    )
    target_df = sync_since_mark(spark, updated_dir, warehouse_dir=warehouse.root)
    assert_same_rows(target_df.select("ID"), [("PH-0",), ("PH-2",)])
    Ledger(warehouse).reset("PH")
    assert (
        sync_since_mark(spark, updated_dir, warehouse_dir=warehouse.root).count() == 3
    )


def test_sync_since_last_run_catches_up_after_outage(spark, warehouse, tmp_path):
    sync_since_last_run(
        spark, write_receipt_source(tmp_path / "before"), warehouse_dir=warehouse.root
    )
    updated_dir = write_receipt_source(
        tmp_path / "after", (None, AS_OF), (None, AS_OF + timedelta(microseconds=1))
    )
    target_df = sync_since_last_run(
        spark, updated_dir, warehouse_dir=warehouse.root, as_of=NEXT_MONTH
    )

    assert_same_rows(target_df.select("ID"), [("PH-1",)])
    assert_same_rows(
        Ledger(warehouse).read().where("table_name = 'PH'"),
        [
            (
                "a",
                "PH",
                NEXT_MONTH,
                NEXT_MONTH.date(),
                1,
                "incremental",
                AS_OF,
                NEXT_MONTH,
            )
        ],
    )


@pytest.mark.parametrize(
    ("rule", "condition"),
    [
        (from_last_run, "DatSave >= :cutoff"),
        (from_last_run, "DatSave >= :as_of - make_dt_interval(:days_back)"),
        (from_mark, "Datum >= :mark"),
    ],
)
def test_custom_extract_resumes_like_builtin_extract(
    spark, warehouse, tmp_path, rule, condition
):
    (tmp_path / "mine.sql").write_text(f"SELECT ID FROM PH WHERE {condition}")
    before_first_run = AS_OF - timedelta(days=2)
    during_outage = AS_OF + timedelta(days=10)
    for as_of, save_times in (
        (AS_OF, []),
        (NEXT_MONTH, [before_first_run, during_outage]),
    ):
        source = Source(
            spark,
            write_receipt_source(
                tmp_path / str(len(save_times)),
                *zip(save_times, save_times, strict=True),
            ),
        )
        steps = build_uniform_steps(source, ["mine.sql"], as_of=as_of)
        run_and_record_steps(
            Loader(source, warehouse, sql_dir=tmp_path), steps, as_of, rule
        ).raise_on_failure()
    assert_same_rows(warehouse.read("mine"), [("a", "1")])


def test_rows_recorded_in_ledger_exist_in_target(spark, warehouse, tmp_path):
    source_dir = write_receipt_source(tmp_path / "source", (None, AS_OF))
    ledger_update(spark, source_dir, warehouse_dir=warehouse.root)
    assert (
        sync_since_last_run(spark, source_dir, warehouse_dir=warehouse.root).count()
        == 1
    )


def test_ledger_records_only_published_tables_and_counts_merged_rows(spark, tmp_path):
    source_dir = write_source(
        tmp_path,
        source_databases=[database(1, "a")],
        sync_tasks=[
            task("a", 1, "FA.sql"),
            task("a", 2, "SKz.sql"),
            task("a", 3, "PH.sql"),
        ],
        doc_headers=[
            make_header(1, "FA", 1, datum=datetime(2030, 1, 2)),
            make_header(1, "FA", 2),
        ],
    )
    ledger_df = sync_and_record(spark, source_dir).select(
        "table_name", "records_synced", "last_max_date"
    )
    assert_same_rows(ledger_df, [("FA", 2, date(2030, 1, 2))])


def test_ledger_reset_filters_by_tenant_and_is_idempotent(spark, warehouse, tmp_path):
    entries = [("a", "FA"), ("b", "FA"), ("b", "fa")]
    source_dir = write_source(
        tmp_path,
        sync_metadata=[
            dict(tenant=tenant, table_name=name) for tenant, name in entries
        ],
    )
    for _ in range(2):
        ledger_df = ledger_reset(
            spark, source_dir, tenant="a", warehouse_dir=warehouse.root
        )
        assert_same_rows(ledger_df.select("tenant", "table_name"), entries[1:])
