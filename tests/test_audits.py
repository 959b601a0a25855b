"""Test audits and batch statistics against manually calculated results."""

from datetime import date, datetime, timedelta

from ledgerlift.audits import consistency, integrity, losses, stock
from ledgerlift.extracts.sizing import load_row_counts
from ledgerlift.plans import batches
from ledgerlift.runlog.errors import log_error_digest
from ledgerlift.settings import AS_OF
from tests.comparison import assert_same_rows
from tests.sources import (
    make_card,
    make_code_entry,
    database,
    make_header,
    make_line,
    money,
)

YEARLY_DATABASES = [database(1, "a"), database(2, "a", 1), database(3, "a", 2)]
MICROSECOND = timedelta(microseconds=1)
OLDEST_TIMESTAMP = datetime(2014, 7, 19, 2)
BATCH_DATES = [datetime(2025, 6, day) for day in (1, 2, 3, 4)]


def make_fetched_rows(*rows):
    """Build fetched rows with sequential row IDs from (batch index, key, values) tuples."""
    return [
        dict(
            row_id=row_id,
            tenant="a",
            fetched_at=BATCH_DATES[batch_index],
            id=key,
            **values
        )
        for row_id, (batch_index, key, values) in enumerate(rows)
    ]


def test_unloaded_lines_report_first_matching_reason(run_on):
    save_times = {1: OLDEST_TIMESTAMP, 2: None, 3: OLDEST_TIMESTAMP - MICROSECOND}
    cases = [
        (make_line(9, "PH", 1, 1), "unknown_database"),
        (make_line(1, "PH", 2, 7, kod=None), "no_header"),
        (make_line(1, "PH", 3, 2, kod=None), "no_change_time"),
        (make_line(1, "PH", 4, 3, kod=None), "too_old"),
        (make_line(1, "PH", 5, 1, kod=None), "no_item_code"),
        (make_line(2, "PH", 5, 1), None),
        (make_line(2, "PH", 6, 1), "overwritten"),
        (make_line(1, "PH", 6, 1, kod=""), None),
    ]
    result_df = run_on(
        losses.unloaded_lines,
        source_databases=YEARLY_DATABASES,
        doc_headers=[
            make_header(2, "PH", 1),
            *(
                make_header(1, "PH", n, datsave=saved_at)
                for n, saved_at in save_times.items()
            ),
        ],
        doc_lines=[line for line, _ in cases],
    )
    expected = [(line["db_id"], line["id"], reason) for line, reason in cases if reason]
    assert_same_rows(result_df.select("db_id", "line_id", "reason"), expected)


def test_key_collisions_are_classified_and_resolve_to_last_loaded_database(run_on):
    lines = [(1, 1, 1, 5), (2, 1, 1, 5), (3, 1, 1, 5), (2, 2, 1, 5), (3, 2, 1, 6)]
    lines += [(1, 3, 1, 5), (2, 3, 9, None)]
    result_df = run_on(
        losses.key_collisions,
        source_databases=YEARLY_DATABASES,
        doc_headers=[make_header(db_id, "FA", 1, cislo="F1") for db_id in (1, 2, 3)],
        doc_lines=[
            make_line(db_id, "FA", line_id, header_id, kc=kc)
            for db_id, line_id, header_id, kc in lines
        ],
    )
    assert_same_rows(
        result_df.drop("tenant"),
        [
            ("FA-1", 3, 1, "identical", money(10)),
            ("FA-2", 2, 3, "edited", money(5)),
            ("FA-3", 2, 1, "different_document", money(0)),
        ],
    )


def test_reconciliation_reports_only_changes_missed_by_lookback(run_on):
    cutoff = AS_OF - timedelta(days=7)
    lines = [
        (2, 1, 1, 1),
        (2, 2, 1, 1),
        (2, 3, 1, 1),
        (1, 1, 1, 2),
        (1, 2, 2, 2),
        (1, 4, 2, 2),
    ]
    result_df = run_on(
        losses.reconcile_target_with_source,
        source_databases=YEARLY_DATABASES,
        doc_headers=[
            make_header(2, "FA", 1),
            make_header(1, "FA", 1, datsave=cutoff),
            make_header(1, "FA", 2, datsave=cutoff - MICROSECOND),
        ],
        doc_lines=[
            make_line(db_id, "FA", line_id, header_id, kc=kc)
            for db_id, line_id, header_id, kc in lines
        ],
    )
    assert_same_rows(
        result_df.selectExpr("ID", "finding", "int(target_kc)", "int(source_kc)"),
        [
            ("FA-2", "stale", 1, 2),
            ("FA-3", "extra", 1, None),
            ("FA-4", "missing", None, 2),
        ],
    )


def test_high_water_mark_misses_late_edits_to_older_or_undated_documents(run_on):
    watermark = BATCH_DATES[1]
    synced_at = BATCH_DATES[3]
    cases = [
        (watermark - MICROSECOND, synced_at + MICROSECOND),
        (None, synced_at + MICROSECOND),
        (watermark, AS_OF),
        (None, synced_at),
    ]
    result_df = run_on(
        losses.edits_missed_by_mark,
        sync_metadata=[
            dict(
                tenant="a",
                table_name="FA",
                last_sync_timestamp=synced_at,
                last_max_date=watermark.date(),
            )
        ],
        doc_headers=[
            make_header(1, "FA", n, datum=doc_date, datsave=saved_at)
            for n, (doc_date, saved_at) in enumerate(cases)
        ],
        doc_lines=[make_line(1, "FA", 1, 0, kod=None, kc=4)],
    )
    assert_same_rows(
        result_df.selectExpr("header_id", "line_count", "int(amount)"),
        [(0, 1, 4), (1, 0, 0)],
    )


def test_dangling_references_are_checked_per_database(run_on):
    result_df = run_on(
        integrity.dangling_references,
        doc_headers=[
            make_header(1, "FA", n, refad=partner_id)
            for n, partner_id in enumerate([1, 2, 2, 0, None])
        ],
        partners=[dict(db_id=1, id=1), dict(db_id=2, id=2)],
    )
    assert_same_rows(result_df, [(1, "doc_headers", "refad", 3, 2, 1)])


def test_line_amount_tolerance_is_inclusive(run_on):
    amounts = ["18.02", "18.0201", "17.98", "17.9799"]
    pricing = dict(mnozstvi=2.0, kcjedn=10, sleva=10)
    lines = [
        make_line(1, "FA", n, 1, kc=money(kc), **pricing)
        for n, kc in enumerate(amounts)
    ]
    result_df = run_on(integrity.line_amount_mismatches, doc_lines=lines)
    assert_same_rows(result_df.select("line_id", "expected"), [(1, 18.0), (3, 18.0)])


def test_document_number_gaps_are_computed_across_yearly_databases(run_on):
    doc_numbers = [(1, "F001"), (2, "F2"), (1, "F2"), (1, "F6"), (1, "f4"), (1, "F5x")]
    result_df = run_on(
        integrity.document_number_gaps,
        source_databases=YEARLY_DATABASES,
        doc_headers=[
            make_header(db_id, "FA", n, cislo=doc_number)
            for n, (db_id, doc_number) in enumerate(doc_numbers)
        ],
    )
    assert_same_rows(result_df, [("a", "FA", "F", 3, 5, 3)])


def test_lot_balance_check_skips_cards_without_lots(run_on):
    result_df = run_on(
        stock.lot_balance_mismatches,
        stock_cards=[make_card(1, stavz=4), make_card(2), make_card(3, stavz=9)],
        card_lots=[dict(db_id=1, refag=card_id, stavvc=2) for card_id in (1, 1, 2, 7)],
    )
    assert_same_rows(result_df, [(1, 2, "item", None, 1, money(2), money(-2))])


def test_stock_card_changes_use_exact_comparison_with_previous_year(run_on):
    previous_cards = [
        make_card(card_id, db_id=2, nazev="Tea", stavz=1) for card_id in (1, 2, 3)
    ]
    current_cards = [
        make_card(1, nazev="Tea", stavz=1),
        make_card(2, nazev="Tea ", ean="", stavz=1),
        make_card(4, stavz=5),
    ]
    result_df = run_on(
        stock.stock_card_changes,
        source_databases=YEARLY_DATABASES,
        stock_cards=previous_cards + current_cards,
    )
    assert_same_rows(
        result_df.selectExpr(
            "card_id", "change_kind", "changed_columns", "int(new_stock)"
        ),
        [
            (2, "changed", "ean,nazev", 1),
            (3, "removed", None, None),
            (4, "added", None, 5),
        ],
    )


def test_consistency_audits_report_each_finding_once(run_on):
    tables = dict(
        source_databases=YEARLY_DATABASES,
        doc_headers=[
            make_header(db_id, "FA", n, cislo="F1")
            for db_id, n in ((1, 1), (1, 2), (2, 1))
        ],
        doc_lines=[
            make_line(1, "FA", 1, 1),
            make_line(1, "FA", 2, 1, kod="ITEM "),
            make_line(2, "FA", 1, 1, kod=None, refstr=1),
        ],
        stock_cards=[make_card(1)],
        code_lists=[
            make_code_entry("sStr", 1, stext=label, db_id=n)
            for n, label in enumerate(["new", "old", "new"], 1)
        ],
    )
    for audit, expected in (
        (consistency.repeated_document_numbers, {"F1", 2}),
        (consistency.unknown_item_codes, {"ITEM ", "item"}),
        (consistency.renamed_cost_centres, {"old", "new"}),
    ):
        [finding] = run_on(audit, **tables).collect()
        assert expected <= set(finding)


def test_backfill_row_counts_follow_extract_rules(run_on):
    counts_df = run_on(
        load_row_counts,
        doc_headers=[
            make_header(1, "FA", 1),
            make_header(1, "FA", 2),
            make_header(1, "PH", 1),
            make_header(1, "SKPP", 1),
        ],
        doc_lines=[make_line(1, "PH", 1, 1), make_line(1, "PH", 2, 1, kod=None)],
        stock_cards=[make_card(1, vprviditelnostbi=True), make_card(2), make_card(3)],
        card_lots=[
            dict(db_id=1, refag=2, datexp=AS_OF, stavvc=balance) for balance in (-1, 0)
        ],
    )
    expected = dict(
        FA=2, PH=1, SKPP=0, SKPV=0, SKz=3, SKzExtended=3, SKzCeny=1, SKzSarze=1
    )
    assert_same_rows(counts_df.select("table_name", "row_count"), expected.items())


def test_reverting_to_previous_values_creates_new_version(run_on):
    states = [(0, "a"), (1, "ignored"), (1, "a"), (2, None), (3, "a")]
    rows = make_fetched_rows(
        *((batch_index, "k", dict(kod=kod)) for batch_index, kod in states),
        (0, None, {})
    )
    history_df = run_on(batches.row_version_history, fetched_rows=rows)
    assert_same_rows(
        history_df.select(
            "version_no", "valid_from", "valid_to", "times_fetched", "kod"
        ),
        [
            (1, BATCH_DATES[0], BATCH_DATES[2], 2, "a"),
            (2, BATCH_DATES[2], BATCH_DATES[3], 1, None),
            (3, BATCH_DATES[3], None, 1, "a"),
        ],
    )


def test_null_keys_count_as_inserts_in_every_batch(run_on):
    keys = [(0, "k"), (0, "k"), (0, None), (0, None), (1, "k"), (1, "K"), (1, None)]
    stats_df = run_on(
        batches.merge_statistics,
        fetched_rows=make_fetched_rows(*((*key, {}) for key in keys)),
    )
    assert_same_rows(
        stats_df.drop("tenant"),
        [(BATCH_DATES[0], 4, 2, 0, 2, 2), (BATCH_DATES[1], 3, 2, 1, 0, 4)],
    )


def test_high_water_mark_falls_back_to_batch_date_without_valid_dates(run_on):
    dates = [
        (0, " 2099-01-02T03:04:05 "),
        (0, "2025-01-01"),
        (1, "2025-02-30"),
        (1, None),
    ]
    rows = make_fetched_rows(
        *((batch_index, "k", dict(datum=text)) for batch_index, text in dates)
    )
    watermarks_df = run_on(batches.high_water_marks, fetched_rows=[*rows, rows[0]])
    assert_same_rows(
        watermarks_df.drop("tenant", "fetched_at"),
        [(2, 2, date(2099, 1, 2)), (2, 0, date(2025, 6, 2))],
    )


def test_error_digest_groups_by_pattern_ignoring_tenant_and_numbers(run_on):
    log_lines = [
        "2025-06-01 00:00:00 - x - ERROR - [a] code 17",
        "ERROR - code 4",
        "ERROR - ",
        "error - 1",
    ]
    log_rows = [
        dict(install_id=n, rotation=0, line_no=1, log_line=line)
        for n, line in enumerate(log_lines)
    ]
    assert_same_rows(
        run_on(log_error_digest, run_log=log_rows),
        [("code #", 2, 2, BATCH_DATES[0], BATCH_DATES[0])],
    )
