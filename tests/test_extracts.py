"""Test extract business rules against manually calculated results."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import col

from ledgerlift.extracts import previews
from ledgerlift.functions.accounting import (
    company_name,
    line_or_header_value,
    invoice_type,
)
from ledgerlift.functions.amounts import to_decimal_quantity, compute_amount
from ledgerlift.plans.sync import refresh_invoice_lines, sync_invoice_lines
from ledgerlift.settings import AS_OF, cutoff
from tests.comparison import assert_same_rows, rows_of
from tests.sources import database, make_header, make_line, write_source

SHOP_DATABASES = [database(1, "shop")]


def test_line_falls_back_to_header_value_only_when_unset(table):
    df = table("own bigint, parent bigint", (7, 3), (0, 3), (None, 3), (0, 0))
    assert rows_of(df.select(line_or_header_value("own", "parent"))) == [
        (7,),
        (3,),
        (3,),
        (None,),
    ]


def test_company_name_requires_non_null_vat_id(table):
    partners = [("x", "A", "B"), ("x", None, "B"), (None, "A", "B"), ("", "A", "B")]
    df = table("dic string, firma string, firma2 string", *partners)
    assert rows_of(df.select(company_name())) == [("A",), ("B",), (None,), ("A",)]


def test_unknown_invoice_types_use_default_label(table):
    labels_df = table("reltpfak int", (1,), (2,), (None,)).select(invoice_type())
    assert rows_of(labels_df) == [("faktura vydaná",), ("(jiné)",), ("(jiné)",)]


def test_amounts_are_rounded_once_half_away_from_zero(table):
    factors = [("0.0001", "0.4995"), ("-0.0001", "0.5"), ("999999999999999", "2")]
    df = table(
        "a decimal(19,4), b decimal(19,4)",
        *(tuple(map(Decimal, pair)) for pair in factors)
    )
    products = rows_of(df.select(compute_amount(col("a"), col("b"))))
    assert products == [(0,), (Decimal("-0.0001"),), (1999999999999998,)]


def test_null_and_non_finite_quantities_default_to_zero(table):
    df = table(
        "mnozstvi double", (0.12346,), (float("nan"),), (float("-inf"),), (None,)
    )
    assert rows_of(df.select(to_decimal_quantity())) == [
        (Decimal("0.1235"),),
        (0,),
        (0,),
        (0,),
    ]


def test_large_lookback_does_not_overflow():
    assert cutoff(AS_OF, 2**31 - 1) == datetime.min


def test_lookback_is_inclusive_and_prefers_save_timestamp(spark, tmp_path):
    cutoff = AS_OF - timedelta(days=7)
    before_cutoff = cutoff - timedelta(seconds=1)
    timestamps = [
        (cutoff, None),
        (before_cutoff, None),
        (None, cutoff),
        (before_cutoff, cutoff),
        (None, None),
    ]
    headers = [
        make_header(
            1,
            "FA",
            header_id,
            cislo=str(header_id),
            datsave=saved_at,
            datcreate=created_at,
        )
        for header_id, (saved_at, created_at) in enumerate(timestamps)
    ]
    source = write_source(
        tmp_path, source_databases=SHOP_DATABASES, doc_headers=headers
    )
    assert_same_rows(
        previews.invoice_lines(spark, source).select("CisloDokladu"), [("0",), ("2",)]
    )
    assert previews.invoice_lines(spark, source, days_back=None).count() == len(
        timestamps
    )


def test_deleted_cost_centre_does_not_fall_back_to_header(spark, tmp_path):
    source = write_source(
        tmp_path,
        source_databases=SHOP_DATABASES,
        doc_headers=[make_header(1, "PH", 1, refstr=3)],
        doc_lines=[
            make_line(1, "PH", 1, 1, refstr=99),
            make_line(1, "PH", 2, 1, refstr=0),
        ],
        code_lists=[
            dict(db_id=1, list_name="sStr", id=3, stext="Shop floor"),
            dict(db_id=2, list_name="sStr", id=99, stext="Another database's"),
        ],
    )
    assert_same_rows(
        previews.pos_sale_lines(spark, source).select(
            "ID", "RefStr", "Stredisko", "KodZeme"
        ),
        [("PH-1", "99", None, "CZ"), ("PH-2", "3", "Shop floor", "CZ")],
    )


def test_invoices_without_lines_share_key_and_upsert_keeps_last(spark, tmp_path):
    headers = [
        make_header(1, "FA", header_id, cislo=str(header_id)) for header_id in (9, 10)
    ]
    source = write_source(
        tmp_path, source_databases=SHOP_DATABASES, doc_headers=headers
    )
    refreshed_df = refresh_invoice_lines(spark, source)
    upserted_df = sync_invoice_lines(spark, source)
    assert_same_rows(
        refreshed_df.select("ID", "CisloDokladu"), [("FA-", "9"), ("FA-", "10")]
    )
    assert_same_rows(upserted_df.select("ID", "CisloDokladu"), [("FA-", "10")])


def test_stock_lots_require_nonzero_balance_and_expiry_date(spark, tmp_path):
    lots = [(5, AS_OF), (-1, AS_OF), (0, AS_OF), (None, AS_OF), (5, None)]
    source = write_source(
        tmp_path,
        source_databases=SHOP_DATABASES,
        stock_cards=[dict(db_id=1, id=1)],
        card_lots=[
            dict(db_id=1, refag=1, stavvc=balance, datexp=expiry)
            for balance, expiry in lots
        ],
    )
    assert_same_rows(
        previews.stock_lots(spark, source).select("stav_vc", "datum_expirace"),
        [("5.0000", "2025-07-01"), ("-1.0000", "2025-07-01")],
    )
