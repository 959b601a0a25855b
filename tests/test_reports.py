"""Tests for report edge cases against hand-calculated expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from ledgerlift.functions.amounts import to_decimal_quantity, compute_amount
from ledgerlift.reports import customers, inventory, items, lots, margins, revenue
from tests.comparison import assert_same_rows
from tests.sources import make_card, make_code_entry, make_header, make_line, money

JUNE = datetime(2025, 6, 1)
JULY = datetime(2025, 7, 1)
MICROSECOND = timedelta(microseconds=1)


def test_abc_class_uses_preceding_cumulative_share_at_80_and_95_percent(run_on):
    amounts = {"a": 80, "b": 15, "c": 3, "d": 1, "D": 1, "returned": -7}
    lines = [
        make_line(1, "PH", n, 1, kod=code, kc=amount)
        for n, (code, amount) in enumerate(amounts.items())
    ]
    classes_df = run_on(
        items.item_abc_classes, doc_headers=[make_header(1, "PH", 1)], doc_lines=lines
    )
    assert_same_rows(
        classes_df.drop("db_id", "amount"),
        zip("abcDd", range(1, 6), [0.8, 0.95, 0.98, 0.99, 1.0], "ABCCC", strict=True),
    )


def test_basket_pairs_require_three_uncancelled_baskets(run_on):
    baskets = ["aab", "ab", "abc", "ac", "d", "ac"]
    basket_items = [
        (header_id, code) for header_id, basket in enumerate(baskets) for code in basket
    ]
    pairs_df = run_on(
        items.basket_pairs,
        doc_headers=[
            make_header(1, "PH", header_id, relstorn=int(header_id == 5))
            for header_id in range(6)
        ],
        doc_lines=[
            make_line(1, "PH", n, header_id, kod=code)
            for n, (header_id, code) in enumerate(basket_items)
        ],
    )
    assert_same_rows(pairs_df, [(1, "a", "b", 3, 4, 3, 1.25)])


def test_median_margin_averages_middle_values_for_even_count(run_on):
    prices = [(1, 5), (1, 10), (1, 20), (1, 20), (1, 0), (2, 10), (2, 40), (2, 50)]
    margins_df = run_on(
        margins.price_list_margins,
        stock_cards=[make_card(1, vnakup=10, vprviditelnostbi=True)],
        card_prices=[
            dict(db_id=1, refag=1, refskceny=list_id, prodejc=price)
            for list_id, price in prices
        ],
        code_lists=[make_code_entry("SkCeny", 1, "retail")],
    )
    assert_same_rows(
        margins_df.drop("tenant"),
        [(1, "retail", 4, 1, 1, -1.0, 0.25, 0.5), (2, None, 3, 1, 0, 0.0, 0.75, 0.8)],
    )


def test_cost_is_rounded_per_line_and_uses_lowest_card_id(run_on):
    sales = [("item", 0.5), ("item", 0.5), ("item", float("nan")), ("no card", 1.0)]
    margins_df = run_on(
        margins.gross_margin_by_brand,
        doc_headers=[make_header(1, "FA", 1, reltpfak=8)],
        doc_lines=[
            make_line(1, "FA", n, 1, kod=code, mnozstvi=qty, kc=1)
            for n, (code, qty) in enumerate(sales)
        ],
        stock_cards=[
            make_card(1, vnakup=money("0.0001"), refvprzasznacka=1),
            make_card(2, vnakup=9),
        ],
        code_lists=[make_code_entry("sVPULpol", 1, stext="brand")],
    )
    assert_same_rows(
        margins_df.drop("db_id", "category"),
        [
            ("brand", 3, 0, *map(money, (3, "0.0002", "2.9998"))),
            (None, 1, 1, *map(money, (1, 0, 1))),
        ],
    )


def test_expiry_bands_end_after_days_minus_one_30_and_90(run_on):
    expiries = [
        JULY + timedelta(days=days + 1) - MICROSECOND
        for days in (-1, 0, 30, 31, 90, 91)
    ]
    bands_df = run_on(
        lots.lot_expiry_ageing,
        stock_cards=[make_card(1, vnakup=3)],
        card_lots=[
            dict(db_id=1, refag=1, datexp=expiry, stavvc=2) for expiry in expiries
        ],
    )
    assert_same_rows(
        bands_df.select("band", "lot_count", "stock_value", "earliest_expiry"),
        [
            ("expired", 1, money(6), date(2025, 6, 30)),
            ("within_30", 2, money(12), date(2025, 7, 1)),
            ("within_90", 2, money(12), date(2025, 8, 1)),
            ("later", 1, money(6), date(2025, 9, 30)),
        ],
    )


def test_lot_supplier_comes_from_earliest_dated_receipt(run_on):
    headers = [
        *(
            make_header(1, "SKPP", n, datum=day, refad=10 * n)
            for n, day in enumerate([None, JUNE, JUNE], 1)
        ),
        *(
            make_header(1, "PH", n, datum=day, refad=7)
            for n, day in enumerate([JUNE, JULY], 4)
        ),
        make_header(1, "FA", 6, reltpfak=8),
        make_header(1, "SKPV", 7, relstorn=1),
    ]
    lines = [
        make_line(
            1, header["agenda"], header["id"], header["id"], vcislo="L", mnozstvi=1.5
        )
        for header in headers
    ]
    assert_same_rows(
        run_on(lots.lot_recall_trace, doc_headers=headers, doc_lines=lines),
        [(1, "item", "L", "PH", 7, 2, money(3), JUNE.date(), JULY.date(), 20)],
    )


def test_invoice_totals_count_empty_invoices_and_group_cancelled_separately(run_on):
    issued_fields = dict(datum=JULY - MICROSECOND, reltpfak=1)
    totals_df = run_on(
        revenue.invoice_totals_by_type,
        doc_headers=[
            *(make_header(1, "FA", n, **issued_fields) for n in (1, 2)),
            make_header(1, "FA", 3, relstorn=2),
        ],
        doc_lines=[
            make_line(1, "FA", 1, 1, kc=5),
            make_line(1, "FA", 2, 1, kc=-7),
            make_line(1, "FA", 3, 1),
        ],
    )
    assert_same_rows(
        totals_df.drop("db_id"),
        [
            (JUNE.date(), "faktura vydaná", False, 2, 3, money(-2)),
            (None, "(jiné)", True, 1, 0, money(0)),
        ],
    )


def test_cost_centre_falls_back_to_header_and_null_is_distinct_from_subtotal(run_on):
    totals_df = run_on(
        revenue.revenue_by_cost_centre,
        doc_headers=[
            make_header(1, "PH", 1, datum=JUNE, refstr=1),
            make_header(1, "PH", 2, datum=JUNE, refstr=0),
        ],
        doc_lines=[
            make_line(1, "PH", 1, 1, refstr=0, kc=1),
            make_line(1, "PH", 2, 2, kc=2),
        ],
        code_lists=[make_code_entry("sStr", 1, "shop")],
    )
    detail_rows = [
        (grain, *values)
        for grain in ("activity", "centre")
        for values in (("shop", 1), (None, 2))
    ]
    assert_same_rows(
        totals_df.selectExpr("grain", "centre_code", "int(amount)"),
        [*detail_rows, ("month", None, 3), ("database", None, 3)],
    )


def test_unknown_country_defaults_to_domestic_and_empty_vat_id_counts_as_present(
    run_on,
):
    totals_df = run_on(
        revenue.revenue_by_country,
        doc_headers=[
            make_header(1, "PH", 1, datum=JULY - MICROSECOND, refad=1),
            make_header(1, "PH", 2, datum=JULY, refad=9),
        ],
        doc_lines=[
            make_line(1, "PH", 1, 1, kc=1),
            make_line(1, "PH", 2, 1, kc=2),
            make_line(1, "PH", 3, 2),
        ],
        partners=[dict(db_id=1, id=1, dic="", refzeme=1)],
        code_lists=[make_code_entry("sZeme", 1, "SK")],
    )
    assert_same_rows(
        totals_df.drop("db_id"),
        [
            (date(2025, 4, 1), "SK", True, 1, 2, money(3)),
            (JULY.date(), "CZ", False, 1, 1, money(0)),
        ],
    )


def test_takings_include_returns_and_exclude_null_item_codes(run_on):
    sales = [(1, "item", 10), (1, None, 99), (2, "", -3)]
    takings_df = run_on(
        revenue.till_daily_takings,
        doc_headers=[
            make_header(1, "PH", n, datum=JUNE + timedelta(hours=n), refkasa=1)
            for n in (1, 2, 3)
        ],
        doc_lines=[
            make_line(1, "PH", n, header_id, kod=code, kc=amount)
            for n, (header_id, code, amount) in enumerate(sales)
        ],
        code_lists=[make_code_entry("Kasa", 1, "front")],
    )
    assert_same_rows(
        takings_df, [(1, JUNE.date(), 1, None, "front", None, 2, 2, money(7), 3.5)]
    )


def test_top_partners_break_ties_by_lowest_id_and_shares_include_anonymous_sales(
    run_on,
):
    partner_ids = [*range(11, 0, -1), *[None] * 9]
    top_partners_df = run_on(
        customers.top_partners,
        doc_headers=[
            make_header(1, "PH", n, refad=partner_id)
            for n, partner_id in enumerate(partner_ids)
        ],
        doc_lines=[make_line(1, "PH", n, n, kc=1) for n in range(len(partner_ids))],
    )
    assert_same_rows(
        top_partners_df.select("place", "refad", "share"),
        [(n, n, 0.05) for n in range(1, 11)],
    )


def test_running_balance_can_be_negative(run_on):
    movements = [
        ("SKPP", JUNE, 0.1),
        ("SKPP", JUNE, 0.2),
        ("SKPV", JULY, 1.0),
        ("SKPV", None, 9.0),
    ]
    balances_df = run_on(
        inventory.stock_running_balance,
        doc_headers=[
            make_header(1, agenda, n, datum=day)
            for n, (agenda, day, _) in enumerate(movements)
        ],
        doc_lines=[
            make_line(1, agenda, n, n, mnozstvi=qty)
            for n, (agenda, _, qty) in enumerate(movements)
        ],
    )
    assert_same_rows(
        balances_df.select("move_date", "balance"),
        [(JUNE.date(), money("0.3")), (JULY.date(), money("-0.7"))],
    )


def test_days_of_cover_uses_only_previous_month_stock_issues(run_on):
    issue_dates = [JUNE - MICROSECOND, JUNE, JULY - MICROSECOND, JULY]
    low_stock_df = run_on(
        inventory.stock_below_minimum,
        stock_cards=[
            make_card(n, stavz=stock, minlim=5, refsklad=1)
            for n, stock in enumerate([5, 2, -1])
        ],
        doc_headers=[
            make_header(1, "SKPV", n, datum=day, refsklad=1)
            for n, day in enumerate(issue_dates)
        ],
        doc_lines=[make_line(1, "SKPV", n, n, mnozstvi=3.0) for n in range(4)],
    )
    assert_same_rows(
        low_stock_df.select("card_id", "shortfall", "issued", "days_of_cover"),
        [(1, money(3), money(6), 10.0), (2, money(6), money(6), 0.0)],
    )


def test_negative_stock_rounds_away_from_zero_at_every_grain(run_on):
    cards = [
        make_card(1, stavz=money("-0.5"), vnakup=money("0.0003")),
        make_card(2, stavz=4),
    ]
    grains = ("store_category", "store", "category", "tenant")
    assert_same_rows(
        run_on(inventory.stock_value_by_category, stock_cards=cards),
        [("a", grain, None, None, 2, 1, money("-0.0002")) for grain in grains],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_large_quantities_keep_precision_or_raise_on_overflow(table, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    quantity = Decimal("100000000000000000.4999")
    input_df = table(
        "q decimal(28,4), p decimal(19,4)", (quantity, money("0.0001")), (None, 1)
    )
    amounts_df = input_df.select(compute_amount(col("q"), col("p")))
    assert_same_rows(amounts_df, [(money(10**13),), (None,)])

    with pytest.raises(PySparkException, match="too large"):
        table("mnozstvi double", (1e24,)).select(to_decimal_quantity()).collect()
    with pytest.raises(PySparkException, match="too large"):
        overflow_df = table("mnozstvi double, p decimal(19,4)", (1e23, 10**14))
        overflow_df.select(compute_amount(to_decimal_quantity(), col("p"))).collect()
