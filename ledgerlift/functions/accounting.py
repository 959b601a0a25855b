"""Accounting business rules shared by extracts and reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    isnotnull,
    lit,
    nullif,
    try_element_at,
    when,
)

# The four document types ("agendas"), named after their header tables.
INVOICES = "FA"
POS_SALES = "PH"
GOODS_RECEIPTS = "SKPP"
GOODS_ISSUES = "SKPV"
AGENDAS = (INVOICES, POS_SALES, GOODS_RECEIPTS, GOODS_ISSUES)

# Document type labels used in reports.
AGENDA_LABELS = {
    INVOICES: "faktury",
    POS_SALES: "prodejky",
    GOODS_RECEIPTS: "příjemky",
    GOODS_ISSUES: "výdejky",
}

ISSUED_INVOICE = 1
ISSUED_CORRECTION = 8

# Invoice type codes mapped to labels. Reports depend on the exact spelling.
INVOICE_TYPES = {
    1: "faktura vydaná",
    4: "zálohová faktura vydaná",
    5: "pohledávky",
    8: "opravný daňový doklad k faktuře vydané",
    11: "faktura přijatá",
    14: "zálohová faktura přijatá",
    15: "závazky",
    18: "opravný daňový doklad k faktuře přijate",
}
OTHER_INVOICE_TYPE = "(jiné)"

HOME_COUNTRY = "CZ"


def line_key(agenda_column: str = "agenda", line_id_column: str = "id") -> Column:
    """Build a line's warehouse key, such as 'FA-17', or 'FA-' for a header without lines."""
    return concat_ws("", agenda_column, lit("-"), col(line_id_column).cast("string"))


def agenda_label(agenda_column: str = "agenda") -> Column:
    """Return the document type label, or null for an unknown type."""
    return _lookup_label(agenda_column, AGENDA_LABELS)


def invoice_type(code_column: str = "reltpfak") -> Column:
    """Return the invoice type label, or a default label for unknown and null codes."""
    return coalesce(_lookup_label(code_column, INVOICE_TYPES), lit(OTHER_INVOICE_TYPE))


def line_or_header_value(line_column: str, header_column: str) -> Column:
    """Return the line's cost centre or activity, falling back to the header's. 0 and null mean unset."""
    unset = lit(0)
    return coalesce(nullif(line_column, unset), nullif(header_column, unset))


def line_account() -> Column:
    """Return the line's account, falling back to the header's only if it is null."""
    return coalesce("aucet", "header_aucet")


def company_name(
    vat_id_column: str = "dic",
    name_column: str = "firma",
    fallback_column: str = "firma2",
) -> Column:
    """Return the partner's name only if it has a VAT ID, to keep private individuals anonymous."""
    return when(isnotnull(vat_id_column), coalesce(name_column, fallback_column))


def country_or_home(country_column: str) -> Column:
    """Return the country code, defaulting to HOME_COUNTRY if the partner or country is missing."""
    return coalesce(country_column, lit(HOME_COUNTRY))


def changed_at() -> Column:
    """Return the header's last save time, falling back to its creation time."""
    return coalesce("datsave", "datcreate")


def _lookup_label(column: str, labels: Mapping[int | str, str]) -> Column:
    label_map = create_map(*(lit(item) for pair in labels.items() for item in pair))
    return try_element_at(label_map, col(column))
