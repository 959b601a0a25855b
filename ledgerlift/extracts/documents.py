"""The four document extracts: invoices, POS sales, goods receipts and goods issues.

Each returns one row per line of a recently changed document. Cancelled documents are retained and
flagged by RelStorn, and amounts pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, unix_date

from ledgerlift.extracts.base import (
    HAS_NO_LINES,
    Extract,
    Scope,
    filter_changed_headers,
    earliest_window_start,
    filter_to_scoped_databases,
    project_columns,
)
from ledgerlift.functions import accounting
from ledgerlift.functions.dates import truncate_to_month
from ledgerlift.operators.enrich import (
    look_up,
    with_cost_allocation,
    with_lines,
    with_partner,
)
from ledgerlift.operators.filters import is_loadable_line
from ledgerlift.operators.id_sets import IdSet, pack_ids
from ledgerlift.operators.joins import is_small, scanned_bytes
from ledgerlift.operators.routes import ROUTE_COLUMNS, PartitionRoutes, plan_routes
from ledgerlift.settings import KEY_COLUMN
from ledgerlift.sources.tables import Source

# Below this size, shuffling all lines is cheaper than running an extra job to prefilter them.
MAX_LINE_BYTES_JOINED_AT_ONCE = 16 * 1024 * 1024


@dataclass(frozen=True, eq=False)
class DocumentExtract(Extract):
    """A line-level extract for one document type (agenda), whose code is also the table name.

    ``describe`` enriches the headers with type-specific lookups from the code lists. ``own_lists``
    names the code lists it requires.
    """

    table: str
    describe: Callable[[DataFrame, DataFrame], DataFrame]
    layout: Mapping[str, str]
    own_lists: Sequence[str] = ()

    @property
    def source_tables(self) -> Sequence[str]:
        return (
            self.table,
            f"{self.table}pol",
            "AD",
            "sZeme",
            "sCin",
            "sStr",
            *self.own_lists,
        )

    @property
    def keeps_lineless(self) -> bool:
        """Whether headers without lines produce a row. Only invoices do, all with the key 'FA-'."""
        return self.table == accounting.INVOICES

    @property
    def volatile(self) -> str | None:
        return f"{KEY_COLUMN} = '{self.table}-'" if self.keeps_lineless else None

    def columns(self, source: Source) -> list[str]:
        return list(self.layout)

    def repeats(self, key_column: str) -> bool | str:
        if key_column != KEY_COLUMN:
            return True
        return HAS_NO_LINES if self.keeps_lineless else False

    def rows(self, source: Source, scopes: Sequence[Scope]) -> DataFrame:
        lines = source.lines_since(earliest_window_start(scopes))
        return self.rows_of(source.headers, lines, source, scopes)

    def rows_to_load(
        self,
        source: Source,
        scopes: Sequence[Scope],
        store: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, bool]:
        """Co-partition large joins by output month, unless a lookup would reshuffle the result."""
        lines = source.lines_since(earliest_window_start(scopes))
        if _is_large_file_scan(lines) and is_small(source.code_lists):
            changed_headers = filter_changed_headers(
                source.headers.where(self._is_own), scopes
            )
            month = unix_date(truncate_to_month("datum"))
            if routes := plan_routes(
                changed_headers, self._own_lines(lines, scopes), month, store
            ):
                return (
                    self.rows_of(source.headers, lines, source, scopes, routes=routes),
                    True,
                )
        prefiltered_lines = self.needed_lines(source.headers, lines, scopes, store)
        return self.rows_of(source.headers, prefiltered_lines, source, scopes), False

    def needed_lines(
        self,
        headers: DataFrame,
        lines: DataFrame,
        scopes: Sequence[Scope],
        store: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Prefilter lines to those of changed headers before any shuffle. May return a superset.

        Header timestamp filters cannot be pushed down to a file scan of the lines. Database sources
        already apply them on the server.
        """
        if not _is_large_file_scan(lines):
            return lines
        packed_ids = store(
            pack_ids(
                filter_changed_headers(headers.where(self._is_own), scopes),
                ["db_id"],
                "id",
            )
        )
        changed_ids = IdSet(packed_ids, ["db_id"], packed_ids.count())
        return changed_ids.keep(lines, "refag") if changed_ids.is_small else lines

    def keys(
        self, source: Source, scopes: Sequence[Scope], key_column: str
    ) -> DataFrame:
        """Return the tenant and key column, skipping the lookups when the key is the line ID."""
        if key_column != KEY_COLUMN:
            return super().keys(source, scopes, key_column)
        headers = filter_changed_headers(source.headers.where(self._is_own), scopes)
        joined_df = self._with_lines(headers, source.lines, scopes)
        return joined_df.select("tenant", accounting.line_key().alias(key_column))

    def rows_of(
        self,
        headers: DataFrame,
        lines: DataFrame,
        source: Source,
        scopes: Sequence[Scope],
        carried: Sequence[str] = (),
        routes: PartitionRoutes | None = None,
    ) -> DataFrame:
        """Build the extract from these headers and lines, passing through ``carried`` header columns.

        Headers are filtered and enriched first, so that the much larger lines table goes through
        only one join that may need a shuffle.
        """
        code_lists = filter_to_scoped_databases(source.code_lists, scopes)
        partners = filter_to_scoped_databases(source.partners, scopes)
        changed_headers = filter_changed_headers(headers.where(self._is_own), scopes)
        enriched_headers = self.describe(
            with_partner(changed_headers, partners, code_lists), code_lists
        )
        joined_df = self._with_lines(enriched_headers, lines, scopes, routes)
        derived_columns = {
            HAS_NO_LINES: isnull("is_line"),
            "line_key": accounting.line_key(),
            "agenda_label": lit(accounting.AGENDA_LABELS[self.table]),
            "account": accounting.line_account(),
        }
        enriched_df = with_cost_allocation(joined_df, code_lists).withColumns(
            derived_columns
        )
        return project_columns(enriched_df, self.layout, carried)

    @property
    def _is_own(self) -> str:
        return f"agenda = '{self.table}'"

    def _own_lines(self, lines: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
        return (
            filter_to_scoped_databases(lines, scopes)
            .where(self._is_own)
            .where(is_loadable_line())
        )

    def _with_lines(
        self,
        headers: DataFrame,
        lines: DataFrame,
        scopes: Sequence[Scope],
        routes: PartitionRoutes | None = None,
    ) -> DataFrame:
        agenda_lines = self._own_lines(lines, scopes)
        if routes:
            headers = routes.send_parents(headers)
            agenda_lines = routes.send_children(agenda_lines)
        flagged_lines = agenda_lines.withColumn("is_line", lit(True))
        return with_lines(
            headers,
            flagged_lines,
            keep_lineless=self.keeps_lineless,
            also_on=ROUTE_COLUMNS if routes else (),
        )


def _is_large_file_scan(lines: DataFrame) -> bool:
    return scanned_bytes(lines) > MAX_LINE_BYTES_JOINED_AT_ONCE and bool(
        lines.inputFiles()
    )


def _with_invoice_type(headers: DataFrame, code_lists: DataFrame) -> DataFrame:
    return headers.withColumn("invoice_type", accounting.invoice_type())


def _with_till(headers: DataFrame, code_lists: DataFrame) -> DataFrame:
    headers_with_payment = look_up(headers, code_lists, "relforuh", code="payment_code")
    return look_up(
        headers_with_payment, code_lists, "refkasa", code="till_code", label="till"
    )


def _with_store(headers: DataFrame, code_lists: DataFrame) -> DataFrame:
    return look_up(headers, code_lists, "refsklad", code="store_code", label="store")


# Output column names mapped to source expressions. Reports depend on this order and spelling.
_IDENTITY_COLUMNS = {"ID": "line_key", "Agenda": "agenda_label"}
_DOCUMENT_COLUMNS = {
    "CisloDokladu": "cislo",
    "Datum": "to_date(datum)",
    "RefCin": "refcin",
    "KodCinnost": "activity_code",
    "Cinnost": "activity",
    "RefStr": "refstr",
    "KodStredisko": "centre_code",
    "Stredisko": "centre",
}
_STATE_COLUMNS = {"RelStorn": "relstorn", "RefAD": "refad"}
_ITEM_COLUMNS = {
    "Kod": "kod",
    "SText": "stext",
    "VCislo": "vcislo",
    "Mnozstvi": "mnozstvi",
}
_PRICE_COLUMNS = {"KcJedn": "kcjedn", "Sleva": "sleva", "Kc": "kc"}
_PARTNER_COLUMNS = {"Firma": "company", "RefZeme": "refzeme", "KodZeme": "country"}
_STOCK_MOVEMENT_COLUMNS = {
    **_IDENTITY_COLUMNS,
    **_DOCUMENT_COLUMNS,
    "RefSklad": "refsklad",
    "KodSklad": "store_code",
    "Sklad": "store",
    **_STATE_COLUMNS,
    "AUcet": "account",
    **_ITEM_COLUMNS,
    "Prenes": "prenes",
    **_PRICE_COLUMNS,
    **_PARTNER_COLUMNS,
}

INVOICE_LINES = DocumentExtract(
    accounting.INVOICES,
    _with_invoice_type,
    {
        **_IDENTITY_COLUMNS,
        "TypDokladu": "invoice_type",
        **_DOCUMENT_COLUMNS,
        **_STATE_COLUMNS,
        **_ITEM_COLUMNS,
        "Prenes": "prenes",
        **_PRICE_COLUMNS,
        **_PARTNER_COLUMNS,
    },
)
POS_SALE_LINES = DocumentExtract(
    accounting.POS_SALES,
    _with_till,
    {
        **_IDENTITY_COLUMNS,
        **_DOCUMENT_COLUMNS,
        **_STATE_COLUMNS,
        **_ITEM_COLUMNS,
        **_PRICE_COLUMNS,
        **_PARTNER_COLUMNS,
        "Pozn": "pozn",
        "Pozn2": "pozn2",
        "TypUhrady": "payment_code",
        "KodKasa": "till_code",
        "Kasa": "till",
        "Firma_1": "firma",
        "Jmeno": "jmeno",
        "HlavickaSText": "header_stext",
    },
    own_lists=("sFormUh", "Kasa"),
)
GOODS_RECEIPT_LINES, GOODS_ISSUE_LINES = (
    DocumentExtract(agenda, _with_store, _STOCK_MOVEMENT_COLUMNS, own_lists=("sSklad",))
    for agenda in (accounting.GOODS_RECEIPTS, accounting.GOODS_ISSUES)
)

DOCUMENT_EXTRACTS = (
    INVOICE_LINES,
    POS_SALE_LINES,
    GOODS_RECEIPT_LINES,
    GOODS_ISSUE_LINES,
)
