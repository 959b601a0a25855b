"""Filter predicates for extracts and reports, written to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnotnull, isnull

from ledgerlift.functions.accounting import (
    INVOICES,
    ISSUED_CORRECTION,
    ISSUED_INVOICE,
    POS_SALES,
)
from ledgerlift.functions.dates import truncate_to_day, timestamp_ntz_literal


def in_databases(db_ids: Iterable[int]) -> Column:
    """Match rows from the given databases, using literals to enable partition and file pruning."""
    id_literals = ", ".join(f"{db_id:d}L" for db_id in sorted(set(db_ids)))
    return expr(f"db_id IN ({id_literals})" if id_literals else "false")


def changed_since(cutoff: datetime | Column) -> Column:
    """Match headers whose save time, or creation time if that is null, is at or after ``cutoff``.

    Avoids ``coalesce``, which cannot be pushed down to Parquet or JDBC scans. The predicate is
    false or null for other headers, so it must not be negated.
    """
    start = timestamp_ntz_literal(cutoff) if isinstance(cutoff, datetime) else cutoff
    saved_at = col("datsave")
    return (saved_at >= start) | (saved_at.isNull() & (col("datcreate") >= start))


def is_on_or_after_watermark(watermark: Column) -> Column:
    """Match headers dated on or after the ``watermark`` day. A null watermark matches all headers."""
    return watermark.isNull() | (truncate_to_day("datum") >= watermark)


def dated_between(start: datetime, end: datetime) -> Column:
    """Match headers with a document date from ``start`` (inclusive) to ``end`` (exclusive)."""
    return (col("datum") >= timestamp_ntz_literal(start)) & (
        col("datum") < timestamp_ntz_literal(end)
    )


def is_loadable_line() -> Column:
    """Match all invoice lines, and other lines with a non-null (possibly empty) item code."""
    return (col("agenda") == INVOICES) | isnotnull("kod")


def is_visible_card() -> Column:
    """Match stock cards flagged for reporting. A null flag excludes the card."""
    return col("vprviditelnostbi")


def has_balance() -> Column:
    """Match lots with a non-null, non-zero balance, including negative balances."""
    return col("stavvc") != 0


def is_active_lot() -> Column:
    """Match lots with a balance and an expiry date, including expired lots."""
    return has_balance() & isnotnull("datexp")


def is_uncancelled() -> Column:
    """Match headers whose cancellation state is 0 or null."""
    return isnull("relstorn") | (col("relstorn") == 0)


def is_sale(*, corrections: bool = True) -> Column:
    """Match uncancelled POS receipts and issued invoices, including corrections by default.

    The agenda check is a separate conjunct so that Spark propagates it through a join to the lines.
    """
    invoice_types = (
        [ISSUED_INVOICE, ISSUED_CORRECTION] if corrections else [ISSUED_INVOICE]
    )
    agenda = col("agenda")
    is_outgoing = (agenda == POS_SALES) | col("reltpfak").isin(invoice_types)
    return agenda.isin(INVOICES, POS_SALES) & is_outgoing & is_uncancelled()
