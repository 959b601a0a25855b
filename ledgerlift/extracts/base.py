"""Shared extract definitions: the scope to read from each database and the output schema."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from ledgerlift.functions.accounting import changed_at
from ledgerlift.functions.names import quoted
from ledgerlift.operators.conform import conform
from ledgerlift.operators.filters import (
    changed_since,
    in_databases,
    is_on_or_after_watermark,
)
from ledgerlift.operators.joins import broadcast_if_small
from ledgerlift.session import settings_table
from ledgerlift.settings import AS_OF, cutoff
from ledgerlift.sources.registry import Database
from ledgerlift.sources.tables import Source

# Helper columns included in every extract: the database ID, the scope's step number, the parent
# header or stock card ID, and a flag for headers without lines.
DB_ID = "_db_id"
STEP_NO = "_step_no"
PARENT_ID = "_parent_id"
HAS_NO_LINES = "_lineless"
HELPER_COLUMNS = (DB_ID, STEP_NO, PARENT_ID, HAS_NO_LINES)

_SCOPE_SCHEMA = f"""
    db_id bigint, tenant string, {STEP_NO} int,
    changed_from timestamp_ntz, changed_after timestamp_ntz, dated_from date"""


@dataclass(frozen=True)
class ChangeWindow:
    """The time window used to detect changed documents.

    Selects documents saved (or, if never saved, created) since ``days_back`` days before ``as_of``;
    ``None`` selects all documents. ``changed_after`` overrides the lookback, and ``dated_from``
    also sets a minimum document date. Only header timestamps are checked, so changes that affect
    only a line or a code list are not detected.
    """

    as_of: datetime = AS_OF
    days_back: int | None = None
    changed_after: datetime | None = None
    dated_from: date | None = None

    @property
    def changed_from(self) -> datetime | None:
        """The start of the window. Documents last changed before this time are excluded."""
        if self.changed_after is not None:
            return self.changed_after
        return None if self.days_back is None else cutoff(self.as_of, self.days_back)

    @property
    def days_covered(self) -> int:
        """The window length in days, rounded up."""
        return math.ceil(
            (self.as_of - (self.changed_from or datetime.min)) / timedelta(days=1)
        )


@dataclass(frozen=True)
class Scope:
    """A single read of one database. ``step_no`` distinguishes reads for the same tenant."""

    database: Database
    window: ChangeWindow = ChangeWindow()
    step_no: int = 1


class Extract(ABC):
    """A reporting table, defined for one database and computed for many at once."""

    table: str

    @property
    @abstractmethod
    def source_tables(self) -> Sequence[str]:
        """The accounting database tables that the extract reads."""

    @abstractmethod
    def columns(self, source: Source) -> list[str]:
        """Return the output column names in order, excluding tenant and helper columns."""

    @abstractmethod
    def rows(self, source: Source, scopes: Sequence[Scope]) -> DataFrame:
        """Return rows for all scopes: tenant, output columns in warehouse types, and HELPER_COLUMNS."""

    @property
    def volatile(self) -> str | None:
        """An optional SQL predicate matching rows that change in nearly every upsert."""
        return None

    def open(
        self,
        source: Source,
        databases: Sequence[Database],
        make_temp_path: Callable[[], str] | None = None,
    ) -> Source:
        """Return a source for these databases. ``make_temp_path`` supplies paths for staged copies."""
        return source.limited_to(databases, self.source_tables)

    def rows_to_load(
        self,
        source: Source,
        scopes: Sequence[Scope],
        store: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, bool]:
        """Like ``rows``, but may materialize small DataFrames with ``store`` as an optimization.

        Also returns whether the result is already partitioned for writing without a shuffle.
        """
        return self.rows(source, scopes), False

    def keys(
        self, source: Source, scopes: Sequence[Scope], key_column: str
    ) -> DataFrame:
        """Return the tenant and key column for every row."""
        return self.rows(source, scopes).select("tenant", quoted(key_column))

    def repeats(self, key_column: str) -> bool | str:
        """Return whether a database can have duplicate keys, or the helper column that flags them."""
        return True


def filter_to_scoped_databases(df: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
    """Filter to the scopes' databases using predicate pushdown."""
    return df.where(in_databases(scope.database.db_id for scope in scopes))


def join_scopes(df: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
    """Join scope metadata on ``db_id``, producing one row per input row and matching scope."""

    def to_scope_row(scope: Scope) -> tuple:
        db, window = scope.database, scope.window
        bounds = (window.changed_from, window.changed_after, window.dated_from)
        return db.db_id, db.tenant, scope.step_no, *bounds

    scopes_df = settings_table(
        df.sparkSession, map(to_scope_row, scopes), _SCOPE_SCHEMA
    )
    return filter_to_scoped_databases(df, scopes).join(
        broadcast_if_small(scopes_df), "db_id"
    )


def earliest_window_start(scopes: Sequence[Scope]) -> datetime | None:
    """Return the earliest window start, or ``None`` if any scope is unbounded."""
    starts = [scope.window.changed_from for scope in scopes]
    return None if None in starts else min(starts, default=None)


def filter_changed_headers(headers: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
    """Filter headers to each scope's window, pushing the earliest start down to the scan."""
    if earliest_start := earliest_window_start(scopes):
        headers = headers.where(changed_since(earliest_start))
    is_in_window = isnull("changed_from") | changed_since(col("changed_from"))
    is_new_change = isnull("changed_after") | (changed_at() > col("changed_after"))
    return join_scopes(headers, scopes).where(
        is_in_window & is_new_change & is_on_or_after_watermark(col("dated_from"))
    )


def project_columns(
    df: DataFrame,
    column_exprs: Mapping[str, str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Select and cast the output columns; ``column_exprs`` maps each name to its SQL expression.

    ``df`` must be joined to its scopes and contain HAS_NO_LINES and the parent header or stock
    card ID as ``refag``. ``passthrough_columns`` are left unchanged.
    """
    output_exprs = [
        f"{expression} AS {name}" for name, expression in column_exprs.items()
    ]
    helper_exprs = [f"db_id AS {DB_ID}", STEP_NO, f"refag AS {PARENT_ID}", HAS_NO_LINES]
    projected_df = df.selectExpr(
        "tenant", *output_exprs, *helper_exprs, *passthrough_columns
    )
    return conform(projected_df, keep=(*HELPER_COLUMNS, *passthrough_columns))
