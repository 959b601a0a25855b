"""Defaults shared by the load jobs and the reports."""

from __future__ import annotations

from datetime import datetime, timedelta

# Default as-of timestamp. Jobs never read the system clock, so runs are reproducible.
AS_OF = datetime(2025, 7, 1, 2, 0, 0)

# A source folder may hold a second snapshot of the current databases, as tables named later_<table>.
LATER_STATE = "later"
NEXT_NIGHT = AS_OF + timedelta(days=1)

DAYS_BACK = 7
BACKFILL_DAYS_BACK = 4000
FETCH_SIZE = 5000

FULL = "full"
INCREMENTAL = "incremental"
KEY_COLUMN = "ID"

# Row version stored by streaming upserts, so that a late-arriving older row cannot overwrite a newer one.
VERSION_COLUMN = "_version"

# Namespace for tables that are not tenant-specific.
DEFAULT_TENANT = "default"


def cutoff(as_of: datetime, days_back: int) -> datetime:
    """Return the start of the lookback window: ``days_back`` days before ``as_of``, at the same time of day."""
    try:
        return as_of - timedelta(days=days_back)
    except OverflowError:
        return datetime.min if days_back > 0 else datetime.max
