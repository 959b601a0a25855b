"""Arithmetic on timezone-naive timestamps.

Source timestamps have no time zone. Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` use
the session time zone and shift timestamps that fall in a DST gap; these functions do not.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, make_dt_interval, to_date, trunc

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``lit`` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(timestamp)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference in seconds, negative if ``end`` is before ``start``."""
    return (end - start).cast("decimal(18,6)")
