"""Markers that identify events in a run log, as column expressions over log_line.

A line matches a marker if one of its templates matches anywhere; the leftmost match is used.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    lit,
    nullif,
    regexp_replace,
    rlike,
    substring,
    substring_index,
    when,
)

_WORD_PATTERN = r"[\p{L}0-9_]+"
_COUNT_PATTERN = "[0-9]{1,12}"

# Regex for each <field> placeholder in a message template.
_FIELD_PATTERNS = {
    "tenant": r"[^\[\]]+",
    "db": "[^ ]+",
    "table": _WORD_PATTERN,
    "mode": _WORD_PATTERN,
    "backfill": _WORD_PATTERN,
    "days": _COUNT_PATTERN,
    "rows": _COUNT_PATTERN,
    "seconds": r"[0-9]+(?:\.[0-9]+)?",
    "text": "(?s:.+)",
}
_FIELD_TYPES = {"days": "bigint", "rows": "bigint", "seconds": "double"}

# Safe as a field delimiter: tenants contain no brackets and database names contain no spaces.
_SEPARATOR = "] "

_LOG_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


class LogMarker:
    """An event type and the message templates that installations use to log it."""

    def __init__(self, event: str, *templates: str):
        alternatives, self._clues, group_names = [], [], []
        for template in templates:
            parts = re.split(r"<(\w+)>", template)
            literals, names = parts[::2], parts[1::2]
            groups = [f"({_FIELD_PATTERNS[name]})" for name in names]
            alternatives.append(
                "".join(map(add, map(re.escape, literals), [*groups, ""]))
            )
            self._clues.append(max(literals, key=len))
            group_names += names

        self.event = event
        self.fields = list(dict.fromkeys(group_names))
        self._pattern = "|".join(alternatives)
        self._packing = _SEPARATOR.join(
            "".join(
                f"${group}"
                for group, name in enumerate(group_names, 1)
                if name == field
            )
            for field in self.fields
        )

    def found(self) -> Column:
        """Return whether the line matches this marker."""
        return self._has_clue() & rlike("log_line", lit(self._pattern))

    def packed_fields(self) -> Column:
        """Extract all fields into one delimited string, so Spark runs the regex once per line."""
        line_pattern = rf"(?s)\A(?:.*?(?:{self._pattern}))?.*"
        return when(
            self._has_clue(), regexp_replace("log_line", line_pattern, self._packing)
        )

    def field(self, name: str, packed: Column | None = None) -> Column:
        """Extract a field, or null if the line does not match or its template lacks the field."""
        text = self.packed_fields() if packed is None else packed
        if len(self.fields) > 1:
            prefix = substring_index(text, _SEPARATOR, self.fields.index(name) + 1)
            text = substring_index(prefix, _SEPARATOR, -1)
        return nullif(text, lit("")).try_cast(_FIELD_TYPES.get(name, "string"))

    def _has_clue(self) -> Column:
        """Prefilter with a cheap substring check so that most lines skip the regex."""
        return reduce(
            or_, (contains("log_line", lit(literal)) for literal in self._clues)
        )


# Each marker lists its legacy template first, then the current one.
START = LogMarker("start", "START synchronizace", "[<tenant>] START (backfill=")
TABLE_STARTED = LogMarker(
    "table_started",
    "Synchronizace tabulky: <table>",
    "[<tenant>] <db> / <table> (mode=<mode>, backfill=<backfill>, days_back=<days>)",
)
TABLE_LOADED = LogMarker(
    "table_loaded",
    "✓ Tabulka <table> úspěšně nahrána",
    "[<tenant>] ✓ <db> / <table>: <rows> řádků",
)
SUCCESS = LogMarker(
    "success",
    "✓ Synchronizace dokončena úspěšně za <seconds> sekund",
    "[<tenant>] ✓ Hotovo za <seconds>s",
)
FAILURE = LogMarker(
    "failure",
    "✗ Synchronizace selhala po <seconds> sekundách",
    "[<tenant>] ✗ Selhalo po <seconds>s",
)
ERROR = LogMarker("error", "ERROR - <text>")

MARKERS = (START, TABLE_STARTED, TABLE_LOADED, SUCCESS, FAILURE, ERROR)


def parse_log_timestamp() -> Column:
    """Parse the line's first 19 characters as a timestamp, returning null if they are invalid."""
    prefix = substring("log_line", 1, 19)
    return when(prefix.rlike(_LOG_TIMESTAMP_PATTERN), prefix.try_cast("timestamp_ntz"))
