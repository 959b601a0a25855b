"""Reference SQL that defines each job's expected output, with no tuning for scale.

The queries live in a ``sql`` directory next to each job's code and run on DuckDB against views named
after the source tables. The tests validate every job against its reference query. A ``{{name}}``
placeholder expands to the named query as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str, base_dir: Path = _PACKAGE_DIR) -> str:
    """Load ``<base_dir>/*/sql/<name>.sql`` and recursively inline the queries it references."""
    paths = [
        *base_dir.glob(f"*/sql/{name}.sql"),
        *_PACKAGE_DIR.glob(f"*/sql/{name}.sql"),
    ]
    if not paths:
        raise LookupError(f"no SQL definition of {name!r}")
    sql = paths[0].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1], base_dir)})",
        sql,
    )
