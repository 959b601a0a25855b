"""Resolve a task's SQL file name to an extract."""

from __future__ import annotations

from pathlib import Path

from ledgerlift.extracts.base import Extract
from ledgerlift.extracts.custom import SqlExtract
from ledgerlift.extracts.documents import DOCUMENT_EXTRACTS
from ledgerlift.extracts.stock import STOCK_EXTRACTS

EXAMPLES_DIR = Path(__file__).with_name("examples")

BUILT_IN_EXTRACTS = {
    f"{extract.table}.sql": extract for extract in DOCUMENT_EXTRACTS + STOCK_EXTRACTS
}
DOCUMENT_FILES = tuple(f"{extract.table}.sql" for extract in DOCUMENT_EXTRACTS)


def find_extract(sql_file: str, sql_dir: str | Path | None = None) -> Extract:
    """Load the file with this exact name from ``sql_dir``, falling back to the built-in extract."""
    if sql_dir is not None and (path := Path(sql_dir, sql_file)).is_file():
        return SqlExtract.from_file(path)
    if sql_file not in BUILT_IN_EXTRACTS:
        raise FileNotFoundError(f"no extract named {sql_file!r}")
    return BUILT_IN_EXTRACTS[sql_file]
