"""Helpers for user-supplied column names, which may contain any character."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a name as a Spark identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Append the lowest available suffix (_1, _2, ...) to each case-insensitive duplicate name."""
    unique_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 0
        while candidate.lower() in unique_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names[candidate.lower()] = candidate
    return list(unique_names.values())


def unused_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    return deduplicate_names([*existing_names, base_name])[-1]
