"""Enrichment joins and lookups between the source tables.

Ids are unique only within one database, so every join key includes ``db_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from ledgerlift.functions.accounting import (
    company_name,
    country_or_home,
    line_or_header_value,
)
from ledgerlift.operators.joins import left_join_children
from ledgerlift.schemas import CODE_LIST_BY_COLUMN

# Highest-cardinality column first: Spark sorts fastest when the first column determines the order.
DOCUMENT_KEY = ("refag", "db_id", "agenda")
CARD_KEY = ("refag", "db_id")

# Renames for header columns that collide with line columns. The id takes the lines' foreign key name.
_HEADER_NAMES = {
    "id": "refag",
    "refcin": "header_refcin",
    "refstr": "header_refstr",
    "stext": "header_stext",
    "aucet": "header_aucet",
}


def with_lines(
    headers: DataFrame,
    lines: DataFrame,
    *,
    keep_lineless: bool = False,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join headers to their lines, one row per line. ``refag`` is the header id and ``id`` the line id."""
    parents = headers.withColumnsRenamed(_HEADER_NAMES)
    join_keys = [*DOCUMENT_KEY, *also_on]
    if keep_lineless:
        return left_join_children(parents, lines, join_keys)
    return parents.join(lines, join_keys)


def with_line_totals(
    headers: DataFrame, lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add line_count and amount to each header. Lines are pre-aggregated before the shuffle."""
    totals = lines.groupBy(*DOCUMENT_KEY).agg(
        count("*").alias("line_count"), F.sum("kc").alias("amount")
    )
    return headers.withColumnRenamed("id", "refag").join(
        totals, list(DOCUMENT_KEY), how
    )


def with_card_details(
    cards: DataFrame, details: DataFrame, *, keep_bare_cards: bool = False
) -> DataFrame:
    """Join stock cards to their details, one row per price or lot. ``refag`` is the card id."""
    parents = cards.withColumnRenamed("id", "refag")
    if keep_bare_cards:
        return left_join_children(parents, details, CARD_KEY)
    return parents.join(details, list(CARD_KEY))


def look_up(
    df: DataFrame,
    code_lists: DataFrame,
    column: str,
    *,
    code: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Add the short code, the label or both from the code list entry that ``column`` references.

    ``code`` and ``label`` name the output columns, which are null if no entry matches.
    """
    select_exprs = [
        f"{field} AS {alias}"
        for field, alias in (("ids", code), ("stext", label))
        if alias
    ]
    entries = code_lists.where(f"list_name = '{CODE_LIST_BY_COLUMN[column]}'")
    entries = entries.selectExpr("db_id", f"id AS {column}", *select_exprs)
    return df.join(entries, ["db_id", column], "left")


def with_partner(
    headers: DataFrame, partners: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Add company, has_vat_id, refzeme and country from the partner that ``refad`` references."""
    details = look_up(partners, code_lists, "refzeme", code="country").select(
        "db_id",
        col("id").alias("refad"),
        company_name().alias("company"),
        isnotnull("dic").alias("has_vat_id"),
        "refzeme",
        "country",
    )
    return headers.join(details, ["db_id", "refad"], "left").withColumns(
        {
            "has_vat_id": coalesce("has_vat_id", lit(False)),
            "country": country_or_home("country"),
        }
    )


def with_inherited_keys(lines: DataFrame) -> DataFrame:
    """Fill each line's unset activity (refcin) and cost centre (refstr) from its header."""
    return lines.withColumns(
        {
            key: line_or_header_value(key, f"header_{key}")
            for key in ("refcin", "refstr")
        }
    )


def with_cost_allocation(lines: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add activity_code, activity, centre_code and centre to lines joined with their headers.

    The key is resolved before the lookup, so a line that references a deleted entry gets nulls and
    does not fall back to its header.
    """
    df = with_inherited_keys(lines)
    df = look_up(df, code_lists, "refcin", code="activity_code", label="activity")
    return look_up(df, code_lists, "refstr", code="centre_code", label="centre")
