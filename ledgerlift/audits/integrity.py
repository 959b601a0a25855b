"""Integrity checks for source document errors that the extracts do not detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnull,
    lit,
    regexp_extract,
    when,
)

from ledgerlift.functions.conversion import is_finite
from ledgerlift.operators.joins import union_all
from ledgerlift.operators.ordered import OrderedGroups
from ledgerlift.schemas import CODE_LIST_BY_COLUMN
from ledgerlift.sources.registry import read_databases, join_database_metadata
from ledgerlift.sources.tables import Source

AMOUNT_TOLERANCE = 0.02

# Maps each referenced table to a SQL expression for the id namespace of its rows.
_ID_SPACES = {
    "code_lists": "'code_lists/' || list_name",
    "doc_headers": "'doc_headers/' || agenda",
    "partners": "'partners'",
    "stock_cards": "'stock_cards'",
}
# Tables to check and their foreign keys, excluding those that reference a code list.
_FOREIGN_KEYS = {
    "doc_headers": {"refad": "partners"},
    "doc_lines": {"refag": "doc_headers"},
    "partners": {},
    "stock_cards": {},
    "card_prices": {"refag": "stock_cards"},
    "card_lots": {"refag": "stock_cards"},
}

# Matches the entire numeric suffix, provided it fits in a bigint.
_SERIAL_NUMBER_PATTERN = r"(?<![0-9])[0-9]{1,18}\z"


def dangling_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count foreign key values with no parent row per database and column, ignoring null and 0.

    Each table is scanned once for all its foreign keys and aggregated to distinct values before a
    single join, so hot keys do not skew the join.
    """
    source = Source(spark, source_dir)
    parent_keys = union_all(
        [
            source.table(table).selectExpr(
                "db_id", f"{namespace} AS space", "id", "true AS found"
            )
            for table, namespace in _ID_SPACES.items()
        ]
    )
    references = union_all(
        [_foreign_key_references(source.table(table), table) for table in _FOREIGN_KEYS]
    )
    group_columns = ("db_id", "table_name", "column_name")
    reference_counts = references.groupBy(*group_columns, "space", "id").agg(
        count("*").alias("uses")
    )
    is_dangling = isnull("found")
    return (
        reference_counts.join(parent_keys, ["db_id", "space", "id"], "left")
        .groupBy(*group_columns)
        .agg(
            F.sum("uses").alias("set_rows"),
            F.sum(when(is_dangling, col("uses")).otherwise(0)).alias("dangling_rows"),
            count_distinct(when(is_dangling, col("id"))).alias("dangling_ids"),
        )
    )


def _foreign_key_references(df: DataFrame, table: str) -> DataFrame:
    """Unpivot non-null, non-zero foreign keys to (db_id, table_name, column_name, space, id)."""
    code_list_columns = [name for name in df.columns if name in CODE_LIST_BY_COLUMN]
    namespaces = {
        name: f"'code_lists/{CODE_LIST_BY_COLUMN[name]}'" for name in code_list_columns
    }
    namespaces |= {
        name: _ID_SPACES[parent] for name, parent in _FOREIGN_KEYS[table].items()
    }
    reference_structs = [
        expr(f"struct('{name}' AS column_name, {namespace} AS space, {name} AS id)")
        for name, namespace in namespaces.items()
    ]
    unpivoted = df.select(
        "db_id", lit(table).alias("table_name"), inline(array(*reference_structs))
    )
    return unpivoted.where("id <> 0")


def line_amount_mismatches(
    spark: SparkSession, source_dir: str, *, tolerance: float = AMOUNT_TOLERANCE
) -> DataFrame:
    """Find lines whose stored amount does not match their quantity, unit price and discount.

    Deviations are rounded to four decimals before comparison. Rounding is slow, so deviations well
    below the tolerance are filtered out first.
    """
    discount = coalesce(col("sleva").cast("double"), lit(0.0))
    expected = col("mnozstvi") * col("kcjedn") * (1 - discount / 100)
    deviation = F.abs(col("kc") - col("expected"))
    return (
        Source(spark, source_dir)
        .lines.where(is_finite("mnozstvi"))
        .withColumn("expected", expected)
        .where((deviation > tolerance / 2) & (F.round(deviation, 4) > tolerance))
        .selectExpr("db_id", "agenda", "id AS line_id", "kod", "kc", "expected")
    )


def document_number_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find gaps in each tenant's document number series across all of its databases."""
    source = Source(spark, source_dir)
    series_key = ["tenant", "agenda", "series"]
    serial_numbers = (
        join_database_metadata(source.headers, read_databases(source))
        .withColumn("digits", regexp_extract("cislo", _SERIAL_NUMBER_PATTERN, 0))
        .where("digits <> ''")
        .withColumn("series", expr("left(cislo, length(cislo) - length(digits))"))
        .select(*series_key, col("digits").try_cast("bigint").alias("number"))
        .distinct()
    )
    ordered_series = OrderedGroups.by_range(serial_numbers, series_key, ["number"])
    return (
        ordered_series.with_previous("previous", col("number"))
        .where("number - previous > 1")
        .selectExpr(
            *series_key,
            "previous + 1 AS gap_from",
            "number - 1 AS gap_to",
            "number - previous - 1 AS missing",
        )
    )
