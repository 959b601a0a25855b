"""Conform tables to the warehouse schema, where types depend on column names and never on data.

This keeps a table's schema stable across loads, regardless of the values in any one load.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, isnotnull, lit, struct, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructField,
    TimestampNTZType,
)

from ledgerlift.functions.conversion import as_double, as_text, as_timestamp
from ledgerlift.functions.names import quoted, deduplicate_names

_SUFFIX_PATTERN = re.compile(r"_[0-9]+\Z")
_REJECT_SCHEMA = "struct<column_name: string, raw_value: string>"


@dataclass(frozen=True)
class TypeRules:
    """Names of the timestamp and numeric columns; all other columns are strings.

    Matching is case-sensitive and ignores one trailing suffix such as ``_1``. ``time_formats``
    are fallback Spark datetime patterns for strings that are not ISO timestamps.
    """

    times: tuple[str, ...] = ("Datum",)
    numbers: tuple[str, ...] = ("Mnozstvi", "KcJedn", "Kc", "Pocet", "Cena")
    time_formats: tuple[str, ...] = ()

    def type_of(self, name: str) -> DataType:
        types = dict.fromkeys(self.times, TimestampNTZType())
        types |= dict.fromkeys(self.numbers, DoubleType())
        return types.get(_SUFFIX_PATTERN.sub("", name), StringType())

    def convert(self, field: StructField) -> Column:
        """Return an expression that casts a column to the target type for its name."""
        value = expr(quoted(field.name))
        target_type = self.type_of(field.name)
        if target_type == DoubleType():
            return as_double(value, field.dataType).alias(field.name)
        if target_type == field.dataType:
            return value
        if target_type == TimestampNTZType():
            return as_timestamp(value, field.dataType, self.time_formats).alias(
                field.name
            )
        return as_text(value, field.dataType).alias(field.name)


WAREHOUSE_TYPES = TypeRules()


def rename_duplicate_columns(df: DataFrame) -> DataFrame:
    """Rename duplicate columns so that the result of a wide join can be written."""
    names = deduplicate_names(df.columns)
    return df if names == df.columns else df.toDF(*names)


def conform(
    df: DataFrame, rules: TypeRules = WAREHOUSE_TYPES, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast a DataFrame to the warehouse schema, leaving the columns in ``keep`` unchanged.

    The operation is idempotent and never drops rows.
    """
    renamed = rename_duplicate_columns(df)
    columns = [
        quoted(field.name) if field.name in keep else rules.convert(field)
        for field in renamed.schema
    ]
    return renamed.select(columns)


def find_unparseable_values(
    df: DataFrame, id_columns: Sequence[str], rules: TypeRules = WAREHOUSE_TYPES
) -> DataFrame:
    """Return ``id_columns``, column_name and raw_value for each string that ``conform`` casts to null."""
    reject_exprs = [
        when(
            isnotnull(quoted(field.name)) & rules.convert(field).isNull(),
            struct(lit(field.name), quoted(field.name)).cast(_REJECT_SCHEMA),
        )
        for field in df.schema
        if field.dataType == StringType() != rules.type_of(field.name)
    ]
    rejects = array(*reject_exprs).cast(f"array<{_REJECT_SCHEMA}>")
    return df.select(*map(quoted, id_columns), inline(rejects)).where(
        "column_name IS NOT NULL"
    )
