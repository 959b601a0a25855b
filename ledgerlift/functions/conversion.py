"""Convert values to the warehouse types (timestamp, double, string). Invalid values become null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    isnan,
    lit,
    lower,
    nanvl,
    regexp_replace,
    substring_index,
    to_json,
    try_to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

# Validate the format, since Spark's casts also accept strings like '2025', '2025-1-5 x', '1d' or '0x1p3'.
ISO_TIMESTAMP_PATTERN = (
    r"\A\s*(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\s*\z"
)
DECIMAL_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"

# A stored GUID is 16 bytes, of which the first three groups (4, 2 and 2 bytes) are little-endian.
GUID_HEX_PATTERN = r"\A(..)(..)(..)(..)(..)(..)(..)(..)(.{4})(.{12})\z"
GUID_REPLACEMENT = "$4$3$2$1-$6$5-$8$7-$9-$10"

_STRING_TYPES = (StringType, CharType, VarcharType)
_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
_FLOAT_TYPES = (FloatType, DoubleType)
_NESTED_TYPES = (ArrayType, MapType, StructType)


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, the warehouse's only representation of a missing number."""
    return nanvl(number, lit(None))


def is_finite(number: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date or timestamp, falling back to the given Spark datetime patterns."""
    iso_timestamp = when(
        text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )
    return coalesce(
        iso_timestamp, *(_parse_by_pattern(text, pattern) for pattern in formats)
    )


def _parse_by_pattern(text: Column, pattern: str) -> Column:
    """Parse to TIMESTAMP_NTZ via UTC: ``try_to_timestamp`` needs a time zone, and UTC has no DST gaps."""
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    since_epoch = unix_micros(utc_timestamp) * expr("INTERVAL 1 MICROSECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_NUMBER_PATTERN) & is_finite(number), number)


def format_guid(value: Column) -> Column:
    """Format a 16-byte value as a GUID, and values of any other length as plain hex."""
    return regexp_replace(lower(F.hex(value)), GUID_HEX_PATTERN, GUID_REPLACEMENT)


def as_timestamp(
    value: Column, data_type: DataType, formats: Sequence[str] = ()
) -> Column:
    """Convert a string, date or timestamp to TIMESTAMP_NTZ. Other types become null."""
    if isinstance(data_type, _STRING_TYPES):
        return parse_timestamp(value, formats)
    if isinstance(data_type, (DateType, *_TIMESTAMP_TYPES)):
        return value.cast("timestamp_ntz")
    return lit(None).cast("timestamp_ntz")


def as_double(value: Column, data_type: DataType) -> Column:
    """Convert a string, number or boolean to a double. NaN and other types become null."""
    if isinstance(data_type, _STRING_TYPES):
        return parse_number(value)
    if isinstance(data_type, _FLOAT_TYPES):
        return nan_to_null(value.cast("double"))
    if isinstance(data_type, (NumericType, BooleanType)):
        return value.cast("double")
    return lit(None).cast("double")


def as_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string.

    Decimals keep their scale, timestamps drop fractional seconds, and booleans become True/False.
    """
    if isinstance(data_type, BinaryType):
        return format_guid(value)
    if isinstance(data_type, BooleanType):
        return when(value, "True").when(~value, "False")
    if isinstance(data_type, _TIMESTAMP_TYPES):
        return substring_index(value.cast("string"), ".", 1)
    if isinstance(data_type, _FLOAT_TYPES):
        return when(~isnan(value), value.cast("string"))
    if isinstance(data_type, _NESTED_TYPES):
        return to_json(value)
    return value.try_cast("string")
