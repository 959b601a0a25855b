"""Exact decimal arithmetic on money and quantities, so that totals don't depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    try_add,
    try_divide,
    try_multiply,
    when,
)

TOTAL_TYPE = "decimal(38,4)"


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null values in a group, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def to_decimal_quantity(quantity_column: str = "mnozstvi") -> Column:
    """Cast a floating-point quantity to four decimal places. Null, NaN and infinities become 0.

    Raises an error if a finite quantity has more than 24 integer digits.
    """
    value = col(quantity_column)
    is_finite = F.abs(value) < float("inf")
    return when(
        is_finite, _raise_on_overflow(value.try_cast("decimal(28,4)"), value)
    ).otherwise(0)


def compute_amount(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by unit price, rounding half away from zero to four decimal places.

    Raises an error beyond 34 integer digits. Spark keeps all eight decimal places of a product only
    if it fits in 38 digits, and would otherwise round it twice. To avoid this, the integer part of
    the quantity, whose product needs no rounding, is multiplied separately.
    """
    fractional_part = (quantity % 1).cast("decimal(5,4)")
    integer_product = try_multiply(
        (quantity - fractional_part).cast("decimal(24,0)"), unit_price
    )
    fractional_product = F.round(fractional_part * unit_price, 4)
    return when(
        fractional_product.isNotNull(),
        _raise_on_overflow(try_add(integer_product, fractional_product), quantity),
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def _raise_on_overflow(result: Column, quantity: Column) -> Column:
    message = concat(
        lit("the quantity "), quantity.cast("string"), lit(" is too large")
    )
    return coalesce(result, raise_error(message))
