"""Numeric helpers for reports: division by zero returns null, and ties round away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

# Monetary running totals use decimals so that additions and subtractions cancel exactly.
AMOUNT_DECIMAL_TYPE = "decimal(28, 8)"

# Digits beyond this scale are floating-point noise that depends on summation order.
_PRE_ROUND_SCALE = 10


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return col(value) if isinstance(value, str) else value


def round_half_up(value: Column | str, scale: int) -> Column:
    """Round ties away from zero, even when floating-point error has turned 3.455 into 3.4549999999999996."""
    return F.round(F.round(value, _PRE_ROUND_SCALE), scale)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero or either operand is null."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null."""
    return safe_divide(column(part) * 100.0, total)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def is_true(condition: Column | str) -> Column:
    """Evaluate a boolean condition, treating null as false."""
    return coalesce(condition, lit(False))


def sums(*col_names: str) -> list[Column]:
    """Sum each column and keep its name, for rolling up pre-aggregated data."""
    return [F.sum(name).alias(name) for name in col_names]
