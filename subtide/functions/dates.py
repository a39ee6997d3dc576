"""Date arithmetic that is independent of the session time zone.

Operators represent a month as an integer index (months since January 1970), so month
ranges, gaps and offsets reduce to integer arithmetic.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    bit_get,
    call_function,
    expr,
    floor,
    lit,
    month,
    pmod,
    sequence,
    trunc,
    when,
    year,
)

from subtide.functions.numeric import column

_EPOCH = date(1970, 1, 1)
_SECONDS_PER_DAY = 86_400

# A set of months is stored as one 64-bit mask per block of this many consecutive months.
MONTHS_PER_BLOCK = 64


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Convert a date to its month index (months since January 1970)."""
    return (year(date_col) - _EPOCH.year) * 12 + month(date_col) - 1


def month_date(month_index: Column | str) -> Column:
    """Convert a month index to the first day of that month."""
    return add_months(lit(_EPOCH), column(month_index))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(utc_date_sql(timestamp_col))


def utc_date_sql(timestamp_col: str) -> str:
    """Return the SQL expression for ``utc_date``, for use in views."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / {_SECONDS_PER_DAY}) AS INT))"


def utc_instant_sql(timestamp_col: str) -> str:
    """Return a SQL expression that converts a TIMESTAMP_NTZ column to a timestamp, interpreting it as UTC."""
    return f"timestamp_seconds(CAST({timestamp_col} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6)))"


def span(start: Column | str, end: Column | str) -> Column:
    """Return an inclusive integer or date range, or null instead of a descending sequence if ``start > end``."""
    return when(column(start) <= column(end), sequence(start, end))


def month_block(month_index: Column | str) -> Column:
    """Return the index of the bitmask block that contains a month."""
    return floor(column(month_index) / MONTHS_PER_BLOCK).cast("int")


def month_bitmask(start_month: Column | str, end_month: Column | str) -> Column:
    """Encode an inclusive month range as a bitmask. Both bounds must be in the same block."""
    unused_bits = MONTHS_PER_BLOCK - 1 - (column(end_month) - column(start_month))
    mask = call_function("shiftrightunsigned", lit(-1).cast("long"), unused_bits)
    return call_function("shiftleft", mask, pmod(start_month, lit(MONTHS_PER_BLOCK)))


def bitmask_contains_month(bitmask: Column | str, month_index: Column | str) -> Column:
    """Check whether a month's bit is set. The month must belong to the bitmask's block."""
    return bit_get(bitmask, pmod(month_index, lit(MONTHS_PER_BLOCK))) == 1
