"""Array column helpers: nested literals, plus binary search and run detection on sorted arrays."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    floor,
    from_json,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

from subtide.functions.numeric import column


def nested_literal(value: list | dict, schema: str) -> Column:
    """Build a nested literal from a single JSON string, which the optimizer parses once regardless of size."""
    return from_json(lit(json.dumps(value)), schema)


def descending_powers_of_two(values: Column) -> Column:
    """Return the powers of two up to the array's size, in descending order."""
    max_exponent = floor(log2(greatest(size(values), lit(1)) + 0.5)).cast("int")
    return transform(
        sequence(max_exponent, lit(0)),
        lambda bit: call_function("shiftleft", lit(1), bit),
    )


def count_at_most(sorted_arr: Column, value: Column) -> Column:
    """Count the elements less than or equal to ``value`` in an ascending array, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(get(sorted_arr, count + step - 1) <= value, count + step).otherwise(
            count
        )

    return aggregate(descending_powers_of_two(sorted_arr), lit(0), advance)


def run_starts(
    sorted_arr: Column | str, key: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Return the zero-based start index of each run of equal keys in a sorted array."""
    sorted_arr = column(sorted_arr)
    indices = transform(sorted_arr, lambda _, i: i)
    return F.filter(
        indices, lambda i: ~key(get(sorted_arr, i - 1)).eqNullSafe(key(sorted_arr[i]))
    )


def map_runs(
    array_col: str, starts_col: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, length)`` to each run in a sorted array."""

    def apply_to_run(start: Column, run_index: Column) -> Column:
        return func(
            start, coalesce(get(starts_col, run_index + 1), size(array_col)) - start
        )

    return transform(starts_col, apply_to_run)
