"""Declarative data quality checks for any table.

Declare a check once, then count its failures (``run_checks``) or inspect the failing rows
(``Check.failures``, ``find_rule_violations``). Nulls pass every check except ``not_null``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from subtide.functions.skew import count_by_key
from subtide.runtime import union_by_name

# Status reported for a failing check, keyed by severity.
STATUS_BY_SEVERITY = {"error": "fail", "warn": "warn"}
_UNIQUE = "unique"


@dataclass(frozen=True)
class Check:
    """A validation rule for the rows of a table.

    Attributes:
        test_name: The type of check.
        column: The column that results are reported under.
        rule: A SQL predicate that fails a row when it evaluates to false; None for uniqueness checks.
        where: A SQL predicate that selects the rows to check.
        severity: "error" if failures should stop a pipeline, "warn" if they should only be reported.
    """

    test_name: str
    column: str
    rule: str | None
    where: str = "true"
    severity: str = "error"

    def __post_init__(self) -> None:
        if self.severity not in STATUS_BY_SEVERITY:
            raise ValueError(
                f"severity is one of {', '.join(STATUS_BY_SEVERITY)}, not {self.severity!r}"
            )

    def is_broken(self) -> Column:
        """Return a boolean column that is true for rows that violate the rule."""
        if self.rule is None:
            raise ValueError("uniqueness is not a property of a single row")
        return expr(f"({self.where}) AND NOT ({self.rule})")

    def failures(self, table: DataFrame) -> DataFrame:
        """Return the failing rows or, for a uniqueness check, the duplicate values with their ``n_records``."""
        if self.rule is None:
            non_null_df = table.filter(self.where).filter(col(self.column).isNotNull())
            return count_by_key(non_null_df, self.column, "n_records").filter(
                col("n_records") > 1
            )
        return table.filter(self.is_broken())


def unique(column: str, **options: str) -> Check:
    """Check that the column has no duplicate values."""
    return Check(_UNIQUE, column, None, **options)


def not_null(column: str, **options: str) -> Check:
    """Check that the column has no nulls."""
    return Check("not_null", column, f"{column} IS NOT NULL", **options)


def accepted_values(column: str, values: Iterable[str], **options: str) -> Check:
    """Check that every value exactly matches one of ``values``."""
    sql_literals = ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return Check("accepted_values", column, f"{column} IN ({sql_literals})", **options)


def accepted_range(
    column: str, low: float | None = None, high: float | None = None, **options: str
) -> Check:
    """Check that every value is within the given bounds (inclusive)."""
    conditions = [
        f"{column} {op} {bound}"
        for op, bound in ((">=", low), ("<=", high))
        if bound is not None
    ]
    if not conditions:
        raise ValueError(f"the range of {column} needs a lower or an upper bound")
    return Check("accepted_range", column, " AND ".join(conditions), **options)


def expression_is_true(column: str, condition: str, **options: str) -> Check:
    """Check that a SQL predicate is not false for any row. Results are reported under ``column``."""
    return Check("expression_is_true", column, condition, **options)


def _check_label_columns(check: Check) -> list[Column]:
    return [
        lit(check.column).alias("column_name"),
        lit(check.test_name).alias("test_name"),
    ]


def _check_result_struct(check: Check, num_failures: Column) -> Column:
    status = when(num_failures > 0, STATUS_BY_SEVERITY[check.severity]).otherwise(
        "pass"
    )
    return struct(
        *_check_label_columns(check),
        num_failures.alias("failures"),
        status.alias("status"),
    )


def run_checks(table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``status``.

    All row-level checks share one scan; each uniqueness check shuffles only its own column.
    """
    results = [
        check.failures(table).agg(
            array(_check_result_struct(check, count("*"))).alias("outcomes")
        )
        for check in checks
        if check.test_name == _UNIQUE
    ]
    row_level_aggs = [
        _check_result_struct(check, count_if(check.is_broken()))
        for check in checks
        if check.test_name != _UNIQUE
    ]
    if row_level_aggs:
        results.append(table.agg(array(*row_level_aggs).alias("outcomes")))
    return union_by_name(results).select(inline("outcomes"))


def find_rule_violations(table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per record and violated rule in a single scan. The table's first column is the record ID."""
    violations = array(
        *[
            when(check.is_broken(), struct(*_check_label_columns(check)))
            for check in checks
        ]
    )
    return (
        table.select(
            col(table.columns[0]).alias("record_id"), explode(violations).alias("rule")
        )
        .filter(col("rule").isNotNull())
        .select("record_id", "rule.*")
    )


def repeated_keys(table: DataFrame, key: str) -> DataFrame:
    """Return duplicate ``key`` values, tagged "resent" if all their rows are identical and "reused" otherwise."""
    versions = (
        table.filter(col(key).isNotNull())
        .groupBy(*table.columns)
        .agg(count("*").alias("_copies"))
    )
    return (
        versions.groupBy(key)
        .agg(F.sum("_copies").alias("n_records"), count("*").alias("n_versions"))
        .filter(col("n_records") > 1)
        .withColumn("kind", when(col("n_versions") == 1, "resent").otherwise("reused"))
    )


def find_orphaned_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return foreign key values missing from the parent table. Child rows are counted per key before the anti join."""
    key_counts = (
        child.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("orphan_rows"))
    )
    return key_counts.join(parent, key, "left_anti").withColumnRenamed(
        key, "missing_key"
    )
