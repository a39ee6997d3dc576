"""Month and day spines."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    dayofweek,
    dayofyear,
    explode,
    floor,
    lit,
    month,
    quarter,
    trunc,
    year,
)

from subtide.functions.dates import month_date, month_number, span


def first_reported_month(subscriptions: DataFrame) -> Column:
    """Return the month number of the earliest subscription start date, as a scalar subquery."""
    return subscriptions.agg(month_number(F.min("start_date"))).scalar()


def last_reported_month(subscriptions: DataFrame, as_of: date) -> Column:
    """Return the month number through which open-ended subscriptions are reported, as a scalar subquery.

    This is the month of the latest end date, falling back to ``as_of`` only if no subscription has one.
    """
    return subscriptions.agg(
        month_number(coalesce(F.max("end_date"), lit(as_of)))
    ).scalar()


def _month_range(
    spark: SparkSession, first_month: Column, last_month: Column
) -> DataFrame:
    bounds = spark.range(1, numPartitions=1).select(
        first_month.alias("first"), last_month.alias("last")
    )
    return bounds.select(explode(span("first", "last")).alias("month")).select(
        month_date("month").alias("month_start")
    )


def month_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per month, from the month of ``start`` through the month of ``end``."""
    return _month_range(spark, month_number(lit(start)), month_number(lit(end)))


def subscription_month_spine(
    subscriptions: DataFrame,
    as_of: date,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return one row per month spanned by the subscriptions; ``start`` and ``end`` override the bounds."""
    first_month = (
        month_number(lit(start)) if start else first_reported_month(subscriptions)
    )
    last_month = (
        month_number(lit(end)) if end else last_reported_month(subscriptions, as_of)
    )
    return _month_range(subscriptions.sparkSession, first_month, last_month)


def date_range(start: date, end: date) -> Column:
    """Return an array of dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    return span(lit(start), lit(end - timedelta(days=1)))


def day_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build a date dimension from ``start`` (inclusive) to ``end`` (exclusive).

    Weeks start on Sunday (day 1); days before the first Sunday of a year fall in week 0.
    """
    day = col("date_day")
    days = spark.range(1, numPartitions=1).select(
        explode(date_range(start, end)).alias("date_day")
    )
    return days.withColumns(
        {
            "date_year": year(day),
            "date_month": month(day),
            "date_day_of_month": dayofmonth(day),
            "date_quarter": quarter(day),
            "date_day_of_week": dayofweek(day),
            "date_week": floor((dayofyear(day) + 7 - dayofweek(day)) / 7).cast("int"),
            **{
                f"date_{unit}_start": trunc(day, unit)
                for unit in ("month", "quarter", "year")
            },
        }
    )
