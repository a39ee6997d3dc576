"""Daily recurring revenue metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    negative,
    positive,
    struct,
)

from subtide.functions.numeric import AMOUNT_DECIMAL_TYPE, zero_if_null, sums
from subtide.operators.calendar.spines import day_spine
from subtide.operators.revenue.accounts import (
    account_paid_periods,
    filter_effective_paid_subscriptions,
)
from subtide.operators.revenue.terms import monthly_price
from subtide.runtime import union_by_name


def _spans_to_deltas(
    spans: DataFrame, start: str, end: str, **amounts: Column
) -> DataFrame:
    """Convert each span to two delta rows: its amounts on the start ``day`` and their negations on the end day."""
    deltas = [
        struct(
            col(date_col).alias("day"),
            *[sign(amount).alias(name) for name, amount in amounts.items()],
        )
        for date_col, sign in ((start, positive), (end, negative))
    ]
    return spans.select(inline(array(*deltas)))


def daily_recurring_revenue(
    subscriptions: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute daily paid subscriptions, paying accounts and revenue from ``start`` to ``end`` (exclusive).

    Uses a running sum of daily start and end deltas instead of exploding subscriptions into days.
    Accounts are counted from their merged periods, so overlaps are not double-counted.
    """
    spans = (
        filter_effective_paid_subscriptions(subscriptions)
        .groupBy("start_date", "end_date")
        .agg(
            count("*").alias("terms"),
            F.sum(monthly_price()).cast(AMOUNT_DECIMAL_TYPE).alias("mrr"),
        )
    )
    deltas = union_by_name(
        [
            day_spine(subscriptions.sparkSession, start, end).select(
                col("date_day").alias("day")
            ),
            _spans_to_deltas(
                spans, "start_date", "end_date", terms=col("terms"), mrr=col("mrr")
            ),
            _spans_to_deltas(
                account_paid_periods(subscriptions),
                "period_start",
                "period_end",
                accounts=lit(1),
            ),
        ]
    )
    daily_deltas = (
        deltas.filter(col("day").isNotNull())
        .groupBy(greatest("day", lit(start)).alias("date_day"))
        .agg(*sums("terms", "accounts", "mrr"))
        .filter(col("date_day") < lit(end))
    )
    subscription_count, account_count, mrr = (
        zero_if_null(F.sum(name).over(Window.orderBy("date_day")))
        for name in ("terms", "accounts", "mrr")
    )
    return daily_deltas.select(
        "date_day",
        subscription_count.alias("paid_subscriptions"),
        account_count.alias("paying_accounts"),
        mrr.cast("double").alias("mrr"),
        (mrr.cast("double") * 12).alias("arr"),
    )
