"""Priced subscription terms and three ways to expand them to a monthly grain.

A term is a subscription with its monthly price and its first and last month numbers.
Only the snapshot table needs one row per term and month. Reports aggregate terms before
exploding them, so shuffle size scales with the number of subscriptions rather than their duration.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
)

from subtide.business import SEAT_PRICES, TIERS
from subtide.functions.dates import (
    MONTHS_PER_BLOCK,
    bitmask_contains_month,
    month_bitmask,
    month_block,
    month_date,
    month_number,
    span,
)
from subtide.functions.keys import surrogate_key
from subtide.functions.numeric import sums
from subtide.operators.calendar.spines import last_reported_month

TIER_COUNT_COLUMNS = {tier: f"{tier.lower()}_count" for tier in reversed(TIERS)}


def is_paid() -> Column:
    """Return whether a subscription is not a trial. A null flag counts as neither paid nor trial."""
    return ~col("is_trial")


def monthly_price() -> Column:
    """Return zero for a trial, otherwise the booked MRR if positive, falling back to seats times list price."""
    price = when(col("is_trial"), 0.0).when(col("mrr_amount") > 0, col("mrr_amount"))
    for tier, seat_price in SEAT_PRICES.items():
        price = price.when(col("plan_tier") == tier, col("seats") * seat_price)
    return price.otherwise(0.0)


def build_priced_terms(subscriptions: DataFrame, cutoff_month: Column) -> DataFrame:
    """Price subscriptions active in at least one month. Open-ended subscriptions run through ``cutoff_month``."""
    return subscriptions.withColumns(
        {
            "calculated_mrr": monthly_price(),
            "first_month": month_number("start_date"),
            "last_month": coalesce(month_number("end_date"), cutoff_month),
            "ends": col("end_date").isNotNull(),
        }
    ).filter(col("first_month") <= col("last_month"))


def priced_terms(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Convert subscriptions to priced terms. Start and end months are both inclusive."""
    return build_priced_terms(subscriptions, last_reported_month(subscriptions, as_of))


def exclude_end_month(terms: DataFrame) -> DataFrame:
    """Exclude the month in which a term ends to avoid double-counting renewal months."""
    trimmed_terms = terms.withColumn(
        "last_month", col("last_month") - col("ends").cast("int")
    )
    return trimmed_terms.filter(col("first_month") <= col("last_month"))


def explode_months(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``month`` from ``first_month`` to ``last_month``, inclusive."""
    return df.withColumn("month", explode(span("first_month", "last_month")))


def is_first_month() -> Column:
    """Return whether the term starts in the row's month."""
    return col("month") == col("first_month")


def is_last_month() -> Column:
    """Return whether the term ends in the row's month. Always false for open-ended terms."""
    return col("ends") & (col("month") == col("last_month"))


def mrr_month_key() -> Column:
    """Return the surrogate key for a snapshot row."""
    return surrogate_key("subscription_id", "month_start")


def select_snapshot_columns(term_months: DataFrame) -> DataFrame:
    """Project term rows with a ``month`` column onto the snapshot table schema."""
    status = (
        when(col("is_trial"), "Trial")
        .when(col("mrr_amount") == 0, "Non-Revenue")
        .otherwise("Revenue")
    )
    return term_months.withColumn("month_start", month_date("month")).select(
        mrr_month_key().alias("mrr_month_key"),
        "subscription_id",
        "account_id",
        "plan_tier",
        "seats",
        "mrr_amount",
        "start_date",
        "end_date",
        "is_trial",
        "billing_frequency",
        "month_start",
        lit(True).alias("is_active"),
        is_first_month().alias("is_first_month"),
        is_last_month().alias("is_last_month"),
        "calculated_mrr",
        status.alias("revenue_status"),
    )


def mrr_snapshot(terms: DataFrame) -> DataFrame:
    """Build the revenue fact table, one priced row per subscription and active month, without a shuffle."""
    return select_snapshot_columns(explode_months(terms))


def aggregate_account_months(terms: DataFrame) -> DataFrame:
    """Aggregate ``mrr`` and subscription counts by account and ``month``.

    Terms are pre-aggregated by account and month range, so the number of possible ranges bounds
    an account's row count regardless of how many subscriptions it has. Rows are exploded only after
    repartitioning by account, and downstream windows and joins on account reuse that partitioning.
    """
    range_totals = terms.groupBy("account_id", "first_month", "last_month").agg(
        F.sum("calculated_mrr").alias("mrr"),
        count("*").alias("subscription_count"),
        count("calculated_mrr").alias("priced_count"),
        *[
            count_if(col("plan_tier") == tier).alias(name)
            for tier, name in TIER_COUNT_COLUMNS.items()
        ],
    )
    return (
        explode_months(range_totals.repartition("account_id"))
        .groupBy("account_id", "month")
        .agg(
            *sums(
                "mrr",
                "subscription_count",
                "priced_count",
                *TIER_COUNT_COLUMNS.values(),
            )
        )
    )


def count_distinct_accounts_by_month(
    terms: DataFrame, conditions: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact distinct counts of accounts with a term matching each condition, per ``month`` and ``by``.

    Active months are encoded as bitmasks, so each account shuffles one integer per condition and
    block of months instead of one row per subscription, month and condition.
    """
    block_start = col("block") * MONTHS_PER_BLOCK
    term_blocks = (
        terms.filter(col("account_id").isNotNull())
        .withColumn(
            "block",
            explode(span(month_block("first_month"), month_block("last_month"))),
        )
        .withColumns(
            {
                "first_month": greatest("first_month", block_start),
                "last_month": least("last_month", block_start + (MONTHS_PER_BLOCK - 1)),
            }
        )
    )
    bitmask = month_bitmask("first_month", "last_month")
    account_bitmasks = term_blocks.groupBy(*by, "account_id", "block").agg(
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        *[
            bit_or(when(condition, bitmask)).alias(name)
            for name, condition in conditions.items()
        ],
    )
    return (
        explode_months(account_bitmasks)
        .groupBy(*by, "month")
        .agg(
            *[
                count_if(bitmask_contains_month(name, "month")).alias(name)
                for name in conditions
            ]
        )
    )
