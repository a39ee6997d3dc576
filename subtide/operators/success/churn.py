"""Monthly churn metrics."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    countDistinct,
    count_if,
    expr,
    inline,
    lit,
    map_from_entries,
    nullifzero,
    row_number,
    struct,
    when,
)

from subtide.business import CHURN_REASONS, TIERS
from subtide.functions.arrays import nested_literal
from subtide.functions.dates import month_start
from subtide.functions.numeric import percent, safe_divide, round_half_up, sums
from subtide.operators.success.customers import has_churned
from subtide.runtime import union_by_name

# Maps each pivot dimension to its output column prefix and a regex for values that need no hash suffix.
_PIVOT_NAMING_RULES = {
    "churn_reason": ("cancelled_for_", r"[a-z0-9]+(_[a-z0-9]+)*"),
    "plan_tier": ("cancelled_", r"(?!Subscriptions$)[A-Z][a-z0-9]*"),
}
_MAX_NAME_PART_LENGTH = 64

BREAKDOWN_DIMENSIONS = ("plan_tier", "industry", "country", "referral_source")


def collect_reasons_and_tiers(
    churn_events: DataFrame, accounts: DataFrame
) -> tuple[list[str], list[str]]:
    """Collect the distinct non-null churn reasons and account plan tiers to the driver."""
    rows = (
        union_by_name(
            [churn_events.select("churn_reason"), accounts.select("plan_tier")]
        )
        .distinct()
        .collect()
    )
    return (
        [row.churn_reason for row in rows if row.churn_reason is not None],
        [row.plan_tier for row in rows if row.plan_tier is not None],
    )


def pivot_column_name(dimension: str, value: str) -> str:
    """Return a stable count column name for a reason or tier, independent of other values in the data.

    Values in the standard format are lowercased. Others are sanitized and get a hash suffix to avoid collisions.
    """
    prefix, pattern = _PIVOT_NAMING_RULES[dimension]
    if re.fullmatch(pattern, value) and len(value) <= _MAX_NAME_PART_LENGTH:
        return prefix + value.lower()
    slug = re.sub(r"[^a-z0-9]+", "_", value.lower())[:_MAX_NAME_PART_LENGTH].strip("_")
    return f"{prefix}{slug}__{hashlib.sha256(f'{dimension}={value}'.encode()).hexdigest()[:12]}"


def _pivot_counts(df: DataFrame, values: Mapping[str, Iterable[str]]) -> DataFrame:
    """Pivot each dimension's map of counts into one column per requested value, sorted by column name."""
    select_exprs = []
    for name in df.columns:
        if name in values:
            value_by_column = dict(
                sorted(
                    (pivot_column_name(name, value), value) for value in values[name]
                )
            )
            df = df.withColumn(
                "wanted",
                nested_literal(list(value_by_column.values()), "array<string>"),
            )
            df = df.withColumn(name, expr(f"transform(wanted, value -> {name}[value])"))
            select_exprs += [
                f"coalesce({name}[{index}], 0) AS {column}"
                for index, column in enumerate(value_by_column)
            ]
        else:
            select_exprs.append(name)
    return df.selectExpr(*select_exprs)


def monthly_churned_accounts(
    churn_events: DataFrame,
    accounts: DataFrame,
    values: tuple[Iterable[str], Iterable[str]] | None = None,
) -> DataFrame:
    """Count cancelling accounts per month, pivoted by churn reason and plan tier.

    All counts, including ``cancelled_subscriptions``, are distinct account counts. Documented
    reasons and tiers always get a column. ``values`` lists additional reasons and tiers to
    pivot on; by default they are collected from the data.
    """
    reasons, tiers = values or collect_reasons_and_tiers(churn_events, accounts)
    events = churn_events.withColumn("month_start", month_start("churn_date"))
    account_totals = events.groupBy("month_start", "account_id").agg(
        bool_or("preceding_upgrade_flag").alias("upgraded"),
        bool_or("preceding_downgrade_flag").alias("downgraded"),
        F.sum("refund_amount_usd").alias("refunds"),
    )

    def count_accounts_if(condition: Column) -> Column:
        return count_if(condition & col("account_id").isNotNull())

    def build_count_map(dimension: str, count_col: str) -> Column:
        entry = when(col(dimension).isNotNull(), struct(dimension, count_col))
        return map_from_entries(collect_list(entry)).alias(dimension)

    # Count accounts in long format and pivot only the monthly totals.
    by_tier = (
        account_totals.join(accounts, "account_id", "left")
        .groupBy("month_start", "plan_tier")
        .agg(
            count_accounts_if(has_churned()).alias("churned_accounts"),
            count("account_id").alias("cancelled_subscriptions"),
            F.sum("refunds").alias("total_refunds"),
            count_accounts_if(col("upgraded")).alias("churned_after_upgrade"),
            count_accounts_if(col("downgraded")).alias("churned_after_downgrade"),
        )
    )
    by_reason = events.groupBy("month_start", "churn_reason").agg(
        countDistinct("account_id").alias("accounts")
    )
    monthly_totals = (
        union_by_name([by_tier, by_reason])
        .groupBy("month_start")
        .agg(
            *sums("churned_accounts", "cancelled_subscriptions"),
            build_count_map("churn_reason", "accounts"),
            build_count_map("plan_tier", "cancelled_subscriptions"),
            *sums("total_refunds", "churned_after_upgrade", "churned_after_downgrade"),
        )
    )
    return _pivot_counts(
        monthly_totals,
        {"churn_reason": [*CHURN_REASONS, *reasons], "plan_tier": [*TIERS, *tiers]},
    )


def select_documented_columns(report: DataFrame) -> DataFrame:
    """Drop the pivot columns of undocumented reasons and tiers, for consumers that need a fixed schema."""
    documented = {
        "subscriptions",
        *(f"for_{reason}" for reason in CHURN_REASONS),
        *(tier.lower() for tier in TIERS),
    }
    pivot_matches = filter(
        None,
        (re.fullmatch(r"(?:pct_)?cancelled_(.*)", name) for name in report.columns),
    )
    return report.drop(
        *[match.group() for match in pivot_matches if match.group(1) not in documented]
    )


def monthly_churn_metrics(
    active: DataFrame, churned: DataFrame, support: DataFrame
) -> DataFrame:
    """Combine churn and cancellation rates with support metrics and three-month rolling averages.

    ``churn_rate`` and the ``cancel_rate`` columns are fractions; ``churn_rate_3m_avg`` and the
    ``pct`` columns are percentages. Months without churn events have null rates, which the rolling
    averages ignore. All three inputs have one row per month.
    """

    def compute_ratio(name: str, numerator: str, denominator: str) -> Column:
        return round_half_up(safe_divide(numerator, denominator), 2).alias(name)

    def compute_pct(name: str, numerator: Column | str, denominator: str) -> Column:
        return round_half_up(percent(numerator, denominator), 2).alias(name)

    def compute_rolling_avg(name: str, value: Column | str) -> Column:
        return round_half_up(
            avg(value).over(Window.orderBy("month_start").rowsBetween(-2, 0)), 2
        ).alias(name)

    tiers = [tier.lower() for tier in reversed(TIERS)]
    pivot_cols = [
        name
        for name in churned.drop("cancelled_subscriptions").columns
        if name.startswith("cancelled_")
    ]
    monthly_metrics = (
        active.join(churned, "month_start", "left")
        .join(
            support.withColumnRenamed("ticket_month", "month_start"),
            "month_start",
            "left",
        )
        .fillna(0, [name for name, dtype in support.dtypes if dtype == "bigint"])
    )
    return monthly_metrics.select(
        "month_start",
        "accounts_at_start",
        "subscriptions_at_start",
        "churned_accounts",
        "cancelled_subscriptions",
        *[f"{tier}_at_start" for tier in tiers],
        compute_ratio("churn_rate", "churned_accounts", "accounts_at_start"),
        *[
            compute_ratio(
                f"cancel_rate_{group}", f"cancelled_{group}", f"{group}_at_start"
            )
            for group in ("subscriptions", *tiers)
        ],
        *[
            compute_pct(f"pct_{name}", name, "cancelled_subscriptions")
            for name in pivot_cols
        ],
        "total_refunds",
        compute_ratio(
            "avg_refund_per_churned_account", "total_refunds", "churned_accounts"
        ),
        "churned_after_upgrade",
        "churned_after_downgrade",
        compute_pct(
            "pct_churned_after_upgrade", "churned_after_upgrade", "churned_accounts"
        ),
        "total_tickets",
        "accounts_with_tickets",
        compute_pct(
            "pct_accounts_with_tickets", "accounts_with_tickets", "accounts_at_start"
        ),
        "avg_satisfaction_score",
        "low_satisfaction_tickets",
        "accounts_with_low_satisfaction",
        "high_satisfaction_tickets",
        *[
            round_half_up(name, 1).alias(name)
            for name in ("avg_first_response_minutes", "avg_resolution_hours")
        ],
        "escalated_tickets",
        "accounts_with_escalations",
        compute_pct(
            "pct_tickets_low_satisfaction",
            "accounts_with_low_satisfaction",
            "accounts_with_tickets",
        ),
        compute_pct("pct_tickets_escalated", "escalated_tickets", "total_tickets"),
        compute_pct(
            "low_satisfaction_to_churn_ratio",
            nullifzero("accounts_with_low_satisfaction"),
            "churned_accounts",
        ),
        compute_rolling_avg(
            "churn_rate_3m_avg", percent("churned_accounts", "accounts_at_start")
        ),
        compute_rolling_avg("satisfaction_score_3m_avg", "avg_satisfaction_score"),
    )


def monthly_churn_breakdown(churn_events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count cancelling accounts per month by reason, tier, industry, country and source, in long format.

    Only the first reason row per account and month contributes to the other dimensions and to the
    monthly total, so a single pass counts each account once per dimension value.
    """

    def build_dimension_struct(dimension: str, value: Column) -> Column:
        return struct(lit(dimension).alias("dimension"), value.alias("dimension_value"))

    is_first = (
        row_number().over(
            Window.partitionBy("account_id", "month_start").orderBy("churn_reason")
        )
        == 1
    )
    account_reasons = (
        churn_events.filter(col("account_id").isNotNull())
        .select(
            "account_id", month_start("churn_date").alias("month_start"), "churn_reason"
        )
        .distinct()
        .join(accounts, "account_id", "left")
        .withColumn("is_first", is_first)
    )
    dimension_structs = array(
        build_dimension_struct("churn_reason", col("churn_reason")),
        build_dimension_struct("total", when(col("is_first"), "")),
        *[
            build_dimension_struct(name, when(col("is_first"), col(name)))
            for name in BREAKDOWN_DIMENSIONS
        ],
    )
    is_total = col("dimension") == "total"
    month_total = F.max(when(is_total, col("cancelled_accounts"))).over(
        Window.partitionBy("month_start")
    )
    return (
        account_reasons.select(
            "month_start", "customer_churn_flag", inline(dimension_structs)
        )
        .filter(col("dimension_value").isNotNull())
        .groupBy("month_start", "dimension", "dimension_value")
        .agg(
            count("*").alias("cancelled_accounts"),
            count_if(has_churned()).alias("churned_accounts"),
        )
        .withColumn(
            "pct_of_cancelled",
            round_half_up(percent("cancelled_accounts", month_total), 2),
        )
        .filter(~is_total)
    )
