"""Cross-table consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    when,
)

from subtide.functions.numeric import is_true, round_half_up, sums
from subtide.operators.success.customers import has_churned
from subtide.runtime import union_by_name


def mrr_rollforward(
    monthly: DataFrame, by_industry: DataFrame, by_plan: DataFrame
) -> DataFrame:
    """Reconcile each month's MRR against the prior month's roll-forward and both segment reports.

    Unexplained MRR is revenue that started without being classified as new, e.g. when the trial flag is null.
    """
    monthly = monthly.select(
        "month_start", "total_mrr", "new_mrr", "churned_mrr", "paid_mrr"
    ).fillna(0.0)
    carried_forward = monthly.select(
        add_months("month_start", 1).alias("month_start"),
        (col("total_mrr") - col("churned_mrr")).alias("carried_mrr"),
    )
    control_totals = (
        union_by_name(
            [
                carried_forward,
                by_industry.select("month_start", col("mrr").alias("industry_mrr")),
                by_plan.select("month_start", col("mrr").alias("plan_mrr")),
            ]
        )
        .groupBy("month_start")
        .agg(*sums("carried_mrr", "industry_mrr", "plan_mrr"))
    )
    expected_mrr = col("carried_mrr") + col("new_mrr")
    diffs = {
        "unexplained_mrr": col("total_mrr") - expected_mrr,
        "industry_gap": col("industry_mrr") - col("paid_mrr"),
        "plan_gap": col("plan_mrr") - col("paid_mrr"),
    }
    amounts = {"total_mrr": col("total_mrr"), "expected_mrr": expected_mrr, **diffs}
    return (
        monthly.join(control_totals, "month_start", "left")
        .fillna(0.0)
        .select(
            "month_start",
            *[round_half_up(amount, 2).alias(name) for name, amount in amounts.items()],
        )
        .withColumn(
            "status",
            when(greatest(*[F.abs(name) for name in diffs]) == 0, "pass").otherwise(
                "fail"
            ),
        )
    )


def churn_flag_issues(
    accounts: DataFrame, subscriptions: DataFrame, churn_events: DataFrame
) -> DataFrame:
    """Return accounts whose churn flag is inconsistent with their churn events or active subscriptions."""
    event_counts = churn_events.groupBy("account_id").agg(
        count("*").alias("churn_events"),
        count_if(~is_true("is_reactivation")).alias("lasting_events"),
    )
    active_counts = (
        subscriptions.filter(col("end_date").isNull())
        .groupBy("account_id")
        .agg(count("*").alias("running_subscriptions"))
    )
    count_cols = ["churn_events", "lasting_events", "running_subscriptions"]
    is_active = col("running_subscriptions") > 0
    issues = array(
        when(has_churned() & (col("churn_events") == 0), "FLAG_WITHOUT_EVENT"),
        when(has_churned() & is_active, "FLAG_WITH_RUNNING_SUBSCRIPTION"),
        when(
            ~has_churned() & (col("lasting_events") > 0) & ~is_active,
            "EVENT_WITHOUT_FLAG",
        ),
    )
    return (
        accounts.join(event_counts, "account_id", "left")
        .join(active_counts, "account_id", "left")
        .fillna(0, count_cols)
        .select("account_id", explode(issues).alias("issue"), *count_cols)
        .filter(col("issue").isNotNull())
    )
