"""Revenue and customer retention metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    product,
    when,
)

from subtide.functions.dates import month_date, month_number, span
from subtide.functions.numeric import is_true, zero_if_null, safe_divide, sums
from subtide.operators.revenue.accounts import paying_months
from subtide.operators.revenue.terms import (
    aggregate_account_months,
    is_paid,
    exclude_end_month,
)


def _month_bounds(months: DataFrame) -> tuple[Column, Column]:
    """Return the first and last month numbers of a month spine as scalar subqueries."""
    first, last = (
        months.agg(month_number(agg_func("month_start"))).scalar()
        for agg_func in (F.min, F.max)
    )
    return first, last


def mrr_movements(terms: DataFrame, months: DataFrame) -> DataFrame:
    """Break down each month's MRR change into new, reactivation, expansion, contraction and churn.

    Movements are computed per account, so a renewal or plan change at the same price has no effect.
    """
    account_window = Window.partitionBy("account_id").orderBy("month")
    account_changes = paying_months(exclude_end_month(terms)).withColumns(
        {
            "months_since": col("month") - lag("month").over(account_window),
            "change": col("mrr") - lag("mrr").over(account_window),
            "stays": is_true(lead("month").over(account_window) == col("month") + 1),
        }
    )
    mrr = col("mrr")
    change = col("change")
    months_since = col("months_since")
    monthly_totals = account_changes.groupBy(
        month_date("month").alias("month_start")
    ).agg(
        F.sum(when(months_since.isNull(), mrr)).alias("new_mrr"),
        F.sum(when(months_since > 1, mrr)).alias("reactivation_mrr"),
        F.sum(when((months_since == 1) & (change > 0), change)).alias("expansion_mrr"),
        F.sum(when((months_since == 1) & (change < 0), -change)).alias(
            "contraction_mrr"
        ),
        F.sum(when(~col("stays"), mrr)).alias("leaving_mrr"),
        F.sum(mrr).alias("closing_mrr"),
    )
    month_window = Window.orderBy("month_start")
    return (
        months.join(monthly_totals, "month_start", "left")
        .fillna(0.0)
        .select(
            "month_start",
            lag("closing_mrr", default=0.0).over(month_window).alias("opening_mrr"),
            "new_mrr",
            "reactivation_mrr",
            "expansion_mrr",
            "contraction_mrr",
            lag("leaving_mrr", default=0.0).over(month_window).alias("churned_mrr"),
            "closing_mrr",
        )
    )


def customer_lifetime_value(
    terms: DataFrame,
    accounts: DataFrame,
    churn_events: DataFrame,
    months: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute revenue net of refunds per paying account and estimated lifetime value, by referral source.

    An account lapses when a paid month is followed by an unpaid one. The last month is excluded from the lapse
    rate because its outcome is not yet known. ``lifetime_value`` is average MRR divided by the lapse rate.
    """
    last_month = least(_month_bounds(months)[1], month_number(lit(as_of)))
    is_retained = is_true(
        lead("month").over(Window.partitionBy("account_id").orderBy("month"))
        == col("month") + 1
    )
    events_by_account = churn_events.filter(col("churn_date") <= lit(as_of)).groupBy(
        "account_id"
    )
    account_metrics = (
        paying_months(exclude_end_month(terms))
        .filter(col("month") <= last_month)
        .withColumns({"is_at_risk": col("month") < last_month, "stays": is_retained})
        .groupBy("account_id")
        .agg(
            count("*").alias("paid_months"),
            count_if("is_at_risk").alias("months_at_risk"),
            count_if(col("is_at_risk") & ~col("stays")).alias("lapses"),
            F.sum("mrr").alias("revenue"),
        )
        .join(
            events_by_account.agg(F.sum("refund_amount_usd").alias("refunds")),
            "account_id",
            "left",
        )
    )
    return (
        accounts.select("account_id", "referral_source")
        .join(account_metrics, "account_id", "left")
        .groupBy("referral_source")
        .agg(
            count("*").alias("accounts"),
            count("paid_months").alias("paying_accounts"),
            *sums("paid_months", "lapses", "revenue", "refunds", "months_at_risk"),
        )
        .fillna(0)
        .withColumn(
            "value_to_date",
            safe_divide(col("revenue") - col("refunds"), "paying_accounts"),
        )
        .withColumn("avg_mrr", safe_divide("revenue", "paid_months"))
        .withColumn("lapse_rate", safe_divide("lapses", "months_at_risk"))
        .withColumn("lifetime_value", safe_divide("avg_mrr", "lapse_rate"))
        .drop("months_at_risk")
    )


def net_revenue_retention(
    terms: DataFrame, accounts: DataFrame, months: DataFrame
) -> DataFrame:
    """Compute revenue retention per month and industry for accounts that were paying 12 months earlier.

    Net retention includes expansion; gross retention caps each account at its MRR from 12 months earlier.
    """
    next_year_window = (
        Window.partitionBy("account_id").orderBy("month").rangeBetween(12, 12)
    )
    _, last_month = _month_bounds(months)
    totals = (
        paying_months(exclude_end_month(terms))
        .withColumn("mrr_now", zero_if_null(F.max("mrr").over(next_year_window)))
        .filter(col("month") + 12 <= last_month)
        .join(accounts.select("account_id", "industry"), "account_id", "left")
        .groupBy(month_date(col("month") + 12).alias("month_start"), "industry")
        .agg(
            count("*").alias("base_accounts"),
            count_if(col("mrr_now") > 0).alias("retained_accounts"),
            F.sum("mrr").alias("base_mrr"),
            F.sum("mrr_now").alias("current_mrr"),
            F.sum(least("mrr", "mrr_now")).alias("kept_mrr"),
        )
    )
    return totals.withColumns(
        {
            "net_retention": safe_divide("current_mrr", "base_mrr"),
            "gross_retention": safe_divide("kept_mrr", "base_mrr"),
        }
    ).drop("kept_mrr")


def cohort_retention(
    terms: DataFrame, accounts: DataFrame, months: DataFrame
) -> DataFrame:
    """Compute paying accounts and MRR for each monthly signup cohort by months since signup."""
    account_cohorts = accounts.filter(col("signup_date").isNotNull()).select(
        "account_id", month_number("signup_date").alias("cohort")
    )
    first_month, last_month = _month_bounds(months)
    cohort_spine = (
        account_cohorts.groupBy("cohort")
        .agg(count("*").alias("cohort_accounts"))
        .withColumn("months", span(greatest("cohort", first_month), last_month))
        .withColumn("month", explode("months"))
    )
    cohort_totals = (
        aggregate_account_months(terms.filter(is_paid()))
        .join(account_cohorts, "account_id")
        .groupBy("cohort", "month")
        .agg(count("*").alias("paying_accounts"), F.sum("mrr").alias("mrr"))
    )
    return (
        cohort_spine.join(cohort_totals, ["cohort", "month"], "left")
        .fillna(0, ["paying_accounts", "mrr"])
        .select(
            month_date("cohort").alias("cohort_month"),
            (col("month") - col("cohort")).alias("months_since_signup"),
            "cohort_accounts",
            "paying_accounts",
            "mrr",
            safe_divide("paying_accounts", "cohort_accounts").alias("paying_share"),
        )
    )


def subscription_survival(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate for paid subscriptions by plan tier and tenure in days.

    Subscriptions that are still active on ``as_of``, or ended without being cancelled, are censored.
    """
    start = col("start_date")
    end = col("end_date")
    as_of_date = lit(as_of)
    is_cancelled = is_true(col("churn_flag") & (end <= as_of_date))
    tenure_counts = (
        subscriptions.filter(
            is_paid() & (start <= as_of_date) & (end.isNull() | (end >= start))
        )
        .groupBy(
            "plan_tier", datediff(least(end, as_of_date), start).alias("tenure_days")
        )
        .agg(
            count_if(is_cancelled).alias("cancelled"),
            count_if(~is_cancelled).alias("censored"),
        )
    )
    tier_window = Window.partitionBy("plan_tier")
    at_risk = F.sum(col("cancelled") + col("censored")).over(
        tier_window.orderBy(desc("tenure_days"))
    )
    survival = product(1 - safe_divide("cancelled", "at_risk")).over(
        tier_window.orderBy("tenure_days")
    )
    return tenure_counts.withColumn("at_risk", at_risk).select(
        "plan_tier",
        "tenure_days",
        "at_risk",
        "cancelled",
        "censored",
        survival.alias("survival"),
    )
