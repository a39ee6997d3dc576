"""Support ticket metrics per account, month and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from subtide.business import LOW_SATISFACTION
from subtide.functions.dates import month_start, utc_date, utc_date_sql
from subtide.functions.numeric import zero_if_null, safe_divide, round_half_up
from subtide.operators.calendar.spines import date_range
from subtide.runtime import run_view_query, union_by_name

ACCOUNT_SUPPORT_VIEW = f"""
SELECT account_id,
       count(*) AS total_tickets,
       min(submitted_at) AS first_ticket_date,
       max(submitted_at) AS last_ticket_date,
       count(score) AS tickets_with_satisfaction,
       avg(score) AS avg_satisfaction_score,
       min(score) AS min_satisfaction_score,
       count_if(score <= {LOW_SATISFACTION}) AS low_satisfaction_count,
       count_if(score < {LOW_SATISFACTION}) AS very_low_satisfaction_count,
       avg(score) FILTER (WHERE age_days <= 30) AS satisfaction_last_30d,
       avg(score) FILTER (WHERE age_days <= 90) AS satisfaction_last_90d,
       avg(first_response_time_minutes) AS avg_first_response_minutes,
       max(first_response_time_minutes) AS max_first_response_minutes,
       avg(resolution_time_hours) AS avg_resolution_hours,
       max(resolution_time_hours) AS max_resolution_hours,
       count_if(escalation_flag) AS escalated_tickets,
       count_if(priority = 'high') AS high_priority_tickets,
       count_if(age_days <= 30) AS tickets_last_30d,
       count_if(age_days <= 90) AS tickets_last_90d
FROM (
    SELECT *, satisfaction_score AS score, datediff(DATE '{{as_of}}', {utc_date_sql("submitted_at")}) AS age_days
    FROM {{stage_support_tickets}}
)
GROUP BY account_id
"""

# At this accuracy, the rank error of percentile_approx is at most 1 / 2000 of a group's row count.
_PERCENTILE_ACCURACY = 2000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def support_metrics_by_account(tickets: DataFrame, as_of: date) -> DataFrame:
    """Aggregate ticket volume, satisfaction, response and resolution times, and escalations by account.

    The 30- and 90-day windows have no upper bound, so tickets submitted after ``as_of`` count as recent.
    """
    return run_view_query(
        ACCOUNT_SUPPORT_VIEW, stage_support_tickets=tickets, as_of=as_of
    )


def ticket_month() -> Column:
    """Return the month in which a ticket was submitted, in UTC."""
    return month_start(utc_date("submitted_at")).alias("ticket_month")


def ticket_amounts() -> dict[str, Column]:
    """Return the additive per-ticket measures used to compute the monthly support metrics."""
    score = col("satisfaction_score")
    response_minutes = col("first_response_time_minutes")
    resolution_hours = col("resolution_time_hours")
    conditions = {
        "tickets": lit(True),
        "scored": score.isNotNull(),
        "low": score <= LOW_SATISFACTION,
        "answered": response_minutes.isNotNull(),
        "resolved": resolution_hours.isNotNull(),
        "escalated": col("escalation_flag"),
        "high_priority": col("priority") == "high",
    }
    indicators = {
        name: when(condition, 1).otherwise(0) for name, condition in conditions.items()
    }
    return indicators | {
        "score": score,
        "minutes": response_minutes,
        "hours": resolution_hours,
    }


def monthly_support_aggregates(
    ticket_accounts: Column, low_score_accounts: Column, escalated_accounts: Column
) -> list[Column]:
    """Build the aggregate expressions for the monthly support metrics from the ``ticket_amounts`` columns.

    The arguments give each row's contribution to the distinct counts of accounts with any ticket,
    a low-satisfaction ticket and an escalated ticket, respectively.
    """

    def compute_mean(total_col: str, count_col: str) -> Column:
        return safe_divide(F.sum(total_col), F.sum(count_col))

    def count_accounts(increment: Column) -> Column:
        return zero_if_null(F.sum(increment.cast("long")))

    return [
        F.sum("tickets").alias("total_tickets"),
        count_accounts(ticket_accounts).alias("accounts_with_tickets"),
        F.sum("scored").alias("tickets_with_satisfaction"),
        round_half_up(compute_mean("score", "scored"), 2).alias(
            "avg_satisfaction_score"
        ),
        F.sum("low").alias("low_satisfaction_tickets"),
        count_accounts(low_score_accounts).alias("accounts_with_low_satisfaction"),
        (F.sum("scored") - F.sum("low")).alias("high_satisfaction_tickets"),
        round_half_up(compute_mean("minutes", "answered"), 2).alias(
            "avg_first_response_minutes"
        ),
        compute_mean("hours", "resolved").alias("avg_resolution_hours"),
        F.sum("escalated").alias("escalated_tickets"),
        count_accounts(escalated_accounts).alias("accounts_with_escalations"),
        F.sum("high_priority").alias("high_priority_tickets"),
    ]


def monthly_support_metrics(tickets: DataFrame) -> DataFrame:
    """Aggregate ticket volume, satisfaction, response and resolution times, and escalations by month.

    Pre-aggregating by account turns the three distinct counts into simple sums.
    """
    account_totals = tickets.groupBy(ticket_month(), "account_id").agg(
        *[F.sum(amount).alias(name) for name, amount in ticket_amounts().items()]
    )
    has_account_id = col("account_id").isNotNull()
    return account_totals.groupBy("ticket_month").agg(
        *monthly_support_aggregates(
            has_account_id,
            has_account_id & (col("low") > 0),
            has_account_id & (col("escalated") > 0),
        )
    )


def daily_ticket_backlog(tickets: DataFrame, start: date, end: date) -> DataFrame:
    """Count opened, closed and still-open tickets by priority and day, from ``start`` to ``end`` (exclusive).

    Tickets with ``closed_at`` earlier than ``submitted_at`` are excluded.
    """
    submitted_at = col("submitted_at")
    closed_at = col("closed_at")
    event_dates = array(utc_date("submitted_at"), utc_date("closed_at"))
    daily_counts = (
        tickets.filter(
            submitted_at.isNotNull()
            & (closed_at.isNull() | (closed_at >= submitted_at))
        )
        .select("priority", posexplode(event_dates).alias("closes", "date_day"))
        .filter(col("date_day").isNotNull())
        .groupBy("priority", "date_day")
        .agg(
            count_if(col("closes") == 0).alias("opened"),
            count_if(col("closes") == 1).alias("closed"),
        )
    )
    date_spine = (
        daily_counts.select("priority")
        .distinct()
        .withColumn("date_day", explode(date_range(start, end)))
    )
    backlog = F.sum(col("opened") - col("closed")).over(
        Window.partitionBy("priority").orderBy("date_day")
    )
    return (
        union_by_name([daily_counts, date_spine])
        .groupBy("date_day", "priority")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .fillna(0)
        .withColumn("backlog", backlog)
        .filter((col("date_day") >= lit(start)) & (col("date_day") < lit(end)))
    )


def support_percentiles(tickets: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 response and resolution times by month and priority using mergeable sketches."""
    measures = ("first_response_time_minutes", "resolution_time_hours")
    unpivoted = (
        tickets.filter(col("submitted_at").isNotNull())
        .select(
            ticket_month(), "priority", *[col(name).cast("double") for name in measures]
        )
        .unpivot(["ticket_month", "priority"], list(measures), "measure", "value")
        .filter(col("value").isNotNull())
    )
    percentiles = percentile_approx(
        "value", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return unpivoted.groupBy("ticket_month", "priority", "measure").agg(
        count("*").alias("tickets"),
        *[percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES)],
    )
