"""Detect incidents, such as outages, from bursts in ticket volume for a topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    row_number,
    sort_array,
    unix_date,
)

from subtide.functions.dates import month_number, utc_date
from subtide.functions.numeric import zero_if_null
from subtide.functions.skew import salted_join
from subtide.operators.revenue.terms import aggregate_account_months
from subtide.operators.tickets.lexicon import Lexicon
from subtide.operators.tickets.reports import with_keyword_topic
from subtide.runtime import materialize

_INCIDENT_COLUMNS = ("topic", "start_date", "end_date", "tickets", "excess_tickets")


@dataclass(frozen=True)
class BurstThresholds:
    """Thresholds for detecting a burst in a topic's daily ticket count.

    The count must reach both ``least_tickets`` and ``factor`` times the median over the preceding ``baseline_days``.
    """

    baseline_days: int = 28
    least_tickets: int = 5
    factor: float = 4.0

    def __post_init__(self) -> None:
        if min(self.baseline_days, self.least_tickets) < 1:
            raise ValueError(
                f"a burst needs at least one day of baseline and one ticket: {self}"
            )


def _detect_burst_days(
    daily_counts: DataFrame, thresholds: BurstThresholds
) -> DataFrame:
    """Return each topic's burst days, with the date range and totals of their run of consecutive burst days."""
    epoch_day = unix_date("day")
    baseline_days = thresholds.baseline_days
    topic_window = Window.partitionBy("topic").orderBy(epoch_day)
    run_window = Window.partitionBy("topic", "run")
    # Days without tickets have no row. Sort descending so their implicit zeros fall past the end of
    # the array, where ``get`` returns null.
    counts_desc = sort_array(
        collect_list("rows").over(topic_window.rangeBetween(-baseline_days, -1)),
        asc=False,
    )
    median = (
        zero_if_null(get("earlier", (baseline_days - 1) // 2))
        + zero_if_null(get("earlier", baseline_days // 2))
    ) / 2
    return (
        daily_counts.withColumn("earlier", counts_desc)
        .withColumn("baseline", median)
        .filter(
            epoch_day - baseline_days >= daily_counts.agg(F.min(epoch_day)).scalar()
        )
        .filter(
            col("rows")
            >= greatest(
                lit(thresholds.least_tickets), thresholds.factor * col("baseline")
            )
        )
        .withColumn("run", epoch_day - row_number().over(topic_window))
        .select(
            "topic",
            "day",
            F.min("day").over(run_window).alias("start_date"),
            F.max("day").over(run_window).alias("end_date"),
            F.sum("rows").over(run_window).alias("tickets"),
            F.sum(col("rows") - col("baseline"))
            .over(run_window)
            .alias("excess_tickets"),
        )
    )


def support_incidents(
    tickets: DataFrame,
    lexicon: Lexicon,
    terms: DataFrame,
    thresholds: BurstThresholds = BurstThresholds(),
) -> DataFrame:
    """Return one row per incident, defined as a run of consecutive burst days for a topic.

    Each row includes the number of accounts that submitted tickets and their MRR in the incident's first month.
    The baseline is a median, so an earlier incident does not mask a later one. Days are evaluated only
    once the ticket history covers a full baseline window.
    """
    classified_tickets = with_keyword_topic(
        tickets.filter(col("submitted_at").isNotNull()), lexicon
    )
    counts_by_account = classified_tickets.groupBy(
        "topic", utc_date("submitted_at").alias("day"), "account_id"
    ).count()
    counts_by_account = materialize(counts_by_account, "topic-days")
    daily_counts = counts_by_account.groupBy("topic", "day").agg(
        F.sum("count").alias("rows")
    )
    return (
        salted_join(
            counts_by_account,
            _detect_burst_days(daily_counts, thresholds),
            ["topic", "day"],
            left_id="account_id",
            left_sizes=daily_counts,
        )
        .select(
            *_INCIDENT_COLUMNS, "account_id", month_number("start_date").alias("month")
        )
        .distinct()
        .join(aggregate_account_months(terms), ["account_id", "month"], "left")
        .groupBy(*_INCIDENT_COLUMNS)
        .agg(
            count("account_id").alias("accounts"),
            zero_if_null(F.sum("mrr")).alias("affected_mrr"),
        )
    )
