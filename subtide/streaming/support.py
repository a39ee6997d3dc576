"""Streaming jobs for staged support tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from subtide.business import HIGH_TICKET_VOLUME, TICKET_VOLUME_DAYS
from subtide.functions.dates import utc_date
from subtide.operators.success.support import (
    monthly_support_aggregates,
    monthly_support_metrics,
    ticket_amounts,
    ticket_month,
)
from subtide.runtime import union_by_name
from subtide.streaming.job import StreamJob, aggregate_with_new_flag, open_job_table

# Maps each distinct account count in the monthly mart to the ticket measure that qualifies an account for it.
_ACCOUNT_COUNTS = {
    "accounts_with_tickets": "tickets",
    "accounts_with_low_satisfaction": "low",
    "accounts_with_escalations": "escalated",
}
_TOTALS = "totals"


def monthly_support(tickets: DataFrame, location: str) -> StreamJob:
    """Maintain the monthly support mart, applying late tickets to the month they belong to.

    A single aggregation holds two kinds of state: running totals per month, and a marker for each account
    already included in a month's distinct counts. Each batch adds only its new markers to the stored counts,
    so its cost does not grow with the month's data volume.
    """
    schema = monthly_support_metrics(tickets).schema
    monthly_table = open_job_table(
        tickets.sparkSession, location, "months", schema, ["ticket_month"]
    )
    measures = ticket_amounts()
    account_markers = [
        when(col("account_id").isNotNull() & (measures[measure_name] > 0), count_name)
        for count_name, measure_name in _ACCOUNT_COUNTS.items()
    ]
    is_total = col("kind") == _TOTALS
    state_df = aggregate_with_new_flag(
        tickets.withColumn(
            "kind", explode(array(lit(_TOTALS), *account_markers))
        ).filter(col("kind").isNotNull()),
        [
            ticket_month(),
            "kind",
            when(~is_total, col("account_id")).alias("account_id"),
        ],
        *[
            F.sum(when(is_total, measure)).alias(name)
            for name, measure in measures.items()
        ],
    )
    state_updates = state_df.filter(is_total | col("is_new")).drop("account_id")

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        affected_months = batch_df.filter(is_total).select("ticket_month")
        previous_counts = monthly_table.read(version - 1, among=affected_months).select(
            "ticket_month", *_ACCOUNT_COUNTS
        )
        count_exprs = [
            coalesce(name, (col("kind") == name).cast("long"))
            for name in _ACCOUNT_COUNTS
        ]
        updated_metrics = (
            union_by_name([batch_df, previous_counts])
            .groupBy("ticket_month")
            .agg(*monthly_support_aggregates(*count_exprs))
        )
        monthly_table.commit(version, updated_metrics)

    return StreamJob(state_updates, location, apply_batch, monthly_table.read)


def compute_volume_alerts(daily_tickets: DataFrame) -> DataFrame:
    """Return accounts whose rolling ticket count reaches the high-volume threshold, with first alert and peak dates."""
    rolling_window = (
        Window.partitionBy("account_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-TICKET_VOLUME_DAYS, 0)
    )
    return (
        daily_tickets.withColumn("volume", F.sum("tickets").over(rolling_window))
        .filter(col("volume") >= HIGH_TICKET_VOLUME)
        .groupBy("account_id")
        .agg(
            F.min("day").alias("alert_date"),
            min_by("volume", "day").alias("tickets_at_alert"),
            F.max("volume").alias("peak_tickets"),
            min_by("day", struct(-col("volume"), "day")).alias("peak_date"),
        )
    )


def ticket_volume_alerts(tickets: DataFrame, location: str) -> StreamJob:
    """Raise one alert per account as soon as it has five tickets within 90 days.

    The state is a ticket count per account and day. Each batch recomputes alerts from the daily counts
    of the affected accounts, so a late ticket can move an alert date earlier.
    """
    spark = tickets.sparkSession
    daily_counts = (
        tickets.dropna(subset=["account_id", "submitted_at"])
        .groupBy("account_id", utc_date("submitted_at").alias("day"))
        .agg(count("*").alias("tickets"))
    )
    daily_table = open_job_table(
        spark,
        location,
        "days",
        daily_counts.schema,
        ["account_id", "day"],
        lookup=["account_id"],
    )
    alerts_table = open_job_table(
        spark,
        location,
        "alerts",
        compute_volume_alerts(daily_counts).schema,
        ["account_id"],
    )

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        daily_table.commit(version, batch_df)
        alerts_table.commit(
            version,
            compute_volume_alerts(
                daily_table.read(version, among=batch_df.select("account_id"))
            ),
        )

    return StreamJob(daily_counts, location, apply_batch, alerts_table.read)
