"""Reports by ticket topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline_outer,
    struct,
    unix_date,
    when,
)

from subtide.functions.dates import utc_date
from subtide.functions.numeric import safe_divide, sums
from subtide.functions.skew import salted_join
from subtide.operators.success.support import ticket_amounts, ticket_month
from subtide.operators.tickets.keywords import (
    best_topic,
    has_match,
    with_hits_and_scores,
    with_keyword_scores,
)
from subtide.operators.tickets.lexicon import Lexicon
from subtide.runtime import create_literal_df, union_by_name
from subtide.sources.schemas import TOPIC_LEXICON, to_ddl

UNMATCHED = "Unmatched"


def _keyword_topic() -> Column:
    return when(has_match("scores"), best_topic("scores")).otherwise(UNMATCHED)


def with_keyword_topic(tickets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``topic`` column using the keyword rules, defaulting to "Unmatched" if no rule applies."""
    return (
        with_keyword_scores(tickets, lexicon)
        .withColumn("topic", _keyword_topic())
        .drop("scores")
    )


def lexicon_coverage(tickets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the tickets matching each lexicon entry, and how many of those negate it or are assigned its topic.

    Entries with no matches are unused, and a positive-weight entry with a low ``topic_share`` is ambiguous.
    """
    match_counts = (
        with_hits_and_scores(tickets, lexicon)
        .select(_keyword_topic().alias("ticket_topic"), inline_outer("hits"))
        .groupBy("term_id")
        .agg(
            count("*").alias("tickets"),
            count_if(col("subject_negated") | col("body_negated")).alias(
                "negated_tickets"
            ),
            count_if(col("ticket_topic") == col("topic")).alias("topic_tickets"),
        )
    )
    entries = create_literal_df(
        tickets.sparkSession, lexicon, to_ddl(TOPIC_LEXICON)
    ).drop("weight", "is_regex")
    coverage = entries.join(match_counts, "term_id", "left").fillna(0)
    return coverage.withColumn("topic_share", safe_divide("topic_tickets", "tickets"))


def monthly_topic_metrics(tickets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Aggregate ticket volume, satisfaction, resolution time and escalations by month and topic."""
    account_totals = (
        with_keyword_topic(tickets, lexicon)
        .groupBy(ticket_month(), "topic", "account_id")
        .agg(*[F.sum(amount).alias(name) for name, amount in ticket_amounts().items()])
    )
    topic_totals = account_totals.groupBy("ticket_month", "topic").agg(
        count("account_id").alias("accounts"), *sums(*ticket_amounts())
    )
    return topic_totals.select(
        "ticket_month",
        "topic",
        "tickets",
        "accounts",
        col("escalated").alias("escalated_tickets"),
        safe_divide(
            "tickets", F.sum("tickets").over(Window.partitionBy("ticket_month"))
        ).alias("share_of_month"),
        safe_divide("score", "scored").alias("avg_satisfaction_score"),
        safe_divide("hours", "resolved").alias("avg_resolution_hours"),
    )


def _filter_to_churn_window(
    tickets: DataFrame, events: DataFrame, lookback_days: int
) -> DataFrame:
    """Add ``day`` and keep tickets from ``lookback_days`` before the account's first churn event through its last."""
    date_bounds = events.groupBy("account_id").agg(
        (F.min("day") - lookback_days).alias("since"), F.max("day").alias("until")
    )
    dated_tickets = tickets.withColumn("day", unix_date(utc_date("submitted_at")))
    tickets_with_bounds = salted_join(
        dated_tickets, date_bounds, ["account_id"], left_id="ticket_id"
    )
    return tickets_with_bounds.filter(col("day").between(col("since"), col("until")))


def topics_before_churn(
    churn_events: DataFrame,
    tickets: DataFrame,
    lexicon: Lexicon,
    lookback_days: int = 90,
) -> DataFrame:
    """Relate churn reasons to the topics of tickets the account submitted up to ``lookback_days`` before the event.

    Only tickets in the account's churn window are classified. To avoid a range join, tickets and events
    are unioned and counted by account and day. Window functions then collect the preceding topics for
    each event and the subsequent churn reasons for each ticket.
    """
    events = churn_events.dropna(subset=["account_id", "churn_date"]).select(
        "account_id",
        unix_date("churn_date").alias("day"),
        struct("churn_reason").alias("reason"),
    )
    ticket_topics = with_keyword_topic(
        _filter_to_churn_window(tickets, events, lookback_days), lexicon
    ).select("account_id", "day", "topic")
    account_window = Window.partitionBy("account_id").orderBy("day")
    is_event = col("reason").isNotNull()
    reason_topic_counts = (
        union_by_name([events, ticket_topics])
        .groupBy("account_id", "day", "reason", "topic")
        .count()
        .withColumns(
            {
                "topics_before": collect_set("topic").over(
                    account_window.rangeBetween(-lookback_days, 0)
                ),
                "reasons_after": collect_set("reason").over(
                    account_window.rangeBetween(0, lookback_days)
                ),
            }
        )
        .withColumn(
            "of_topic",
            explode(when(is_event, col("topics_before")).otherwise(array("topic"))),
        )
        .withColumn(
            "of_reason",
            explode(when(is_event, array("reason")).otherwise(col("reasons_after"))),
        )
        .groupBy("of_reason", "of_topic")
        .agg(
            F.sum(when(is_event, col("count"))).alias("churn_events"),
            F.sum(when(~is_event, col("count"))).alias("tickets"),
        )
    )
    reason_totals = events.groupBy(col("reason").alias("of_reason")).agg(
        count("*").alias("reason_events")
    )
    return reason_topic_counts.join(reason_totals, "of_reason").select(
        "of_reason.churn_reason",
        col("of_topic").alias("topic"),
        "churn_events",
        "tickets",
        "reason_events",
        safe_divide("churn_events", "reason_events").alias("event_share"),
    )
