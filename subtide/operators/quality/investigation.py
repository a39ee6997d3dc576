"""Diagnostic views for investigating an account across tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    nvl2,
    struct,
)

from subtide.operators.quality.reconciliation import (
    reconcile_endings,
    reconciliation_summary,
)
from subtide.runtime import union_by_name

_SUBSCRIPTION_FIELDS = (
    "plan_tier",
    "seats",
    "start_date",
    "end_date",
    "subscription_status",
    "upgrade_flag",
    "downgrade_flag",
)
_CHURN_FIELDS = (
    "churn_date",
    "churn_reason",
    "refund_amount_usd",
    "preceding_upgrade_flag",
    "preceding_downgrade_flag",
    "is_reactivation",
)

# Description prefix for each ``account_counts`` metric; the account ID is appended.
_COUNT_DESCRIPTIONS = {
    "SUBSCRIPTION_COUNT": "Total subscriptions for account ",
    "ENDED_SUBSCRIPTION_COUNT": "Subscriptions with end_date for account ",
    "CHURN_EVENT_COUNT": "Churn events for account ",
}


def _account_filter(account_id: str | None) -> Column:
    """Build a filter for one account, or all if None. Predicate pushdown keeps single-account queries cheap."""
    return (
        col("account_id").isNotNull()
        if account_id is None
        else col("account_id") == account_id
    )


def _with_status(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.withColumn(
        "subscription_status", nvl2("end_date", lit("ENDED"), lit("ACTIVE"))
    )


def account_counts(
    accounts: DataFrame,
    subscriptions: DataFrame,
    churn_events: DataFrame,
    account_id: str | None = None,
) -> DataFrame:
    """Return subscription, ended subscription and churn event counts as metric rows.

    If ``account_id`` is None, include every account that appears in any input table.
    """
    records = union_by_name(
        [
            accounts.select("account_id"),
            subscriptions.select(
                "account_id", "end_date", lit(True).alias("is_subscription")
            ),
            churn_events.select("account_id", lit(True).alias("is_event")),
        ]
    )
    metrics = [
        struct(
            lit(metric).alias("metric"),
            count(col_name).cast("string").alias("value"),
            concat(lit(prefix), "account_id").alias("description"),
        )
        for (metric, prefix), col_name in zip(
            _COUNT_DESCRIPTIONS.items(), ("is_subscription", "end_date", "is_event")
        )
    ]
    counts = (
        records.filter(_account_filter(account_id))
        .groupBy("account_id")
        .agg(array(*metrics).alias("metrics"))
    )
    return counts.select("account_id", inline("metrics"))


def account_trace(
    accounts: DataFrame,
    subscriptions: DataFrame,
    churn_events: DataFrame,
    account_id: str | None = None,
) -> DataFrame:
    """Unpivot the data for one or all accounts into one string-valued row per record and field."""

    def unpivot_fields(
        table: str, df: DataFrame, id_col: str, fields: tuple[str, ...]
    ) -> DataFrame:
        string_df = df.filter(_account_filter(account_id)).select(
            "account_id",
            lit(table).alias("source_table"),
            col(id_col).alias("record_id"),
            *[col(field).cast("string") for field in fields],
        )
        return string_df.unpivot(
            ["account_id", "source_table", "record_id"],
            list(fields),
            "field_name",
            "field_value",
        )

    events = churn_events.withColumn(
        "refund_amount_usd", col("refund_amount_usd").cast("decimal(38, 2)")
    )
    return union_by_name(
        [
            unpivot_fields(
                "accounts",
                accounts,
                "account_id",
                tuple(accounts.drop("account_id").columns),
            ),
            unpivot_fields(
                "subscriptions",
                _with_status(subscriptions),
                "subscription_id",
                _SUBSCRIPTION_FIELDS,
            ),
            unpivot_fields("churn_events", events, "churn_event_id", _CHURN_FIELDS),
        ]
    )


def find_top_account_by_subscriptions(subscriptions: DataFrame) -> str | None:
    """Return the account ID with the most subscriptions, or None if there is none. Ties go to the smallest ID."""
    counts = subscriptions.filter(_account_filter(None)).groupBy("account_id").count()
    top_account = counts.orderBy(desc("count"), "account_id").first()
    return top_account and top_account.account_id


def account_audit(
    subscriptions: DataFrame, churn_events: DataFrame, account_id: str | None
) -> DataFrame:
    """Build an account's audit report with subscription, churn event, reconciliation and summary sections.

    The report is empty if ``account_id`` is None.
    """
    target_id = lit(account_id).cast("string")
    account_terms = subscriptions.filter(col("account_id") == target_id)
    account_events = churn_events.filter(col("account_id") == target_id)
    summary = reconciliation_summary(account_terms, account_events)
    sections = {
        "SUBSCRIPTIONS": _with_status(account_terms).select(
            "subscription_id", *_SUBSCRIPTION_FIELDS
        ),
        "CHURN_EVENTS": account_events.select("churn_event_id", *_CHURN_FIELDS),
        "QUALITY_ISSUES": reconcile_endings(
            account_terms, account_events
        ).withColumnRenamed("subscription_end_date", "end_date"),
        "SUMMARY": summary.filter(target_id.isNotNull()),
    }
    return union_by_name(
        df.withColumn("section", lit(name)) for name, df in sections.items()
    ).select(
        "section",
        target_id.alias("account_id"),
        "subscription_id",
        "churn_event_id",
        "analysis_type",
        *_SUBSCRIPTION_FIELDS,
        *_CHURN_FIELDS,
        "data_quality_issue",
        *summary.drop("analysis_type").columns,
    )
