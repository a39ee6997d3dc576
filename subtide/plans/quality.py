"""Data quality checks, reconciliations and account diagnostics."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from subtide.business import DEFAULT_AS_OF
from subtide.operators.quality import (
    checks,
    consistency,
    entitlement,
    investigation,
    reconciliation,
)
from subtide.operators.quality.checks import Check
from subtide.plans.expectations import (
    MODEL_CHECKS,
    RELATIONSHIPS,
    SOURCE_CHECKS,
    primary_key,
)
from subtide.plans.models import Relations
from subtide.plans.warehouse import Warehouse
from subtide.runtime import run_in_parallel, create_literal_df, union_by_name
from subtide.sources.schemas import CRM_TABLES
from subtide.sources.target import Target

log = logging.getLogger(__name__)

# Status reported for a check that could not be executed.
ERROR = "error"

_ACCOUNT_STAGING_MODELS = (
    "stage_accounts",
    "stage_subscriptions",
    "stage_churn_events",
)


def run_warehouse_checks(
    warehouse: Warehouse, model_checks: Mapping[str, Sequence[Check]] = MODEL_CHECKS
) -> DataFrame:
    """Run data quality checks on a built warehouse and return one result row per check.

    Each model's checks run as a batch. If the batch raises, they are retried individually so that only
    the checks that cannot be executed are reported as "error".
    """

    def run_batch(model: str, batch: Sequence[Check]) -> list[tuple]:
        try:
            return [
                (model, *result)
                for result in checks.run_checks(warehouse.read(model), batch).collect()
            ]
        except Exception as error:
            if len(batch) > 1:
                return [row for check in batch for row in run_batch(model, [check])]
            log.error("could not run a check on %s: %s", model, error)
            return [
                (model, check.column, check.test_name, None, ERROR) for check in batch
            ]

    results = run_in_parallel(
        warehouse.spark,
        lambda model: run_batch(model, model_checks[model]),
        model_checks,
    )
    schema = "model_name string, column_name string, test_name string, failures bigint, status string"
    return create_literal_df(
        warehouse.spark, [row for rows in results for row in rows], schema
    )


def has_failures(results_df: DataFrame) -> bool:
    """Return whether any check with severity "error" found violations, or any check could not be executed."""
    return not results_df.filter(
        col("status").isin(checks.STATUS_BY_SEVERITY["error"], ERROR)
    ).isEmpty()


def check_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the models that have data quality checks, run the checks and return their results."""
    warehouse = Warehouse(Target(spark, target), source, as_of)
    warehouse.build(MODEL_CHECKS)
    return run_warehouse_checks(warehouse)


def check_source_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw records that fail validation, with one row per record and violated rule."""
    tables = Relations(spark, source)
    return union_by_name(
        checks.find_rule_violations(tables[name], rules).select(
            lit(name).alias("table_name"), "*"
        )
        for name, rules in SOURCE_CHECKS.items()
    )


def check_source_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count the violations of each rule and primary key in the raw tables, to assess a dump before a build."""
    tables = Relations(spark, source)
    return union_by_name(
        checks.run_checks(
            tables[name],
            [*primary_key(next(iter(columns))), *SOURCE_CHECKS.get(name, ())],
        ).select(lit(name).alias("table_name"), "*")
        for name, columns in CRM_TABLES.items()
    )


def check_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Return orphaned foreign keys in the raw tables: values with no matching account or subscription."""
    tables = Relations(spark, source)
    return union_by_name(
        checks.find_orphaned_keys(tables[child], tables[parent], key).select(
            lit(child).alias("child_table"), lit(parent).alias("parent_table"), "*"
        )
        for child, (key, parent) in RELATIONSHIPS.items()
    )


def check_unique_usage_ids(
    spark: SparkSession,
    source: str,
    table: str = "feature_usage",
    column: str = "usage_id",
) -> DataFrame:
    """Find duplicate values in a raw column (usage IDs by default), distinguishing resent rows from reused IDs."""
    return Relations(spark, source).apply(checks.repeated_keys, table, key=column)


def check_mrr_rollforward(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Check that each month's MRR rolls forward from the previous month and reconciles with the segment reports."""
    return Relations(spark, source, as_of).apply(
        consistency.mrr_rollforward,
        "monthly_recurring_revenue",
        "mrr_by_industry",
        "mrr_by_plan",
    )


def check_churn_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return accounts whose churn flag is inconsistent with their churn events or active subscriptions."""
    return Relations(spark, source).apply(
        consistency.churn_flag_issues, *_ACCOUNT_STAGING_MODELS
    )


def usage_without_subscription(spark: SparkSession, source: str) -> DataFrame:
    """Return accounts with usage on days without an active subscription, or under the wrong subscription."""
    relations = Relations(spark, source)
    return relations.apply(
        entitlement.usage_without_subscription,
        "stage_feature_usage",
        "stage_subscriptions",
    )


def _endings_and_events(
    spark: SparkSession, source: str, account_id: str | None
) -> list[DataFrame]:
    relations = Relations(spark, source)
    account_filter = (
        lit(True) if account_id is None else col("account_id") == account_id
    )
    return [
        relations[name].filter(account_filter)
        for name in ("stage_subscriptions", "stage_churn_events")
    ]


def reconcile_endings(
    spark: SparkSession, source: str, account_id: str | None = None
) -> DataFrame:
    """Match each ended subscription to its same-day churn events, flagging unmatched subscriptions."""
    return reconciliation.reconcile_endings(
        *_endings_and_events(spark, source, account_id)
    )


def reconcile_endings_nearest(
    spark: SparkSession, source: str, account_id: str | None = None
) -> DataFrame:
    """Match each ended subscription to its account's nearest churn event."""
    return reconciliation.reconcile_endings_nearest(
        *_endings_and_events(spark, source, account_id)
    )


def reconciliation_summary(
    spark: SparkSession, source: str, account_id: str | None = None
) -> DataFrame:
    """Count subscriptions, churn records and ended subscriptions with no churn record."""
    return reconciliation.reconciliation_summary(
        *_endings_and_events(spark, source, account_id)
    )


def account_counts(
    spark: SparkSession, source: str, account_id: str | None = None
) -> DataFrame:
    """Count subscriptions, ended subscriptions and churn events per account, optionally for a single account."""
    return Relations(spark, source).apply(
        investigation.account_counts, *_ACCOUNT_STAGING_MODELS, account_id=account_id
    )


def account_trace(
    spark: SparkSession, source: str, account_id: str | None = None
) -> DataFrame:
    """Return a field-level trace of account, subscription and churn data, optionally for a single account."""
    return Relations(spark, source).apply(
        investigation.account_trace, *_ACCOUNT_STAGING_MODELS, account_id=account_id
    )


def account_audit_report(
    spark: SparkSession, source: str, account_id: str | None = None
) -> DataFrame:
    """Report an account's subscriptions, churn events and issues. Defaults to the one with the most subscriptions."""
    subscriptions_df, churn_events_df = _endings_and_events(spark, source, None)
    if account_id is None:
        account_id = investigation.find_top_account_by_subscriptions(subscriptions_df)
    return investigation.account_audit(subscriptions_df, churn_events_df, account_id)
