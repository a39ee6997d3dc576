"""Warehouse model definitions, including their dependencies and materializations."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from subtide.business import DEFAULT_AS_OF, DEFAULT_PERIOD, Period
from subtide.operators.calendar import spines
from subtide.operators.conversion import rates
from subtide.operators.product import retention, usage
from subtide.operators.revenue import accounts, monthly, segments, terms
from subtide.operators.staging import views
from subtide.operators.success import churn, customers, support
from subtide.sources.crm import read_table, table_sql
from subtide.sources.schemas import SOURCE_TABLES

log = logging.getLogger(__name__)

TABLE, VIEW, STEP = "table", "view", "step"

# Input names that refer to run parameters rather than tables.
SESSION = "session"
AS_OF = "as_of"
PERIOD = "period"


@dataclass(frozen=True)
class Model:
    """Definition of a named relation in the warehouse.

    Attributes:
        operator: The function that builds the model from its inputs.
        inputs: The source tables, models and run parameters passed to the operator, in order.
        materialization: A table is written to storage, a view is published as a SQL query, and a
            step is an unpublished intermediate result used only by downstream models.
        sql: The SQL template for a view, with input names as placeholders in braces.
        cluster_by: The clustering columns for a table.
        is_shared: Whether a build materializes a step once, in scratch storage, for reuse by downstream models.
    """

    operator: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    materialization: str = TABLE
    sql: str | None = None
    cluster_by: tuple[str, ...] = ()
    is_shared: bool = False


def _table(
    operator: Callable[..., DataFrame], *inputs: str, cluster_by: tuple[str, ...] = ()
) -> Model:
    return Model(operator, inputs, TABLE, cluster_by=cluster_by)


def _view(operator: Callable[..., DataFrame], sql: str, *inputs: str) -> Model:
    return Model(operator, inputs, VIEW, sql)


def _step(
    operator: Callable[..., DataFrame], *inputs: str, is_shared: bool = False
) -> Model:
    return Model(operator, inputs, STEP, is_shared=is_shared)


def _period_end(period: Period, as_of: date) -> date:
    end = period.end or as_of
    if end.replace(day=1) < period.start.replace(day=1):
        raise ValueError(
            f"the reporting period ends on {end}, before it starts on {period.start}"
        )
    if end.replace(day=1) < as_of.replace(day=1):
        log.warning(
            "the as-of date %s lies beyond the reporting period, so months after %s are left out",
            as_of,
            end,
        )
    return end


def _calendar(spark: SparkSession, period: Period, as_of: date) -> DataFrame:
    return spines.day_spine(
        spark, min(DEFAULT_PERIOD.start, period.start.replace(day=1)), as_of
    )


def _reporting_months(spark: SparkSession, period: Period, as_of: date) -> DataFrame:
    return spines.month_spine(
        spark, period.start, min(as_of, _period_end(period, as_of))
    )


def _active_accounts(
    subscriptions: DataFrame, period: Period, as_of: date
) -> DataFrame:
    return monthly.monthly_active_accounts(
        subscriptions, period.start, _period_end(period, as_of)
    )


# Topological order: each model is listed after its dependencies.
MODELS = {
    "stage_accounts": _view(views.stage_accounts, views.ACCOUNTS_VIEW, "accounts"),
    "stage_subscriptions": _view(
        views.stage_subscriptions, views.SUBSCRIPTIONS_VIEW, "subscriptions"
    ),
    "stage_churn_events": _view(
        views.stage_churn_events, views.CHURN_EVENTS_VIEW, "churn_events"
    ),
    "stage_feature_usage": _view(
        views.stage_feature_usage, views.FEATURE_USAGE_VIEW, "feature_usage"
    ),
    "stage_support_tickets": _view(
        views.stage_support_tickets, views.SUPPORT_TICKETS_VIEW, "support_tickets"
    ),
    # Product
    "account_usage": _step(
        usage.account_usage,
        "stage_feature_usage",
        "stage_subscriptions",
        "feature_usage",
    ),
    "account_feature_usage": _step(
        usage.account_feature_usage, "account_usage", "stage_accounts"
    ),
    "feature_popularity": _step(
        retention.feature_popularity, "account_feature_usage", "stage_accounts"
    ),
    "retention_metrics": _table(retention.retention_metrics, "feature_popularity"),
    # Calendar
    "day_spine": _table(_calendar, SESSION, PERIOD, AS_OF),
    "reporting_months": _step(_reporting_months, SESSION, PERIOD, AS_OF),
    "month_spine": _step(spines.subscription_month_spine, "stage_subscriptions", AS_OF),
    # Revenue
    "priced_terms": _step(terms.priced_terms, "stage_subscriptions", AS_OF),
    "mrr_snapshot": _table(terms.mrr_snapshot, "priced_terms"),
    "monthly_recurring_revenue": _table(
        monthly.monthly_recurring_revenue, "priced_terms"
    ),
    "mrr_by_industry": _table(
        segments.mrr_by_industry, "priced_terms", "stage_accounts"
    ),
    "mrr_by_plan": _table(segments.mrr_by_plan, "priced_terms"),
    "mrr_by_segments": _table(
        segments.mrr_by_segments, "mrr_by_industry", "mrr_by_plan"
    ),
    "monthly_active_accounts": _table(
        _active_accounts, "stage_subscriptions", PERIOD, AS_OF
    ),
    "account_subscription_details": _view(
        accounts.account_subscription_details,
        accounts.SUBSCRIPTION_DETAILS_VIEW,
        "stage_accounts",
        "stage_subscriptions",
    ),
    # Conversion
    "conversion_counts": _step(
        rates.conversion_counts,
        "stage_subscriptions",
        "stage_accounts",
        "reporting_months",
        is_shared=True,
    ),
    "conversion_metrics": _table(rates.conversion_metrics, "conversion_counts"),
    "conversion_by_referral_source": _table(
        rates.conversion_by_referral_source, "conversion_counts", "reporting_months"
    ),
    # Customer success
    "support_metrics_by_account": _view(
        support.support_metrics_by_account,
        support.ACCOUNT_SUPPORT_VIEW,
        "stage_support_tickets",
        AS_OF,
    ),
    "churn_events_by_customer": _table(
        customers.churn_events_by_customer, "stage_accounts", "stage_churn_events"
    ),
    "customer_churn_analysis": _table(
        customers.customer_churn_analysis,
        "churn_events_by_customer",
        "account_subscription_details",
        "support_metrics_by_account",
        cluster_by=("customer_churn_flag", "plan_tier", "country"),
    ),
    "monthly_churned_accounts": _table(
        churn.monthly_churned_accounts, "stage_churn_events", "stage_accounts"
    ),
    "monthly_support_metrics": _table(
        support.monthly_support_metrics, "stage_support_tickets"
    ),
    "monthly_churn_metrics": _table(
        churn.monthly_churn_metrics,
        "monthly_active_accounts",
        "monthly_churned_accounts",
        "monthly_support_metrics",
    ),
}

PUBLISHED_MODELS = tuple(
    name for name, model in MODELS.items() if model.materialization != STEP
)


def source_tables(name: str) -> set[str]:
    """Return the raw tables that a model depends on, directly or transitively."""
    if name not in MODELS:
        return {name} & SOURCE_TABLES.keys()
    return set().union(*map(source_tables, MODELS[name].inputs))


# Published models downstream of the subscriptions table.
RESTATED_MODELS = tuple(
    name for name in PUBLISHED_MODELS if "subscriptions" in source_tables(name)
)


class Relations:
    """Lazily built DataFrames for a run's source tables and models, keyed by name.

    An entry can be replaced with its materialized table so that downstream models read it without recomputing it.
    If ``restatement`` is given, subscriptions are read from that directory instead of ``source``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        as_of: date = DEFAULT_AS_OF,
        period: Period = DEFAULT_PERIOD,
        restatement: str | None = None,
    ):
        self.spark, self.as_of = spark, as_of
        self._sources = dict.fromkeys(SOURCE_TABLES, source) | {
            "subscriptions": restatement or source
        }
        self._known: dict[str, Any] = {SESSION: spark, AS_OF: as_of, PERIOD: period}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._known:
            if name in SOURCE_TABLES:
                self._known[name] = read_table(self.spark, self._sources[name], name)
            else:
                self._known[name] = self.apply(
                    MODELS[name].operator, *MODELS[name].inputs
                )
        return self._known[name]

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        self._known[name] = rows

    def apply(
        self, operator: Callable[..., DataFrame], *inputs: str, **kwargs: Any
    ) -> DataFrame:
        """Call an operator on the named relations."""
        return operator(*(self[name] for name in inputs), **kwargs)

    def view_sql(self, name: str, database: str) -> str:
        """Render a view's SQL, resolving its inputs to source files or to models in the catalog ``database``."""
        table_refs = {
            dep: (
                table_sql(self.spark, self._sources[dep], dep)
                if dep in SOURCE_TABLES
                else f"{database}.{dep}"
            )
            for dep in MODELS[name].inputs
        }
        return MODELS[name].sql.format_map(table_refs | {AS_OF: self.as_of})
