"""Warehouse-wide reporting jobs: the period scorecard and the data dictionary."""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from subtide.business import DEFAULT_AS_OF, Period
from subtide.functions.numeric import zero_if_null
from subtide.operators.calendar.spines import month_spine
from subtide.operators.conversion.rates import OVERALL
from subtide.operators.success.churn import select_documented_columns
from subtide.plans.expectations import MODEL_CHECKS
from subtide.plans.models import MODELS, PUBLISHED_MODELS, source_tables
from subtide.plans.warehouse import Warehouse
from subtide.runtime import run_in_parallel, create_scratch_folder, create_literal_df
from subtide.sources.target import Target

SCORECARD_TABLE = "period_scorecard"
# Catalog database for a warehouse that is built in scratch space only to generate its documentation.
SCRATCH_DATABASE = "subtide_scratch"

_FISCAL_YEAR = Period(date(2024, 4, 1), date(2025, 3, 31))
_FISCAL_AS_OF = date(2025, 2, 15)
_SCORECARD_COLUMNS = {
    "monthly_recurring_revenue": ("total_mrr", "net_new_mrr", "mrr_growth_rate_pct"),
    "monthly_active_accounts": (
        "accounts_at_start",
        "accounts_change_from_previous_month",
    ),
    "monthly_churn_metrics": (
        "churned_accounts",
        "churn_rate_3m_avg",
        "total_tickets",
        "avg_satisfaction_score",
    ),
}
_CONVERSION_COLUMNS = (
    "trial_starts",
    "trial_to_paid_conversion_rate",
    "total_tier_upgrades",
)
_DICTIONARY_SCHEMA = (
    "model_name string, column_name string, materialization string, row_count bigint, data_type string, "
    "source_tables string, declared_tests bigint, model_description string, column_description string"
)


def report_period(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = _FISCAL_AS_OF,
    period: Period = _FISCAL_YEAR,
    database: str | None = None,
) -> DataFrame:
    """Build the warehouse for a period and publish its monthly scorecard of revenue, churn, conversion and support."""
    warehouse = Warehouse(Target(spark, target, database), source, as_of, period)
    warehouse.build()
    scorecard = month_spine(spark, period.start, period.end or as_of)
    for model, columns in _SCORECARD_COLUMNS.items():
        scorecard = scorecard.join(
            warehouse.read(model).select("month_start", *columns), "month_start", "left"
        )
    # A referral source name could collide with the total row's label; the total is the larger of the two rows.
    conversion_totals = (
        warehouse.read("conversion_metrics")
        .filter(F.col("overall_or_referral_source") == OVERALL)
        .groupBy("month_start")
        .agg(F.max(struct(*_CONVERSION_COLUMNS)).alias("total"))
    )
    recent_tickets = (
        warehouse.read("support_metrics_by_account")
        .agg(zero_if_null(F.sum("tickets_last_90d")))
        .scalar()
    )
    scorecard = scorecard.join(
        conversion_totals.select("month_start", "total.*"), "month_start", "left"
    )
    return warehouse.target.overwrite_table(
        SCORECARD_TABLE, scorecard.withColumn("tickets_last_90d", recent_tickets)
    )


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row per documented column of a catalog-registered warehouse, with its catalog type and description."""
    spark = warehouse.spark

    def describe_columns(model: str) -> list[tuple]:
        table_name = f"{warehouse.target.database}.{model}"
        df = spark.table(table_name)
        test_counts = Counter(check.column for check in MODEL_CHECKS.get(model, ()))
        kind = MODELS[model].materialization
        row_count = df.count()
        sources = ",".join(sorted(source_tables(model)))
        description = spark.catalog.getTable(table_name).description
        documented = select_documented_columns(df).columns
        return [
            (
                model,
                col.name,
                kind,
                row_count,
                col.dataType,
                sources,
                test_counts[col.name],
                description,
                col.description,
            )
            for col in spark.catalog.listColumns(table_name)
            if col.name in documented
        ]

    entries_by_model = run_in_parallel(spark, describe_columns, PUBLISHED_MODELS)
    return create_literal_df(
        spark,
        [entry for entries in entries_by_model for entry in entries],
        _DICTIONARY_SCHEMA,
    )


def document_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    database: str | None = None,
) -> DataFrame:
    """Build the warehouse and return its data dictionary with data types, source tables, test counts and row counts."""
    if database is None:
        target = target or create_scratch_folder(spark, "tables")
        database = SCRATCH_DATABASE
    warehouse = Warehouse(Target(spark, target, database), source, as_of)
    warehouse.build()
    return build_data_dictionary(warehouse)
