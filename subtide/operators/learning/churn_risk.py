"""Churn risk scoring from satisfaction and support features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, greatest, inline, lit, log1p, struct

from subtide.business import LOW_SATISFACTION
from subtide.functions.keys import assign_fold
from subtide.functions.numeric import zero_if_null
from subtide.functions.vectors import (
    UNTIL_CONVERGED,
    fit_each,
    store_with_named_vectors,
)
from subtide.operators.success.customers import has_churned
from subtide.runtime import materialize, union_by_name

FOLDS = 3
REGRESSION_SETTINGS = {
    "regParam": 0.03,
    "elasticNetParam": 0.5,
    "tol": 1e-5,
    "maxIter": UNTIL_CONVERGED,
}
_CATEGORICAL_COLUMNS = ("industry", "country", "referral_source", "plan_tier")


def _numeric_features() -> dict[str, Column]:
    """Return the numeric features. Heavy-tailed values are log-transformed, and nulls become a neutral zero."""

    def log_transform(name: str) -> Column:
        return log1p(greatest(name, lit(0)))

    # The mean of a few scores is noisy, so shrink it towards the threshold between low and high satisfaction.
    n_scores = F.col("tickets_with_satisfaction")
    satisfaction = F.col("avg_satisfaction_score") - (LOW_SATISFACTION + 0.5)
    features = {
        "satisfaction": satisfaction,
        "settled_satisfaction": satisfaction * n_scores / (n_scores + 2),
        "low_share": (F.col("low_satisfaction_count") - n_scores / 2) / (n_scores + 2),
        "escalated_share": F.col("escalated_tickets") / (F.col("total_tickets") + 2),
        "urgent_share": F.col("high_priority_tickets") / (F.col("total_tickets") + 2),
        "tickets": log_transform("total_tickets"),
        "recent_tickets": log_transform("tickets_last_90d"),
        "response": log_transform("avg_first_response_minutes"),
        "resolution": log_transform("avg_resolution_hours"),
        "size": log_transform("seats"),
    }
    return {
        name: zero_if_null(value).cast("double") for name, value in features.items()
    }


def build_risk_examples(accounts: DataFrame, support: DataFrame) -> DataFrame:
    """Materialize each account's label, fold and ``features`` (numeric values and one-hot encoded categories)."""
    numeric = [
        struct(lit(name).alias("name"), value.alias("value"))
        for name, value in _numeric_features().items()
    ]
    one_hot = [
        struct(concat(lit(f"{col}="), col).alias("name"), lit(1.0).alias("value"))
        for col in _CATEGORICAL_COLUMNS
    ]
    customers = accounts.join(support, "account_id", "left").select(
        "account_id",
        has_churned().alias("churned"),
        assign_fold(FOLDS, "churn risk", "account_id").alias("fold"),
        array(*numeric, *one_hot).alias("cells"),
    )
    customers = materialize(customers, "accounts")
    feature_values = customers.select("account_id", inline("cells")).dropna()
    return store_with_named_vectors(
        customers.drop("cells"), feature_values, "account_id"
    )


def churn_risk_scores(accounts: DataFrame, support: DataFrame) -> DataFrame:
    """Estimate each account's churn probability using logistic regression.

    Every account is scored by a model trained only on the other folds, so the scores can be
    evaluated against the known churn labels without leakage.
    """
    examples = build_risk_examples(accounts, support)
    label_counts = examples.groupBy("fold", "churned").count().collect()

    def score_fold(df: DataFrame, fold: int) -> DataFrame:
        held_out = examples.filter(F.col("fold") == fold)
        n_train = sum(row["count"] for row in label_counts if row.fold != fold)
        n_churned = sum(
            row["count"] for row in label_counts if row.fold != fold and row.churned
        )
        if n_churned in (0, n_train):
            return held_out.withColumn(
                "risk_score", lit((n_churned + 1) / (n_train + 2))
            )
        training = df.filter(F.col("fold") != fold).withColumn(
            "label", F.col("churned").cast("double")
        )
        model = LogisticRegression(**REGRESSION_SETTINGS).fit(training)
        return model.transform(held_out).withColumn(
            "risk_score", vector_to_array("probability")[1]
        )

    fold_predictions = fit_each(
        examples, sum(row["count"] for row in label_counts), score_fold, range(FOLDS)
    )
    return union_by_name(
        df.select("account_id", "churned", "fold", "risk_score")
        for df in fold_predictions
    )
