"""Churn reason classification from customer feedback text."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    explode,
    get,
    lit,
    nvl2,
    when,
)

from subtide.business import CHURN_REASONS
from subtide.functions.keys import assign_stratified_fold
from subtide.functions.text import (
    normalize_text,
    strip_accents,
    with_bigrams,
    tokenize_words,
)
from subtide.functions.vectors import (
    UNTIL_CONVERGED,
    aggregation_depth,
    fit_each,
    store_with_named_vectors,
)
from subtide.operators.learning.logistic_joins import predict_by_joins
from subtide.runtime import materialize, union_by_name

FOLDS = 3
REGRESSION_SETTINGS = {
    "family": "multinomial",
    "regParam": 0.05,
    "tol": 1e-5,
    "maxIter": UNTIL_CONVERGED,
}
# Events without a stated reason get a separate fold, scored by a model trained on all labelled folds.
_UNLABELLED_FOLD = FOLDS
# MLlib collects a gradient over all terms in every iteration. Above this vocabulary size, fit the same model via joins.
MAX_BROADCAST_TERMS = 2**13


def _score_by_joins(
    examples: DataFrame, n_features: int, label_counts: list[Row]
) -> DataFrame:
    reasons = sorted(CHURN_REASONS)
    counts = np.zeros((FOLDS + 1, len(reasons)), np.int64)
    for fold, reason, count in label_counts:
        counts[fold, reasons.index(reason)] = count
    label = coalesce(array_position(lit(reasons), col("stated_reason")), lit(0)) - 1
    df = examples.withColumns(
        {"event": array("churn_event_id", "stated_reason"), "label": label}
    )
    reg_param = REGRESSION_SETTINGS["regParam"]
    tolerance = REGRESSION_SETTINGS["tol"]
    return predict_by_joins(
        df, "event", n_features, counts.sum(axis=0) - counts, reg_param, tolerance
    ).select(
        col("event")[0].alias("churn_event_id"),
        col("event")[1].alias("stated_reason"),
        get(lit(reasons), col("prediction")).alias("predicted_reason"),
        "confidence",
    )


def churn_reason_from_feedback(churn_events: DataFrame) -> DataFrame:
    """Predict a reason for every churn event with feedback, and use it to impute missing reasons.

    The model is a logistic regression on unigram and bigram features. Events with a stated reason
    get out-of-fold predictions, so agreement with that reason measures accuracy without leakage.
    """
    stated_reason = when(col("churn_reason").isin(*CHURN_REASONS), col("churn_reason"))
    texts = (
        churn_events.withColumn("text", normalize_text("feedback_text"))
        .filter(col("text") != "")
        .withColumn("words", tokenize_words(strip_accents("text")))
        .withColumn("terms", array_distinct(with_bigrams("words")))
    )
    texts = materialize(
        texts.select("churn_event_id", stated_reason.alias("stated_reason"), "terms"),
        "feedback",
    )
    fold = assign_stratified_fold(
        texts, "stated_reason", "churn_event_id", FOLDS, "churn reason"
    )
    events = texts.drop("terms").withColumn(
        "fold", nvl2("stated_reason", fold, lit(_UNLABELLED_FOLD))
    )
    terms = texts.select(
        "churn_event_id", explode("terms").alias("name"), lit(1).alias("value")
    )
    examples = store_with_named_vectors(events, terms, "churn_event_id")
    label_counts = (
        examples.dropna(subset="stated_reason")
        .groupBy("fold", "stated_reason")
        .count()
        .collect()
    )
    n_labelled = sum(row["count"] for row in label_counts)

    def score_fold(df: DataFrame, fold: int) -> DataFrame:
        held_out = examples.filter(col("fold") == fold)
        classes = sorted(
            {reason for row_fold, reason, _ in label_counts if row_fold != fold}
        )
        if len(classes) < 2:
            reason, confidence = (
                (lit(classes[0]), lit(1.0)) if classes else (lit(None), lit(None))
            )
        else:
            label = array_position(lit(classes), col("stated_reason")) - 1.0
            training = df.filter(~col("fold").isin(fold, _UNLABELLED_FOLD)).withColumn(
                "label", label
            )
            estimator = LogisticRegression(
                aggregationDepth=aggregation_depth(n_labelled), **REGRESSION_SETTINGS
            )
            held_out = estimator.fit(training).transform(held_out)
            reason = get(lit(classes), col("prediction").cast("int"))
            confidence = array_max(vector_to_array("probability"))
        return held_out.select(
            "churn_event_id",
            "stated_reason",
            reason.cast("string").alias("predicted_reason"),
            confidence.cast("double").alias("confidence"),
        )

    if (
        n_labelled
        and (n_features := examples.first().features.size) > MAX_BROADCAST_TERMS
    ):
        predictions = _score_by_joins(examples, n_features, label_counts)
    else:
        predictions = union_by_name(
            fit_each(examples, n_labelled, score_fold, range(FOLDS + 1))
        )
    return predictions.withColumn(
        "final_reason", coalesce("stated_reason", "predicted_reason")
    )
