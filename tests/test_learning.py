"""Usage segmentation, churn risk and churn reason models, validated on held-out rows or by recomputation."""

import numpy as np
import pandas as pd
import pytest

from subtide.business import CHURN_REASONS
from subtide.plans import product, success
from tests.support import run_reference_query, run_sql


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def run_and_verify_segments(spark, source: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return segments and account usage profiles after verifying the metrics against the cluster assignments."""
    result = (
        product.account_usage_segments(spark, source)
        .toPandas()
        .set_index("account_id")
        .sort_index()
    )
    usage = (
        run_reference_query(source, "account_feature_usage")
        .to_pandas()
        .dropna(subset="feature_name")
    )
    event_counts = usage.pivot(
        index="account_id", columns="feature_name", values="usage_events"
    ).fillna(0)
    profiles = event_counts.div(event_counts.sum(axis=1), axis=0)
    assert list(result.index) == list(profiles.index) and list(
        result.usage_events
    ) == list(event_counts.sum(axis=1))
    centroid_offsets = profiles - profiles.groupby(result.segment).transform("mean")
    assert result.distance.to_numpy() == pytest.approx(
        np.linalg.norm(centroid_offsets, axis=1), abs=1e-7
    )
    churn_by_segment = (result.customer_status == "churned").groupby(result.segment)
    assert list(result.segment_accounts) == list(churn_by_segment.transform("size"))
    assert list(result.segment_churn_rate) == pytest.approx(
        list(churn_by_segment.transform("mean"))
    )
    return result, profiles


def test_segments_form_compact_clusters(spark, sample):
    result, profiles = run_and_verify_segments(spark, sample)
    centroids = profiles.groupby(result.segment).mean().to_numpy()
    nearest_centroid = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert (
        set(result.segment) == set(range(5))
        and (nearest_centroid == result.segment).mean() >= 0.95
    )
    assert (result.distance**2).sum() <= 0.9 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_risk_scores_are_calibrated_with_auc_comparable_to_satisfaction_baseline(
    spark, sample
):
    scores = success.churn_risk_scores(spark, sample).toPandas()
    support_metrics = run_reference_query(
        sample, "support_metrics_by_account"
    ).to_pandas()
    satisfaction = scores.merge(
        support_metrics, how="left", on="account_id"
    ).avg_satisfaction_score
    assert len(scores) == 1000 and scores.risk_score.between(0, 1).all()
    assert scores.fold.value_counts().between(280, 390).all() and set(scores.fold) == {
        0,
        1,
        2,
    }
    assert scores.risk_score.mean() == pytest.approx(scores.churned.mean(), abs=0.02)
    baseline_auc = roc_auc(-satisfaction.fillna(satisfaction.mean()), scores.churned)
    assert roc_auc(scores.risk_score, scores.churned) >= baseline_auc - 0.05


def test_churn_reasons_are_predicted_from_feedback(spark, sample):
    events = success.churn_reason_from_feedback(spark, sample).toPandas()
    events_with_feedback = run_sql(
        sample,
        r"SELECT churn_event_id FROM churn_events WHERE regexp_matches(feedback_text, '[^\s\pZ]')",
    )
    assert sorted(events.churn_event_id) == sorted(
        events_with_feedback["churn_event_id"].to_pylist()
    )
    labeled_events = events.dropna(subset="stated_reason")
    accuracy = (labeled_events.predicted_reason == labeled_events.stated_reason).mean()
    assert accuracy >= 0.6 and labeled_events.confidence.mean() == pytest.approx(
        accuracy, abs=0.05
    )
    assert list(events.final_reason) == list(
        events.stated_reason.fillna(events.predicted_reason)
    )
    assert (
        set(events.final_reason) == set(CHURN_REASONS)
        and events.confidence.between(0, 1).all()
    )
