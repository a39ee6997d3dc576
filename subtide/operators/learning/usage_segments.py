"""Account segmentation by k-means clustering of feature usage."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    greatest,
    lit,
    sqrt,
    unwrap_udt,
    zip_with,
)

from subtide.functions.arrays import nested_literal
from subtide.functions.vectors import (
    UNTIL_CONVERGED,
    fit_each,
    store_with_named_vectors,
)
from subtide.operators.product.usage import CHURNED
from subtide.runtime import SEED, materialize

# K-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
RESTARTS = 4


def _build_usage_profiles(account_features: DataFrame) -> DataFrame:
    """Materialize one vector per account holding each feature's share of the account's usage events."""
    named_features = account_features.filter(col("feature_name").isNotNull())
    usage = materialize(
        named_features.select(
            "account_id", "customer_status", "feature_name", "usage_events"
        ),
        "usage",
    )
    totals = usage.groupBy("account_id", "customer_status").agg(
        F.sum("usage_events").alias("usage_events")
    )
    share = col("usage_events") / F.sum("usage_events").over(
        Window.partitionBy("account_id")
    )
    shares = usage.select(
        "account_id", col("feature_name").alias("name"), share.alias("value")
    )
    return store_with_named_vectors(totals, shares, "account_id")


def _cluster_profiles(profiles: DataFrame, segments: int, seed: int) -> DataFrame:
    num_profiles = profiles.count()
    if num_profiles < 2:
        return profiles.withColumn("segment", lit(0))

    def fit_kmeans(df: DataFrame, restart: int) -> KMeansModel:
        kmeans = KMeans(
            k=segments, seed=seed + restart, maxIter=UNTIL_CONVERGED, tol=1e-3
        )
        return kmeans.setPredictionCol("segment").fit(df)

    models = fit_each(
        profiles.select("features"), num_profiles, fit_kmeans, range(RESTARTS)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(profiles)


def account_usage_segments(
    account_features: DataFrame, segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Cluster accounts by feature usage and return each account with its segment's size and churn rate.

    ``distance`` is the Euclidean distance from the account's usage profile to its segment's centroid.
    """
    clustered = _cluster_profiles(
        _build_usage_profiles(account_features), segments, seed
    )
    summaries = clustered.groupBy("segment").agg(
        Summarizer.mean(col("features")),
        count("*"),
        avg((col("customer_status") == CHURNED).cast("double")),
    )
    stats_by_segment: list[dict | None] = [None] * segments
    for segment, mean, num_accounts, churn_rate in summaries.collect():
        centroid = mean.toArray()
        stats_by_segment[segment] = {
            "mean": centroid.tolist(),
            "squared_length": float(np.dot(centroid, centroid)),
            "accounts": num_accounts,
            "churn_rate": churn_rate,
        }
    fields = (
        "mean array<double>, squared_length double, accounts bigint, churn_rate double"
    )
    stats = nested_literal(stats_by_segment, f"array<struct<{fields}>>")[col("segment")]

    # Start from the centroid's squared norm, which already covers the features that the account does not use.
    vector = unwrap_udt("features")
    corrections = zip_with(
        vector["indices"],
        vector["values"],
        lambda i, share: share * (share - 2 * stats["mean"][i]),
    )
    squared_distance = aggregate(
        corrections, stats["squared_length"], lambda acc, correction: acc + correction
    )
    return clustered.select(
        "account_id",
        "customer_status",
        "usage_events",
        "segment",
        sqrt(greatest(squared_distance, lit(0.0))).alias("distance"),
        stats["accounts"].alias("segment_accounts"),
        stats["churn_rate"].alias("segment_churn_rate"),
    )
