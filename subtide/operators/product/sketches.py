"""Approximate usage metrics computed from mergeable sketches instead of exact sets of distinct values."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    instr,
    length,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    substr,
    substring_index,
    trunc,
    when,
)

from subtide.functions.dates import month_start
from subtide.operators.calendar.spines import day_spine

# 2 ** 13 HyperLogLog registers: at most 8 KiB per sketch, with a standard error of about 1.2%.
_SKETCH_BITS = 13
_GRAINS = ("month", "quarter", "year")
_ACTIVE_DAYS = (1, 7, 30)
# Per-partition frequent-item sketches are merged into this many groups, whose counts are then summed.
_MERGE_GROUPS = 256


def monthly_feature_sketches(usage: DataFrame) -> DataFrame:
    """Aggregate attributed usage by month and feature into an event count and an HLL sketch of account IDs."""
    return (
        usage.dropna(subset=["usage_date", "feature_name"])
        .groupBy(month_start("usage_date").alias("month_start"), "feature_name")
        .agg(
            count("*").alias("usage_events"),
            hll_sketch_agg("account_id", _SKETCH_BITS).alias("accounts"),
        )
    )


def feature_accounts(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate each feature's distinct accounts by month, quarter and year using only the monthly sketches."""
    periods = [
        struct(lit(g).alias("grain"), trunc("month_start", g).alias("period_start"))
        for g in _GRAINS
    ]
    return (
        monthly_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "feature_name")
        .agg(
            F.sum("usage_events").alias("usage_events"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("approx_accounts"),
        )
    )


def rolling_active_accounts(usage: DataFrame, start: date, end: date) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts for each day from ``start`` to ``end`` (exclusive).

    Only the daily sketches, not the usage events, are exploded across the rolling windows.
    """
    lookback_days = max(_ACTIVE_DAYS) - 1
    estimates = (
        usage.filter(
            col("usage_date").between(start - timedelta(days=lookback_days), end)
        )
        .groupBy("usage_date")
        .agg(hll_sketch_agg("account_id", _SKETCH_BITS).alias("accounts"))
        .withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(date_add("usage_date", "age").alias("date_day"))
        .agg(
            *[
                hll_sketch_estimate(
                    hll_union_agg(when(col("age") < days, col("accounts")))
                ).alias(f"active_{days}d")
                for days in _ACTIVE_DAYS
            ]
        )
    )
    return (
        day_spine(usage.sparkSession, start, end)
        .select("date_day")
        .join(estimates, "date_day", "left")
        .fillna(0)
    )


def heavy_subscriptions(raw_usage: DataFrame, share: float = 0.001) -> DataFrame:
    """Find heavy hitters: (subscription, feature) pairs that make up more than ``share`` of the raw usage rows.

    A single scan builds frequent-item sketches, and only the sketches are shuffled. The error in a pair's
    estimated share is less than ``share / 4``, so every pair above ``share`` is reported and none below
    ``share / 2`` is.
    """
    max_items_tracked = math.ceil(24 / share)
    top_k = math.ceil(8 / share)
    pairs = raw_usage.select("subscription_id", "feature_name").dropna()
    # The length prefix prevents key collisions, whatever characters the two values contain.
    composite_key = concat(
        length("subscription_id").cast("string"),
        lit(":"),
        "subscription_id",
        "feature_name",
    )
    frequent_items = (
        pairs.select(
            composite_key.alias("pair"),
            pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("group"),
        )
        .groupBy("group")
        .agg(
            expr(f"approx_top_k(pair, {top_k}, {max_items_tracked})").alias("frequent"),
            count("*").alias("rows"),
        )
        .withColumn("total_rows", F.sum("rows").over(Window.partitionBy()))
        .select(inline("frequent"), "total_rows")
        .groupBy("item", "total_rows")
        .agg(F.sum("count").alias("approx_rows"))
    )
    item = col("item")
    id_start = instr(item, ":") + 1
    id_length = substring_index(item, ":", 1).cast("int")
    return frequent_items.filter(
        col("approx_rows") >= col("total_rows") * (0.75 * share)
    ).select(
        substr(item, id_start, id_length).alias("subscription_id"),
        substr(item, id_start + id_length).alias("feature_name"),
        "approx_rows",
        "total_rows",
    )
