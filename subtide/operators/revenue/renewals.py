"""Subscription renewal chains.

A subscription is a renewal if it starts on the day another subscription of the same account ends.
All subscriptions with the same account and start date therefore share their lineage, so chains
can be resolved per account and day instead of per subscription. Each account has at most one
entry per calendar day regardless of its subscription count, so its entries fit in a single array
and no iterative self-join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from subtide.functions.arrays import count_at_most, descending_powers_of_two
from subtide.functions.numeric import is_true, zero_if_null
from subtide.functions.skew import salted_join
from subtide.runtime import materialize


def _aggregate_daily_renewals(subscriptions: DataFrame) -> DataFrame:
    """Return one row per account and renewal date, with the ``renewed`` subscription and its ``renewals`` count."""
    term = struct("subscription_id", "start_date", "is_trial")
    boundaries = array(
        struct(col("start_date").alias("day"), lit(False).alias("is_end")),
        struct(
            when(col("end_date") > col("start_date"), col("end_date")).alias("day"),
            lit(True).alias("is_end"),
        ),
    )
    return (
        subscriptions.select("account_id", term.alias("term"), inline(boundaries))
        .dropna(subset=["account_id", "day"])
        .groupBy("account_id", "day")
        .agg(
            F.min(when(col("is_end"), col("term"))).alias("renewed"),
            count_if(~col("is_end")).alias("renewals"),
        )
        .filter(col("renewed").isNotNull() & (col("renewals") > 0))
    )


def _resolve_chain_roots(renewals: Column, days: Column) -> Column:
    """Return the chain root's index (``position``) and distance (``hops``) for an account's date-sorted renewals.

    Uses pointer jumping: each renewal is linked to its parent, then every link's length is doubled
    until the longest possible chain is covered.
    """

    def make_link(position: Column, hops: Column) -> Column:
        return struct(position.alias("position"), hops.alias("hops"))

    def link_to_parent(parent_index: Column, index: Column) -> Column:
        has_parent = (
            get(days, parent_index) == get(renewals, index)["renewed"]["start_date"]
        )
        return when(has_parent, make_link(parent_index, lit(1))).otherwise(
            make_link(index, lit(0))
        )

    def double_links(links: Column, _: Column) -> Column:
        def extend_link(link: Column) -> Column:
            ancestor_link = get(links, link["position"])
            return make_link(
                ancestor_link["position"], link["hops"] + ancestor_link["hops"]
            )

        return transform(links, extend_link)

    parent_candidates = transform(
        renewals,
        lambda renewal: count_at_most(days, renewal["renewed"]["start_date"]) - 1,
    )
    return aggregate(
        descending_powers_of_two(days),
        transform(parent_candidates, link_to_parent),
        double_links,
    )


def _build_renewal_lineage(subscriptions: DataFrame) -> DataFrame:
    """Return the predecessor, chain root and depth of renewals per account and start date."""
    timelines = (
        _aggregate_daily_renewals(subscriptions)
        .groupBy("account_id")
        .agg(
            sort_array(collect_list(struct("day", "renewed", "renewals"))).alias(
                "handovers"
            )
        )
        .withColumn("days", transform("handovers", lambda renewal: renewal["day"]))
    )
    renewals = col("handovers")

    def build_lineage_struct(renewal: Column, root_link: Column) -> Column:
        return struct(
            renewal["day"].alias("start_date"),
            renewal["renewals"].alias("renewals"),
            renewal["renewed"]["subscription_id"].alias("predecessor_id"),
            get(renewals, root_link["position"])["renewed"].alias("root"),
            (root_link["hops"] + 1).alias("depth"),
        )

    lineage = zip_with(
        renewals, _resolve_chain_roots(renewals, col("days")), build_lineage_struct
    )
    return timelines.select("account_id", inline(lineage))


def renewal_chains(subscriptions: DataFrame) -> DataFrame:
    """Trace each subscription to its chain root to distinguish renewals from new business.

    If several subscriptions end on the renewal date, the one with the smallest ID is the predecessor.
    """
    lineage = materialize(_build_renewal_lineage(subscriptions), "ancestry")
    root_counts = lineage.groupBy(col("root.subscription_id").alias("root_id")).agg(
        F.sum("renewals").alias("rows")
    )
    root = coalesce("root", struct("subscription_id", "start_date", "is_trial"))
    chains = salted_join(
        subscriptions,
        lineage,
        ["account_id", "start_date"],
        "left",
        left_id="subscription_id",
    ).select(
        "subscription_id",
        "account_id",
        "predecessor_id",
        root["subscription_id"].alias("root_id"),
        zero_if_null("depth").alias("depth"),
        root["start_date"].alias("chain_start_date"),
        is_true(root["is_trial"]).alias("began_as_trial"),
    )
    joined = salted_join(
        chains,
        root_counts,
        ["root_id"],
        "left",
        left_id="subscription_id",
        left_sizes=root_counts,
    )
    return joined.select(
        *chains.columns, (zero_if_null("rows") + 1).alias("chain_size")
    )
