"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from subtide.functions.skew import salted_join, estimate_key_counts
from subtide.llm.tasks import materialize


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.max("is_child").alias("is_child")
    )
    return degrees.filter("edges > 1 AND is_child = 1").count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each non-root ``node`` with the smallest id in its ``component``, given two columns of long ids.

    The iteration count is logarithmic in component diameter. Each iteration is materialized, and hot keys are salted.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges = materialize(edges.filter("node > parent").distinct(), "links")
    while not _is_star_forest(edges):
        # Large star: reattach each node to its parent's smallest neighbour.
        grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
        reparented = salted_join(
            edges, grandparents, ["parent"], "left", left_id="node"
        )
        reparented = reparented.select(
            "node", coalesce("least", "parent").alias("parent")
        )
        # Small star: attach each node and its other parents to its smallest parent.
        key_counts = estimate_key_counts(edges, ["node"])
        joined = salted_join(
            reparented,
            _min_parents(reparented),
            ["node"],
            left_id="parent",
            left_sizes=key_counts,
        )
        child = when(col("parent") == col("least"), col("node")).otherwise(
            col("parent")
        )
        edges = materialize(
            joined.select(child.alias("node"), col("least").alias("parent")).distinct(),
            "links",
        )
    return edges.withColumnRenamed("parent", "component")
