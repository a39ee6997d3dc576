"""Frequent itemset mining of feature usage with the Apriori algorithm (Agrawal and Srikant, 1994).

An itemset can only be frequent if all its subsets are, so pairs are counted only among frequent features, and
triples only where all three pairs are frequent. The number of frequent features does not grow with the number
of accounts: at 10% support, it is at most ten times the average number of features per account.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    try_divide,
)

from subtide.functions.arrays import nested_literal
from subtide.functions.numeric import percent, sums
from subtide.operators.product.usage import RETAINED
from subtide.runtime import materialize

_MEMBER_COLUMNS = ("first", "second", "third")
_COUNT_COLUMNS = ("accounts", "retained_accounts")
_CANDIDATE_BATCH_SIZE = 4096


def count_bundles(
    baskets: DataFrame, features: int, candidates: np.ndarray
) -> DataFrame:
    """Count the accounts that use every feature in each candidate itemset, given as a row of feature indices.

    To avoid exploding baskets into combinations, each batch of accounts is encoded as one bitset per feature,
    and each candidate's bitsets are intersected. Each task aggregates all its batches before emitting counts.
    """
    candidates_bc = baskets.sparkSession.sparkContext.broadcast(candidates)
    columns = [*_MEMBER_COLUMNS[: candidates.shape[1]], *_COUNT_COLUMNS]

    def count_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(candidates_bc.value), 2), np.uint64)
        for batch in batches:
            flags = np.zeros((features + 1, -(-batch.num_rows // 64) * 64), bool)
            flags[
                batch["numbers"].flatten().to_numpy(),
                batch["numbers"].value_parent_indices().to_numpy(),
            ] = True
            flags[features, : batch.num_rows] = batch["retained"].to_numpy(
                zero_copy_only=False
            )
            bitsets = np.packbits(flags, axis=1).view(np.uint64)
            for start in range(0, len(counts), _CANDIDATE_BATCH_SIZE):
                chunk = slice(start, start + _CANDIDATE_BATCH_SIZE)
                intersection = np.bitwise_and.reduce(
                    bitsets[candidates_bc.value[chunk].T]
                )
                counts[chunk, 0] += np.bitwise_count(intersection).sum(axis=1)
                counts[chunk, 1] += np.bitwise_count(
                    intersection & bitsets[features]
                ).sum(axis=1)
        matches = np.column_stack([candidates_bc.value, counts.astype(np.int64)])[
            counts[:, 0] > 0
        ]
        yield pa.record_batch(list(matches.T), names=columns)

    partial_counts = baskets.mapInArrow(
        count_support, ", ".join(f"{name} long" for name in columns)
    )
    return partial_counts.groupBy(*columns[:-2]).agg(*sums(*_COUNT_COLUMNS))


def candidate_triples(pairs: Iterable[tuple[int, int]]) -> np.ndarray:
    """Return the triples ``a < b < c`` for which ``(a, b)``, ``(a, c)`` and ``(b, c)`` are all in ``pairs``."""
    adjacency = defaultdict(set)
    for first, second in pairs:
        adjacency[first].add(second)
    triples = [
        (a, b, c)
        for a, successors in adjacency.items()
        for b in successors
        for c in successors & adjacency.get(b, set())
    ]
    return np.array(triples, np.int32).reshape(-1, 3)


def feature_bundles(
    account_features: DataFrame, min_support_pct: float = 10
) -> DataFrame:
    """Return the feature pairs and triples used by at least ``min_support_pct`` percent of accounts with usage.

    ``lift`` is the ratio of observed support to the support expected if the features were independent.
    """
    usage = materialize(
        account_features.filter(col("feature_name").isNotNull()).select(
            "account_id",
            "feature_name",
            (col("customer_status") == RETAINED).alias("retained"),
        ),
        "used",
    )
    num_accounts = usage.select("account_id").distinct().count()
    is_frequent = col("accounts") * 100 >= num_accounts * min_support_pct
    frequent_counts = dict(
        sorted(
            usage.groupBy("feature_name")
            .agg(F.count("*").alias("accounts"))
            .filter(is_frequent)
            .collect()
        )
    )
    names = nested_literal(list(frequent_counts), "array<string>")
    supports = nested_literal(
        [count / num_accounts for count in frequent_counts.values()], "array<double>"
    )

    indexed = usage.withColumn(
        "number", array_position(names, col("feature_name")) - 1
    ).filter("number >= 0")
    baskets = indexed.groupBy("account_id", "retained").agg(
        collect_list("number").alias("numbers")
    )
    baskets = materialize(baskets.drop("account_id"), "baskets")
    candidate_pairs = np.column_stack(np.triu_indices(len(frequent_counts), 1)).astype(
        np.int32
    )
    pairs = materialize(
        count_bundles(baskets, len(frequent_counts), candidate_pairs).filter(
            is_frequent
        ),
        "pairs",
    )
    triples = count_bundles(
        baskets,
        len(frequent_counts),
        candidate_triples(pairs.select("first", "second").collect()),
    )

    members = [col(member).cast("int") for member in _MEMBER_COLUMNS]
    expected_support = (
        get(supports, members[0])
        * get(supports, members[1])
        * coalesce(get(supports, members[2]), lit(1))
    )
    return pairs.unionByName(
        triples.filter(is_frequent), allowMissingColumns=True
    ).select(
        *[
            get(names, member).alias(f"feature_{position}")
            for position, member in enumerate(members, start=1)
        ],
        *_COUNT_COLUMNS,
        percent("retained_accounts", "accounts").alias("retention_rate"),
        try_divide("accounts", expected_support * num_accounts).alias("lift"),
    )
