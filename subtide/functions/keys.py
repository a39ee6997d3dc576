"""Surrogate keys and fold assignments derived from row values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    pmod,
    row_number,
    xxhash64,
)

from subtide.functions.arrays import nested_literal
from subtide.functions.numeric import column

_NULL_PLACEHOLDER = "<null>"


def surrogate_key(*key_cols: Column | str) -> Column:
    """Hash a composite key into one column: the MD5 hex digest of its values joined by '-'."""
    string_cols = [
        coalesce(column(key_col).cast("string"), lit(_NULL_PLACEHOLDER))
        for key_col in key_cols
    ]
    return md5(concat_ws("-", *string_cols))


def assign_fold(num_folds: int, salt: str, *key_cols: Column | str) -> Column:
    """Deterministically hash rows into ``num_folds`` folds; rows with equal keys share a fold.

    Splits with different salts are independent, so they can be nested.
    """
    return pmod(xxhash64(lit(salt), *key_cols), lit(num_folds)).cast("int")


def assign_stratified_fold(
    df: DataFrame, label_col: str, id_col: str, num_folds: int, salt: str
) -> Column:
    """Like ``assign_fold``, but every label with at least ``num_folds`` rows appears in every fold.

    The first ``num_folds`` rows per label are assigned round-robin and the rest by hash. Each task selects its
    top rows before the shuffle, so no label is fully sorted in a single task. ``label_col`` must have low
    cardinality and ``id_col`` must be a unique string column.
    """
    rank = row_number().over(
        Window.partitionBy(label_col).orderBy(xxhash64(lit(salt), id_col), id_col)
    )
    top_df = (
        df.dropna(subset=label_col)
        .select(label_col, rank.alias("turn"), id_col)
        .filter(col("turn") <= num_folds)
    )
    fold_by_id = {
        row[id_col]: i % num_folds for i, row in enumerate(sorted(top_df.collect()))
    }
    return coalesce(
        nested_literal(fold_by_id, "map<string, int>")[col(id_col)],
        assign_fold(num_folds, salt, id_col),
    )
