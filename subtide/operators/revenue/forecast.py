"""Markov chain forecast of account counts by plan tier."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lead,
    lit,
    struct,
    when,
)

from subtide.business import TIERS
from subtide.functions.dates import month_number
from subtide.operators.revenue.terms import (
    TIER_COUNT_COLUMNS,
    aggregate_account_months,
    is_paid,
)
from subtide.runtime import create_literal_df

STATES = ("None", *TIERS)
_LAPSED_STATE = 0
# Sentinel state after the last observed month. Transitions into it give the current account count per state.
_FUTURE_STATE = len(STATES)


def _transition_struct(source: Column, target: Column, count: Column) -> Column:
    return struct(
        source.alias("source"),
        target.alias("target"),
        count.cast("long").alias("times"),
    )


def _count_transitions(terms: DataFrame, as_of: date) -> np.ndarray:
    """Count month-to-month account transitions for each pair of states.

    Only months with a paid tier have rows, so lapsed months are inferred from the gaps between them.
    """
    as_of_month = month_number(lit(as_of))
    highest_tier = coalesce(
        *[
            when(col(name) > 0, STATES.index(tier))
            for tier, name in TIER_COUNT_COLUMNS.items()
        ]
    )
    account_window = Window.partitionBy("account_id").orderBy("month")
    history = (
        aggregate_account_months(
            terms.filter(
                is_paid()
                & col("account_id").isNotNull()
                & col("plan_tier").isin(*TIERS)
            )
        )
        .filter(col("month") <= as_of_month)
        .select(
            highest_tier.alias("state"),
            lead(highest_tier, default=_FUTURE_STATE)
            .over(account_window)
            .alias("next_state"),
            (
                coalesce(lead("month").over(account_window), as_of_month + 1)
                - col("month")
                - 1
            ).alias("gap"),
        )
    )
    state = col("state")
    next_state = col("next_state")
    gap = col("gap")
    lapsed = lit(_LAPSED_STATE)
    transitions = array(
        _transition_struct(state, when(gap > 0, lapsed).otherwise(next_state), lit(1)),
        _transition_struct(lapsed, lapsed, greatest(gap - 1, lit(0))),
        _transition_struct(lapsed, next_state, gap > 0),
    )
    counts = np.zeros((len(STATES), len(STATES) + 1))
    for source, target, n in (
        history.select(inline(transitions))
        .groupBy("source", "target")
        .sum("times")
        .collect()
    ):
        counts[source, target] = n
    return counts


def tier_forecast(terms: DataFrame, as_of: date, months_ahead: int = 12) -> DataFrame:
    """Forecast accounts per tier from historical monthly tier change, lapse and reactivation rates.

    Spark aggregates the history to one count per pair of states; the driver iterates only on that small matrix.
    """
    counts = _count_transitions(terms, as_of)
    transition_counts, accounts_by_state = (
        counts[:, :_FUTURE_STATE],
        counts[:, _FUTURE_STATE],
    )
    row_totals = transition_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        transition_counts, row_totals, out=np.eye(len(STATES)), where=row_totals > 0
    )
    rows = []
    for horizon in range(months_ahead + 1):
        rows += [
            (horizon, state, float(expected))
            for state, expected in zip(STATES, accounts_by_state)
        ]
        accounts_by_state = accounts_by_state @ transition_matrix
    return create_literal_df(
        terms.sparkSession,
        rows,
        "months_ahead int, state string, expected_accounts double",
    )
