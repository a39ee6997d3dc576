"""Semantic layer: measures and dimensions are declared once and combined at query time."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, concat_ws, grouping, when


@dataclass(frozen=True)
class SemanticModel:
    """A mart's dimensions for grouping and filtering, and the aggregate function for each measure."""

    dimensions: tuple[str, ...]
    measures: Mapping[str, Callable[[str], Column]]

    def rollup(
        self,
        mart: DataFrame,
        measures: Sequence[str] | None = None,
        dimensions: Sequence[str] = (),
        where: Column | str | None = None,
    ) -> DataFrame:
        """Aggregate the selected measures (all by default) by the selected dimensions, with an optional filter.

        The filter can reference only declared dimensions and measures.
        """
        _validate_declared("dimension", dimensions, self.dimensions)
        df = mart.select(*self.dimensions, *self.measures).alias("mart")
        return (
            (df if where is None else df.filter(where))
            .groupBy(*dimensions)
            .agg(*self._aggregates(measures))
        )

    def cube(self, mart: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
        """Aggregate the measures for every subset of the dimensions; ``grouped_by`` identifies the grouping set."""
        grouping_set = concat_ws(
            ",", *[when(grouping(name) == 0, name) for name in self.dimensions]
        )
        cube_df = mart.cube(*self.dimensions).agg(
            grouping_set.alias("grouped_by"), *self._aggregates(measures)
        )
        return cube_df.select("grouped_by", *cube_df.drop("grouped_by").columns)

    def _aggregates(self, measures: Sequence[str] | None) -> list[Column]:
        _validate_declared("measure", measures or (), self.measures)
        return [
            self.measures[name](name).alias(name) for name in measures or self.measures
        ]


def _validate_declared(
    kind: str, requested: Sequence[str], declared: Collection[str]
) -> None:
    for name in requested:
        if name not in declared:
            raise ValueError(
                f"{name!r} is not a declared {kind}; choose from {', '.join(declared)}"
            )


# User counts are summed across features, so an account is counted once for each feature it uses.
FEATURE_RETENTION = SemanticModel(
    dimensions=(
        "customer_status",
        "feature_name",
        "is_beta_feature",
        "popularity_category",
        "stickiness_category",
    ),
    measures={
        "users_count": F.sum,
        "total_usage_events": F.sum,
        "total_usage_minutes": F.sum,
        "popularity_score": avg,
        "stickiness_score": avg,
        "penetration_pct": avg,
        "retention_rate": avg,
        "adoption_gap": avg,
        "usage_intensity_gap": avg,
    },
)
