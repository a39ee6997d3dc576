"""Build the warehouse's staging views and mart tables from the raw CRM tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from concurrent.futures import Future
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from subtide.business import DEFAULT_AS_OF, DEFAULT_PERIOD, Period
from subtide.plans.build_log import BuildRecord, BuildSettings
from subtide.plans.descriptions import MODEL_DESCRIPTIONS, get_column_description
from subtide.plans.models import (
    MODELS,
    PUBLISHED_MODELS,
    RESTATED_MODELS,
    STEP,
    TABLE,
    Relations,
)
from subtide.runtime import run_in_parallel, materialize, create_literal_df
from subtide.sources.crm import qualify_source
from subtide.sources.target import Target

log = logging.getLogger(__name__)

BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"
UNFINISHED = "unfinished"


class ModelResult(NamedTuple):
    """The build result of a single model."""

    model_name: str
    status: str
    reason: str | None = None


class BuildError(RuntimeError):
    """Raised when some models fail to build. Models that do not depend on them are still built."""

    def __init__(self, outcomes: list[ModelResult]):
        self.outcomes = outcomes
        errors = [
            f"{name} {status}: {reason}"
            for name, status, reason in outcomes
            if status != BUILT
        ]
        super().__init__("\n".join(["the warehouse is incomplete:", *errors]))


class NotBuiltError(LookupError):
    """Raised when a model is not part of the latest warehouse build, so any data it has is stale."""


class Warehouse:
    """The models for one source, as-of date and period, and the target they are published to."""

    def __init__(
        self,
        target: Target,
        source: str,
        as_of: date = DEFAULT_AS_OF,
        period: Period = DEFAULT_PERIOD,
        restatement: str | None = None,
    ):
        self.spark, self.target = target.spark, target
        self.settings = BuildSettings(
            qualify_source(self.spark, source), as_of, period, restatement
        )
        self.relations = Relations(self.spark, *self.settings)
        self.record: BuildRecord | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, database: str | None = None
    ) -> Warehouse:
        """Open a warehouse built by a previous run."""
        record = BuildRecord.latest(spark, location)
        if record is None:
            raise FileNotFoundError(f"no warehouse has been built in {location}")
        warehouse = cls(Target(spark, location, database), *record.settings)
        warehouse.record = record
        return warehouse

    def read(self, name: str) -> DataFrame:
        """Read a built model: the stored data for a table, or the query for a view.

        Raises:
            NotBuiltError: If the model failed, was skipped or was never reached in the latest build.
        """
        if (
            self.record
            and (status := self.record.statuses.get(name, "left out")) != BUILT
        ):
            raise NotBuiltError(
                f"{name} is {status} in the latest build of {self.target.location}"
            )
        return (
            self._home(name).read_table(name)
            if MODELS[name].materialization == TABLE
            else self.relations[name]
        )

    def publish(self, name: str) -> DataFrame:
        """Overwrite one table or replace one view, and return it. Its inputs are computed but not published.

        If the target holds a warehouse built with different settings, the table is marked as overwritten in that build.
        """
        record = (
            BuildRecord.latest(self.spark, self.target.location)
            if MODELS[name].materialization == TABLE
            else None
        )
        if record and record.settings != self.settings:
            record.with_statuses({name: "overwritten"}).append(
                self.spark, self.target.location
            )
        return self._publish(name)

    def document(self, names: Iterable[str] = PUBLISHED_MODELS) -> None:
        """Register built models and their descriptions in the target database without modifying any data."""
        for name in names:
            df = self.read(name)
            if MODELS[name].materialization == TABLE:
                self._home(name).list_table(
                    name,
                    _with_column_comments(df),
                    MODELS[name].cluster_by,
                    MODEL_DESCRIPTIONS[name],
                )
            else:
                self._publish(name)

    def build(
        self,
        names: Iterable[str] = PUBLISHED_MODELS,
        prebuilt: Mapping[str, DataFrame] | None = None,
    ) -> list[str]:
        """Publish the given models (all by default) and their upstream dependencies, and return their names.

        Independent models are built concurrently. Tables are fully overwritten, so builds are idempotent and safe
        to rerun after an interruption. Other models remain readable only if they were built with the same settings.
        Models supplied as DataFrames in ``prebuilt`` are used as inputs but not rebuilt.

        Raises:
            BuildError: If a model fails. Its downstream models are skipped; the others are still built.
        """
        self.relations = Relations(self.spark, *self.settings)
        futures: dict[str, Future[ModelResult]] = {
            name: Future() for name in _resolve_dependencies(names)
        }
        for name, df in (prebuilt or {}).items():
            self.relations[name] = df
            futures.pop(name, None)
        self.record = BuildRecord.latest(self.spark, self.target.location)
        if self.record is None or self.record.settings != self.settings:
            self.record = BuildRecord(self.settings, {})
        self._note(dict.fromkeys(futures, UNFINISHED))

        def build_after_inputs(name: str) -> None:
            upstream_results = [
                futures[upstream].result()
                for upstream in MODELS[name].inputs
                if upstream in futures
            ]
            futures[name].set_result(self._attempt(name, upstream_results))

        run_in_parallel(self.spark, build_after_inputs, futures, threads=len(MODELS))
        results = [future.result() for future in futures.values()]
        self._note({result.model_name: result.status for result in results})
        if any(result.status != BUILT for result in results):
            raise BuildError(results)
        return [name for name in futures if name in PUBLISHED_MODELS]

    def _home(self, name: str) -> Target:
        """Return the target that stores the given table."""
        if self.settings.restatement and name in RESTATED_MODELS:
            return Target(
                self.spark,
                self.settings.restatement,
                self.target.database,
                self.target.is_draft,
            )
        return self.target

    def _note(self, statuses: dict[str, str]) -> None:
        self.record = self.record.with_statuses(statuses)
        self.record.append(self.spark, self.target.location)

    def _publish(self, name: str) -> DataFrame:
        model = MODELS[name]
        description = MODEL_DESCRIPTIONS[name]
        if model.materialization == TABLE:
            df = _with_column_comments(
                self.relations.apply(model.operator, *model.inputs)
            )
            self.relations[name] = self._home(name).overwrite_table(
                name, df, model.cluster_by, description
            )
        elif self.target.database:
            sql = self.relations.view_sql(name, self.target.database)
            self.target.replace_view(
                name,
                sql,
                _with_column_comments(self.relations[name]).schema,
                description,
            )
        else:
            self.target.list_table(name, self.relations[name])
        return self.relations[name]

    def _attempt(self, name: str, upstream_results: list[ModelResult]) -> ModelResult:
        missing_inputs = ", ".join(
            result.model_name for result in upstream_results if result.status != BUILT
        )
        if missing_inputs:
            log.warning("skipped %s, which reads %s", name, missing_inputs)
            return ModelResult(name, SKIPPED, reason=f"it reads {missing_inputs}")
        model = MODELS[name]
        try:
            if model.materialization == STEP:
                df = self.relations[name]
                self.relations[name] = materialize(df, name) if model.is_shared else df
            else:
                self._publish(name)
                log.info("built %s %s", model.materialization, name)
        except Exception as error:
            log.exception("failed to build %s", name)
            return ModelResult(name, FAILED, reason=str(error).partition("\n")[0])
        return ModelResult(name, BUILT)


def _with_column_comments(rows: DataFrame) -> DataFrame:
    """Attach each column's description as comment metadata, which both Parquet and the catalog persist."""
    metadata = {
        name: {"comment": get_column_description(name)} for name in rows.columns
    }
    return rows.to(
        StructType(
            [
                StructField(col.name, col.dataType, True, metadata[col.name])
                for col in rows.schema
            ]
        )
    )


def _resolve_dependencies(names: Iterable[str]) -> list[str]:
    """Return the given models and their transitive dependencies in topological order."""
    required = set(names)
    if not required <= set(PUBLISHED_MODELS):
        raise ValueError(
            f"unknown models: {', '.join(sorted(required - set(PUBLISHED_MODELS)))}"
        )
    for name in reversed(MODELS):
        if name in required:
            required.update(MODELS[name].inputs)
    return [name for name in MODELS if name in required]


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    database: str | None = None,
    models: Iterable[str] = PUBLISHED_MODELS,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Rebuild the staging views and mart tables from the raw tables, and return each model's row count."""
    warehouse = Warehouse(Target(spark, target, database), source, as_of, period)

    def summarize_model(name: str) -> tuple[str, str, int]:
        return name, MODELS[name].materialization, warehouse.relations[name].count()

    rows = run_in_parallel(spark, summarize_model, warehouse.build(models))
    return create_literal_df(
        spark, rows, "model_name string, materialization string, row_count bigint"
    )
