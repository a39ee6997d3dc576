"""Publish results as Parquet tables in a directory and register them with Spark SQL.

Tables are never overwritten in place. New data is written to ``_staged`` and swapped in only after the
write completes. The previous data is moved to ``_replaced`` for rollback or cleanup by a retention policy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from subtide.runtime import create_scratch_folder
from subtide.sources import files


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a valid table or database name")
    return name


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Target:
    """An output directory of tables and the namespace they are registered in.

    Args:
        spark: The Spark session.
        location: The root directory, with one subdirectory named after each table. If omitted,
            tables are written to scratch space and last only for the lifetime of the application.
        database: The catalog database to register tables and views in. If omitted, they are
            session-scoped temporary views and the shared catalog is not modified.
        is_draft: Whether to write tables without registering them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
        is_draft: bool = False,
    ):
        if database and not location:
            raise ValueError(
                "tables of a catalog database need a location that outlives the application"
            )
        self.spark = spark
        self.database = database and _validate_identifier(database)
        self.is_draft = is_draft
        self._location = location

    @cached_property
    def location(self) -> str:
        """The root directory of the tables."""
        return (
            files.qualify_path(self.spark, self._location)
            if self._location
            else create_scratch_folder(self.spark, "tables")
        )

    def path(self, name: str) -> str:
        """Return the path to a table's directory."""
        return files.join(self.location, _validate_identifier(name))

    def overwrite_table(
        self,
        name: str,
        df: DataFrame,
        cluster_by: Sequence[str] = (),
        description: str = "",
    ) -> DataFrame:
        """Overwrite a table's data and schema and return the stored table. A failed write leaves it unchanged."""
        self.switch(name, self.stage(name, df, cluster_by))
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        self.list_table(name, stored_df, cluster_by, description)
        return stored_df

    def stage(self, name: str, df: DataFrame, cluster_by: Sequence[str] = ()) -> str:
        """Write a table's new data to a staging directory and return its path.

        Rows are range-partitioned and sorted by ``cluster_by`` so that filters on those columns
        can skip files. The first column acts as a tiebreaker, so a heavily skewed value is
        still spread across many write tasks.
        """
        staging_path = files.join(
            self.location, "_staged", f"{_validate_identifier(name)}-{uuid.uuid4().hex}"
        )
        self._refuse_managed(name)
        if cluster_by:
            sort_columns = [*cluster_by, df.columns[0]]
            df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        try:
            files.create_overwrite_writer(df).save(staging_path)
        except Exception:
            files.remove(self.spark, staging_path)
            raise
        return staging_path

    def switch(
        self, name: str, staging_path: str, target_path: str | None = None
    ) -> None:
        """Move staged data to ``target_path`` (the table's directory by default), archiving any existing data."""
        target_path = target_path or self.path(name)
        if files.exists(self.spark, target_path):
            timestamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
            files.move(
                self.spark,
                target_path,
                files.join(self.location, "_replaced", f"{name}-{timestamp}"),
            )
        files.move(self.spark, staging_path, target_path)
        self.spark.catalog.refreshByPath(target_path)

    def read_table(self, name: str) -> DataFrame:
        """Read a table."""
        if not files.is_complete(self.spark, self.path(name)):
            raise FileNotFoundError(
                f"table {name} has not been built in {self.location}"
            )
        return self.spark.read.parquet(self.path(name))

    def list_table(
        self,
        name: str,
        stored_df: DataFrame,
        cluster_by: Sequence[str] = (),
        description: str = "",
    ) -> None:
        """Register a stored table under its name, including its column comments."""
        if self.is_draft:
            return
        if not self.database:
            stored_df.createOrReplaceTempView(name)
            return
        self._refuse_managed(name)
        qualified_name = self._catalog_name(name)
        cluster_clause = f"CLUSTER BY ({', '.join(cluster_by)})" if cluster_by else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({stored_df.schema.toDDL()}) USING parquet {cluster_clause} "
            f"LOCATION {_quote_string_literal(self.path(name))} COMMENT {_quote_string_literal(description)}"
        )

    def replace_view(
        self, name: str, sql: str, schema: StructType, description: str = ""
    ) -> None:
        """Create or replace a view in the catalog database, including its column comments."""
        column_defs = ", ".join(
            f"{field.name} COMMENT {_quote_string_literal(field.metadata.get('comment', ''))}"
            for field in schema
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._catalog_name(name)} ({column_defs}) COMMENT {_quote_string_literal(description)} AS {sql}"
        )

    def _refuse_managed(self, name: str) -> None:
        """Raise if the name belongs to a managed table, since dropping it would delete its data files."""
        catalog = self.spark.catalog
        qualified_name = f"{self.database}.{name}"
        if (
            self.database
            and catalog.tableExists(qualified_name)
            and catalog.getTable(qualified_name).tableType == "MANAGED"
        ):
            raise ValueError(
                f"{qualified_name} is a managed table; choose another table or database"
            )

    def _catalog_name(self, name: str) -> str:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_string_literal(self.location)}"
        )
        return f"{self.database}.{_validate_identifier(name)}"
