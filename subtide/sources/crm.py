"""Readers for the raw CRM tables.

A source is either a folder containing one Parquet file or folder named ``<table>.parquet`` per table, or
``catalog:<database>`` for tables of any format registered in the Spark catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subtide.sources import files
from subtide.sources.schemas import SOURCE_TABLES, to_ddl

_CATALOG_PREFIX = "catalog:"


class MissingColumnsError(ValueError):
    """Raised when a source table is missing columns declared in its schema."""


def table_path(source: str, table: str) -> str:
    """Return the path of a raw table in a source folder."""
    return files.join(source, f"{table}.parquet")


def catalog_table_name(source: str, table: str) -> str | None:
    """Return a raw table's qualified catalog name, or None if the source is a folder."""
    return (
        f"{source.removeprefix(_CATALOG_PREFIX)}.{table}"
        if str(source).startswith(_CATALOG_PREFIX)
        else None
    )


def qualify_source(spark: SparkSession, source: str) -> str:
    """Fully qualify a source so it resolves to the same location in later sessions."""
    return (
        source
        if str(source).startswith(_CATALOG_PREFIX)
        else files.qualify_path(spark, source)
    )


def has_table(spark: SparkSession, source: str, table: str) -> bool:
    """Return whether a raw table exists in the source."""
    name = catalog_table_name(source, table)
    return (
        spark.catalog.tableExists(name)
        if name
        else files.exists(spark, table_path(source, table))
    )


def _build_cast_expressions(df: DataFrame, table: str) -> list[str]:
    """Build SQL expressions that select columns in schema order and cast them to their declared types."""
    expected_types = SOURCE_TABLES[table]
    actual_types = dict(df.dtypes)
    missing_columns = [name for name in expected_types if name not in actual_types]
    if missing_columns:
        raise MissingColumnsError(
            f"source table {table} lacks the columns {', '.join(missing_columns)}"
        )

    def cast_column(name: str, data_type: str) -> str:
        if actual_types[name] == data_type:
            return name
        if (actual_types[name], data_type) == ("timestamp", "timestamp_ntz"):
            return f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros({name}) AS {name}"
        return f"CAST({name} AS {data_type}) AS {name}"

    return [cast_column(name, data_type) for name, data_type in expected_types.items()]


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    cast_exprs = _build_cast_expressions(df, table)
    return df if cast_exprs == df.columns else df.selectExpr(*cast_exprs)


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema. Missing columns raise an error instead of being filled with nulls."""
    name = catalog_table_name(source, table)
    return _conform_to_schema(
        spark.table(name) if name else spark.read.parquet(table_path(source, table)),
        table,
    )


def table_sql(spark: SparkSession, source: str, table: str) -> str:
    """Return a SQL subquery equivalent to ``read_table``, for use in persistent views."""
    name = catalog_table_name(source, table)
    if not name:
        name = f"parquet.`{files.qualify_path(spark, table_path(source, table)).replace('`', '``')}`"
    return f"(SELECT {', '.join(_build_cast_expressions(spark.table(name), table))} FROM {name})"


def stream_table(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a raw table as a stream of its existing and newly arriving files."""
    if not has_table(spark, source, table):
        raise FileNotFoundError(f"source table {table} does not exist in {source}")
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if name := catalog_table_name(source, table):
        return _conform_to_schema(reader.table(name), table)
    path = table_path(source, table)
    if not files.is_folder(spark, path):
        # Spark's streaming file source requires a directory or glob, so express a single file as a glob pattern.
        path = files.join(files.escape_glob(source), f"{{{table}.parquet}}")
    return _conform_to_schema(
        reader.schema(to_ddl(SOURCE_TABLES[table])).parquet(path), table
    )


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a DataFrame with few input splits across all cores, ahead of expensive per-row work.

    A DataFrame that already has more partitions than cores is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, partition_key)
    )
