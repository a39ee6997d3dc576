"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    posexplode,
    unix_micros,
    when,
)

from subtide.functions.numeric import zero_if_null
from subtide.runtime import create_literal_df, union_by_name


def _to_canonical_string(name: str, dtype: str) -> Column:
    """Cast a column to strings that match if and only if the values are equal. Adding zero normalizes -0.0 to 0.0."""
    value = {"double": col(name) + 0.0, "timestamp": unix_micros(name)}.get(
        dtype, col(name)
    )
    return value.cast("string").alias(name)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row count, null count, exact distinct count and total text length for each column of each table.

    All columns share one long-format aggregation by value, which avoids a separate distinct count per column.
    """
    columns = [
        (table, name, dtype)
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    column_indexes = {
        (table, name): index for index, (table, name, _) in enumerate(columns)
    }

    def unpivot_table(table: str, df: DataFrame) -> DataFrame:
        values = array(*[_to_canonical_string(*column) for column in df.dtypes])
        offset = column_indexes[table, df.columns[0]]
        return df.select(posexplode(values).alias("place", "value")).withColumn(
            "number", col("place") + offset
        )

    unpivoted = union_by_name(unpivot_table(*item) for item in tables.items())
    frequency = col("count")
    column_stats = (
        unpivoted.groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(col("value").isNull(), frequency)).alias("null_count"),
            count("value").alias("distinct_count"),
            F.sum(length("value") * frequency).alias("text_length"),
        )
    )
    column_metadata = create_literal_df(
        unpivoted.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "number int, table_name string, column_name string, kind string",
    )
    return column_metadata.join(column_stats, "number", "left").select(
        "table_name",
        "column_name",
        *[
            zero_if_null(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        when(col("kind") == "string", zero_if_null("text_length")).alias("text_length"),
    )
