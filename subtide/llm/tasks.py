"""How the corpus operators run on Spark: Python over bounded Arrow batches, and steps stored in shared space."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import wraps
from typing import Concatenate, ParamSpec

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from subtide.runtime import create_scratch_folder, scratch_scope, ship_library
from subtide.sources import files

Arguments = ParamSpec("Arguments")
Columns = Mapping[str, Iterable]

# Texts grow tenfold and more as NumPy arrays, so batches are kept well below Spark's default size.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_SLICE_BYTES = 2**19
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes() -> Column:
    """A document's text as UTF-8 bytes; a null text has none."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def text_digest() -> Column:
    """A 128-bit digest that stands for a document's text. Null and empty texts share one."""
    return unhex(substring(sha2(text_bytes(), 256), 1, 32))


def unique_column_name(frame: DataFrame, name: str) -> str:
    """A name for a working column that clashes with no column of the frame."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def _prepare_arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    """Make a session ready for a Python step, and return the Arrow form of that step's result."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batch(made: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """A step's result. Arrow would keep what the step has freed, where neither NumPy nor the JVM can use it."""
    pa.default_memory_pool().release_unused()
    return pa.record_batch(dict(made), schema)


def map_partitions(
    frame: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Turn each partition's batches into batches of the columns ``ddl``, given as arrays or lists by name."""
    schema = _prepare_arrow_schema(frame.sparkSession, ddl)
    return frame.mapInArrow(
        lambda batches: (_to_record_batch(made, schema) for made in step(batches)), ddl
    )


def map_batches(
    frame: DataFrame, step: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Like ``map_partitions``, for a step that takes one batch at a time."""
    return map_partitions(
        frame, lambda batches: (step(batch) for batch in batches if batch.num_rows), ddl
    )


def map_slices(
    frame: DataFrame, step: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Like ``map_batches``, on smaller batches, for a step that needs many times the memory of its input."""

    def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = 1 + batch.num_rows * _SLICE_BYTES // (batch.nbytes + 1)
        return (batch[first : first + rows] for first in range(0, batch.num_rows, rows))

    return map_partitions(
        frame,
        lambda batches: (step(part) for batch in batches for part in slices(batch)),
        ddl,
    )


def map_groups(
    frame: DataFrame, keys: list[str], step: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Like ``map_batches``, for a step that takes one whole group. The caller bounds the groups."""
    schema = _prepare_arrow_schema(frame.sparkSession, ddl)
    return frame.groupBy(*keys).applyInArrow(
        lambda group: pa.table(dict(step(group)), schema), ddl
    )


def with_batch_columns(
    frame: DataFrame, step: Callable[..., Columns], ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns ``ddl``, which a step computes from arrays of the inputs. They replace any of the same name."""
    schema = _prepare_arrow_schema(frame.sparkSession, ddl)

    def compute(*arrays: pa.Array) -> pa.Array:
        return _to_record_batch(step(*arrays), schema).to_struct_array()

    # Spark would otherwise run the step a second time for a filter on its result.
    computed_once = arrow_udf(compute, ddl).asNondeterministic()
    made = unique_column_name(frame, "_made")
    unpacked = {name: col(made)[name] for name in schema.names}
    return (
        frame.withColumn(made, computed_once(*inputs)).withColumns(unpacked).drop(made)
    )


def _write_and_reload(frame: DataFrame, folder: str) -> DataFrame:
    spark = frame.sparkSession
    path = files.join(folder, "rows")
    before = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        frame.write.option("parquet.block.size", 32 * 2**20).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, before)
    return spark.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Compute a step into shared scratch space, where it outlives any executor, and free its shuffle files."""
    return _write_and_reload(frame, create_scratch_folder(frame.sparkSession, label))


def keeps_only_result(
    steps: Callable[Concatenate[DataFrame, Arguments], DataFrame],
) -> Callable[Concatenate[DataFrame, Arguments], DataFrame]:
    """Make a function store its result, and then release whatever it stored on the way."""

    @wraps(steps)
    def run(
        frame: DataFrame, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> DataFrame:
        folder = create_scratch_folder(frame.sparkSession, steps.__name__.strip("_"))
        with scratch_scope(frame.sparkSession):
            return _write_and_reload(steps(frame, *args, **kwargs), folder)

    return run


def materialize_texts_with_ids(docs: DataFrame) -> DataFrame:
    """Store ``doc_id`` and the bytes of ``text`` under a ``row`` number that is unique even where ids are not."""
    row = monotonically_increasing_id().alias("row")
    return materialize(docs.select(row, "doc_id", text_bytes().alias("text")), "texts")
