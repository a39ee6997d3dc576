"""Spark runtime utilities: session setup, scratch storage and concurrent actions."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import date
from functools import cache, reduce
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from subtide.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SEED = 42

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def open_session(app_name: str, settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Results do not depend on this tuning."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which all executors can access.

    It may be unset only in local mode, where a temporary directory is used instead.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="subtide-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    folder = files.join(get_shared_folder(spark), f"subtide-{label}-{uuid.uuid4().hex}")
    file_system, path = files.get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, so long-running jobs do not leak them."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            files.remove(spark, folder)


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package's source to the executors so it does not have to be installed on them."""
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_uri = files.qualify_path(
        spark, files.join(get_shared_folder(spark), f"subtide-{uuid.uuid4().hex}.zip")
    )
    file_system, path = files.get_filesystem_and_path(spark, archive_uri)
    with closing(file_system.create(path, False)) as stream:
        stream.write(buffer.getvalue())
    file_system.deleteOnExit(path)
    spark.sparkContext.addPyFile(archive_uri)


def materialize(
    df: DataFrame,
    label: str,
    schema: StructType | None = None,
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it is computed only once.

    The copy survives executor loss, and Spark can use its size on disk to decide whether to broadcast it.
    It is read back with ``schema`` by the ``reader`` session; both default to those of the input DataFrame.
    """
    spark = reader or df.sparkSession
    path = files.join(create_scratch_folder(spark, label), "rows")
    df.write.parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_view_query(sql: str, **inputs: DataFrame | date) -> DataFrame:
    """Run a view's SQL, binding its ``{name}`` placeholders to the given DataFrames and dates."""
    # Spark uncaches any DataFrame passed to spark.sql(), so pass an equivalent one with a different plan.
    dfs = {
        name: value.where("true")
        for name, value in inputs.items()
        if isinstance(value, DataFrame)
    }
    return next(iter(dfs.values())).sparkSession.sql(sql, **inputs | dfs)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Run one Spark action per item concurrently, so short jobs can fully utilize the cluster."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
