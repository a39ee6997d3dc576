"""File and path utilities for any file system Spark supports: local, HDFS or object storage."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Py4J sends bytes as text that the JVM copies several times, so write in small chunks.
_BYTES_PER_WRITE = 2**16


def join(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path so it resolves to the same location in the catalog and in later sessions."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a folder."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that overwrites a Parquet folder and writes ``_SUCCESS``, even if the cluster disables it."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    return (
        writer.option("partitionOverwriteMode", "static")
        .format("parquet")
        .mode("overwrite")
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders that have a ``_SUCCESS`` marker."""
    file_system, pattern = get_filesystem_and_path(
        spark, join(escape_glob(folder), "*", "_SUCCESS")
    )
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or ()
    ]


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names of the entries in a folder that match a glob pattern."""
    file_system, glob = get_filesystem_and_path(
        spark, join(escape_glob(folder), pattern)
    )
    return [entry.getPath().getName() for entry in file_system.globStatus(glob) or ()]


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    (file_system, src), (_, dst) = get_filesystem_and_path(
        spark, source
    ), get_filesystem_and_path(spark, destination)
    file_system.mkdirs(dst.getParent())
    if file_system.exists(dst) or not file_system.rename(src, dst):
        raise OSError(f"could not move {source} to {destination}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created in this run."""
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path so it can be used as a literal prefix in a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        for offset in range(0, len(content), _BYTES_PER_WRITE):
            stream.write(content[offset : offset + _BYTES_PER_WRITE])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, hadoop_path = get_filesystem_and_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
