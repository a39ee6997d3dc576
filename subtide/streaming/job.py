"""Shared utilities for running streaming jobs and writing their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from subtide.runtime import materialize, scratch_scope
from subtide.sources import files
from subtide.sources.keyed_table import KeyedTable

# Replaying a batch requires the previous version. Older versions are retained for in-flight readers.
RETAINED_VERSIONS = 100

# State is unbounded without a watermark, so keep it on disk (RocksDB) rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and result reader.

    Attributes:
        stream: The streaming DataFrame. For aggregations, each batch contains the updated groups.
        location: The job directory, which holds the checkpoint. Reuse it to resume the job.
        apply: Commits a batch as a version, numbered from 1. Must be idempotent, because Spark
            replays the last batch with the same version after a restart.
        result: Reads the stored result.
    """

    stream: DataFrame
    location: str
    apply: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a background query that processes new data at the given trigger interval."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        spark = self.stream.sparkSession

        def materialize_and_apply(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch so streaming state is updated exactly once, even if ``apply`` reads it repeatedly.
            with scratch_scope(spark):
                self.apply(materialize(batch_df, "batch", reader=spark), batch_id + 1)

        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", files.join(self.location, "checkpoint"))
            .foreachBatch(materialize_and_apply)
            .trigger(**trigger)
        )
        # A query copies the session config on start, so set the defaults temporarily. User settings take precedence.
        unset_keys = [
            key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_SETTINGS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def open_job_table(
    spark: SparkSession,
    location: str,
    name: str,
    schema: StructType | str,
    keys: Sequence[str],
    lookup: Sequence[str] = (),
) -> KeyedTable:
    """Open a keyed table in the job directory. Old versions are expired as the job runs."""
    return KeyedTable(
        spark,
        files.join(location, name),
        schema,
        keys,
        lookup,
        keep_versions=RETAINED_VERSIONS,
    )


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream and add an ``is_new`` flag for groups first seen in the current batch.

    This deduplicates like ``dropDuplicates``, but partial aggregation collapses duplicates before the shuffle.
    It relies on all rows in a batch sharing the batch timestamp, which is preserved on replay.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"), *aggregates
    )
