"""Helpers for reading a landing directory as a stream and starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from entrymart.session import TASK_BYTES, scoped_defaults
from entrymart.sources.text_lines import with_split_metadata

# Records can arrive months late, so state can't be evicted with a watermark. RocksDB keeps it on disk,
# and changelog checkpointing writes only each micro-batch's changes.
_ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, landing_dir: str, schema: StructType
) -> DataFrame:
    """Stream rows from the Parquet files arriving in ``landing_dir``."""
    return _stream_reader(spark).schema(schema).parquet(landing_dir)


def read_text_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream lines from the text files arriving in ``landing_dir``; use `number_lines` on each micro-batch."""
    return with_split_metadata(_stream_reader(spark).text(landing_dir))


def _stream_reader(spark: SparkSession) -> DataStreamReader:
    # Split a backlog into micro-batches that the cluster can process in one wave of tasks.
    max_batch_bytes = TASK_BYTES * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )


@dataclass(frozen=True)
class StreamRun:
    """Settings for a query that resumes from ``checkpoint`` on shared storage and polls every ``interval``.

    Without an interval, the query processes the available files and stops, which suits scheduled runs.
    ``state_partitions`` applies only on the first start, and only if the session doesn't set shuffle partitions.
    """

    spark: SparkSession
    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query from a writer whose sink is already configured."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": self.state_partitions}
            if self.state_partitions
            else {}
        )
        with scoped_defaults(self.spark, {**_ROCKSDB_STATE_OPTIONS, **shuffle_conf}):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def start_merging(
        self, updates_df: DataFrame, merge: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Pass each micro-batch's new and updated rows to ``merge``, which must be idempotent."""
        return self.start(
            updates_df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: merge(batch_df)
            )
        )
