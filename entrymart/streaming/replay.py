"""Backfill a streaming job from an existing table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from entrymart.session import MAX_STORED_PARTITIONS, estimate_partition_count
from entrymart.storage.files import Location
from entrymart.storage.scratch import scratch
from entrymart.streaming.run import StreamRun, read_parquet_stream

StreamJob = Callable[[DataFrame, StreamRun], StreamingQuery]


def replay(
    df: DataFrame, job: StreamJob, checkpoint: str, num_deliveries: int = 3
) -> None:
    """Replay all rows of a Parquet table through the job, unchanged, as several file deliveries.

    For each delivery, the job resumes from ``checkpoint``, processes the new files in as many
    micro-batches as their size requires, and stops.
    """
    spark = df.sparkSession
    with scratch(spark, "deliveries") as workspace:
        staging_dir = workspace.location / "waiting"
        delivery_dirs = _write_deliveries(df, num_deliveries, staging_dir)
        state_partitions = estimate_partition_count(
            spark, staging_dir.size(), MAX_STORED_PARTITIONS
        )
        config = StreamRun(spark, checkpoint, state_partitions=state_partitions)
        for index, name in enumerate(delivery_dirs):
            workspace.move(f"waiting/{name}", f"landing/{index}")
            job(
                read_parquet_stream(spark, workspace.path("landing"), df.schema), config
            ).awaitTermination()


def _write_deliveries(
    df: DataFrame, num_deliveries: int, folder: Location
) -> list[str]:
    """Write rows to the deliveries round-robin, avoiding a shuffle, and return their directory names."""
    delivery_id = col("_metadata.row_index") % num_deliveries
    df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
        folder.uri
    )
    if delivery_dirs := [
        name for name in folder.names() if name.startswith("delivery=")
    ]:
        return delivery_dirs
    df.write.parquet((folder / "nothing").uri)
    return ["nothing"]
