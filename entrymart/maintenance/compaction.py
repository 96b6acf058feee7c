"""Compact the small files created by repeated appends to a partitioned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, pmod, struct, xxhash64

from entrymart.operators.joins import fits_broadcast, join_lookup
from entrymart.storage.partitioned import FILE_SLOT, PartitionedTable
from entrymart.storage.scratch import checkpoint_dataframe

TARGET_FILE_BYTES = 128 << 20


def get_partition_file_stats(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return each partition's ``folder`` and file counts.

    ``files`` is the total, ``small_files`` counts those under half the target size, and
    ``wanted_files`` is the number needed at the target size.
    """
    return (
        table.files()
        .groupBy(*table.partition_by, "folder")
        .agg(
            count("*").alias("files"),
            count_if(col("length") * 2 < target_bytes).alias("small_files"),
            ceil(F.sum("length") / target_bytes).alias("wanted_files"),
        )
    )


def compact(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite partitions with multiple small files into files of roughly the target size.

    Other partitions are neither read nor written. A large partition is split into one task per output
    file. Any interrupted compaction is completed first, so no rows are lost or duplicated. Returns
    the `get_partition_file_stats` result from before compaction.
    """
    table.recover()
    stats_before = checkpoint_dataframe(get_partition_file_stats(table, target_bytes))
    plan = stats_before.filter("small_files > 1 AND files > wanted_files")
    partition_dirs = [
        row.folder for row in plan.select("folder").collect()
    ]  # The driver already holds the file listing
    if partition_dirs:
        partition_key = struct(*table.partition_by).alias(
            "partition"
        )  # A struct makes the join key null-safe
        row_hash = xxhash64(
            "_metadata.file_path", "_metadata.row_index"
        )  # Distinguishes even duplicate rows
        df = table.read(partition_dirs).select(
            "*", partition_key, row_hash.alias("place")
        )
        joined = join_lookup(
            df,
            plan.select(partition_key, "wanted_files"),
            ["partition"],
            small=fits_broadcast(plan),
        )
        table.rewrite(
            joined.select(
                *table.schema.names, pmod("place", "wanted_files").alias(FILE_SLOT)
            )
        )
    return stats_before
