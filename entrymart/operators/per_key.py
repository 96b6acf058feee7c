"""Apply a per-key transformation using partitions whose size doesn't grow with the table.

Spark sizes partitions by compressed bytes, but a row can take twenty times as much memory in a hash table
or a sort. This module counts the rows and repartitions by key before the transformation buffers any of them.
"""

import math
import statistics
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from entrymart.session import MAX_SHUFFLE_PARTITIONS, file_bytes, has_binary_source

Step = Callable[[DataFrame], DataFrame]

ROWS_PER_TASK_SETTING = "spark.entrymart.rowsPerTask"
ROWS_PER_TASK = 250_000

# Rows are counted per hash bucket of their key, so the driver collects at most this many counts.
_NUM_HASH_BUCKETS = 4096
# Inputs no larger than this many bytes times the rows per task are too small to be worth counting.
_SMALL_BYTES_PER_ROW = 64
# Partitions may grow to this multiple of their target size if that avoids a sort in the shuffle.
_MAX_GROWTH_FACTOR = 4


def apply_per_key(
    df: DataFrame, key: str, transform: Step, when_gathered: Step | None = None
) -> DataFrame:
    """Apply ``transform``, which must process each key independently, to ``df``. Null is treated as a key.

    Small tables, and keys with too many rows for one task, are passed to ``transform`` without repartitioning,
    so it must handle skew. All other rows are repartitioned once by key and use ``when_gathered`` if provided.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    if file_bytes(df) <= rows_per_task * _SMALL_BYTES_PER_ROW or has_binary_source(df):
        return transform(df)

    bucket = pmod(xxhash64(key), lit(_NUM_HASH_BUCKETS))
    bucket_sizes = dict.fromkeys(range(_NUM_HASH_BUCKETS), 0) | dict(
        df.groupBy(bucket).count().collect()
    )
    threshold = statistics.median(bucket_sizes.values()) + rows_per_task
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    num_tasks = _task_count(
        spark,
        sum(size for size in bucket_sizes.values() if size <= threshold)
        / rows_per_task,
    )

    non_skewed = df.filter(~bucket.isin(skewed_buckets)) if skewed_buckets else df
    result = (when_gathered or transform)(non_skewed.repartition(num_tasks, key))
    return (
        result.unionByName(transform(df.filter(bucket.isin(skewed_buckets))))
        if skewed_buckets
        else result
    )


def _task_count(spark: SparkSession, target: float) -> int:
    # Above this many shuffle partitions, each map task must buffer and sort its rows.
    bypass_threshold = int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        min(target, bypass_threshold),
        target / _MAX_GROWTH_FACTOR,
    )
    return min(math.ceil(num_tasks), MAX_SHUFFLE_PARTITIONS)
