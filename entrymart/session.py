"""SparkSession setup for the CLI, and helpers for running jobs in a session.

Every job also works with a caller-provided session, with ANSI mode on or off.
"""

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

TASK_BYTES = 128 << 20
MAX_SHUFFLE_PARTITIONS = 200_000
# Limit for partitions persisted as directories: table buckets and streaming state.
MAX_STORED_PARTITIONS = 4096

_MAX_CONCURRENT_ACTIONS = 16
_LEAST_SHUFFLE_BYTES = 4 << 20
_MOST_SHUFFLE_BYTES = 256 << 20

_COMMON_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Every hash table allocates a full page, up to 64 MB by default, even for a three-row dimension.
    "spark.buffer.pageSize": "2m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scope_lock = threading.Lock()
_scope_ref_counts: Counter[tuple[int, str]] = Counter()


def create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("entrymart").config(
        map={**_COMMON_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all tasks share the local disk."""
    return spark.sparkContext.master.startswith("local")


def estimate_partition_count(
    spark: SparkSession, input_bytes: int, max_count: int = MAX_SHUFFLE_PARTITIONS
) -> int:
    """Estimate a partition count that uses every core and keeps partitions small, capped at ``max_count``."""
    return min(
        max_count,
        max(spark.sparkContext.defaultParallelism, math.ceil(input_bytes / TASK_BYTES)),
    )


@contextmanager
def scoped_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL config defaults, skipping keys already set on the session.

    The settings are visible to other threads, so use only tuning options that don't change results.
    """
    with _scope_lock:
        scoped_keys = [
            key
            for key in defaults
            if _scope_ref_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in scoped_keys:
            spark.conf.set(key, str(defaults[key]))
            _scope_ref_counts[id(spark), key] += 1
    try:
        yield
    finally:
        with _scope_lock:
            for key in scoped_keys:
                _scope_ref_counts[id(spark), key] -= 1
                if not _scope_ref_counts[id(spark), key]:
                    spark.conf.unset(key)


def file_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's source files, or 0 if it has no file source."""
    return sum(scan.relation().sizeInBytes() for scan in _file_scans(df))


def has_binary_source(df: DataFrame) -> bool:
    """Return whether ``df`` is read from binary content such as SAS extracts, where column pruning saves nothing."""
    return any(":binary" in scan.schema().catalogString() for scan in _file_scans(df))


def _file_scans(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]


def balanced_partition_size(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily tune AQE to split rebalanced partitions larger than one core's share of ``df``'s source files.

    With a fixed advisory size, a skewed key would cause either stragglers in a small job or tiny files in a large one.
    """
    spark = df.sparkSession
    bytes_per_core = file_bytes(df) // spark.sparkContext.defaultParallelism
    task_bytes = min(max(bytes_per_core, _LEAST_SHUFFLE_BYTES), _MOST_SHUFFLE_BYTES)
    return scoped_defaults(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes}
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results. A failure is raised once all finish."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
