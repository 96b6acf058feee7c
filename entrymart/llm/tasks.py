"""Helpers for running this package's Arrow code in Spark tasks with bounded batch sizes."""

import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Configure the Arrow batch size and ship the library to the executors.

    Spark's default Arrow batch of 10,000 documents takes several times its size in memory in both the JVM
    and the Python worker, so a lower byte limit is applied unless the session already sets one.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_code(spark)


def _ship_code(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, so it does not have to be installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    # Under the SparkFiles root, the archive lives exactly as long as new executors can request it.
    path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"entrymart-{uuid.uuid4().hex}.zip"
    )
    path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(path, "x") as archive:
        for name, module in _iter_modules("entrymart", files("entrymart")):
            archive.writestr(name, module.read_bytes())
    spark.sparkContext.addPyFile(str(path))
    _shipped_contexts.add(spark.sparkContext)


def _iter_modules(
    prefix: str, folder: Traversable
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(f"{prefix}/{entry.name}", entry)
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the session and apply a function from this package with ``mapInArrow``."""

    def process_partition(batches: Batches) -> Batches:
        pa.default_memory_pool().release_unused()  # A reused worker may still hold memory from another operator
        yield from function(batches)

    prepare_session(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split items into ``start, stop`` ranges, each costing at most ``budget`` plus the cost of its first item."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(costs, dtype=np.int64) // budget)) + 1
    return pairwise([0, *boundaries.tolist(), len(costs)] if len(costs) else [])


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int, row_cost: int = 0
) -> Batches:
    """Split batches into slices holding about ``target_bytes`` of ``column``. Oversized values are never split."""
    for batch in batches:
        for start, stop in split_by_budget(
            byte_lengths(batch[column]) + row_cost, target_bytes
        ):
            yield batch.slice(start, stop - start)
