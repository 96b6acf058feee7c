"""Fault injection helpers that simulate job crashes and executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_instead_of(owner: object, name: str) -> Iterator[None]:
    """Patch the named function to raise ``SimulatedCrash`` and assert that the block raises it."""
    with patch.object(owner, name, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks in a local session."""
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
