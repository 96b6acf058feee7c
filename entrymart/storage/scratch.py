"""Scratch storage that is shared by all executors and survives executor loss.

It is located under ``spark.checkpoint.dir``. Apart from Spark's own table overwrites, only this
module deletes files, and only inside the uniquely named directories it creates.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from entrymart.session import runs_on_one_machine
from entrymart.storage.files import Location


class ScratchFolder:
    """A new, uniquely named directory under ``parent``."""

    def __init__(self, parent: Location, purpose: str):
        self.location = parent / f"{purpose}-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        """Return the URI of an entry in this directory."""
        return (self.location / name).uri

    def keep(self, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Write rows to Parquet and read them back to truncate lineage and give the optimizer size statistics."""
        path = self.path(name or f"table-{uuid.uuid4().hex}")
        rows.write.parquet(path)
        return self.location.spark.read.schema(rows.schema).parquet(path)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within this directory."""
        (self.location / name).rename(self.location / new_name)

    def remove(self, first: str | None = None) -> None:
        """Delete the directory recursively, starting with the entry ``first`` if given."""
        if first:
            self.location.file_system.delete((self.location / first).hadoop_path, False)
        self.location.file_system.delete(self.location.hadoop_path, True)


def get_checkpoint_root(spark: SparkSession) -> Location:
    """Return the session's checkpoint directory. Only single-machine sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not runs_on_one_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="entrymart-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return Location(spark, root)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_root(rows.sparkSession).uri)
    return rows.checkpoint()


def create_workspace(spark: SparkSession, purpose: str) -> ScratchFolder:
    """Return a scratch directory that is not cleaned up, for tables that back a returned DataFrame."""
    return ScratchFolder(get_checkpoint_root(spark), purpose)


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[ScratchFolder]:
    """Yield a scratch directory for intermediate tables and delete it on exit."""
    workspace = create_workspace(spark, purpose)
    try:
        yield workspace
    finally:
        workspace.remove()
