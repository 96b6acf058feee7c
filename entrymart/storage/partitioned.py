"""Partitioned Parquet tables with failure-safe write operations.

Tables are stored as plain Parquet that any reader can open. A failed write preserves the existing
rows. Each table supports a single writer at a time.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_replace, struct, substring_index
from pyspark.sql.types import StructType

from entrymart import schemas
from entrymart.session import (
    balanced_partition_size,
    estimate_partition_count,
    run_concurrently,
    scoped_defaults,
)
from entrymart.storage.files import Location
from entrymart.storage.scratch import ScratchFolder
from entrymart.storage.spare import SWAP_SUFFIX, DoubleBufferedFolder

# If the input to a rewrite has this column, each partition gets at most one file per distinct value.
FILE_SLOT = "_file_slot"

# The components of a journal entry, in write order.
_ROWS = "rows"
_EMPTIED = "emptied.json"
_READY = "ready"
_APPLIED = "applied"

_STREAM_LOG = "_spark_metadata"


@dataclass(frozen=True)
class PartitionedTable:
    """A table at ``path`` with a declared schema; ``partition_by`` may be empty."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    @property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    def read(self, partition_dirs: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given partition directories, with the declared types and column order."""
        df = self._scan("parquet", self.schema, partition_dirs).selectExpr(
            *(f"`{name}`" for name in self.schema.names)
        )
        return df if partition_dirs is None or partition_dirs else df.limit(0)

    def files(self) -> DataFrame:
        """List each data file's relative ``folder``, ``length`` and partition values without opening it."""
        file_schema = StructType.fromDDL(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        partition_schema = StructType([self.schema[name] for name in self.partition_by])
        files_df = self._scan(
            "binaryFile", StructType([*file_schema, *partition_schema])
        )
        if not any("=" in name for name in self.location.names()):
            files_df = files_df.limit(
                0
            )  # Spark rejects the partition columns if no partition directory exists
        partition_dir = substring_index(
            regexp_replace("path", "/[^/]*$", ""), "/", -len(self.partition_by)
        )
        return files_df.select(
            partition_dir.alias("folder"), "length", *self.partition_by
        )

    def folders_of(self, rows: DataFrame) -> list[str]:
        """Return the existing directories of the partitions present in ``rows``."""
        return self._folders(rows, present=True)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table after all new rows have been written."""
        self.prepare(rows)
        self.switch()

    def prepare(self, rows: DataFrame, *, clustered: bool = False) -> Self:
        """Stage the next version alongside the table and return it for validation before `switch`.

        Set ``clustered`` to skip the shuffle when the rows come from an identically partitioned table.
        """
        self.recover()
        staged_table = replace(self, path=self._whole.spare.uri)
        staged_table._save(rows if clustered else self._cluster(rows))
        return staged_table

    def switch(self) -> None:
        """Swap in the version staged by `prepare`."""
        self._whole.switch()

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``, which must not be derived from this table."""
        self.recover()
        self._save(self._cluster(rows), partitions="dynamic")

    def overwrite_branch(self, rows: DataFrame, *prefix_values: int) -> None:
        """Replace all partitions whose leading columns equal ``prefix_values`` with the matching ``rows``."""
        self.recover()
        prefix = [
            f"{name}={value:d}" for name, value in zip(self.partition_by, prefix_values)
        ]
        df = self._cluster(rows.filter(" AND ".join(prefix))).drop(
            *self.partition_by[: len(prefix)]
        )
        branch = self._branch(",".join(prefix))
        PartitionedTable(
            self.spark, branch.spare.uri, df.schema, self.partition_by[len(prefix) :]
        )._save(df)
        branch.switch()

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files."""
        self.recover()
        self._save(self._cluster(rows), mode="append")

    def rewrite(self, rows: DataFrame, replacing: Sequence[str] = ()) -> None:
        """Overwrite the partitions present in ``rows``, which may be derived from this table.

        Directories in ``replacing`` that receive no rows are truncated. An unpartitioned table is fully
        overwritten. Spark deletes a partition before moving its replacement in, so a crash in between
        would lose data. The rows are therefore first written to a journal that `recover` can replay.
        Call `recover` before reading the source rows for a rewrite.
        """
        entry = ScratchFolder(self._journal, "rewrite")
        journal_df = entry.keep(rows, _ROWS)
        emptied_dirs = (
            set(replacing).intersection(self._folders(journal_df, present=False))
            if replacing
            else ()
        )
        (entry.location / _EMPTIED).write_text(json.dumps(sorted(emptied_dirs)))
        (entry.location / _READY).touch()
        self._apply(entry.location)
        entry.remove(first=_READY)

    def recover(self) -> None:
        """Complete any interrupted `switch` or `rewrite` so the table is safe to write to."""
        if (self.location / _STREAM_LOG).exists():
            raise ValueError(
                f"{self.path} is fed by a stream, whose log of files any other write would break"
            )
        self._whole.finish_switch()
        for name in self._spare_branches.names():
            if name.endswith(SWAP_SUFFIX):
                self._branch(name.removesuffix(SWAP_SUFFIX)).finish_switch()
        for name in self._journal.names():
            entry = self._journal / name
            if (entry / _READY).exists() and not (entry / _APPLIED).exists():
                self._apply(entry)
                (entry / _APPLIED).touch()

    @property
    def _whole(self) -> DoubleBufferedFolder:
        return DoubleBufferedFolder(self.location, self.location.beside(".spare"))

    @property
    def _spare_branches(self) -> Location:
        return self.location.beside(".spare-branches")

    def _branch(self, prefix_spec: str) -> DoubleBufferedFolder:
        return DoubleBufferedFolder(
            self.location / prefix_spec.replace(",", "/"),
            self._spare_branches / prefix_spec,
        )

    @property
    def _journal(self) -> Location:
        return self.location.beside(".journal")

    def _apply(self, entry: Location) -> None:
        journal_df = self.spark.read.parquet((entry / _ROWS).uri)
        if FILE_SLOT in journal_df.columns:
            # An explicit partition count prevents AQE from coalescing the file slots.
            num_partitions = estimate_partition_count(
                self.spark, 2 * (entry / _ROWS).size()
            )
            clustered_df = journal_df.repartition(
                num_partitions, *self.partition_by, FILE_SLOT
            ).drop(FILE_SLOT)
        else:
            clustered_df = self._cluster(journal_df)
        self._save(
            clustered_df, partitions="dynamic" if self.partition_by else "static"
        )
        empty_df = journal_df.drop(*self.partition_by, FILE_SLOT).limit(0)
        emptied_dirs = json.loads((entry / _EMPTIED).read_text())
        run_concurrently(
            self.spark,
            [
                partial(self._save, empty_df, branch=path.split("/"))
                for path in emptied_dirs
            ],
        )

    def _folders(self, rows: DataFrame, *, present: bool) -> list[str]:
        """Return the directories of the partitions present in (or absent from) ``rows``.

        Collecting is safe because the result is a subset of the file listing Spark already holds in memory.
        """
        partition = struct(*self.partition_by).alias(
            "partition"
        )  # a struct makes the join key null-safe
        dirs_df = self.files().select("folder", partition).distinct()
        keys_df = rows.select(partition).distinct()
        return [
            row.folder
            for row in dirs_df.join(
                keys_df, "partition", "semi" if present else "anti"
            ).collect()
        ]

    def _cluster(self, rows: DataFrame) -> DataFrame:
        """Cluster rows by the partition columns. Rebalancing splits a skewed partition across several tasks."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _save(
        self,
        rows: DataFrame,
        *,
        mode: str = "overwrite",
        partitions: str = "static",
        branch: Sequence[str] = (),
    ) -> None:
        """Write to the table root, or to the subdirectory given by the path segments in ``branch``."""
        writer = rows.write.mode(mode).option("partitionOverwriteMode", partitions)
        path = "/".join([self.path, *branch])
        partition_columns = self.partition_by[len(branch) :]
        if not partition_columns:
            writer.parquet(path)
            return
        # Even a small batch writes files to many partitions, so AQE must not coalesce it into one task.
        coalesce_conf = {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
        }
        with balanced_partition_size(rows), scoped_defaults(self.spark, coalesce_conf):
            writer.partitionBy(*partition_columns).parquet(path)

    def _scan(
        self,
        file_format: str,
        schema: StructType,
        partition_dirs: Sequence[str] | None = None,
    ) -> DataFrame:
        # By default, partition discovery runs one task per directory, which costs more than the listing itself.
        conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
        discovery_conf = {
            f"{conf_prefix}.parallelism": self.spark.sparkContext.defaultParallelism
        }
        if self.location.is_local():
            discovery_conf[f"{conf_prefix}.threshold"] = 100_000
        reader = self.spark.read.format(file_format).schema(schema)
        paths = [
            (self.location / partition_dir).uri
            for partition_dir in partition_dirs or ()
        ]
        with scoped_defaults(self.spark, discovery_conf):
            return (
                reader.load(paths, basePath=self.path)
                if paths
                else reader.load(self.path)
            )


@dataclass(frozen=True)
class FactTable(PartitionedTable):
    """The immigration fact table, partitioned by year, month and port."""

    schema: StructType = field(default_factory=lambda: schemas.FACT)
    partition_by: tuple[str, ...] = schemas.FACT_PARTITIONS

    def _scan(
        self,
        file_format: str,
        schema: StructType,
        partition_dirs: Sequence[str] | None = None,
    ) -> DataFrame:
        # Partition paths don't distinguish empty strings from nulls, and a fact row's port is never null.
        return (
            super()
            ._scan(file_format, schema, partition_dirs)
            .withColumn("port_code", coalesce("port_code", lit("")))
        )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned Parquet table and read it back."""
    table = PartitionedTable(rows.sparkSession, path, rows.schema)
    table.overwrite(rows)
    return table.read()
