"""Merge-on-read Parquet table with upserts and deletes whose write cost scales with the changed keys.

The table consists of a bucketed base and a few deltas, each holding one merge's upserts and tombstones.
Reads resolve each key from the latest delta that contains it. Once the deltas exceed a threshold, a merge
compacts them into the affected buckets. Each bucket is double-buffered in two directories (``side`` 0 and 1):
compaction reads the active side and overwrites the inactive one. A small manifest commits a delta or the
new sides atomically, so an interrupted write leaves the table unchanged. Concurrent writers are not supported.
"""

import json
import math
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import BooleanType, StructType

from entrymart import schemas
from entrymart.operators.joins import filter_by_keys, fits_broadcast, estimate_row_bytes
from entrymart.operators.unions import union_with_label
from entrymart.session import MAX_STORED_PARTITIONS, balanced_partition_size
from entrymart.storage.files import Location
from entrymart.storage.scratch import scratch

Resolver = Callable[[DataFrame, DataFrame], DataFrame]

ROWS_PER_BUCKET = 4_000_000
# Compact when the delta count or the delta-to-base size ratio would exceed these limits.
MAX_DELTAS, MAX_DELTA_SHARE = 16, 0.25


@dataclass(frozen=True)
class Buckets:
    """Assigns rows to ``count`` buckets by key hash, or by key range if ``run_length`` is set.

    Range bucketing suits a single, monotonically increasing numeric key. Each range of ``run_length``
    consecutive values shares a bucket, so changes to recent rows do not affect older buckets.
    """

    count: int = 64
    run_length: int | None = None

    @classmethod
    def suited_to(cls, rows: DataFrame, *, in_runs: bool = False) -> Self:
        """Return a bucket spec sized for a table with roughly the same row count as ``rows``."""
        row_count = rows.count()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_buckets = min(
            max(math.ceil(row_count / ROWS_PER_BUCKET), parallelism),
            MAX_STORED_PARTITIONS,
        )
        return cls(num_buckets, row_count // num_buckets + 1 if in_runs else None)

    def of(self, keys: Sequence[str]) -> Column:
        """Return the ``bucket`` expression for the given key columns."""
        bucket_key = (
            expr(f"nvl({keys[0]}, 0) div {self.run_length}")
            if self.run_length
            else xxhash64(*keys)
        )
        return pmod(bucket_key, lit(self.count)).cast("int").alias("bucket")


@dataclass(frozen=True)
class _Delta:
    """Metadata for one merge's changes: affected buckets, in-memory size of the keys and file size on disk."""

    version: int
    touched: Sequence[int]
    key_bytes: int
    file_bytes: int


_Layers = list[tuple[_Delta, DataFrame]]


@dataclass(frozen=True)
class _Manifest:
    """A table snapshot: the active side (0 or 1) of each non-empty bucket, and the deltas, oldest first."""

    buckets: Buckets
    version: int = 0
    sides: Mapping[int, int] = field(default_factory=dict)
    base_bytes: int = 0
    deltas: Sequence[_Delta] = ()

    @classmethod
    def from_json(cls, text: str) -> Self:
        content = json.loads(text)
        sides = {int(bucket): side for bucket, side in content["sides"].items()}
        deltas = [_Delta(**delta) for delta in content.get("deltas", ())]
        return cls(
            Buckets(**content["buckets"]),
            content["version"],
            sides,
            content.get("base_bytes", 0),
            deltas,
        )


@dataclass(frozen=True)
class KeyedTable:
    """A table that supports upserts and deletes by ``keys``. A key may have multiple rows.

    ``buckets`` applies only to a new table. An existing table keeps its original bucket spec.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    buckets: Buckets = Buckets()

    def read(self) -> DataFrame:
        """Return the current snapshot. It stays readable through the next merge, but not the one after that."""
        manifest = self._manifest()
        return self._overlay(manifest, manifest.sides, self._stored_layers(manifest))

    def is_empty(self) -> bool:
        """Return whether the table has no stored data, for example before the first write."""
        return not self._manifest().sides

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        manifest = self._manifest()
        self._replace_buckets(rows, manifest, manifest.sides)

    def merge(
        self,
        changes_df: DataFrame,
        resolve: Resolver | None = None,
        remove_if: Column | None = None,
    ) -> None:
        """Upsert ``changes_df``, replacing all existing rows for each of its keys. Key matching is null-safe.

        If ``resolve`` is given, the new rows are ``resolve(existing rows for those keys, changes_df)``,
        which must return at least one row per key. Changes matching ``remove_if`` are treated as deletes.
        Merges are idempotent, so an interrupted merge can be retried with the same changes.
        """
        if resolve and remove_if is not None:
            raise ValueError("A merge takes either resolve or remove_if, not both")
        is_upsert = lit(True) if remove_if is None else ~remove_if.eqNullSafe(True)
        with scratch(self.spark, "merge") as staging:
            changes_df, manifest = staging.keep(changes_df), self._manifest()
            delta = self._describe(changes_df, manifest, staging.location.size())
            layers = self._stored_layers(manifest)
            if not delta.touched:
                return
            if resolve:
                candidates_df = self._overlay(manifest, delta.touched, layers)
                broadcast = self._are_few([delta])
                matched_df = filter_by_keys(
                    candidates_df,
                    changes_df.select(*self.keys),
                    present=True,
                    small=broadcast,
                )
                changes_df = staging.keep(resolve(staging.keep(matched_df), changes_df))
            self._add(
                [
                    *layers,
                    (
                        delta,
                        changes_df.select(
                            *self.schema.names, is_upsert.alias("_stays")
                        ),
                    ),
                ],
                manifest,
            )

    def _describe(
        self, changes_df: DataFrame, manifest: _Manifest, file_bytes: int
    ) -> _Delta:
        key_bytes = F.sum(estimate_row_bytes(changes_df.select(*self.keys)))
        bytes_by_bucket = dict(
            changes_df.groupBy(manifest.buckets.of(self.keys)).agg(key_bytes).collect()
        )
        return _Delta(
            manifest.version + 1,
            sorted(bytes_by_bucket),
            sum(bytes_by_bucket.values()),
            file_bytes,
        )

    def _add(self, layers: _Layers, manifest: _Manifest) -> None:
        """Write the latest layer as a delta, or compact all layers into the base."""
        deltas = [delta for delta, _ in layers]
        within_size_limit = (
            sum(delta.file_bytes for delta in deltas)
            <= MAX_DELTA_SHARE * manifest.base_bytes
        )
        if within_size_limit and len(deltas) <= MAX_DELTAS:
            layers[-1][1].write.parquet(
                self._delta_folder(deltas[-1]), mode="overwrite"
            )
            self._commit(manifest, deltas=deltas)
        else:
            affected_buckets = {bucket for delta in deltas for bucket in delta.touched}
            self._replace_buckets(
                self._overlay(manifest, affected_buckets, layers),
                manifest,
                affected_buckets,
            )

    def _overlay(
        self, manifest: _Manifest, bucket_ids: Collection[int], layers: _Layers
    ) -> DataFrame:
        """Read the given base buckets and apply the delta layers, keeping the latest version of each key."""
        paths = [
            self._side(bucket, side).uri
            for bucket, side in manifest.sides.items()
            if bucket in bucket_ids
        ]
        reader = self.spark.read.schema(self.schema)
        base_df = (
            reader.parquet(*paths)
            if paths
            else self.spark.range(0).to(self.schema).limit(0)
        )
        if not layers:
            return base_df
        broadcast = self._are_few([delta for delta, _ in layers])
        changes_df = union_with_label(
            "_version", {delta.version: delta_df for delta, delta_df in layers}
        )
        unchanged_df = filter_by_keys(
            base_df, changes_df.select(*self.keys), present=False, small=broadcast
        )
        if len(layers) > 1:
            latest_versions_df = changes_df.groupBy(*self.keys).agg(
                F.max("_version").alias("_version")
            )
            changes_df = filter_by_keys(
                changes_df, latest_versions_df, present=True, small=broadcast
            )
        return unchanged_df.unionByName(
            changes_df.filter("_stays").select(*self.schema.names)
        )

    def _are_few(self, deltas: list[_Delta]) -> bool:
        return fits_broadcast(
            self.spark.range(0), sum(delta.key_bytes for delta in deltas)
        )

    def _stored_layers(self, manifest: _Manifest) -> _Layers:
        reader = self.spark.read.schema(
            schemas.build_schema(self.schema, _stays=BooleanType())
        )
        return [
            (delta, reader.parquet(self._delta_folder(delta)))
            for delta in manifest.deltas
        ]

    def _replace_buckets(
        self, rows: DataFrame, manifest: _Manifest, bucket_ids: Collection[int]
    ) -> None:
        """Write each bucket to its inactive side and commit. Rebalancing splits large buckets across write tasks."""
        inactive_side = _in_buckets(
            [bucket for bucket, side in manifest.sides.items() if side == 0]
        ).cast("int")
        bucketed_df = rows.select(
            *self.schema.names, manifest.buckets.of(self.keys)
        ).withColumn("side", inactive_side)
        writer = bucketed_df.hint("rebalance", "bucket").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        existing_files = self._base_files()
        with balanced_partition_size(rows):
            writer.parquet(
                (self._location / "rows").uri,
                mode="overwrite",
                partitionBy=["side", "bucket"],
            )

        matches = (
            re.search(r"side=(\d)/bucket=(\d+)/[^/]*$", file)
            for file in self._base_files() - existing_files
        )
        sides = {
            bucket: side
            for bucket, side in manifest.sides.items()
            if bucket not in bucket_ids
        }
        sides |= {int(match[2]): int(match[1]) for match in matches}
        self._commit(
            manifest,
            sides=sides,
            base_bytes=sum(self._side(*kv).size() for kv in sides.items()),
            deltas=(),
        )

    def _base_files(self) -> set[str]:
        folder = self._location / "rows"
        return (
            set(self.spark.read.schema(self.schema).parquet(folder.uri).inputFiles())
            if folder.exists()
            else set()
        )

    def _manifest(self) -> _Manifest:
        """Load the newer of the two manifest files, ignoring any left incomplete by an interrupted write."""
        manifests = [_Manifest(self.buckets)]
        for file in map(self._manifest_file, (0, 1)):
            if file.exists():
                with suppress(json.JSONDecodeError):
                    manifests.append(_Manifest.from_json(file.read_text()))
        return max(manifests, key=lambda manifest: manifest.version)

    def _commit(self, manifest: _Manifest, **updates: object) -> None:
        next_manifest = replace(manifest, version=manifest.version + 1, **updates)
        self._manifest_file(next_manifest.version).write_text(
            json.dumps(asdict(next_manifest))
        )

    @property
    def _location(self) -> Location:
        return Location(self.spark, self.path)

    def _manifest_file(self, version: int) -> Location:
        return self._location / f"manifest-{version % 2}.json"

    def _side(self, bucket: int, side: int) -> Location:
        return self._location / f"rows/side={side}/bucket={bucket}"

    def _delta_folder(self, delta: _Delta) -> str:
        """Return the delta's path. Paths rotate through enough slots to retain deltas that a reader may still need."""
        return (self._location / f"deltas/{delta.version % (MAX_DELTAS + 2)}").uri


def _in_buckets(bucket_ids: Collection[int]) -> Column:
    return (
        expr(f"bucket IN ({', '.join(map(str, sorted(bucket_ids)))})")
        if bucket_ids
        else lit(False)
    )
