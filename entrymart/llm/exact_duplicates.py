"""Exact deduplication using Grace hash partitioning.

Records are bucketed by a hash of their text. A bucket that fits in memory is deduplicated with an
open-addressing hash table that compares full texts, so hash collisions are harmless. An oversized bucket
is split into slices that fit. Each slice collapses its duplicates to one record per text, and those records
are spilled to the shared folder and repartitioned with a different hash. Even a text with a billion copies
is therefore reduced level by level, and no task holds more than one slice of them at a time.
"""

import hashlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entrymart.llm.corpus import null_to_empty, shuffle_partition_count
from entrymart.llm.tasks import prepare_session
from entrymart.operators.joins import fits_broadcast, join_lookup
from entrymart.schemas import build_schema
from entrymart.session import file_bytes
from entrymart.storage.scratch import ScratchFolder, create_workspace

_MAX_FAN_OUT = 1 << 26
_BUCKETS_PER_TASK = 8
# Only the first level has to estimate the uncompressed text size. Buckets are sized to be half full.
_ASSUMED_COMPRESSION = 4
_RECORD_OVERHEAD_BYTES = 200
_MIN_RECORDS_PER_TASK = 256
_RESULT_SCHEMA = (
    "keep_id bigint, group_size bigint, kept boolean, text_sha256 string, leader bigint"
)


@dataclass(frozen=True)
class ExactDedupConfig:
    """``fold_case`` ignores ASCII case. ``bucket_bytes`` is roughly how much text a task holds in memory at once."""

    fold_case: bool = True
    bucket_bytes: int = 32 << 20


def find_exact_duplicates(
    documents: DataFrame, rules: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Exactly one row is kept per group of equal texts: the one with the largest id. Null ids sort lowest and
    ties are broken arbitrarily. Null text is treated as empty, and texts are compared in full regardless
    of length. Other columns are ignored, and empty input returns no rows.
    """
    *earlier_levels, resolved = _partition_and_deduplicate(
        _prepare_records(documents, lit(False)), rules, keep_texts=False
    )
    resolved = resolved.select(
        "origin", "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
    for level in reversed(earlier_levels):
        leader_results = resolved.selectExpr(
            "origin AS leader", "keep_id", "group_size", "kept AS leader_kept"
        )
        spilled = (
            level.where("spilled")
            .drop("keep_id", "group_size")
            .join(leader_results, "leader")
        )
        spilled = spilled.withColumn("kept", expr("kept AND leader_kept"))
        resolved = (
            level.where("NOT spilled")
            .select(*resolved.columns)
            .union(spilled.select(*resolved.columns))
        )
    return resolved.drop("origin")


def drop_exact_duplicates(
    documents: DataFrame, rules: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns, at the cost of one shuffle of the text."""
    other_columns = struct(documents["*"]).withField("text", lit(None).cast("string"))
    levels = _partition_and_deduplicate(
        _prepare_records(documents, other_columns), rules, keep_texts=True
    )
    deduplicated = reduce(
        DataFrame.union, (level.where("kept AND NOT spilled") for level in levels)
    )
    return deduplicated.select(
        col("carried").withField("text", col("text")).alias("row")
    ).select("row.*")


def _prepare_records(documents: DataFrame, payload: Column) -> DataFrame:
    """Build the initial records. Each represents ``copies`` rows; later, ``origin`` is its key in the prior level."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").cast("string").alias("text"),
        lit(1).cast("bigint").alias("copies"),
        lit(None).cast("array<bigint>").alias("origin"),
        payload.alias("carried"),
    )


def _partition_and_deduplicate(
    records: DataFrame, rules: ExactDedupConfig, keep_texts: bool
) -> list[DataFrame]:
    """Return each level's materialized result. ``spilled`` rows are resolved via their ``leader`` in the next level."""
    folder = create_workspace(records.sparkSession, "exact-duplicates")
    levels = []
    remaining_bytes = _ASSUMED_COMPRESSION * file_bytes(records)
    while remaining_bytes or not levels:
        num_tasks = shuffle_partition_count(records)
        fan_out = min(
            max(
                _BUCKETS_PER_TASK * num_tasks, 2 * remaining_bytes // rules.bucket_bytes
            ),
            _MAX_FAN_OUT,
        )
        bucketed = records.withColumn("bucket", _bucket_id(len(levels), fan_out, rules))
        oversized = _find_oversized_buckets(bucketed, num_tasks, rules, folder)
        levels.append(
            folder.keep(
                _deduplicate_slices(
                    _assign_slices(bucketed, oversized),
                    num_tasks,
                    rules.fold_case,
                    keep_texts,
                )
            )
        )

        leaders = levels[-1].where("spilled AND kept")
        records = leaders.selectExpr(
            "doc_id", "text", "group_size AS copies", "leader AS origin", "carried"
        )
        remaining_bytes = oversized.agg(F.sum("bytes")).first()[0]
    return levels


def _bucket_id(level: int, fan_out: int, rules: ExactDedupConfig) -> Column:
    # Unicode lowercasing merges more texts than ASCII-only lowercasing, but is safe for bucketing and much faster.
    content = lower(null_to_empty("text")) if rules.fold_case else null_to_empty("text")
    return pmod(xxhash64(lit(level), content), lit(fan_out))


def _find_oversized_buckets(
    bucketed: DataFrame, num_tasks: int, rules: ExactDedupConfig, folder: ScratchFolder
) -> DataFrame:
    """Return ``bytes`` and required ``slices`` for each bucket over the memory budget or per-task record count."""
    total_bytes = F.sum(octet_length(null_to_empty("text")) + _RECORD_OVERHEAD_BYTES)
    bucket_stats = folder.keep(
        bucketed.groupBy("bucket").agg(
            count("*").alias("records"), total_bytes.alias("bytes")
        )
    )
    records_per_task = max(
        _MIN_RECORDS_PER_TASK,
        (bucket_stats.agg(F.sum("records")).first()[0] or 0) // num_tasks,
    )
    # Each slice needs several records regardless of text size, or duplicates would never be compared.
    slices_expr = f"least(ceil(greatest(bytes / {rules.bucket_bytes}, records / {records_per_task})), records DIV 4) AS slices"
    return bucket_stats.selectExpr("bucket", "bytes", slices_expr).where("slices > 1")


def _assign_slices(bucketed: DataFrame, oversized: DataFrame) -> DataFrame:
    """Salt each record into a ``slice`` of its bucket and flag records in oversized buckets as ``spilled``."""
    joined = join_lookup(
        bucketed,
        oversized.drop("bytes"),
        ["bucket"],
        "left",
        small=fits_broadcast(oversized),
    )
    # Include the partition id so that rows with duplicate ids are also spread across slices.
    salt = xxhash64("doc_id", "origin", spark_partition_id())
    slice_columns = {
        "slice": pmod(salt, coalesce("slices", lit(1))),
        "spilled": col("slices").isNotNull(),
    }
    return joined.withColumns(slice_columns).drop("slices")


def _deduplicate_slices(
    sliced: DataFrame, num_tasks: int, fold_case: bool, keep_texts: bool
) -> DataFrame:
    """Deduplicate each slice. Slices go to tasks round-robin, since hash partitioning so few keys would cause skew."""
    partitioned = sliced.withColumn(
        "task", expr(f"int((bucket + slice) % {num_tasks})")
    ).repartitionById(num_tasks, "task")
    schema = build_schema(
        StructType.fromDDL(_RESULT_SCHEMA),
        **{field.name: field.dataType for field in partitioned.schema},
    )
    arrow_schema = to_arrow_schema(schema)

    def deduplicate(slice_table: pa.Table) -> pa.Table:
        return (
            _deduplicate_slice(slice_table, fold_case, keep_texts)
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    prepare_session(partitioned.sparkSession)
    result = partitioned.groupBy("task", "bucket", "slice").applyInArrow(
        deduplicate, schema
    )
    return result.withColumn("leader", array("bucket", "slice", "leader"))


def _deduplicate_slice(
    records: pa.Table, fold_case: bool, keep_texts: bool
) -> pa.Table:
    """Group equal texts within a slice. Only group leaders retain their text, and only if it is needed downstream."""
    records = records.sort_by([("doc_id", "descending")])
    contents = records["text"].fill_null("").cast(pa.large_binary()).to_pylist()
    if fold_case:
        contents = [content.lower() for content in contents]
    leaders = np.array(find_first_occurrences(contents))
    is_leader = leaders == np.arange(len(leaders))
    digests = {
        leader: hashlib.sha256(contents[leader]).hexdigest()
        for leader in leaders[is_leader].tolist()
    }
    needs_text = is_leader & (keep_texts or records["spilled"][0].as_py())
    result_columns = {
        "text": records["text"].take(pa.array(leaders, mask=~needs_text)),
        "keep_id": records["doc_id"].take(leaders),
        "group_size": np.bincount(leaders, records["copies"].to_numpy()).astype(
            np.int64
        )[leaders],
        "kept": is_leader,
        "text_sha256": [digests[leader] for leader in leaders.tolist()],
        "leader": leaders,
    }
    return pa.table(dict(zip(records.column_names, records.columns)) | result_columns)


def find_first_occurrences(contents: list[bytes]) -> list[int]:
    """Return the index of each value's first occurrence, using linear probing with a load factor of at most 0.5."""
    mask = (2 << len(contents).bit_length()) - 1
    slots, first_indices = [-1] * (mask + 1), []
    for index, content in enumerate(contents):
        slot = hash(content) & mask
        while slots[slot] >= 0 and contents[slots[slot]] != content:
            slot = (slot + 1) & mask
        if slots[slot] < 0:
            slots[slot] = index
        first_indices.append(slots[slot])
    return first_indices
