"""Helpers for reading the corpus tables, sizing their shuffles and range-partitioning them.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``pages`` has ``page_id``, ``url`` and ``html``.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    expr,
    get,
    lit,
    log2,
    percentile_approx,
    sequence,
    size,
    when,
)

from entrymart.session import file_bytes, estimate_partition_count, scoped_defaults


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` (as bigint) and ``text`` (nulls as empty strings) to avoid column name collisions."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )


def auto_shuffle_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily derive the shuffle partition count from the input file size, unless the session already sets it."""
    spark = df.sparkSession
    return scoped_defaults(
        spark,
        {
            "spark.sql.shuffle.partitions": estimate_partition_count(
                spark, file_bytes(df)
            )
        },
    )


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the partition count for shuffling ``df`` with its text: the session setting, or more for large inputs."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        estimate_partition_count(spark, file_bytes(df)),
    )


def compute_range_bounds(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return sorted upper bounds that split a bigint column into at most ``num_ranges`` ranges of similar row count.

    The last bound is the column's maximum. The list is empty if the column contains only nulls.
    """
    percentiles = expr(
        f"array({', '.join(f'{(i + 1) / num_ranges}D' for i in range(num_ranges))})"
    )
    bounds, max_value = df.agg(
        percentile_approx(column, percentiles, max(10_000, 4 * num_ranges)),
        F.max(column),
    ).first()
    return sorted({*bounds, max_value}) if bounds else []


def range_partition_id(column: str, bounds: list[int]) -> Column:
    """Return the zero-based index of the range containing each value. Nulls go to the first range."""
    bounds_array = expr(
        f"CAST(array({', '.join(f'{bound}L' for bound in bounds)}) AS array<bigint>)"
    )
    return count_below(bounds_array, col(column))


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, using binary search."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return aggregate(
        sequence(log2(size(sorted_array) + 1).cast("int"), lit(0)), lit(0), search_step
    )
