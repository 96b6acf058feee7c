"""Tests that row numbering, row replication and group aggregates are exact and distributed across partitions."""

from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, spark_partition_id

from entrymart.llm.rows import add_row_numbers, repeat_rows, with_group_values
from entrymart.storage.scratch import scratch
from tests.compare import assert_rows
from tests.samples import FIXED_PARTITION_OPTIONS, table

AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}


def test_adds_aggregates_to_skewed_group_across_partitions(spark, configure):
    configure(FIXED_PARTITION_OPTIONS)
    df = spark.range(0, 3200, 1, 16).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id, 1)) AS team"
    )
    aggregates = (count("*").alias("members"), F.max("id").alias("last"))
    with scratch(spark, "test") as folder:
        result_df = with_group_values(
            df, ["team"], *aggregates, folder=folder, having="members > 1"
        )
        assert_rows(
            result_df, [(0, row_id, 1600, 3198) for row_id in range(0, 3200, 2)]
        )
        assert (
            result_df.groupBy(spark_partition_id())
            .count()
            .filter("count > 500")
            .isEmpty()
        )


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure(AQE_DISABLED)
    names = [*sorted(map(str, range(500))), "é", None]
    df = table(
        spark, "serial string", [(name,) for name in reversed(names)]
    ).repartition(5)
    with scratch(spark, "test") as folder:
        assert_rows(
            add_row_numbers(df, asc_nulls_last("serial"), "place", folder),
            zip(names, range(len(names))),
        )
        assert add_row_numbers(df.limit(0), col("serial"), "place", folder).isEmpty()


def test_large_repeat_counts_are_spread_across_partitions(spark, configure):
    configure(AQE_DISABLED)
    expected = [("once", 1), ("one share", 10), ("just over", 11), ("hot", 2000)]
    df = table(
        spark, "row string, copies bigint", [*expected, ("never", 0), ("unknown", None)]
    )
    repeated_df = repeat_rows(df, "copies", at_once=10)
    assert repeated_df.columns == ["row"]
    assert_rows(repeated_df.groupBy("row").count(), expected)
    assert (
        repeated_df.groupBy(spark_partition_id())
        .count()
        .filter("count > 800")
        .isEmpty()
    )
