"""Test per-key operations on tables too large for default partitioning, simulated with a low rows-per-task limit."""

import re
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from entrymart.operators.joins import filter_by_keys
from entrymart.operators.latest import get_latest_with_ties
from entrymart.operators.per_key import ROWS_PER_TASK_SETTING, apply_per_key
from tests.compare import assert_rows
from tests.samples import LARGE_SCALE_OPTIONS, table

TASK_ROWS = 20


@pytest.fixture
def stored(spark, configure, tmp_path):
    configure({**LARGE_SCALE_OPTIONS, ROWS_PER_TASK_SETTING: str(TASK_ROWS)})

    def round_trip_parquet(df):
        df.write.parquet(path := str(tmp_path / uuid4().hex), compression="none")
        return spark.read.parquet(path)

    return round_trip_parquet


def _max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def _count_shuffled_rows(df):
    """Execute the DataFrame and return the total shuffle records written. Adaptive execution must be disabled."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


@pytest.mark.parametrize("frequent", ["7", "NULL"])
def test_hot_key_is_deduplicated_before_shuffle(spark, configure, stored, frequent):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = stored(
        spark.range(0, 3000, 1, 4).selectExpr(f"IF(id % 10 = 0, id, {frequent}) AS key")
    )
    distinct_df = apply_per_key(df, "key", lambda part_df: part_df.distinct())
    assert _count_shuffled_rows(distinct_df) == 300 + 4
    assert_rows(distinct_df, df.distinct())


def test_apply_per_key_skips_row_count_for_binary_sources(spark, stored):
    files_df = stored(spark.range(1000).selectExpr("binary(string(id)) AS content"))
    df = files_df.selectExpr("bigint(raise_error('decoded')) AS key")
    assert apply_per_key(df, "key", lambda part_df: part_df) is df


def test_distinct_latest_rows_require_one_shuffle(spark, stored, capsys):
    df = stored(spark.range(900).selectExpr("id div 3 AS key", "id % 3 div 2 AS day"))
    latest_df = get_latest_with_ties(df, "key", "day").distinct()
    latest_df.explain()
    assert re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out) == [
        "key"
    ]
    assert_rows(latest_df, [(key, 1) for key in range(300)])
    assert _max_partition_rows(latest_df) <= TASK_ROWS


def test_latest_rows_of_large_table_keep_ties_null_days_and_null_keys(spark, stored):
    retained_rows = [
        (1, 5, "a"),
        (1, 5, "b"),
        (2, -1, None),
        (3, None, "f"),
        (3, None, "f"),
        (None, 1, "x"),
        (None, 2, "y"),
    ]
    older_rows = [(1, 4, "c"), (2, None, "d")]
    hot_key_latest, hot_key_older = (
        [(4, day, f"version {version}") for version in range(100)] for day in (9, None)
    )
    df = stored(
        table(
            spark,
            "key int, day int, value string",
            [*retained_rows, *older_rows, *hot_key_latest, *hot_key_older],
        )
    )
    assert_rows(
        get_latest_with_ties(df, "key", "day"), [*retained_rows, *hot_key_latest]
    )


@pytest.mark.parametrize("present", [True, False])
def test_filter_by_large_key_set_avoids_shuffling_unmatched_rows(
    spark, configure, present
):
    configure({**LARGE_SCALE_OPTIONS, "spark.sql.adaptive.enabled": "false"})
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 100).selectExpr("int(id) AS id")
    filtered_df = filter_by_keys(df, keys_df, present=present, small=False)
    assert _count_shuffled_rows(filtered_df) <= 4 * 50
    assert_rows(
        filtered_df, [(key,) for key in range(5000) if (key % 100 == 0) == present]
    )
