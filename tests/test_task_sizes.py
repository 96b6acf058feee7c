"""Tests that jobs which buffer a task's rows in memory scale by task count rather than task size."""

from datetime import date
from math import nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from entrymart.analytics.stays import repeat_entries
from entrymart.operators.per_key import ROWS_PER_TASK_SETTING
from entrymart.plans.staging import stage_records
from tests.compare import assert_rows
from tests.samples import DEFAULT_RECORD, fact, records

TASK_ROWS = 50


@pytest.fixture
def stored(spark, configure, tmp_path):
    configure({ROWS_PER_TASK_SETTING: str(TASK_ROWS)})

    def round_trip_parquet(df):
        df.write.parquet(str(tmp_path / "rows"))
        return spark.read.parquet(str(tmp_path / "rows"))

    return round_trip_parquet


@pytest.fixture
def assert_small_tasks(capsys):
    def check_task_sizes(df):
        df.explain()
        assert "Aggregate" not in capsys.readouterr().out.split("Exchange")[-1]
        assert (
            df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
            <= 2 * TASK_ROWS
        )

    return check_task_sizes


@pytest.mark.parametrize("visits", [500, 2000])
def test_staging_limits_rows_per_task(spark, stored, assert_small_tasks, visits):
    edge_cases = [
        {"cicid": None},
        {"i94bir": nan},
        {"i94bir": 0.0},
        {"i94bir": -0.0},
        dict.fromkeys(DEFAULT_RECORD),
    ]
    records_df = records(
        spark, *({"cicid": cicid} for cicid in range(visits)), *edge_cases, *edge_cases
    )
    staged_df = stage_records(stored(records_df))
    assert_small_tasks(staged_df)
    assert staged_df.count() == visits + 3
    assert_rows(staged_df, stage_records(records_df))


@pytest.mark.parametrize("admissions", [250, 1000])
def test_repeat_entries_limits_rows_per_task(
    spark, stored, assert_small_tasks, admissions
):
    admission_numbers = range(1, admissions + 1)
    entries = [(1, "AAA"), (1, "BBB"), (3, "AAA"), (10, "AAA")]
    rows = [
        {
            "admission_number": number,
            "arrival_date": date(2016, 4, day),
            "port_code": port,
        }
        for number in admission_numbers
        for day, port in entries
    ]
    gaps_df = repeat_entries(stored(fact(spark, *rows)))
    assert_small_tasks(gaps_df)
    assert_rows(
        gaps_df,
        [
            (number, 3, date(2016, 4, 1), date(2016, 4, 10), 2, 7, 2)
            for number in admission_numbers
        ],
    )
