"""Tests that multi-step jobs can recompute any intermediate data lost with an executor."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from entrymart.definitions import definition
from entrymart.queries import named_queries
from entrymart.storage.scratch import ScratchFolder
from tests.compare import assert_matches_sql
from tests.faults import simulate_executor_loss


@pytest.mark.parametrize(
    "name", ["traveler_linkage", "nearest_large_airport", "flow_raking"]
)
def test_executor_loss_after_each_materialization_does_not_change_results(
    spark, dirty_folder, monkeypatch, name
):
    def with_executor_loss(func):
        def wrapper(*args, **kwargs):
            result = func(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return wrapper

    monkeypatch.setattr(ScratchFolder, "keep", with_executor_loss(ScratchFolder.keep))
    monkeypatch.setattr(
        DataFrame, "checkpoint", with_executor_loss(DataFrame.checkpoint)
    )
    assert_matches_sql(
        named_queries()[name](spark, dirty_folder), definition(name), dirty_folder
    )
