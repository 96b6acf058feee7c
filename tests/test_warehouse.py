"""Tests for the batch job on raw input files: build, publish, load, retries and restarts."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from entrymart.plans.star import TABLE_KEYS
from entrymart.quality.gate import QualityError
from entrymart.settings import Settings, WarehouseSettings
from entrymart.sources.inputs import DeliveredInputs
from entrymart.storage.files import Location
from entrymart.warehouse import daily
from entrymart.warehouse.build import build_star_schema
from entrymart.warehouse.lease import RunInProgress, RunLease
from entrymart.warehouse.refresh import TARGET_TABLES, publish
from entrymart.warehouse.store import StarStore
from entrymart.warehouse.targets import open_warehouse
from tests.compare import assert_rows, data_files
from tests.samples import fact

DAY = date(2017, 1, 2)
LOADS = [f"load_{target}" for target in TARGET_TABLES]


@pytest.fixture
def settings(settings_file):
    return Settings.from_file(settings_file)


@pytest.fixture
def steps(monkeypatch):
    """Mock the steps of the daily run to test its control flow."""
    mock_steps = Mock()
    for name in ("build_star_schema", "publish", "load_table"):
        monkeypatch.setattr(daily, name, getattr(mock_steps, name))
    return mock_steps


def test_build_registers_sql_tables_and_preserves_them_on_quality_failure(
    spark, settings
):
    build_star_schema(spark, settings.inputs, settings.star)
    join_query = "SELECT cicid, total_population FROM fact_immigration JOIN dim_city_demographics USING (port_code)"
    assert_rows(spark.sql(join_query), [(1, 100)])
    assert spark.table("stage_immigration").count() == 3

    files_before = data_files(settings.star)
    Path(settings.inputs.airports).write_text("only a header\n")
    with pytest.raises(QualityError, match=r"non_empty\(dim_airport\)"):
        build_star_schema(spark, settings.inputs, settings.star)
    assert (
        set().union(*(data_files(f"{settings.star}/{name}") for name in TABLE_KEYS))
        == files_before
    )
    assert_rows(spark.sql(join_query), [(1, 100)])


def test_build_scans_records_once(spark, settings):
    records_df = spark.read.parquet(settings.inputs.records)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    with patch.object(
        DeliveredInputs, "records", records_df.mapInArrow(count_rows, records_df.schema)
    ):
        build_star_schema(spark, settings.inputs, settings.star)
    assert rows_scanned.value == records_df.count()


def test_jobs_reject_output_paths_that_overwrite_inputs(spark, settings):
    with pytest.raises(ValueError, match="would replace it"):
        build_star_schema(
            spark,
            replace(settings.inputs, airports=f"{settings.star}/dim_airport/a.csv"),
            settings.star,
        )
    with pytest.raises(ValueError, match="would replace it"):
        publish(StarStore(spark, settings.star), f"file:{settings.star}/")


def test_interrupted_run_resumes_after_last_completed_step(spark, settings):
    assert daily.run_day(spark, settings, DAY, max_steps=4) == [
        "build",
        "publish",
        *LOADS[:2],
    ]
    files_before = data_files(Path(settings.star).parent)
    assert daily.run_day(spark, settings, DAY) == LOADS[2:]
    assert files_before < data_files(Path(settings.star).parent)
    assert daily.run_day(spark, settings, DAY) == []

    warehouse = open_warehouse(spark, settings.warehouse)
    store = StarStore(spark, settings.star)
    for target, source in TARGET_TABLES.items():
        assert_rows(
            warehouse.read(target).select(store.read(source).columns),
            store.read(source),
        )


def test_failed_step_is_retried_three_times(spark, settings, steps):
    steps.publish.side_effect = [OSError] * 7 + [None]
    with pytest.raises(OSError):
        daily.run_day(spark, settings, DAY)
    assert (steps.publish.call_count, steps.load_table.call_count) == (4, 0)
    assert daily.run_day(spark, settings, DAY) == ["publish", *LOADS]
    assert steps.build_star_schema.call_count == 1


def test_failed_load_does_not_block_other_loads(spark, settings, steps):
    steps.load_table.side_effect = lambda _, __, target: 1 / (
        target != "tbl_ports_data"
    )
    with pytest.raises(ZeroDivisionError):
        daily.run_day(spark, settings, DAY)
    steps.load_table.side_effect = None
    assert daily.run_day(spark, settings, DAY) == ["load_tbl_ports_data"]
    assert len(daily.run_day(spark, settings, date(2017, 1, 3))) == 10


def test_lease_prevents_concurrent_runs(spark, settings, steps):
    with RunLease(Location(spark, settings.runs) / "lease"), pytest.raises(
        RunInProgress
    ):
        daily.run_day(spark, settings, DAY)
    assert not steps.mock_calls
    assert daily.run_day(spark, settings, DAY)


def test_lease_expires_without_heartbeat(spark, tmp_path):
    lease_dir = Location(spark, str(tmp_path))
    with RunLease(lease_dir) as stale_lease:
        os.utime(tmp_path / "00000001", (0, 0))
        with RunLease(lease_dir) as new_lease:
            new_lease.confirm()
            with pytest.raises(RunInProgress, match="expired"):
                stale_lease.confirm()


def test_load_replaces_all_existing_rows(spark, configure, settings):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    warehouse = open_warehouse(spark, settings.warehouse)
    fact_df = fact(spark, {}, {}, {"entry_year": None})
    warehouse.replace("tbl_i94_data", fact(spark, {"entry_month": 12}))
    warehouse.replace("tbl_i94_data", fact_df)
    assert_rows(warehouse.read("tbl_i94_data").select(fact_df.columns), fact_df)


def test_load_reuses_location_of_table_missing_from_catalog(spark, settings):
    open_warehouse(spark, settings.warehouse).replace(
        "tbl_i94_data", fact(spark, {"entry_month": 12})
    )
    # Simulate a new process without a metastore: the table directories exist, but the catalog is empty.
    new_warehouse = open_warehouse(
        spark,
        replace(settings.warehouse, database=f"{settings.warehouse.database}_later"),
    )
    new_warehouse.replace("tbl_i94_data", fact(spark, {}))
    assert_rows(
        spark.read.parquet(f"{settings.warehouse.location}/tbl_i94_data").select(
            "entry_month"
        ),
        [(4,)],
    )


def test_jdbc_load_truncates_and_reads_credentials_from_session_config(
    spark, configure
):
    # The URL and password are dummy values; no database connection is made.
    configure({"spark.entrymart.jdbc.password": "made-up"})
    warehouse = open_warehouse(
        spark, WarehouseSettings("mart", jdbc_url="jdbc:postgresql://db.example.org/x")
    )
    with patch.object(DataFrameWriter, "jdbc") as mock_write:
        warehouse.replace("tbl_visa_data", spark.range(1))
    assert mock_write.call_args.args == (
        "jdbc:postgresql://db.example.org/x",
        "mart.tbl_visa_data",
    )
    assert mock_write.call_args.kwargs["mode"] == "overwrite"
    assert (
        mock_write.call_args.kwargs["properties"].items()
        >= {"truncate": "true", "password": "made-up"}.items()
    )
    assert "made-up" not in repr(warehouse)


def test_fact_table_uses_partitioned_jdbc_read(spark):
    # The URL is a dummy value; no database connection is made.
    warehouse = open_warehouse(
        spark, WarehouseSettings("mart", jdbc_url="jdbc:postgresql://db.example.org/x")
    )
    with patch.object(
        DataFrameReader, "jdbc", return_value=fact(spark, {})
    ) as mock_read:
        warehouse.read("tbl_i94_data")
    assert (
        mock_read.call_args.kwargs.items()
        >= {"column": "entry_month", "numPartitions": 12}.items()
    )
