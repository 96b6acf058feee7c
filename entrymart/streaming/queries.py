"""Streaming jobs backfilled from a directory of input tables, stopping and restarting between deliveries."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from entrymart.plans.star import FACT_TABLE, StarSchema
from entrymart.sources.inputs import ParquetFolderInputs
from entrymart.storage.keyed import Buckets
from entrymart.storage.partitioned import FactTable
from entrymart.storage.scratch import create_workspace
from entrymart.streaming import live_tables
from entrymart.streaming.fact_ingest import FactIngest
from entrymart.streaming.replay import replay

# Aggregates by code and day stay small regardless of input volume.
_BUCKETS_FOR_COUNTS = Buckets(4)


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the partitioned fact table from a stream of record files."""
    star = StarSchema.from_folder(spark, data_dir)
    workspace = create_workspace(spark, "stream")
    ingest = FactIngest(FactTable(spark, workspace.path(FACT_TABLE)), star.dims)
    replay(star.inputs.records, ingest.start, workspace.path("checkpoint"))
    return ingest.read()


def stream_port_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of visits per port and day."""
    return _backfill(
        ParquetFolderInputs(spark, data_dir).records, live_tables.PortDailyArrivals
    )


def stream_destination_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per destination state over sliding seven-day windows."""
    star = StarSchema.from_folder(spark, data_dir)
    return _backfill(
        star.inputs.records, partial(live_tables.DestinationWindows, dims=star.dims)
    )


def stream_open_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits that currently have no recorded departure."""
    records_df = ParquetFolderInputs(spark, data_dir).records
    return _backfill(
        records_df, live_tables.OpenStays, Buckets.suited_to(records_df, in_runs=True)
    )


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each lookup would reject per filing date."""
    star = StarSchema.from_folder(spark, data_dir)
    return _backfill(
        star.inputs.records, partial(live_tables.RejectMonitor, dims=star.dims)
    )


def stream_demographics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest demographics per city and race."""
    lines_df = ParquetFolderInputs(spark, data_dir).city_file_lines
    return _backfill(
        lines_df, live_tables.NewestCityFigures, Buckets.suited_to(lines_df)
    )


def _backfill(
    df: DataFrame,
    table_factory: Callable[..., live_tables.LiveTable],
    buckets: Buckets = _BUCKETS_FOR_COUNTS,
) -> DataFrame:
    workspace = create_workspace(df.sparkSession, "stream")
    table = table_factory(df.sparkSession, workspace.path("table"), buckets=buckets)
    replay(df.select(*table.reads), table.start, workspace.path("checkpoint"))
    return table.read()
