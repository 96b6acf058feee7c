"""Batch jobs that read a directory of input tables, write to a new workspace and return a report on the output."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from entrymart.plans.fact import widen_fact
from entrymart.plans.star import FACT_TABLE, TABLE_KEYS, StarSchema
from entrymart.quality.profiles import profile_tables
from entrymart.schemas import FACT_PARTITIONS
from entrymart.settings import Settings, WarehouseSettings
from entrymart.sources.inputs import ParquetFolderInputs
from entrymart.storage.partitioned import FactTable, store
from entrymart.storage.scratch import create_workspace
from entrymart.warehouse.build import build_star_schema
from entrymart.warehouse.conform import ConformedStar
from entrymart.warehouse.daily import run_day
from entrymart.warehouse.refresh import load_all, load_report, publish
from entrymart.warehouse.targets import open_warehouse


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and write the star schema; return row, key and null counts for each table."""
    settings = _scratch_settings(spark, data_dir)
    build_star_schema(spark, settings.inputs, settings.star)
    return profile_tables({name: spark.table(name) for name in TABLE_KEYS})


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, run an initial warehouse load and then a full refresh; return the table sizes."""
    settings = _scratch_settings(spark, data_dir)
    published = publish(
        build_star_schema(spark, settings.inputs, settings.star), settings.published
    )
    warehouse = open_warehouse(spark, settings.warehouse)
    load_all(published, warehouse)
    load_all(published, warehouse)
    return load_report(warehouse)


def warehouse_schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the star schema conformed to the warehouse's types, width and keys; return a column report."""
    settings = _scratch_settings(spark, data_dir)
    conformed = ConformedStar(spark, create_workspace(spark, "conformed").location.uri)
    conformed.write(build_star_schema(spark, settings.inputs, settings.star))
    return conformed.column_report()


def daily_run_restart(
    spark: SparkSession, data_dir: str, stop_after_steps: int = 5
) -> DataFrame:
    """Interrupt a daily run mid-load and restart it; return monthly statistics for the loaded fact table."""
    settings = _scratch_settings(spark, data_dir)
    run_date = date.today()
    run_day(spark, settings, run_date, max_steps=stop_after_steps)
    run_day(spark, settings, run_date)
    fact_df = open_warehouse(spark, settings.warehouse).read("tbl_i94_data")
    return fact_df.groupBy("entry_year", "entry_month").agg(
        count("*").alias("row_count"),
        count_distinct("cicid").alias("visits"),
        count_distinct("port_code").alias("ports"),
        F.max("arrival_date").alias("last_arrival"),
    )


def fact_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by year, month and port; read it back and return per-partition statistics."""
    table = FactTable(spark, create_workspace(spark, "fact").path(FACT_TABLE))
    table.overwrite(StarSchema.from_folder(spark, data_dir).fact)
    partitions = table.read().groupBy(*FACT_PARTITIONS)
    return partitions.agg(
        count("*").alias("row_count"),
        F.min("cicid").alias("min_cicid"),
        F.max("cicid").alias("max_cicid"),
    )


def fact_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a denormalized fact table that includes the dimension label for each code."""
    star = StarSchema.from_folder(spark, data_dir)
    return store(
        widen_fact(star.fact, star.dims),
        create_workspace(spark, "export").path("fact_wide"),
    )


def _scratch_settings(spark: SparkSession, data_dir: str) -> Settings:
    workspace = create_workspace(spark, "warehouse")
    return Settings(
        inputs=ParquetFolderInputs(spark, data_dir).locations(),
        star=workspace.path("star"),
        published=workspace.path("published"),
        runs=workspace.path("runs"),
        warehouse=WarehouseSettings(
            f"immigration_{uuid.uuid4().hex}", workspace.path("database")
        ),
        retry_delay_seconds=1.0,
    )
