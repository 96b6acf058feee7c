"""End-to-end maintenance jobs. Each reads a directory of input tables and runs in a fresh workspace."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from entrymart.maintenance.airports import AirportTable, build_airport_history
from entrymart.maintenance.code_lists import apply_revision, diff_code_lists
from entrymart.maintenance.compaction import compact, get_partition_file_stats
from entrymart.maintenance.current_fact import CurrentFact, filed_date
from entrymart.maintenance.reload import (
    filed_since,
    record_full_load,
    reload_late_partitions,
    reload_month,
)
from entrymart.operators.unions import outer_join_by_key
from entrymart.plans.fact import build_fact
from entrymart.plans.staging import stage_records
from entrymart.plans.star import FACT_TABLE, StarSchema
from entrymart.quality.quarantine import REJECTS_TABLE, quarantine_records
from entrymart.schemas import FACT_PARTITIONS
from entrymart.sources.inputs import ParquetFolderInputs
from entrymart.storage.keyed import Buckets
from entrymart.storage.partitioned import FactTable
from entrymart.storage.scratch import scratch, create_workspace
from entrymart.warehouse.store import StarStore


def fact_month_reload(
    spark: SparkSession,
    data_dir: str,
    year: int = 2016,
    month: int = 6,
    first_load_before: str = "20160701",
) -> DataFrame:
    """Load records filed before a cutoff, reload one month from all records, and return per-partition counts."""
    star = StarSchema.from_folder(spark, data_dir)
    records = star.inputs.records
    table = FactTable(spark, create_workspace(spark, "reload").path(FACT_TABLE))
    table.overwrite(
        build_fact(
            stage_records(records.filter(col("dtadfile") < first_load_before)),
            star.dims,
        )
    )
    reload_month(table, records, star.dims, year, month)
    partitions = table.read().groupBy(*FACT_PARTITIONS)
    return partitions.agg(
        count("*").alias("row_count"), count("departure_date").alias("with_departure")
    )


def late_filing_reload(
    spark: SparkSession, data_dir: str, since: date = date(2017, 1, 1)
) -> DataFrame:
    """Load records filed before ``since``, reload partitions with later filings, and return a per-partition summary."""
    star = StarSchema.from_folder(spark, data_dir)
    records = star.inputs.records
    table = FactTable(spark, create_workspace(spark, "reload").path(FACT_TABLE))
    initial_records = records.filter(~filed_since(since))
    table.overwrite(build_fact(stage_records(initial_records), star.dims))
    record_full_load(table, initial_records, star.dims)
    reloaded = reload_late_partitions(table, records, star.dims, since).withColumn(
        "reloaded", lit(True)
    )
    row_counts = (
        table.read().groupBy(*FACT_PARTITIONS).agg(count("*").alias("row_count"))
    )
    return outer_join_by_key(FACT_PARTITIONS, row_counts, reloaded).fillna(False)


def fact_daily_upsert(
    spark: SparkSession, data_dir: str, day: date = date(2016, 12, 30)
) -> DataFrame:
    """Upsert the filings from before, on and after ``day``, and return the current fact table.

    The batch for ``day`` is applied twice to simulate a retry.
    """
    tables = ParquetFolderInputs(spark, data_dir)
    dims = StarSchema(tables).dims
    filing_date = filed_date()
    buckets = Buckets.suited_to(tables.records, in_runs=True)
    current_fact = CurrentFact(
        spark, create_workspace(spark, "upsert").path("current_fact"), buckets
    )
    for batch_filter in (
        filing_date.isNull() | (filing_date < day),
        filing_date == day,
        filing_date == day,
        filing_date > day,
    ):
        current_fact.merge(tables.records.filter(batch_filter), dims)
    return current_fact.read()


def airport_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the airport dimension, upsert the delivered files, and return the result with each row's outcome."""
    tables = ParquetFolderInputs(spark, data_dir)
    airports = AirportTable(
        spark,
        create_workspace(spark, "upsert").path("airports"),
        Buckets.suited_to(tables.airports),
    )
    airports.overwrite(StarSchema(tables).airports)
    airports.merge(tables.airport_file_lines)
    return airports.read()


def airport_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every airport version in the delivered files, with the range of files for which it was valid."""
    return build_airport_history(
        ParquetFolderInputs(spark, data_dir).airport_file_lines
    )


def codelist_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes added, removed or changed in the revised code list."""
    tables = ParquetFolderInputs(spark, data_dir)
    return diff_code_lists(tables.label_lines, tables.revised_label_lines)


def codelist_revision_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact and quarantine tables, apply the revised code list, and return records whose row count changed."""
    tables = ParquetFolderInputs(spark, data_dir)
    star = StarSchema(tables)
    store = StarStore(spark, create_workspace(spark, "revision").path("star"))
    store.write({**star.dims.tables, FACT_TABLE: star.fact})
    quarantine_records(tables.records, star.dims, store.path(REJECTS_TABLE))
    changed_records = apply_revision(store, tables.records, tables.revised_label_lines)
    return changed_records.select(
        "cicid", "i94res", "i94port", "i94mode", "rows_before", "rows_after", "outcome"
    )


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fact rows in three batches by day of month, compact the table, and return per-partition statistics."""
    table = FactTable(spark, create_workspace(spark, "compaction").path(FACT_TABLE))
    with scratch(spark, "fact") as scratch_dir:
        fact = scratch_dir.keep(StarSchema.from_folder(spark, data_dir).fact)
        day = zeroifnull(F.day("arrival_date"))
        for batch_filter in (day <= 10, day.between(11, 20), day > 20):
            table.append(fact.filter(batch_filter))
    files_before = compact(table).select(
        *FACT_PARTITIONS, col("files").alias("files_before")
    )
    files_after = get_partition_file_stats(table).select(
        *FACT_PARTITIONS, col("files").alias("files_after")
    )
    row_counts = table.read().groupBy(*FACT_PARTITIONS)
    row_counts = row_counts.agg(
        count("*").alias("row_count"), count_distinct("cicid").alias("visits")
    )
    return outer_join_by_key(FACT_PARTITIONS, row_counts, files_before, files_after)
