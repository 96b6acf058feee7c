"""Reload fact table partitions to pick up late-arriving records."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from entrymart import schemas
from entrymart.functions.numbers import whole_part
from entrymart.functions.rows import any_of
from entrymart.maintenance.current_fact import filed_date
from entrymart.operators.joins import filter_by_keys, fits_broadcast
from entrymart.operators.unions import outer_join_by_key
from entrymart.plans.dimensions import CodeDimensions
from entrymart.plans.fact import accepted_records, build_fact, with_partition_columns
from entrymart.plans.staging import stage_records
from entrymart.schemas import FACT_PARTITIONS
from entrymart.storage.partitioned import FactTable, PartitionedTable
from entrymart.storage.scratch import checkpoint_dataframe

_LEDGER_SCHEMA = schemas.build_schema(
    StructType([schemas.FACT[name] for name in FACT_PARTITIONS]), loaded=schemas.BIGINT
)


def reload_month(
    table: FactTable, records: DataFrame, dims: CodeDimensions, year: int, month: int
) -> None:
    """Rebuild one month's partition directory from raw records, without reading or writing the table's other months.

    Duplicate records share the same month, so staging that month alone produces the same rows as a full build.
    """
    if year < 1 or not 1 <= month <= 12:
        raise ValueError(f"There is no month {month} of year {year}")
    month_records = records.filter(
        _integer_part_in("i94yr", [year]) & _integer_part_in("i94mon", [month])
    )
    table.overwrite_branch(build_fact(stage_records(month_records), dims), year, month)


def filed_since(cutoff: date) -> Column:
    """Return whether a raw record has a valid filing date on or after ``cutoff``."""
    return (filed_date() >= cutoff).eqNullSafe(True)


def reload_late_partitions(
    table: FactTable, records: DataFrame, dims: CodeDimensions, since: date
) -> DataFrame:
    """Update a fact table that already contains all filings before ``since``, and return the reloaded partitions.

    Only partitions with new records are restaged and rewritten. This is the daily incremental load for
    a fact table too large to rebuild, and it is idempotent.

    Records without a valid filing date cannot be identified as new by date. Since raw records are
    append-only, a ledger next to the table tracks each partition's undated record count as of its last
    load, and partitions whose count has changed are also reloaded. If there is no ledger, every
    partition with undated records is reloaded.
    """
    filing_stats = _count_filings_per_partition(records, dims)
    ledger = _ledger_table(table)
    loaded_counts = (
        ledger.read()
        if ledger.location.exists()
        else _to_ledger_rows(filing_stats).limit(0)
    )
    joined = outer_join_by_key(FACT_PARTITIONS, filing_stats, loaded_counts)
    is_stale = (col("last_filed") >= since) | (col("undated") != zeroifnull("loaded"))
    stale_partitions = checkpoint_dataframe(
        joined.filter(is_stale).select(*FACT_PARTITIONS)
    )

    table.overwrite_partitions(
        build_fact(stage_records(filter_to_partitions(records, stale_partitions)), dims)
    )
    ledger.overwrite(_to_ledger_rows(filing_stats))
    return stale_partitions


def record_full_load(
    table: FactTable, records: DataFrame, dims: CodeDimensions
) -> None:
    """Initialize the ledger after a full load of ``records``, so the first reload can skip unchanged partitions."""
    _ledger_table(table).overwrite(
        _to_ledger_rows(_count_filings_per_partition(records, dims))
    )


def filter_to_partitions(records: DataFrame, partitions: DataFrame) -> DataFrame:
    """Filter raw records to the given fact partitions, pushing the year and month predicates down to the scan."""
    years, months = partitions.select(
        *(
            collect_set(struct(name))[name] for name in ("entry_year", "entry_month")
        )  # The struct preserves nulls
    ).first()
    candidates = records.filter(
        _integer_part_in("i94yr", years) & _integer_part_in("i94mon", months)
    )
    matched = filter_by_keys(
        with_partition_columns(candidates),
        partitions,
        present=True,
        small=fits_broadcast(partitions),
    )
    return matched.select(*records.columns)


def _integer_part_in(column_name: str, values: Iterable[int | None]) -> Column:
    """Return whether the column's integer part is in ``values``.

    Uses range predicates where possible so that Parquet scans can skip row groups.
    """
    column = col(column_name)

    def build_predicate(value: int | None) -> Column:
        return (
            (column >= value) & (column < value + 1)
            if value and value > 0
            else whole_part(column).eqNullSafe(value)
        )

    return any_of([lit(False), *map(build_predicate, values)])


def _count_filings_per_partition(records: DataFrame, dims: CodeDimensions) -> DataFrame:
    filings = with_partition_columns(accepted_records(records, dims)).withColumn(
        "filed", filed_date()
    )
    aggregations = F.max("filed").alias("last_filed"), count_if(isnull("filed")).alias(
        "undated"
    )
    return checkpoint_dataframe(filings.groupBy(*FACT_PARTITIONS).agg(*aggregations))


def _ledger_table(table: FactTable) -> PartitionedTable:
    return PartitionedTable(
        table.spark, table.location.beside(".undated").uri, _LEDGER_SCHEMA
    )


def _to_ledger_rows(filing_stats: DataFrame) -> DataFrame:
    return filing_stats.selectExpr(*FACT_PARTITIONS, "undated AS loaded")
