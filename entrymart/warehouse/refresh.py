"""Publish the stored star schema and run a full refresh of the warehouse from the published copy."""

from functools import partial

from pyspark.sql import DataFrame

from entrymart.operators.unions import union_with_label
from entrymart.plans.star import FACT_TABLE, TABLE_KEYS
from entrymart.session import run_concurrently
from entrymart.warehouse.store import StarStore
from entrymart.warehouse.targets import Warehouse

# Maps each warehouse table to its source table in the star schema.
TARGET_TABLES = {
    "tbl_i94_data": FACT_TABLE,
    "tbl_city_demographic_data": "dim_city_demographics",
    "tbl_country_data": "dim_country",
    "tbl_ports_data": "dim_port",
    "tbl_state_data": "dim_state",
    "tbl_travel_mode_data": "dim_travel_mode",
    "tbl_visa_data": "dim_visa",
    "tbl_airport_data": "dim_airport",
}


def publish(store: StarStore, prefix: str) -> StarStore:
    """Overwrite the copy of all eight tables under ``prefix``, which may be on a different storage system.

    Executors copy the rows in parallel without a shuffle, preserving the fact table's partition layout.
    """
    published = StarStore(store.spark, prefix)
    published.ensure_apart_from(map(store.path, TABLE_KEYS))
    published.write(store.tables(), clustered=True)
    return published


def load_table(published: StarStore, warehouse: Warehouse, target: str) -> None:
    """Overwrite one warehouse table with the published rows, including partition columns."""
    warehouse.replace(target, published.read(TARGET_TABLES[target]))


def load_all(published: StarStore, warehouse: Warehouse) -> None:
    """Load all eight tables concurrently."""
    run_concurrently(
        published.spark,
        [partial(load_table, published, warehouse, target) for target in TARGET_TABLES],
    )


def load_report(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct row count and column count of each warehouse table."""
    return union_with_label(
        "target_table",
        {target: _profile_table(warehouse.read(target)) for target in TARGET_TABLES},
    )


def _profile_table(df: DataFrame) -> DataFrame:
    row_counts_df = df.groupBy(*df.columns).count()
    return row_counts_df.selectExpr(
        "nvl(sum(count), 0) AS row_count",
        "count(*) AS distinct_rows",
        f"{len(df.columns)} AS column_count",
    )
