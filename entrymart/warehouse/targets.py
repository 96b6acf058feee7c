"""Target warehouses that the star schema can be loaded into."""

from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from entrymart.settings import WarehouseSettings
from entrymart.storage.files import Location

JDBC_OPTION_PREFIX = "spark.entrymart.jdbc."

_MONTH_COLUMNS = ["entry_year", "entry_month"]


class Warehouse(Protocol):
    """Interface for reading and overwriting warehouse tables by name."""

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, creating it if it does not exist."""

    def read(self, table: str) -> DataFrame:
        """Read a table as a DataFrame."""


class CatalogWarehouse:
    """Parquet tables in a Spark catalog database, partitioned by entry year and month where those columns exist.

    Without a metastore, table names are visible only to the current process. The data directories
    persist and are reused by later loads from other processes.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark, self.database = spark, database
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)" + (
            " LOCATION :location" if location else ""
        )
        spark.sql(
            statement,
            {
                "database": database,
                "location": location and Location(spark, location).qualified(),
            },
        )

    def replace(self, table: str, rows: DataFrame) -> None:
        qualified_name = f"{self.database}.{table}"
        if not self.spark.catalog.tableExists(qualified_name):
            self._create(table, rows.schema)
        # Use INSERT OVERWRITE instead of recreating the table to preserve its grants and properties.
        rows.select(*self.read(table).columns).write.insertInto(
            qualified_name, overwrite=True
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}")

    def _create(self, table: str, schema: StructType) -> None:
        has_month_columns = set(_MONTH_COLUMNS) < set(schema.names)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(_MONTH_COLUMNS)})" if has_month_columns else ""
        )
        table_path = (
            f"{self.spark.catalog.getDatabase(self.database).locationUri}/{table}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'static') {partition_clause} LOCATION :folder",
            {"name": f"{self.database}.{table}", "folder": table_path},
        )


@dataclass(frozen=True)
class JdbcWarehouse:
    """Tables in an external database schema, truncated and reloaded over a bounded number of JDBC connections."""

    spark: SparkSession
    url: str = field(repr=False)
    schema: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def replace(self, table: str, rows: DataFrame) -> None:
        options = {
            "truncate": "true",
            "numPartitions": "32",
            "batchsize": "10000",
            **self.options,
        }
        rows.write.jdbc(
            self.url, f"{self.schema}.{table}", mode="overwrite", properties=options
        )

    def read(self, table: str) -> DataFrame:
        """Read a table. The fact table is read in parallel, with one JDBC connection per month."""
        read_jdbc = partial(
            self.spark.read.jdbc,
            self.url,
            f"{self.schema}.{table}",
            properties=self.options,
        )
        df = read_jdbc()
        if "entry_month" in df.columns:
            return read_jdbc(
                column="entry_month", lowerBound=1, upperBound=13, numPartitions=12
            )
        return df


def open_warehouse(spark: SparkSession, settings: WarehouseSettings) -> Warehouse:
    """Return the warehouse configured in ``settings``.

    JDBC options such as ``user`` and ``password`` come from the session's ``spark.entrymart.jdbc.*``
    configuration, which keeps secrets out of the settings file and out of SQL text.
    """
    if not settings.jdbc_url:
        return CatalogWarehouse(spark, settings.database, settings.location)
    options = {
        key.removeprefix(JDBC_OPTION_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_OPTION_PREFIX)
    }
    return JdbcWarehouse(spark, settings.jdbc_url, settings.database, options)
