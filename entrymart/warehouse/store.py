"""Star schema storage: one Parquet directory per table under a common root."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from entrymart import schemas
from entrymart.plans.dimensions import LOOKUPS, CodeDimensions
from entrymart.plans.star import FACT_TABLE, TABLE_KEYS, register_views
from entrymart.session import run_concurrently
from entrymart.storage.files import Location
from entrymart.storage.partitioned import FactTable, PartitionedTable

TABLE_SCHEMAS = {
    **{
        lookup.table: schemas.build_schema(
            **dict.fromkeys(lookup.columns, schemas.TEXT)
        )
        for lookup in LOOKUPS
    },
    "dim_airport": schemas.AIRPORT_DIMENSION,
    "dim_city_demographics": schemas.CITY_DIMENSION,
    FACT_TABLE: schemas.FACT,
}


@dataclass(frozen=True)
class StarStore:
    """Reads and writes the star schema tables under ``root``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        """Return the directory path of a table."""
        return f"{self.root.rstrip('/')}/{table}"

    @property
    def fact(self) -> FactTable:
        return FactTable(self.spark, self.path(FACT_TABLE))

    def read(self, table: str) -> DataFrame:
        """Read one table. Filters on the fact table's year, month or port use partition pruning."""
        return self._table(table).read()

    def tables(self) -> dict[str, DataFrame]:
        """Return all eight tables, keyed by name."""
        return {name: self.read(name) for name in TABLE_KEYS}

    def dims(self) -> CodeDimensions:
        """Return the five code dimensions used for lookups."""
        return CodeDimensions.from_tables(
            {lookup.table: self.read(lookup.table) for lookup in LOOKUPS}
        )

    def register_views(self) -> None:
        """Register all eight tables as temporary views for ``spark.sql``."""
        register_views(self.tables())

    def ensure_apart_from(self, source_paths: Iterable[str]) -> None:
        """Raise ``ValueError`` if a source path is within a table directory, where a write would overwrite it."""
        table_dirs = tuple(
            Location(self.spark, self.path(table)).qualified() + "/"
            for table in TABLE_KEYS
        )
        for source in source_paths:
            if (Location(self.spark, source).qualified() + "/").startswith(table_dirs):
                raise ValueError(
                    f"{source} is read by this job, but writing to {self.root} would replace it"
                )

    def write(
        self,
        tables: Mapping[str, DataFrame],
        *,
        clustered: bool = False,
        check: Callable[[dict[str, DataFrame]], None] | None = None,
    ) -> None:
        """Stage the given tables concurrently, then commit them once all are written and have passed ``check``.

        Set ``clustered`` when the tables were read from another store and are therefore already clustered.
        """
        write_tasks = [
            partial(self._table(name).prepare, df, clustered=clustered)
            for name, df in tables.items()
        ]
        staged_tables = run_concurrently(self.spark, write_tasks)
        if check:
            check({name: table.read() for name, table in zip(tables, staged_tables)})
        for name in tables:
            self._table(name).switch()

    def _table(self, name: str) -> PartitionedTable:
        return (
            self.fact
            if name == FACT_TABLE
            else PartitionedTable(self.spark, self.path(name), TABLE_SCHEMAS[name])
        )
