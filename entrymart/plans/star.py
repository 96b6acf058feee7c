"""The full star schema, defined as lazy query plans over the raw inputs."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from entrymart.plans.demographics import build_city_demographics_dimension
from entrymart.plans.dimensions import CodeDimensions
from entrymart.plans.fact import build_fact, build_fact_projection
from entrymart.plans.staging import (
    build_airport_dimension,
    clean_records,
    stage_cities,
    stage_records,
)
from entrymart.sources.inputs import Inputs, ParquetFolderInputs

FACT_TABLE = "fact_immigration"

# The documented key column of each of the eight tables.
TABLE_KEYS = {
    "dim_travel_mode": "mode_id",
    "dim_state": "state_code",
    "dim_visa": "visa_type_id",
    "dim_port": "port_code",
    "dim_country": "country_code",
    "dim_airport": "ident",
    "dim_city_demographics": "port_code",
    FACT_TABLE: "cicid",
}


@dataclass(frozen=True)
class StarSchema:
    """Seven dimension tables and the fact table. An input is opened only when a table needs it."""

    inputs: Inputs

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create the star schema from a directory of input tables."""
        return cls(ParquetFolderInputs(spark, data_dir))

    @cached_property
    def dims(self) -> CodeDimensions:
        return CodeDimensions.from_lines(self.inputs.label_lines)

    @cached_property
    def staged(self) -> DataFrame:
        """The cleaned records, with duplicate and all-null rows removed."""
        return stage_records(self.inputs.records)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact table, for jobs that write or return its rows. Records are deduplicated on all columns."""
        return build_fact(self.staged, self.dims)

    def fact_of(self, *columns: str) -> DataFrame:
        """Return the fact table projected to the given columns. Records are deduplicated by fingerprint."""
        return build_fact_projection(self.inputs.records, self.dims, *columns)

    @cached_property
    def fact_with_copies(self) -> DataFrame:
        """The fact table without the deduplication shuffle, for reports unaffected by duplicate rows."""
        return build_fact(clean_records(self.inputs.records), self.dims)

    @cached_property
    def airports(self) -> DataFrame:
        return build_airport_dimension(self.inputs.airports)

    @cached_property
    def city_demographics(self) -> DataFrame:
        return build_city_demographics_dimension(self.inputs.cities, self.dims)

    def dimensions(self) -> dict[str, DataFrame]:
        """Return the seven dimensions, keyed by table name."""
        return {
            **self.dims.tables,
            "dim_airport": self.airports,
            "dim_city_demographics": self.city_demographics,
        }

    def tables(self, fact: DataFrame | None = None) -> dict[str, DataFrame]:
        """Return all eight tables, keyed by name. If given, ``fact`` overrides the default fact table."""
        return {**self.dimensions(), FACT_TABLE: self.fact if fact is None else fact}

    def staged_tables(self) -> dict[str, DataFrame]:
        """Return the staged records and city demographics, keyed by table name."""
        return {
            "stage_immigration": self.staged,
            "stage_demographics": stage_cities(self.inputs.cities),
        }

    def register_views(self) -> None:
        """Register the staged and final tables as temporary views for ``spark.sql``."""
        register_views({**self.staged_tables(), **self.tables()})


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
