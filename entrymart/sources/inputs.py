"""Lazily loaded raw inputs for the star schema."""

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from entrymart import schemas
from entrymart.sources.delimited import DelimitedFormat, airport_format, city_format
from entrymart.sources.records import resolve_record_source
from entrymart.sources.text_lines import read_text_lines


class Inputs(Protocol):
    """Source DataFrames required to build the star schema."""

    records: DataFrame
    label_lines: DataFrame
    cities: DataFrame
    airports: DataFrame


@dataclass(frozen=True)
class InputLocations:
    """Input paths. The code list, cities and airports are read as text unless their path ends in '.parquet'."""

    records: str
    code_list: str
    cities: str
    airports: str
    raw_records: str | None = None
    raw_format: str = "sas7bdat"
    city_separator: str = ";"
    airport_separator: str = ";"

    def paths(self) -> list[str]:
        """Return all configured input paths."""
        return [
            path
            for path in (
                self.records,
                self.raw_records,
                self.code_list,
                self.cities,
                self.airports,
            )
            if path
        ]


@dataclass(frozen=True)
class DeliveredInputs:
    """Inputs read in their source formats, each from its own path."""

    spark: SparkSession
    locations: InputLocations

    @cached_property
    def records(self) -> DataFrame:
        locations = self.locations
        return resolve_record_source(
            self.spark, locations.records, locations.raw_records, locations.raw_format
        ).records

    @cached_property
    def label_lines(self) -> DataFrame:
        return read_code_list(self.spark, self.locations.code_list)

    @cached_property
    def cities(self) -> DataFrame:
        return self._read(
            self.locations.cities, city_format(self.locations.city_separator)
        )

    @cached_property
    def airports(self) -> DataFrame:
        return self._read(
            self.locations.airports, airport_format(self.locations.airport_separator)
        )

    def _read(self, path: str, file_format: DelimitedFormat) -> DataFrame:
        if _is_parquet(path):
            return self.spark.read.schema(file_format.schema).parquet(path)
        return file_format.read(self.spark, path)


@dataclass(frozen=True)
class ParquetFolderInputs:
    """Raw inputs stored as Parquet tables in one directory, with one row per text line or extract file."""

    spark: SparkSession
    folder: str

    @cached_property
    def records(self) -> DataFrame:
        return self._read("i94_records", schemas.RECORDS)

    @cached_property
    def label_lines(self) -> DataFrame:
        return self._read("label_lines", schemas.LABEL_LINES)

    @cached_property
    def revised_label_lines(self) -> DataFrame:
        return self._read("revised_label_lines", schemas.LABEL_LINES)

    @cached_property
    def cities(self) -> DataFrame:
        return self._read("city_demographics", schemas.CITIES)

    @cached_property
    def airports(self) -> DataFrame:
        return self._read("airport_codes", schemas.AIRPORTS)

    @cached_property
    def city_file_lines(self) -> DataFrame:
        return self._read("demographic_file_lines", schemas.FILE_LINES)

    @cached_property
    def airport_file_lines(self) -> DataFrame:
        return self._read("airport_file_lines", schemas.FILE_LINES)

    @cached_property
    def extract_files(self) -> DataFrame:
        return self._read("i94_extract_files", schemas.BINARY_FILES)

    def path(self, table: str) -> str:
        """Return the Parquet path of the given table."""
        return f"{self.folder}/{table}.parquet"

    def locations(self) -> InputLocations:
        """Return batch job input locations that point to this directory's tables."""
        return InputLocations(
            *map(
                self.path,
                ("i94_records", "label_lines", "city_demographics", "airport_codes"),
            )
        )

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a code list as numbered lines from a single text file or a Parquet table of lines."""
    if _is_parquet(path):
        return spark.read.schema(schemas.LABEL_LINES).parquet(path)
    lines_df = read_text_lines(
        spark, path, line_end="\n"
    )  # Treat carriage returns as whitespace, not line endings
    if len(lines_df.inputFiles()) > 1:
        raise ValueError(f"A code list is one file, but {path} holds several")
    return lines_df.select(*schemas.LABEL_LINES.names)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
