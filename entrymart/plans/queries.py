"""Queries that build each star schema table from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from entrymart.plans.calendar import date_dimension
from entrymart.plans.demographics import city_demographics_with_port_counts
from entrymart.plans.dimensions import (
    COUNTRY,
    MODE,
    PORT,
    STATE,
    VISA,
    build_code_dimension,
)
from entrymart.plans.staging import stage_cities, stage_records
from entrymart.plans.star import StarSchema
from entrymart.schemas import RECORDS
from entrymart.sources.codelist import parse_code_list
from entrymart.sources.inputs import ParquetFolderInputs
from entrymart.sources.sas7bdat import decode_sas7bdat


def codelist_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the entries of the five lists in the code-list file."""
    return parse_code_list(ParquetFolderInputs(spark, data_dir).label_lines)


def dim_travel_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the travel mode dimension."""
    return build_code_dimension(ParquetFolderInputs(spark, data_dir).label_lines, MODE)


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state dimension, excluding the catch-all code."""
    return build_code_dimension(ParquetFolderInputs(spark, data_dir).label_lines, STATE)


def dim_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visa category dimension."""
    return build_code_dimension(ParquetFolderInputs(spark, data_dir).label_lines, VISA)


def dim_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the port dimension from entries that have both a city and a state."""
    return build_code_dimension(ParquetFolderInputs(spark, data_dir).label_lines, PORT)


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension, replacing placeholder names with 'NA'."""
    return build_code_dimension(
        ParquetFolderInputs(spark, data_dir).label_lines, COUNTRY
    )


def stage_immigration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cleaned immigration records, dropping duplicate and empty rows."""
    return StarSchema.from_folder(spark, data_dir).staged


def sas_binary_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all SAS7BDAT extracts and stage them like the Parquet records, deduplicating across files."""
    return stage_records(
        decode_sas7bdat(ParquetFolderInputs(spark, data_dir).extract_files, RECORDS)
    )


def stage_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the city demographics, dropping duplicate and empty rows."""
    return stage_cities(ParquetFolderInputs(spark, data_dir).cities)


def dim_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport dimension, including state, latitude and longitude."""
    return StarSchema.from_folder(spark, data_dir).airports


def fact_immigration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from staged records that match the country, port, state, visa and mode dimensions."""
    return StarSchema.from_folder(spark, data_dir).fact


def dim_city_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city demographics dimension, with summed population metrics for each port's city."""
    return StarSchema.from_folder(spark, data_dir).city_demographics


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the dates in the fact table, including week, quarter and fiscal year."""
    return date_dimension(StarSchema.from_folder(spark, data_dir).fact_with_copies)


def city_demographics_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city with its demographics and port count."""
    star = StarSchema.from_folder(spark, data_dir)
    return city_demographics_with_port_counts(star.inputs.cities, star.dims)
