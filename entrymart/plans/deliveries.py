"""Ingest and stage data directly from semicolon-delimited source files."""

from pyspark.sql import DataFrame, SparkSession

from entrymart.plans.staging import build_airport_dimension, stage_cities
from entrymart.sources.delimited import airport_format, city_format
from entrymart.storage.partitioned import store


def ingest_city_files(
    spark: SparkSession, path: str, separator: str = ";"
) -> DataFrame:
    """Read all city files at ``path`` and return their distinct, non-empty rows."""
    return stage_cities(city_format(separator).read(spark, path))


def ingest_airport_files(
    spark: SparkSession, path: str, target: str, separator: str = ";"
) -> DataFrame:
    """Overwrite the airport dimension at ``target`` from all airport files at ``path``, and return its rows."""
    return store(
        build_airport_dimension(airport_format(separator).read(spark, path)), target
    )
