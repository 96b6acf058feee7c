"""Quarantine tables that hold rejected records and malformed lines for manual review."""

from pyspark.sql import DataFrame

from entrymart.operators.unions import union_with_label
from entrymart.plans.dimensions import CodeDimensions
from entrymart.plans.fact import rejected_records
from entrymart.sources.delimited import airport_format, city_format
from entrymart.storage.partitioned import store

REJECTS_TABLE = "fact_rejects"


def quarantine_records(
    records: DataFrame, dims: CodeDimensions, path: str
) -> DataFrame:
    """Overwrite the table at ``path`` with the staged records rejected from the fact table, and their reasons."""
    return store(rejected_records(records, dims), path)


def quarantine_lines(
    city_lines: DataFrame,
    airport_lines: DataFrame,
    path: str,
    city_separator: str = ";",
    airport_separator: str = ";",
) -> DataFrame:
    """Overwrite the table at ``path`` with the malformed source file lines, including their location and error."""
    malformed_lines = {
        "demographics": city_format(city_separator).faulty_lines(city_lines),
        "airports": airport_format(airport_separator).faulty_lines(airport_lines),
    }
    return store(union_with_label("source", malformed_lines), path)
