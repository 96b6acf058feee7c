"""Read immigration records from Parquet, falling back to the raw extracts."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from entrymart import schemas
from entrymart.sources.sas7bdat import read_sas7bdat
from entrymart.storage.files import Location

RAW_FORMATS = ("sas7bdat", "json", "csv", "orc")

log = logging.getLogger(__name__)


class RecordSource(NamedTuple):
    """Raw records and their source type: 'parquet' or 'raw'."""

    kind: str
    records: DataFrame


def resolve_record_source(
    spark: SparkSession,
    parquet_path: str,
    raw_path: str | None = None,
    raw_format: str = "sas7bdat",
) -> RecordSource:
    """Read the Parquet path if it exists, otherwise the raw extracts. Both may be on any supported file system.

    The result always conforms to the declared schema, even if a conversion from SAS stored the IDs as doubles.
    """
    if Location(spark, parquet_path).matches_anything():
        log.info("Reading the records from Parquet at %s", parquet_path)
        return RecordSource(
            "parquet",
            schemas.conform(spark.read.parquet(parquet_path), schemas.RECORDS),
        )
    if raw_path and Location(spark, raw_path).matches_anything():
        log.info(
            "Nothing at %s; reading the %s extracts at %s",
            parquet_path,
            raw_format,
            raw_path,
        )
        return RecordSource("raw", read_extracts(spark, raw_path, raw_format))
    raise FileNotFoundError(
        f"No immigration records: neither the Parquet location {parquet_path} "
        f"nor the raw extracts ({raw_path or 'not configured'}) exist"
    )


def read_extracts(spark: SparkSession, path: str, raw_format: str) -> DataFrame:
    """Read raw extracts with the record schema. Expects comma-separated CSV with a header and line-delimited JSON."""
    match raw_format:
        case "sas7bdat":
            return read_sas7bdat(spark, path, schemas.RECORDS)
        case "json":
            return spark.read.json(path, schema=schemas.RECORDS)
        case "csv":
            return spark.read.csv(path, schema=schemas.RECORDS, header=True, escape='"')
        case "orc":
            return schemas.conform(spark.read.orc(path), schemas.RECORDS)
    raise ValueError(
        f"Unknown raw format {raw_format!r}; choose one of {', '.join(RAW_FORMATS)}"
    )
