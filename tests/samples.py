"""Builders for small synthetic test inputs. Rows are specified as overrides of a default row."""

from collections.abc import Iterable, Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entrymart import schemas
from entrymart.functions.dates import SAS_EPOCH
from entrymart.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING

# Force small inputs through the code paths for tables too large to broadcast.
LARGE_SCALE_OPTIONS = {
    BROADCAST_LIMIT_SETTING: "-1",
    ROWS_PER_SALT_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
FIXED_PARTITION_OPTIONS = {
    **LARGE_SCALE_OPTIONS,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}

CODE_LIST = """\
/* I94RES */
  101 = 'NORLAND'
  007 = 'SUDLAND'
  200 = 'OLD NAME'
  200 = 'NEW NAME' ;
/* I94PORT */
  'AAA' = 'ALDER, CA'
  'BBB' = 'BIRCH, NY'
  'XXX' = 'NOT REPORTED' ;
/* I94MODE */
  1 = 'Air'
  2 = 'Sea' ;
/* I94ADDR */
  'CA' = 'CALIFORNIA'
  'NY' = 'NEW YORK'
  '99' = 'All Other Codes' ;
/* I94VISA
  1 = Business
  2 = Pleasure
*/
"""


def day_count(year: int, month: int, day: int) -> float:
    """Return the date as days since the SAS epoch, the format used in raw records."""
    return float((date(year, month, day) - SAS_EPOCH).days)


DEFAULT_RECORD = {
    "cicid": 1,
    "i94yr": 2016.0,
    "i94mon": 4.0,
    "i94cit": 101.0,
    "i94res": 101.0,
    "i94port": "AAA",
    "arrdate": day_count(2016, 4, 1),
    "i94mode": 1.0,
    "i94addr": "CA",
    "i94bir": 30.0,
    "i94visa": 2.0,
    "dtadfile": "20160401",
    "biryear": 1986.0,
    "dtaddto": "09302016",
    "gender": "F",
}

DEFAULT_FACT_ROW = {
    "cicid": 1,
    "entry_year": 2016,
    "entry_month": 4,
    "origin_country_code": "101",
    "port_code": "AAA",
    "arrival_date": date(2016, 4, 1),
    "travel_mode_code": "1",
    "us_state_code": "CA",
    "visa_type_code": "2",
}


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def records(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create a DataFrame with one raw record per mapping of overrides to `DEFAULT_RECORD`."""
    return table(
        spark,
        schemas.RECORDS,
        ({**DEFAULT_RECORD, **override} for override in overrides),
    )


def fact(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create a DataFrame with one fact row per mapping of overrides to `DEFAULT_FACT_ROW`."""
    return table(
        spark,
        schemas.FACT,
        ({**DEFAULT_FACT_ROW, **override} for override in overrides),
    )


def numbered_lines(spark: SparkSession, text: str) -> DataFrame:
    """Split a code list into a DataFrame of numbered lines."""
    return table(spark, schemas.LABEL_LINES, enumerate(text.split("\n"), 1))


def delivery(spark: SparkSession, file_name: str, *lines: str) -> DataFrame:
    """Create a DataFrame of numbered source file lines, with a header line prepended."""
    indexed_lines = enumerate(["header", *lines], 1)
    return table(
        spark,
        schemas.FILE_LINES,
        ((file_name, line_number, line) for line_number, line in indexed_lines),
    )


def city_line(city: str, race: str = "Asian", total: object = 100) -> str:
    """Build a CSV line for a city demographics file."""
    return f"{city};California;35.5;40;60;{total};5;20;2.5;CA;{race};30"


def airport_line(ident: str, name: str = "Field", elevation: object = 12) -> str:
    """Build a CSV line for an airport file."""
    return f"{ident};heliport;{name};{elevation};NA;US;US-CA;Alder;;;;34.5, -118.25"
