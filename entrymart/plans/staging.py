"""Staging transformations for immigration records, city demographics and airports.

Staging removes exact duplicate rows. ``distinct`` deduplicates within each task before shuffling
on all columns, so neither a high-volume port nor a heavily duplicated row causes skew.
This holds all of a task's rows in memory, so a large records table is first repartitioned by ``cicid``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from entrymart.functions.dates import date_from_day_count
from entrymart.functions.numbers import whole_part
from entrymart.functions.rows import has_any_value
from entrymart.functions.text import get_split_part
from entrymart.operators.per_key import apply_per_key

# Inclusive range of valid birth years for the 2016 records.
BIRTH_YEAR_RANGE = (1900, 2016)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop the rows that are null in every column."""
    return df.filter(has_any_value(df.columns))


def clean_records(records: DataFrame) -> DataFrame:
    """Convert day counts to dates and set out-of-range birth years to null, row by row."""
    birth_year = col("biryear")
    return records.withColumns(
        {
            "arrdate": date_from_day_count(col("arrdate")),
            "depdate": date_from_day_count(col("depdate")),
            "biryear": when(
                birth_year.between(*BIRTH_YEAR_RANGE), whole_part(birth_year)
            ),
        }
    )


def stage_records(records: DataFrame) -> DataFrame:
    """Clean the records and drop duplicate and all-null rows. All distinct versions of a visit are kept."""
    return apply_per_key(
        clean_records(records), "cicid", lambda df: drop_empty_rows(df).distinct()
    )


def stage_cities(cities: DataFrame) -> DataFrame:
    """Drop duplicate and all-null rows from the city demographics."""
    return drop_empty_rows(cities).distinct()


def clean_airports(airports: DataFrame) -> DataFrame:
    """Replace ``iso_region`` with its state code, and ``coordinates`` with latitude and longitude strings."""
    coordinates = col("coordinates")
    return airports.withColumns(
        {
            "state_code": get_split_part(col("iso_region"), "-", 1),
            "latitude": get_split_part(coordinates, ",", 0),
            "longitude": get_split_part(coordinates, ",", 1),
        }
    ).drop("iso_region", "coordinates")


def build_airport_dimension(airports: DataFrame) -> DataFrame:
    """Clean the airports and drop duplicate and all-null rows. Distinct rows sharing an ``ident`` are all kept."""
    return drop_empty_rows(clean_airports(airports)).distinct()
