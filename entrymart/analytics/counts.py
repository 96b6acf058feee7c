"""Helpers that pre-aggregate fact rows to counts per code or day, the first step of most reports.

Name lookups, shares, ranks and trends are computed on these aggregates, whose cardinality is
bounded by the number of codes and dates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, trunc

PERIOD_COLUMNS = ("entry_year", "entry_month")
STAY_DATE_COLUMNS = ("arrival_date", "departure_date")


def count_arrivals_by(fact: DataFrame, *keys: str | Column) -> DataFrame:
    """Count fact rows grouped by ``keys``, as ``arrivals``."""
    return fact.groupBy(*keys).agg(count("*").alias("arrivals"))


def count_daily_arrivals(fact: DataFrame, *keys: str) -> DataFrame:
    """Count arrivals by ``keys`` and ``arrival_date``, excluding rows with a null arrival date."""
    return count_arrivals_by(
        fact.filter("arrival_date IS NOT NULL"), *keys, "arrival_date"
    )


def filter_known_period(fact: DataFrame) -> DataFrame:
    """Return the fact rows with a non-null entry year and month."""
    return fact.filter("entry_year IS NOT NULL AND entry_month IS NOT NULL")


def arrival_month() -> Column:
    """Truncate ``arrival_date`` to the first day of its month, as ``month_start``."""
    return trunc("arrival_date", "month").alias("month_start")
