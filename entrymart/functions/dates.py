"""Parsers for the three date formats used in the immigration records."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, date_add, floor, lit, when

from entrymart.functions.text import is_full_match

SAS_EPOCH = date(1960, 1, 1)


def date_from_day_count(days: Column) -> Column:
    """Convert a SAS date (``days`` since 1960-01-01) to a date, rounding fractional days down.

    Returns null for 0 (meaning unknown), NaN, infinity and dates outside the years 1 to 9999.
    """
    is_in_range = (days >= (date.min - SAS_EPOCH).days) & (
        days < (date.max - SAS_EPOCH).days + 1
    )
    return when(
        is_in_range & (days != 0), date_add(lit(SAS_EPOCH), floor(days).try_cast("int"))
    )


def date_from_yyyymmdd(text: Column) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` string as a date, or return null if invalid."""
    return _date_from_digits(text, year_at=1, month_at=5, day_at=7)


def date_from_mmddyyyy(text: Column) -> Column:
    """Parse an eight-digit ``MMddyyyy`` string as a date, or return null if invalid."""
    return _date_from_digits(text, year_at=5, month_at=1, day_at=3)


def _date_from_digits(text: Column, year_at: int, month_at: int, day_at: int) -> Column:
    # Casting an ISO string is independent of the time zone and the session's time parser policy.
    year = text.substr(year_at, 4)
    iso_date = concat_ws("-", year, text.substr(month_at, 2), text.substr(day_at, 2))
    return when(
        is_full_match(text, "[0-9]{8}") & (year != "0000"), iso_date.try_cast("date")
    )
