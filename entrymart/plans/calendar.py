"""A date dimension that gives all reports consistent definitions of weeks and fiscal years."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from entrymart.functions.dates import date_from_mmddyyyy

# The federal fiscal year begins in October and is named after the year in which it ends.
FIRST_FISCAL_MONTH = 10


def date_dimension(fact: DataFrame) -> DataFrame:
    """Build one row per distinct arrival, departure or admitted-until date in the fact table.

    The dates are not a contiguous range, which a single outlier could extend by thousands of years.
    Weeks and weekdays follow ISO 8601, with Monday as 1.
    """
    date_array = array(
        "arrival_date", "departure_date", date_from_mmddyyyy(col("entry_date"))
    )
    dates = fact.select(explode(date_array).alias("calendar_date")).dropna().distinct()
    return dates.selectExpr(
        "calendar_date",
        "year(calendar_date) AS year",
        "quarter(calendar_date) AS quarter",
        "month(calendar_date) AS month",
        "extract(YEAROFWEEK FROM calendar_date) AS iso_year",
        "weekofyear(calendar_date) AS iso_week",
        "weekday(calendar_date) + 1 AS iso_weekday",
        f"year(calendar_date) + int(month(calendar_date) >= {FIRST_FISCAL_MONTH}) AS fiscal_year",
    )
