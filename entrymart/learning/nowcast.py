"""Nowcast recent daily arrivals, adjusting for records that have not been filed yet."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
)

from entrymart.functions.dates import date_from_yyyymmdd
from entrymart.functions.numbers import ratio
from entrymart.plans.staging import clean_records
from entrymart.storage.scratch import checkpoint_dataframe


def nowcast_arrivals(
    records: DataFrame, report_date: date, settled_after_days: int = 120
) -> DataFrame:
    """Return filed visits, completeness and expected visits per recent arrival date, as of ``report_date``.

    Each visit uses its earliest arrival and filing dates among the records filed by ``report_date``.
    Dates at least ``settled_after_days`` old are treated as complete. For a date that is n days old,
    ``completeness`` is the fraction of visits on those complete dates that were filed within n days.
    """
    filings = clean_records(records).withColumn(
        "filed", date_from_yyyymmdd(col("dtadfile"))
    )
    visits = (
        filings.filter(
            isnotnull("cicid")
            & (col("filed") <= report_date)
            & (col("arrdate") <= report_date)
        )
        .groupBy("cicid")
        .agg(F.min("arrdate").alias("arrival_date"), F.min("filed").alias("filed"))
    )
    filing_delay = least(
        greatest(datediff("filed", "arrival_date"), lit(0)), lit(settled_after_days)
    )
    counts = checkpoint_dataframe(
        visits.groupBy("arrival_date", filing_delay.alias("delay")).count()
    )
    counts = counts.withColumn("age", datediff(lit(report_date), "arrival_date"))

    delay_histogram = (
        counts.filter(col("age") >= settled_after_days)
        .groupBy("delay")
        .agg(F.sum("count").alias("visits"))
    )
    completeness_by_age = (
        delay_histogram.select(
            "visits", explode(sequence("delay", lit(settled_after_days))).alias("age")
        )
        .groupBy("age")
        .agg(F.sum("visits").alias("visits"))
        .select(
            "age",
            (col("visits") / delay_histogram.agg(F.sum("visits")).scalar()).alias(
                "completeness"
            ),
        )
    )
    recent_by_date = counts.filter(col("age") < settled_after_days).groupBy(
        "arrival_date", "age"
    )
    return (
        recent_by_date.agg(F.sum("count").alias("filed_visits"))
        .join(completeness_by_age, "age", "left")
        .select("arrival_date", "filed_visits", "completeness")
        .withColumn("expected_visits", ratio(col("filed_visits"), col("completeness")))
    )
