"""Arrival time series. Window functions run over daily or monthly aggregates, never over fact rows."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    lit,
    month,
    rank,
    unix_date,
    year,
)

from entrymart.analytics.counts import (
    arrival_month,
    count_arrivals_by,
    count_daily_arrivals,
)
from entrymart.functions.numbers import ratio

_BASELINE_DAYS = 28


def port_daily_trend(fact: DataFrame) -> DataFrame:
    """Return each port's daily arrivals with a moving average over seven calendar days and a running total."""
    day_window = _calendar_day_window("port_code")
    return count_daily_arrivals(fact, "port_code").withColumns(
        {
            "mean_7d": F.sum("arrivals").over(day_window.rangeBetween(-6, 0)) / 7,
            "running_total": F.sum("arrivals").over(day_window),
        }
    )


def surge_days(fact: DataFrame, factor: int = 2, min_arrivals: int = 5) -> DataFrame:
    """Find the days on which a state's arrivals exceed ``factor`` times its daily mean over the prior 28 days.

    A state is evaluated only once it has 28 days of history.
    """
    day_window = _calendar_day_window("us_state_code")
    with_baseline = count_daily_arrivals(fact, "us_state_code").withColumns(
        {
            "prior_28d": coalesce(
                F.sum("arrivals").over(day_window.rangeBetween(-_BASELINE_DAYS, -1)),
                lit(0),
            ),
            "days_known": datediff(
                "arrival_date", F.min("arrival_date").over(day_window)
            ),
        }
    )
    arrivals = col("arrivals")
    prior_total = col("prior_28d")
    return (
        with_baseline.filter(col("days_known") >= _BASELINE_DAYS)
        .filter(
            (arrivals >= min_arrivals)
            & (arrivals * _BASELINE_DAYS > prior_total * factor)
        )
        .withColumn("ratio", ratio(arrivals * _BASELINE_DAYS, prior_total))
        .drop("days_known")
    )


def origin_monthly_growth(fact: DataFrame) -> DataFrame:
    """Return each origin country's monthly arrivals, growth over the previous calendar month and monthly rank."""
    monthly_counts = count_arrivals_by(
        fact.filter("arrival_date IS NOT NULL"), "origin_country_code", arrival_month()
    )
    month_index = year("month_start") * 12 + month("month_start")
    prior_month_window = (
        Window.partitionBy("origin_country_code")
        .orderBy(month_index)
        .rangeBetween(-1, -1)
    )
    previous_arrivals = col("previous_arrivals")
    return (
        monthly_counts.withColumn(
            "previous_arrivals",
            coalesce(F.sum("arrivals").over(prior_month_window), lit(0)),
        )
        .withColumn(
            "growth", ratio(col("arrivals") - previous_arrivals, previous_arrivals)
        )
        .withColumn(
            "place",
            rank().over(Window.partitionBy("month_start").orderBy(desc("arrivals"))),
        )
    )


def _calendar_day_window(code: str) -> WindowSpec:
    """Return a window whose range frames are measured in calendar days, so missing days count as 0."""
    return Window.partitionBy(code).orderBy(unix_date("arrival_date"))
