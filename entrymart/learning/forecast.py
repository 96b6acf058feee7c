"""Forecast daily arrivals per port.

A forecast is the port's weekly level multiplied by the weekday's share of weekly arrivals. The level is an
exponentially weighted mean of past weeks. High-volume ports have less relative noise, so recent weeks
dominate, while low-volume ports need a slower decay. Similarly, each port's weekday shares are
shrunk towards the global shares. All ports are fitted at once by aggregating daily counts.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from entrymart.analytics.counts import count_daily_arrivals
from entrymart.storage.scratch import checkpoint_dataframe

# Typical week-over-week relative change in a port's underlying level.
WEEKLY_DRIFT = 0.03

_MAX_DECAY = 0.85
_RECENT_WEEKS = 8
# Prior strength: the arrival count at which a port's weekday shares and the global shares have equal weight.
_PRIOR_ARRIVALS = 2000


def forecast_arrivals(
    daily_counts: DataFrame, first_day: date, days: int, drift: float = WEEKLY_DRIFT
) -> DataFrame:
    """Return a ``forecast`` per port and ``forecast_date``, fitted on `count_daily_arrivals` rows before ``first_day``."""
    days_ahead = datediff("arrival_date", lit(first_day))
    history = daily_counts.filter(days_ahead < 0).withColumns(
        {
            "weeks_back": floor((-days_ahead - 1) / 7),
            "weekday": pmod(days_ahead, lit(7)),
        }
    )
    weekday_totals = array(
        *(expr(f"sum(IF(weekday = {weekday}, arrivals, 0))") for weekday in range(7))
    )
    weekly_stats = struct(
        weekday_totals.alias("weekdays"),
        F.sum("arrivals").alias("total"),
        F.max("weeks_back").alias("age"),
    )
    port_stats = (
        history.withColumn("decay", _decay_factor(drift))
        .groupBy("port_code", "decay")
        .agg(
            weekly_stats.alias("own"),
            expr("sum(arrivals * pow(decay, weeks_back)) AS weighted"),
        )
    )
    horizon = port_stats.withColumns(
        {
            "common": history.agg(weekly_stats).scalar(),
            "ahead": explode(sequence(lit(0), lit(days - 1))),
        }
    )
    level = expr("weighted * (1 - decay) / (1 - pow(decay, common.age + 1))")
    weekday_share = expr(
        f"(own.weekdays[ahead % 7] + {_PRIOR_ARRIVALS} * (common.weekdays[ahead % 7] / common.total))"
        f" / (own.total + {_PRIOR_ARRIVALS})"
    )
    return horizon.select(
        "port_code",
        date_add(lit(first_day), "ahead").alias("forecast_date"),
        (level * weekday_share).alias("forecast"),
    )


def backtest_arrivals(fact: DataFrame, first_day: date, days: int = 28) -> DataFrame:
    """Join the output of `forecast_arrivals` with the ``actual`` arrivals for each day."""
    daily_counts = checkpoint_dataframe(
        count_daily_arrivals(
            fact.filter(col("arrival_date") < first_day + timedelta(days)), "port_code"
        )
    )
    actuals = daily_counts.withColumnRenamed("arrival_date", "forecast_date")
    return (
        forecast_arrivals(daily_counts, first_day, days)
        .join(actuals, ["port_code", "forecast_date"], "left")
        .select(
            "port_code",
            "forecast_date",
            zeroifnull("arrivals").alias("actual"),
            "forecast",
        )
    )


def _decay_factor(drift: float) -> Column:
    """Compute the weekly decay factor of a steady-state Kalman filter with a drifting level and Poisson counts."""
    recent_arrivals = F.sum(
        when(col("weeks_back") < _RECENT_WEEKS, col("arrivals"))
    ).over(Window.partitionBy("port_code"))
    signal_to_noise = greatest(recent_arrivals / _RECENT_WEEKS, lit(1)) * drift**2
    return least(
        1 + signal_to_noise / 2 - sqrt(signal_to_noise**2 / 4 + signal_to_noise),
        lit(_MAX_DECAY),
    )
