"""Queries that train each model on a directory of input tables and apply it to held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from entrymart.learning.destination import backtest_destinations
from entrymart.learning.forecast import backtest_arrivals
from entrymart.learning.nowcast import nowcast_arrivals
from entrymart.learning.segments import season_segments
from entrymart.learning.stay_length import backtest_stay_lengths
from entrymart.plans.star import StarSchema
from entrymart.sources.inputs import ParquetFolderInputs


def stay_length_model(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2016, 11, 1)
) -> DataFrame:
    """Return the predicted and actual length of each held-out stay."""
    return backtest_stay_lengths(
        StarSchema.from_folder(spark, data_dir).fact, held_out_from
    )


def destination_state_model(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2016, 11, 1)
) -> DataFrame:
    """Predict the destination state for each record that is held out or has no known state."""
    star = StarSchema.from_folder(spark, data_dir)
    return backtest_destinations(star.inputs.records, star.dims, held_out_from)


def port_arrival_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2016, 12, 4),
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily arrivals per port, over four weeks by default."""
    fact = StarSchema.from_folder(spark, data_dir).fact_of("port_code", "arrival_date")
    return backtest_arrivals(fact, first_day, days)


def origin_season_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster origin countries into five market segments by arrival seasonality."""
    return season_segments(
        StarSchema.from_folder(spark, data_dir).fact_of(
            "origin_country_code", "arrival_date"
        )
    )


def arrivals_nowcast(
    spark: SparkSession, data_dir: str, report_date: date = date(2016, 12, 31)
) -> DataFrame:
    """Estimate the final visit count for each recent day, accounting for late-arriving records."""
    return nowcast_arrivals(ParquetFolderInputs(spark, data_dir).records, report_date)
