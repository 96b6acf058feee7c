"""Airline and flight reports per port."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, ltrim, struct

from entrymart.analytics.counts import count_arrivals_by, count_daily_arrivals
from entrymart.operators.ranking import top_n_per_group


def airline_concentration(fact: DataFrame) -> DataFrame:
    """Return each port's airline count, top airline and its share, and Herfindahl-Hirschman index."""
    airline_counts = count_arrivals_by(
        fact.filter("airline != ''"), "port_code", "airline"
    )
    port_stats = airline_counts.groupBy("port_code").agg(
        F.sum("arrivals").alias("total"),
        count("*").alias("airlines"),
        F.min(struct(-col("arrivals"), "airline", "arrivals")).alias("top"),
        F.sum(F.pow("arrivals", 2)).alias("squares"),
    )
    return port_stats.selectExpr(
        "port_code",
        "total AS arrivals",
        "airlines",
        "top.airline AS top_airline",
        "top.arrivals / total AS top_share",
        "squares / pow(total, 2) AS concentration",
    )


def busiest_flights(fact: DataFrame, places: int = 5) -> DataFrame:
    """Return each port's top flights by arrivals, with each flight's earliest peak day.

    Leading zeros in flight numbers are ignored. Ties are broken by airline, then flight, compared as strings.
    """
    flight_key = ["port_code", "airline", "flight"]
    with_flight = fact.withColumn("flight", ltrim("flight_number", lit("0"))).filter(
        "airline != '' AND flight != ''"
    )
    flight_stats = (
        count_daily_arrivals(with_flight, *flight_key)
        .groupBy(*flight_key)
        .agg(
            F.sum("arrivals").alias("total"),
            count("*").alias("days_flown"),
            F.min(struct(-col("arrivals"), "arrival_date", "arrivals")).alias("peak"),
        )
    )
    return top_n_per_group(
        flight_stats, ["port_code"], [desc("total"), "airline", "flight"], places
    ).selectExpr(
        "port_code",
        "place",
        "airline",
        "flight",
        "total AS arrivals",
        "days_flown",
        "peak.arrival_date AS peak_date",
        "peak.arrivals AS peak_arrivals",
    )
