"""Reports comparing arrivals with the demographics of port cities and destination states."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, expr, inline, lower

from entrymart.analytics.counts import count_arrivals_by
from entrymart.functions.numbers import ratio
from entrymart.plans.demographics import (
    CITY_KEY,
    DEMOGRAPHIC_COLUMNS,
    aggregate_city_demographics,
    cities_with_key,
    filter_port_cities,
)
from entrymart.plans.dimensions import PORT, PORT_COUNTRY, STATE, CodeDimensions


def port_city_arrivals(
    fact: DataFrame, cities: DataFrame, dims: CodeDimensions
) -> DataFrame:
    """Count arrivals per port city and join its demographics, which are null if the city file has no match."""
    ports = dims.with_names(count_arrivals_by(fact, "port_code"), PORT).withColumn(
        "city_key", lower("city_name")
    )
    arrivals = ports.groupBy(*CITY_KEY).agg(F.sum("arrivals").alias("arrivals"))
    return arrivals.join(
        aggregate_city_demographics(filter_port_cities(cities, dims)), CITY_KEY, "left"
    )


def arrivals_per_resident(
    fact: DataFrame, cities: DataFrame, dims: CodeDimensions
) -> DataFrame:
    """Compute each port city's arrivals per 1,000 residents and its foreign-born population share."""
    population = col("total_population")
    return port_city_arrivals(fact, cities, dims).select(
        *CITY_KEY,
        "arrivals",
        population,
        "foreign_born",
        ratio(col("arrivals") * 1000, population).alias("per_1000_residents"),
        ratio(col("foreign_born"), population).alias("foreign_born_share"),
    )


def demographic_correlations(
    fact: DataFrame, cities: DataFrame, dims: CodeDimensions
) -> DataFrame:
    """Compute the Pearson correlation of port city arrivals with each demographic; null if either is constant."""
    metric_exprs = [f"""struct(
            '{metric}' AS figure,
            count({metric}) AS cities,
            try_divide(
                regr_sxy(arrivals, {metric}), sqrt(regr_sxx(arrivals, {metric}) * regr_syy(arrivals, {metric}))
            ) AS correlation
        )""" for metric in DEMOGRAPHIC_COLUMNS]
    correlations = port_city_arrivals(fact, cities, dims).agg(
        array(*map(expr, metric_exprs)).alias("figures")
    )
    return correlations.select(inline("figures"))


def state_visitor_load(
    fact: DataFrame, cities: DataFrame, airports: DataFrame, dims: CodeDimensions
) -> DataFrame:
    """Return each state's arrivals, city count, urban population and airport count.

    Each source is aggregated to one row per state first, so join fan-out cannot inflate the counts.
    """
    arrivals = count_arrivals_by(fact, col("us_state_code").alias("state_code"))
    city_stats = (
        aggregate_city_demographics(cities)
        .groupBy("state_code")
        .agg(
            count("*").alias("cities"),
            F.sum("total_population").alias("urban_population"),
        )
    )
    airport_counts = (
        airports.filter(col("country_code") == PORT_COUNTRY)
        .groupBy("state_code")
        .agg(count_distinct("ident").alias("airports"))
    )
    states = dims[STATE].select("state_code").distinct()
    for state_metrics in (arrivals, city_stats, airport_counts):
        states = states.join(state_metrics, "state_code", "left")
    return states.fillna(0, ["arrivals", "cities", "airports"]).withColumn(
        "per_1000_residents", ratio(col("arrivals") * 1000, col("urban_population"))
    )


def race_shares(cities: DataFrame) -> DataFrame:
    """Compute each race group's size and share of its city's population. Groups can overlap."""
    race_counts = (
        cities_with_key(cities)
        .groupBy(*CITY_KEY, "race")
        .agg(
            F.max("count").alias("people"),
            F.max("total_population").alias("population"),
        )
        .withColumn(
            "population", F.max("population").over(Window.partitionBy(*CITY_KEY))
        )
    )
    share = ratio(col("people"), col("population"))
    return race_counts.filter("race IS NOT NULL").select(
        *CITY_KEY, "race", "people", share.alias("share")
    )
