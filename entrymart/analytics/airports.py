"""Airport location, port coverage and proximity reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    lower,
    when,
)

from entrymart.analytics.counts import count_arrivals_by
from entrymart.functions.numbers import PLAIN_DECIMAL_PATTERN, read_decimal
from entrymart.operators.nearest import find_nearest_other_site
from entrymart.plans.demographics import CITY_KEY, ports_with_city_key
from entrymart.plans.dimensions import PORT, PORT_COUNTRY, CodeDimensions

LARGE_AIRPORT_TYPE = "large_airport"


def airports_by_location(airports: DataFrame) -> DataFrame:
    """Count all airports, large airports and airports with an IATA code per continent, country and city."""
    location_cols = ["continent", "country_code", "state_code", "municipality"]
    level = (
        when(grouping("country_code") == 1, "continent")
        .when(grouping("municipality") == 1, "country")
        .otherwise("city")
    )
    counts = airports.groupingSets(
        [location_cols[:1], location_cols[:2], location_cols], *location_cols
    ).agg(
        level.alias("level"),
        count("*").alias("airports"),
        count_if(col("type") == LARGE_AIRPORT_TYPE).alias("large_airports"),
        count_if(col("iata_code") != "").alias("with_iata"),
    )
    return counts.select(
        "level", *location_cols, "airports", "large_airports", "with_iata"
    )


def port_coverage(
    fact: DataFrame, airports: DataFrame, dims: CodeDimensions
) -> DataFrame:
    """Return each port with its city's airport counts, the airport matching its code by IATA, and its arrivals.

    Airports are aggregated per city before the join to ports, which avoids a port-airport fan-out.
    """
    ports = ports_with_city_key(dims)
    domestic = airports.filter(
        isnotnull("ident") & (col("country_code") == PORT_COUNTRY)
    )
    domestic = domestic.withColumn("city_key", lower("municipality"))
    port_city_airports = dims.join(
        domestic, ports.select(*CITY_KEY), CITY_KEY, "left_semi"
    )
    airport_counts = (
        port_city_airports.groupBy(*CITY_KEY, "ident")
        .agg(bool_or(col("type") == LARGE_AIRPORT_TYPE).alias("large"))
        .groupBy(*CITY_KEY)
        .agg(count("*").alias("airports"), count_if("large").alias("large_airports"))
    )
    iata_lookup = port_city_airports.groupBy(
        *CITY_KEY, col("iata_code").alias("port_code")
    ).agg(F.min("ident").alias("code_match_ident"))
    return (
        ports.join(airport_counts, CITY_KEY, "left")
        .join(iata_lookup, [*CITY_KEY, "port_code"], "left")
        .join(count_arrivals_by(fact, "port_code"), "port_code", "left")
        .select(
            *PORT.columns, "airports", "large_airports", "code_match_ident", "arrivals"
        )
        .fillna(0)
    )


def nearest_large_airport(airports: DataFrame, radius_km: float = 250.0) -> DataFrame:
    """For each ident and position, find the nearest large airport with another ident within the radius, if any.

    Rows are dropped if the ident is null or the coordinates are not plain decimals in the valid range.
    """
    valid_airports = airports.withColumns(
        {
            "lat": read_decimal(col("latitude"), PLAIN_DECIMAL_PATTERN),
            "lon": read_decimal(col("longitude"), PLAIN_DECIMAL_PATTERN),
        }
    ).filter("ident IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180")
    query_points = valid_airports.selectExpr(
        "ident AS id", "latitude", "longitude", "lat", "lon"
    ).distinct()
    large_airports = valid_airports.filter(
        col("type") == LARGE_AIRPORT_TYPE
    ).selectExpr("ident AS id", "lat", "lon")
    return find_nearest_other_site(query_points, large_airports, radius_km).selectExpr(
        "id AS ident",
        "latitude",
        "longitude",
        "nearest_id AS nearest_ident",
        "distance_km",
    )
