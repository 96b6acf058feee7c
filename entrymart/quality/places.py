"""Checks for location errors in the dimensions that the build silently ignores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    isnull,
    lower,
    upper,
    when,
)

from entrymart.functions.numbers import PLAIN_DECIMAL_PATTERN, read_decimal
from entrymart.functions.text import strip_space
from entrymart.operators.joins import fits_broadcast, join_lookup
from entrymart.plans.dimensions import PORT, CodeDimensions
from entrymart.storage.scratch import checkpoint_dataframe

CELL_DEGREES = 5
# Minimum ratio of same-country airports in the lat/lon-swapped cell to those in the original cell to flag a swap.
MIN_SWAP_EVIDENCE = 5


def ports_without_city(cities: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Find ports with no row in the city dimension, each with a ``reason``.

    The reason is 'spelling' if the city file has a match apart from whitespace or the case of the state
    code, 'other_state' if the city name appears only in other states, and 'absent' otherwise.
    """
    ports = dims[PORT].withColumn("name", lower("city_name"))
    city_names = cities.select(
        lower(strip_space(col("city"))).alias("name"),
        lower("city").alias("filed_name"),
        col("state_code").alias("filed_state"),
    )
    name_matches = dims.join(
        city_names, ports.select("name"), ["name"], "left_semi"
    ).distinct()
    match_counts = (
        ports.join(name_matches, "name", "left")
        .groupBy(*PORT.columns)
        .agg(
            expr("count_if(filed_name = name AND filed_state = state_code) AS exact"),
            count_if(
                upper(strip_space(col("filed_state"))) == upper("state_code")
            ).alias("near"),
            count("filed_name").alias("named"),
        )
    )
    reason = "CASE WHEN near > 0 THEN 'spelling' WHEN named > 0 THEN 'other_state' ELSE 'absent' END AS reason"
    return match_counts.filter("exact = 0").selectExpr(*PORT.columns, reason)


def coordinate_faults(airports: DataFrame) -> DataFrame:
    """Find airports whose coordinates are 'unreadable', probably 'swapped', or out of range ('off_the_globe').

    Latitude and longitude count as swapped if only the swapped position is in range, or if far more of the
    country's airports are located there. Airports are counted per grid cell to avoid pairwise comparisons.
    """
    lat, lon = (
        read_decimal(col(name), PLAIN_DECIMAL_PATTERN)
        for name in ("latitude", "longitude")
    )
    gridded = airports.withColumns({"lat": lat, "lon": lon}).withColumns(
        {"own_cell": _cell("lat", "lon"), "mirrored_cell": _cell("lon", "lat")}
    )
    counts = checkpoint_dataframe(gridded.groupBy("country_code", "own_cell").count())
    df, broadcast = gridded, fits_broadcast(counts)
    for prefix in ("own", "mirrored"):
        keys = ["country_code", f"{prefix}_cell"]
        df = join_lookup(
            df,
            counts.toDF(*keys, f"{prefix}_airports"),
            keys,
            "left",
            small=broadcast,
            keys_from=gridded,
        )
    valid_only_if_swapped = isnull("own_cell") & isnotnull("mirrored_cell")
    fault = (
        when(isnull("lat") | isnull("lon"), "unreadable")
        .when(
            valid_only_if_swapped
            | (col("mirrored_airports") >= col("own_airports") * MIN_SWAP_EVIDENCE),
            "swapped",
        )
        .when(isnull("own_cell"), "off_the_globe")
    )
    return df.select(
        "ident", "country_code", "latitude", "longitude", fault.alias("fault")
    ).dropna(subset="fault")


def _cell(lat: str, lon: str) -> Column:
    """Return the grid cell ID for a position, or null if the coordinates are out of range."""
    cell_indices = (floor(col(name) / CELL_DEGREES) for name in (lat, lon))
    return when((F.abs(lat) <= 90) & (F.abs(lon) <= 180), concat_ws(",", *cell_indices))
