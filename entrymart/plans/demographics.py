"""City demographics and their mapping to ports.

The city file has one row per city and race, with the city-level metrics repeated on each row. Ports are
joined to cities on the lower-cased city name and the exact state code.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lower

from entrymart.plans.dimensions import PORT, CodeDimensions

DEMOGRAPHIC_COLUMNS = (
    "male_population",
    "female_population",
    "total_population",
    "number_of_veterans",
    "foreign_born",
)
CITY_KEY = ["city_key", "state_code"]


def cities_with_key(cities: DataFrame) -> DataFrame:
    """Drop rows with a null city or state code, and add the lower-cased city name as ``city_key``."""
    return cities.filter("city IS NOT NULL AND state_code IS NOT NULL").withColumn(
        "city_key", lower("city")
    )


def ports_with_city_key(dims: CodeDimensions) -> DataFrame:
    """Return the port dimension with the lower-cased city name as ``city_key``."""
    return dims[PORT].withColumn("city_key", lower("city_name"))


def filter_port_cities(cities: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Filter `cities_with_key` to cities with a port. Most have none and are dropped before any shuffle."""
    return dims.join(
        cities_with_key(cities),
        ports_with_city_key(dims).select(*CITY_KEY),
        CITY_KEY,
        "left_semi",
    )


def build_city_demographics_dimension(
    cities: DataFrame, dims: CodeDimensions
) -> DataFrame:
    """Return each port with its city's demographics, summed over the city's distinct rows.

    The sums count a city once per race row; `aggregate_city_demographics` avoids this overcounting.
    """
    staged = filter_port_cities(cities, dims).distinct()
    city_totals = staged.groupBy("city", *CITY_KEY).agg(
        *(F.sum(name).alias(name) for name in DEMOGRAPHIC_COLUMNS)
    )
    return (
        dims.join(city_totals, ports_with_city_key(dims), CITY_KEY)
        .select("port_code", "city", "state_code", *DEMOGRAPHIC_COLUMNS)
        .withColumnsRenamed({"city": "city_name", "foreign_born": "num_foreign_born"})
    )


def aggregate_city_demographics(cities: DataFrame) -> DataFrame:
    """Return one row per city with the maximum of each demographic column."""
    return (
        cities_with_key(cities)
        .groupBy(*CITY_KEY)
        .agg(*(F.max(name).alias(name) for name in DEMOGRAPHIC_COLUMNS))
    )


def city_demographics_with_port_counts(
    cities: DataFrame, dims: CodeDimensions
) -> DataFrame:
    """Return `aggregate_city_demographics` with the number of ports in each city."""
    port_counts = (
        ports_with_city_key(dims)
        .groupBy(*CITY_KEY)
        .agg(count_distinct("port_code").alias("ports"))
    )
    return dims.join(
        aggregate_city_demographics(cities), port_counts, CITY_KEY, "left"
    ).fillna(0, ["ports"])
