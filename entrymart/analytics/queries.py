"""Entry points for the analytics reports, each computed from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from entrymart.analytics import (
    airports,
    carriers,
    cities,
    flows,
    linkage,
    stays,
    summaries,
    travelers,
    trends,
)
from entrymart.analytics.counts import PERIOD_COLUMNS, STAY_DATE_COLUMNS
from entrymart.plans.star import StarSchema
from entrymart.sources.inputs import ParquetFolderInputs
from entrymart.storage.partitioned import store
from entrymart.storage.scratch import create_workspace


def flow_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly arrivals per destination state."""
    star = StarSchema.from_folder(spark, data_dir)
    return flows.monthly_flow_by_state(
        star.fact_of("us_state_code", *PERIOD_COLUMNS, "origin_country_code"), star.dims
    )


def top_city_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the port city with the most arrivals in each month."""
    star = StarSchema.from_folder(spark, data_dir)
    return flows.top_city_by_month(
        star.fact_of(*PERIOD_COLUMNS, "port_code"), star.dims
    )


def top_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ports of entry by arrivals."""
    star = StarSchema.from_folder(spark, data_dir)
    return flows.top_ports(star.fact_of("port_code"), star.dims)


def top_origins_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three origin countries per destination state and month."""
    fact = StarSchema.from_folder(spark, data_dir).fact_of(
        "us_state_code", *PERIOD_COLUMNS, "origin_country_code"
    )
    return flows.top_origins_per_state(fact)


def port_to_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per port and destination state, with shares of both totals."""
    star = StarSchema.from_folder(spark, data_dir)
    return flows.port_to_state(star.fact_of("port_code", "us_state_code"), star.dims)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of all arrivals."""
    return flows.heavy_routes(
        StarSchema.from_folder(spark, data_dir).fact_of(*flows.ROUTE_COLUMNS)
    )


def flow_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals per route, adjusted by raking for records rejected from the fact table."""
    star = StarSchema.from_folder(spark, data_dir)
    return flows.raked_routes(star.inputs.records, star.dims)


def travelers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by gender."""
    return travelers.by_gender(
        StarSchema.from_folder(spark, data_dir).fact_of("gender")
    )


def travelers_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by visa category and class."""
    star = StarSchema.from_folder(spark, data_dir)
    return travelers.by_visa(star.fact_of("visa_type_code", "visa_type"), star.dims)


def top_origin_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank origin countries by arrivals."""
    star = StarSchema.from_folder(spark, data_dir)
    return travelers.origin_ranking(star.fact_of("origin_country_code"), star.dims)


def travel_mode_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each origin country's arrivals by travel mode."""
    star = StarSchema.from_folder(spark, data_dir)
    return travelers.mode_mix(
        star.fact_of("origin_country_code", "travel_mode_code"), star.dims
    )


def age_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by visa category, age band and gender."""
    return travelers.age_and_gender(
        StarSchema.from_folder(spark, data_dir).fact_of(
            "visa_type_code", "age", "gender"
        )
    )


def traveler_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a traveler id to each visit using record linkage."""
    return linkage.link_travelers(ParquetFolderInputs(spark, data_dir).records)


def traveler_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for traveler cohorts defined by first arrival month."""
    return linkage.return_cohorts(ParquetFolderInputs(spark, data_dir).records)


def port_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port's daily arrivals with a 7-day moving average and a running total."""
    return trends.port_daily_trend(
        StarSchema.from_folder(spark, data_dir).fact_of("port_code", "arrival_date")
    )


def destination_surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a state's arrivals spike above its trailing average."""
    return trends.surge_days(
        StarSchema.from_folder(spark, data_dir).fact_of("us_state_code", "arrival_date")
    )


def origin_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth in arrivals per origin country."""
    fact = StarSchema.from_folder(spark, data_dir).fact_of(
        "origin_country_code", "arrival_date"
    )
    return trends.origin_monthly_growth(fact)


def visitors_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count of visitors present in each state by date."""
    return stays.visitors_present(
        StarSchema.from_folder(spark, data_dir).fact_of(
            "us_state_code", *STAY_DATE_COLUMNS
        )
    )


def stay_length_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact length-of-stay statistics by visa category and travel mode."""
    fact = StarSchema.from_folder(spark, data_dir).fact_of(
        "visa_type_code", "travel_mode_code", *STAY_DATE_COLUMNS
    )
    return stays.stay_lengths(fact)


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length-of-stay quantiles per origin country."""
    fact = StarSchema.from_folder(spark, data_dir).fact_of(
        "origin_country_code", *STAY_DATE_COLUMNS
    )
    return stays.estimate_stay_quantiles(fact)


def overstay_rates(
    spark: SparkSession, data_dir: str, report_date: date = date(2017, 1, 1)
) -> DataFrame:
    """Compute overstay rates by origin country and visa category."""
    star = StarSchema.from_folder(spark, data_dir)
    fact = star.fact_of(
        "origin_country_code", "visa_type_code", "entry_date", "departure_date"
    )
    return stays.overstay_rates(fact, report_date)


def repeat_entry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize repeat entries under the same admission number."""
    return stays.repeat_entries(
        StarSchema.from_folder(spark, data_dir).fact_with_copies
    )


def stay_survival(
    spark: SparkSession, data_dir: str, report_date: date = date(2017, 1, 1)
) -> DataFrame:
    """Estimate the length-of-stay survival curve per visa category, including open stays."""
    return stays.stay_survival(
        StarSchema.from_folder(spark, data_dir).fact_with_copies, report_date
    )


def airline_share_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute airline market concentration per port."""
    return carriers.airline_concentration(
        StarSchema.from_folder(spark, data_dir).fact_of("port_code", "airline")
    )


def busiest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port's top five flights by arrivals."""
    fact = StarSchema.from_folder(spark, data_dir).fact_of(
        "port_code", "airline", "flight_number", "arrival_date"
    )
    return carriers.busiest_flights(fact)


def arrivals_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port city's arrivals relative to its population."""
    star = StarSchema.from_folder(spark, data_dir)
    return cities.arrivals_per_resident(
        star.fact_of("port_code"), star.inputs.cities, star.dims
    )


def demographic_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate port city arrivals with each demographic metric."""
    star = StarSchema.from_folder(spark, data_dir)
    return cities.demographic_correlations(
        star.fact_of("port_code"), star.inputs.cities, star.dims
    )


def state_visitor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's arrivals, urban population and airport count."""
    star = StarSchema.from_folder(spark, data_dir)
    return cities.state_visitor_load(
        star.fact_of("us_state_code"), star.inputs.cities, star.airports, star.dims
    )


def city_race_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city's population by race."""
    return cities.race_shares(ParquetFolderInputs(spark, data_dir).cities)


def airports_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airports by continent, country and city."""
    return airports.airports_by_location(
        StarSchema.from_folder(spark, data_dir).airports
    )


def port_airport_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port with its city's airport counts and its arrivals."""
    star = StarSchema.from_folder(spark, data_dir)
    return airports.port_coverage(star.fact_of("port_code"), star.airports, star.dims)


def nearest_large_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other large airport within 250 km of each airport."""
    return airports.nearest_large_airport(
        StarSchema.from_folder(spark, data_dir).airports
    )


def arrivals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the arrivals cube over destination, origin, visa category and travel mode."""
    fact = StarSchema.from_folder(spark, data_dir).fact_of(
        *summaries.CUBE_DIMENSIONS, "admission_number", "departure_date"
    )
    cube = summaries.arrivals_cube(fact)
    return store(cube, create_workspace(spark, "summaries").path("arrivals_cube"))


def approx_distinct_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a HyperLogLog sketch per state and month, then estimate distinct admissions from the stored sketches."""
    fact = StarSchema.from_folder(spark, data_dir).fact_of(
        "us_state_code", "arrival_date", "admission_number"
    )
    sketches = summaries.admission_sketches(fact)
    return summaries.estimate_admissions(
        store(sketches, create_workspace(spark, "summaries").path("admission_sketches"))
    )
