"""Traveler flows between origin countries, ports of entry and destination states."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, isnotnull

from entrymart.analytics.counts import (
    PERIOD_COLUMNS,
    count_arrivals_by,
    filter_known_period,
)
from entrymart.operators.raking import rake
from entrymart.operators.ranking import share_of_group, top_n_per_group, with_total
from entrymart.plans.dimensions import (
    COUNTRY,
    LOOKUPS,
    PORT,
    STATE,
    CodeDimensions,
    DimensionLookup,
)
from entrymart.plans.fact import join_dimensions
from entrymart.plans.staging import stage_records
from entrymart.session import run_concurrently
from entrymart.storage.scratch import checkpoint_dataframe

ROUTE_LOOKUPS = (COUNTRY, PORT, STATE)
ROUTE_COLUMNS = [lookup.fact_column for lookup in ROUTE_LOOKUPS]


def monthly_flow_by_state(fact: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Count arrivals and distinct origin countries per destination state and month."""
    flows = fact.groupBy("us_state_code", *PERIOD_COLUMNS).agg(
        count("*").alias("arrivals"),
        count_distinct("origin_country_code").alias("origin_countries"),
    )
    return dims.with_names(flows, STATE).select(
        "us_state_code", *PERIOD_COLUMNS, "state_name", "arrivals", "origin_countries"
    )


def top_city_by_month(fact: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Return each month's top city by total arrivals at its ports, breaking ties by name, then state."""
    ports = dims.with_names(
        count_arrivals_by(filter_known_period(fact), *PERIOD_COLUMNS, "port_code"), PORT
    )
    cities = ports.groupBy(*PERIOD_COLUMNS, "city_name", "state_code").agg(
        F.sum("arrivals").alias("arrivals")
    )
    return top_n_per_group(
        cities, PERIOD_COLUMNS, [desc("arrivals"), "city_name", "state_code"], 1
    ).drop("place")


def top_ports(fact: DataFrame, dims: CodeDimensions, places: int = 10) -> DataFrame:
    """Return the busiest ports with their share of all arrivals, breaking ties by code."""
    shares = count_arrivals_by(fact, "port_code").withColumn(
        "share", share_of_group("arrivals")
    )
    top = top_n_per_group(shares, [], [desc("arrivals"), "port_code"], places)
    return dims.with_names(top, PORT).select(
        "place", "port_code", "city_name", "state_code", "arrivals", "share"
    )


def top_origins_per_state(fact: DataFrame, places: int = 3) -> DataFrame:
    """Return the top origin countries per destination state and month, breaking ties by code."""
    group_cols = ["us_state_code", *PERIOD_COLUMNS]
    origin_counts = count_arrivals_by(
        filter_known_period(fact), *group_cols, "origin_country_code"
    )
    shares = origin_counts.withColumn("share", share_of_group("arrivals", *group_cols))
    top = top_n_per_group(
        shares, group_cols, [desc("arrivals"), "origin_country_code"], places
    )
    return top.select(*group_cols, "place", "origin_country_code", "arrivals", "share")


def port_to_state(fact: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Count arrivals per port and destination state, with shares of both totals and a same-state flag."""
    join_keys = ["port_code", "us_state_code"]
    port_states = (
        dims[PORT]
        .selectExpr("port_code", "state_code AS us_state_code", "true AS same_state")
        .distinct()
    )
    return dims.join(
        count_arrivals_by(fact, *join_keys), port_states, join_keys, "left"
    ).select(
        *join_keys,
        "arrivals",
        share_of_group("arrivals", "port_code").alias("share_of_port"),
        share_of_group("arrivals", "us_state_code").alias("share_of_state"),
        isnotnull("same_state").alias("same_state"),
    )


def heavy_routes(fact: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the (country, port, state) routes that account for at least ``1 / one_in`` of all arrivals.

    The code list bounds route cardinality, so counting with map-side aggregation is exact and as
    cheap as a frequent-items sketch.
    """
    routes = with_total(count_arrivals_by(fact, *ROUTE_COLUMNS), "arrivals")
    return routes.filter(col("arrivals") * one_in >= col("total")).drop("total")


def raked_routes(
    records: DataFrame, dims: CodeDimensions, sweeps: int = 10
) -> DataFrame:
    """Return arrivals per route, both as counted in the fact table and adjusted for rejected records.

    A record rejected for its state still has a usable country and port. Routes are therefore raked
    (iterative proportional fitting) to the staged country, port and state marginals, scaled up to
    the staged total. Records are counted once per code combination; later steps reuse those counts.
    """
    record_cols = [lookup.record_column for lookup in LOOKUPS]
    combinations = checkpoint_dataframe(
        stage_records(records).groupBy(*record_cols).count()
    )
    routes = checkpoint_dataframe(
        join_dimensions(combinations, dims)
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.sum("count").alias("arrivals"))
    )
    target_jobs = [
        partial(_marginal_targets, lookup, combinations, routes, dims)
        for lookup in ROUTE_LOOKUPS
    ]

    cells = routes.withColumn("adjusted_arrivals", col("arrivals").cast("double"))
    for code_col, targets in zip(
        ROUTE_COLUMNS, run_concurrently(records.sparkSession, target_jobs)
    ):
        cells = dims.join(cells, targets, [code_col], keys_from=routes)
    fitted = rake(
        cells,
        "adjusted_arrivals",
        {code_col: f"{code_col}_target" for code_col in ROUTE_COLUMNS},
        sweeps,
    )
    return fitted.select(*ROUTE_COLUMNS, "arrivals", "adjusted_arrivals")


def _marginal_targets(
    lookup: DimensionLookup,
    combinations: DataFrame,
    routes: DataFrame,
    dims: CodeDimensions,
) -> DataFrame:
    """Count the staged records matching each code used by a route, scaled to sum to the staged total."""
    code_col = lookup.fact_column
    code_mapping = (
        dims.keyed_codes(lookup).select(lookup.record_column, code_col).distinct()
    )
    totals = (
        dims.join(combinations, code_mapping, [lookup.record_column])
        .groupBy(code_col)
        .agg(F.sum("count").alias("records"))
    )
    matched_totals = totals.join(
        routes.select(code_col).distinct(), code_col, "left_semi"
    )
    target = share_of_group("records") * combinations.agg(F.sum("count")).scalar()
    return checkpoint_dataframe(
        matched_totals.select(code_col, target.alias(f"{code_col}_target"))
    )
