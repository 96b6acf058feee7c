"""Pre-aggregated summary tables that let downstream queries avoid scanning the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from entrymart.analytics.counts import arrival_month

CUBE_DIMENSIONS = (
    "us_state_code",
    "origin_country_code",
    "visa_type_code",
    "travel_mode_code",
)

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
SKETCH_PRECISION = 14


def arrivals_cube(fact: DataFrame) -> DataFrame:
    """Count arrivals, exact distinct admissions and departures for all 16 grouping sets of `CUBE_DIMENSIONS`.

    A naive cube would shuffle every admission number 16 times. Numbers that occur in only one
    dimension combination are additive, like arrivals, so they are pre-aggregated. Only numbers
    that span multiple combinations go through the cube's distinct count.
    """
    admission = when(col("admission_number") > 0, col("admission_number")).alias(
        "admission"
    )
    sum_exprs = [
        F.sum(measure).alias(measure) for measure in ("arrivals", "with_departure")
    ]
    admission_counts = fact.groupBy(*CUBE_DIMENSIONS, admission).agg(
        count("*").alias("arrivals"), count("departure_date").alias("with_departure")
    )
    # Each admission number has at most one row per dimension combination, which bounds the window for hot keys.
    with_combinations = admission_counts.withColumn(
        "combinations", count("admission").over(Window.partitionBy("admission"))
    )
    pre_aggregated = with_combinations.groupBy(
        *CUBE_DIMENSIONS, expr("IF(combinations > 1, admission, NULL) AS spanning")
    ).agg(*sum_exprs, count_if(col("combinations") == 1).alias("confined"))
    distinct_admissions = (F.sum("confined") + count_distinct("spanning")).alias(
        "admissions"
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(*sum_exprs, distinct_admissions)
    return cube.select(*CUBE_DIMENSIONS, "arrivals", "admissions", "with_departure")


def admission_sketches(fact: DataFrame) -> DataFrame:
    """Count arrivals and build a HyperLogLog sketch of admission numbers per state and arrival month."""
    return (
        fact.filter("arrival_date IS NOT NULL AND admission_number > 0")
        .groupBy("us_state_code", arrival_month())
        .agg(
            count("*").alias("arrivals"),
            hll_sketch_agg("admission_number", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_admissions(sketches: DataFrame) -> DataFrame:
    """Roll up `admission_sketches` to estimate distinct admissions per state and month, per state and overall."""
    return sketches.rollup("us_state_code", "month_start").agg(
        F.sum("arrivals").alias("arrivals"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("admissions"),
    )
