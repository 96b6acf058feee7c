"""Arrival breakdowns by gender, age, visa and origin country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, least, lit, row_number, when

from entrymart.analytics.counts import count_arrivals_by
from entrymart.operators.ranking import share_of_group, with_total
from entrymart.plans.dimensions import COUNTRY, MODE, VISA, CodeDimensions
from entrymart.storage.scratch import checkpoint_dataframe

AGE_BAND_YEARS, LAST_AGE_BAND = 10, 90


def by_gender(fact: DataFrame) -> DataFrame:
    """Return arrivals and their share per recorded gender. Null and the empty string are separate groups."""
    gender_counts = with_total(count_arrivals_by(fact, "gender"), "arrivals")
    return gender_counts.selectExpr("gender", "arrivals", "arrivals / total AS share")


def by_visa(fact: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Count arrivals per visa category and class, with each class's share of its category.

    The class is free text with unbounded cardinality, so category totals use a join instead of a window.
    """
    class_counts = checkpoint_dataframe(
        count_arrivals_by(fact, "visa_type_code", "visa_type")
    )
    category_totals = class_counts.groupBy("visa_type_code").agg(
        F.sum("arrivals").alias("total")
    )
    return dims.join(
        class_counts,
        dims.with_names(category_totals, VISA, "visa_category"),
        ["visa_type_code"],
    ).selectExpr(
        "visa_type_code",
        "visa_type",
        "visa_category",
        "arrivals",
        "arrivals / total AS share_of_category",
    )


def origin_ranking(fact: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Return each origin country's arrivals, share and rank, breaking ties by name, then code."""
    country_counts = dims.with_names(
        count_arrivals_by(fact, "origin_country_code"), COUNTRY
    )
    rank = row_number().over(
        Window.orderBy(desc("arrivals"), "country_name", "origin_country_code")
    )
    share = share_of_group("arrivals").alias("share")
    return country_counts.select(
        "origin_country_code", "country_name", "arrivals", share, rank.alias("place")
    )


def mode_mix(fact: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Count arrivals per origin country and travel mode, with each mode's share of the country total."""
    mode_counts = dims.with_names(
        count_arrivals_by(fact, "origin_country_code", "travel_mode_code"), MODE
    )
    share = share_of_group("arrivals", "origin_country_code").alias("share_of_country")
    return mode_counts.select(
        "origin_country_code", "travel_mode_code", "mode_name", "arrivals", share
    )


def age_and_gender(fact: DataFrame) -> DataFrame:
    """Count arrivals by gender per visa category and age band. Null and negative ages get a null band."""
    age, gender = col("age"), col("gender")
    age_band = when(age >= 0, least(age - age % AGE_BAND_YEARS, lit(LAST_AGE_BAND)))
    is_male = gender.eqNullSafe("M")
    is_female = gender.eqNullSafe("F")
    return fact.groupBy("visa_type_code", age_band.alias("age_from")).agg(
        count_if(is_male).alias("male"),
        count_if(is_female).alias("female"),
        count_if(~(is_male | is_female)).alias("other_or_unknown"),
    )
