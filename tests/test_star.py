"""Test dimensions, staging and the fact table against hand-computed results."""

from datetime import date
from math import nan

from entrymart import schemas
from entrymart.plans.demographics import (
    build_city_demographics_dimension,
    aggregate_city_demographics,
)
from entrymart.plans.dimensions import COUNTRY, PORT, STATE, build_code_dimension
from entrymart.plans.fact import build_fact, rejected_records, widen_fact
from entrymart.plans.staging import build_airport_dimension, stage_records
from tests.compare import assert_rows
from tests.samples import (
    DEFAULT_RECORD,
    day_count,
    fact,
    numbered_lines,
    records,
    table,
)

EMPTY_RECORD = dict.fromkeys(DEFAULT_RECORD)


def test_placeholder_countries_become_na(spark):
    names = ["No Country Code", "ABC INVALID x", "Collapsed", "A No Country", "invalid"]
    lines_df = numbered_lines(
        spark,
        "\n".join(
            ["I94RES", *(f"{code} = '{name}'" for code, name in enumerate(names))]
        ),
    )
    expected = [
        ("0", "NA"),
        ("1", "ABC NA"),
        ("2", "NA"),
        ("3", "A No Country"),
        ("4", "invalid"),
    ]
    assert_rows(build_code_dimension(lines_df, COUNTRY), expected)


def test_dimensions_exclude_ports_without_state_and_catch_all_state(dims):
    assert_rows(dims[PORT], [("AAA", "ALDER", "CA"), ("BBB", "BIRCH", "NY")])
    assert_rows(dims[STATE], [("CA", "CALIFORNIA"), ("NY", "NEW YORK")])


def test_staging_deduplicates_after_cleaning(spark):
    later_that_day = {"arrdate": day_count(2016, 4, 1) + 0.5}
    staged_df = stage_records(
        records(spark, {}, {}, later_that_day, {"biryear": 1899.0}, {"biryear": 2016.5})
    )
    assert staged_df.schema == schemas.STAGED_RECORDS
    assert_rows(
        staged_df.select("arrdate", "biryear"),
        [(date(2016, 4, 1), 1986), (date(2016, 4, 1), None)],
    )


def test_staging_drops_all_null_rows_after_cleaning_but_keeps_nan(spark):
    records_df = records(
        spark,
        EMPTY_RECORD,
        {**EMPTY_RECORD, "arrdate": 0.0},
        {**EMPTY_RECORD, "i94bir": nan},
    )
    assert_rows(stage_records(records_df).select("i94bir"), [(nan,)])


def test_each_record_is_loaded_into_fact_or_rejected(spark, dims):
    records_df = records(
        spark,
        {"cicid": 1, "i94res": 7.0},
        {"cicid": 2, "i94res": 200.0},
        {"cicid": 3, "i94port": "aaa", "i94addr": "99"},
        {"cicid": 4, "i94res": 101.5, "i94visa": nan, "i94mode": None},
    )
    fact_df = build_fact(stage_records(records_df), dims)
    assert fact_df.schema == schemas.FACT
    assert_rows(
        fact_df.select("cicid", "origin_country_code"),
        [(1, "007"), (2, "200"), (2, "200")],
    )
    assert_rows(
        rejected_records(records_df, dims).select("cicid", "reasons"),
        [(3, "port,state"), (4, "country,visa,mode")],
    )


def test_wide_export_does_not_fan_out_on_duplicate_dimension_keys(spark, dims):
    wide_df = widen_fact(fact(spark, {"origin_country_code": "200"}), dims)
    assert_rows(
        wide_df.drop(*schemas.FACT.names),
        [("NEW NAME", "CALIFORNIA", "Air", "Pleasure", "ALDER", "CA")],
    )


def test_city_dimension_sums_race_rows_but_demographics_aggregate_does_not(spark, dims):
    alder = {"city": "Alder", "state_code": "CA", "total_population": 2**31 - 1}
    rows = [{**alder, "race": race} for race in ("Asian", "White", "White")] + [
        {**alder, "state_code": "NY"}
    ]
    cities_df = table(spark, schemas.CITIES, rows)
    dimension_df = build_city_demographics_dimension(cities_df, dims)
    assert dimension_df.schema == schemas.CITY_DIMENSION
    assert_rows(
        dimension_df, [("AAA", "Alder", "CA", None, None, 2**32 - 2, None, None)]
    )
    assert_rows(
        aggregate_city_demographics(cities_df).select("state_code", "total_population"),
        [("CA", 2**31 - 1), ("NY", 2**31 - 1)],
    )


def test_airport_dimension_deduplicates_after_trimming_whitespace(spark):
    locations = [
        ("US-CA-X", "1.5, 2"),
        ("US- CA", "1.5,\t2, 3"),
        ("US", "1.5"),
        ("", ""),
    ]
    airports_df = table(
        spark,
        schemas.AIRPORTS,
        [{"iso_region": region, "coordinates": coords} for region, coords in locations],
    )
    cleaned_df = build_airport_dimension(airports_df).select(
        "state_code", "latitude", "longitude"
    )
    assert_rows(cleaned_df, [("CA", "1.5", "2"), (None, "1.5", None)])
