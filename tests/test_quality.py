"""Test data quality checks on invalid tables. Freshly built tables are covered by the SQL definitions."""

import pytest

from entrymart import schemas
from entrymart.plans.star import FACT_TABLE
from entrymart.quality.codes import duplicate_keys
from entrymart.quality.gate import QualityError, enforce_quality, quality_report
from entrymart.quality.places import coordinate_faults, ports_without_city
from entrymart.quality.profiles import width_violations
from tests.compare import assert_rows
from tests.samples import fact, table


@pytest.fixture
def tables(spark, dims):
    return {
        **dims.tables,
        "dim_airport": table(
            spark,
            schemas.AIRPORT_DIMENSION,
            [{"name": "é" * 25}, {"name": "é" * 26, "ident": "K"}],
        ),
        "dim_city_demographics": table(
            spark, schemas.CITY_DIMENSION, [{"port_code": "AAA"}]
        ),
        FACT_TABLE: fact(spark, {}),
    }


def test_duplicate_and_null_keys_are_reported_but_pass_quality_gate(tables):
    enforce_quality(tables)
    assert_rows(
        duplicate_keys(tables), [("dim_country", "200", 2), ("dim_airport", None, 1)]
    )


def test_quality_gate_reports_all_checks_and_raises_on_failures(spark, tables):
    tables["dim_airport"] = tables["dim_airport"].limit(0)
    country_rows = [{"origin_country_code": code} for code in ("200", "7", "7")]
    tables[FACT_TABLE] = fact(spark, *country_rows, {"port_code": None})
    report_df = quality_report(tables)
    expected_failures = [
        ("non_empty", "dim_airport", 0),
        ("valid_codes", "origin_country_code", 2),
        ("valid_codes", "port_code", 1),
    ]
    assert report_df.count() == 13
    assert_rows(report_df.filter("NOT passed").drop("passed"), expected_failures)
    with pytest.raises(
        QualityError, match=r"non_empty\(dim_airport\).*origin_country_code.*port_code"
    ):
        enforce_quality(tables)


def test_column_width_is_measured_in_bytes(tables):
    assert_rows(width_violations(tables), [("dim_airport", "name", 1, 52)])


@pytest.mark.parametrize(
    ("city", "state", "reason"),
    [
        ("Birch ", "NY", "spelling"),
        ("Birch", "ny", "spelling"),
        ("Birch", "CA", "other_state"),
        (None, "NY", "absent"),
    ],
)
def test_ports_without_city_reports_mismatch_reason(spark, dims, city, state, reason):
    cities_df = table(
        spark,
        "city string, state_code string",
        [("alder", "CA"), ("Alder ", "CA"), (city, state)],
    )
    assert_rows(ports_without_city(cities_df, dims), [("BBB", "BIRCH", "NY", reason)])


def test_detects_swapped_coordinates_using_country_location(spark):
    valid_rows = [
        *((f"K{index}", "NO", "61.5", "8") for index in range(5)),
        ("abroad", "SO", "8", "61.5"),
    ]
    expected_faults = {
        ("mirrored", "NO", "8", "61.5"): "swapped",
        ("only mirrored", None, "120", "30"): "swapped",
        ("nowhere", "NO", "120", "130"): "off_the_globe",
        (None, "NO", "61.5", None): "unreadable",
    }
    airports_df = table(
        spark,
        "ident string, country_code string, latitude string, longitude string",
        [*valid_rows, *expected_faults],
    )
    assert_rows(
        coordinate_faults(airports_df),
        [(*airport, fault) for airport, fault in expected_faults.items()],
    )
