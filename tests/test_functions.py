"""Edge-case tests for column expressions, with ANSI mode on and off."""

from datetime import date
from math import inf, nan, pi

import pytest
from pyspark.sql.functions import col

from entrymart.functions.dates import (
    date_from_day_count,
    date_from_mmddyyyy,
    date_from_yyyymmdd,
)
from entrymart.functions.geo import EARTH_RADIUS_KM, great_circle_km
from entrymart.functions.numbers import read_decimal, read_int, whole_part
from entrymart.functions.text import get_split_part, strip_space, unquote
from tests.samples import table


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Provide a helper asserting that an expression maps ``expected`` keys to their values and ``null_cases`` to null."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_expression(expression, dtype, expected, null_cases=()):
        cases = [*expected.items(), *((value, None) for value in (*null_cases, None))]
        input_df = table(spark, f"value {dtype}", [(value,) for value, _ in cases])
        results = [
            row[0] for row in input_df.select(expression(col("value"))).collect()
        ]
        assert results == [expected_value for _, expected_value in cases]

    return assert_expression


def test_converts_sas_day_counts_to_dates(check):
    expected = {
        20545.0: date(2016, 4, 1),
        20545.9: date(2016, 4, 1),
        0.5: date(1960, 1, 1),
        -1.5: date(1959, 12, 30),
        -715509.0: date.min,
        2936549.5: date.max,
    }
    check(
        date_from_day_count,
        "double",
        expected,
        [0.0, -0.0, nan, inf, -inf, 1e300, -715509.5, 2936550.0],
    )


def test_parses_eight_digit_date_strings(check):
    invalid_dates = [
        "20150229",
        "00000101",
        "2016041",
        "201604011",
        " 20160401",
        "20160401\n",
        "٢٠١٦٠٤٠١",
        "",
    ]
    check(
        date_from_yyyymmdd,
        "string",
        {"20160229": date(2016, 2, 29), "15821010": date(1582, 10, 10)},
        invalid_dates,
    )
    check(
        date_from_mmddyyyy,
        "string",
        {"12312016": date(2016, 12, 31)},
        ["D/S", "31122016", "01010000"],
    )


def test_parses_numbers_strictly(check):
    check(
        read_int,
        "string",
        {"+7": 7, "007": 7, "-2147483648": -(2**31)},
        ["2147483648", "12.5", "1,250", "n/a"],
    )
    check(
        read_decimal,
        "string",
        {"007": 7.0, "-.5": -0.5, "1e3": 1000.0},
        ["NaN", "Infinity", "1d", "0x1p3", ""],
    )


def test_whole_part_truncates_toward_zero(check):
    check(
        whole_part,
        "double",
        {-0.5: 0, 6.9: 6, 2147483647.5: 2**31 - 1},
        [nan, inf, 2147483648.0],
    )


def test_strips_unicode_whitespace_and_quotes(check):
    check(strip_space, "string", {"\t  a b　\r\n": "a b", " ": "", "​a": "​a"})
    check(unquote, "string", {" '' D'OR ' \r": "D'OR", "' 'a' '": "'a'", "''": ""})


def test_get_split_part_returns_trimmed_field_at_index(check):
    check(
        lambda text: get_split_part(text, ",", 1),
        "string",
        {"A, B, C": "B", "A,": "", ", B ": "B"},
        ["A", ""],
    )


def test_great_circle_crosses_date_line_and_pole(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (10.0, 20.0, -10.0, -160.0),
    ]
    distances_df = table(spark, "a double, b double, c double, d double", pairs).select(
        great_circle_km(*map(col, "abcd"))
    )
    km_per_degree = pi * EARTH_RADIUS_KM / 180
    assert [row[0] for row in distances_df.collect()] == pytest.approx(
        [km_per_degree, km_per_degree, 180 * km_per_degree]
    )
