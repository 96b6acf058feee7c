"""Tests for conforming the star schema to the warehouse schema, using hand-computed expected results."""

import json
import re
from datetime import date
from math import nan

import pytest

from entrymart import schemas
from entrymart.functions.text import truncate_to_bytes
from entrymart.plans.star import FACT_TABLE
from entrymart.quality.gate import QualityError
from entrymart.storage.partitioned import store
from entrymart.warehouse.conform import ORIGINALS_TABLE, ConformedStar
from entrymart.warehouse.store import StarStore
from tests.compare import assert_rows, data_files
from tests.samples import fact, table

LONG_IDENT = "K" * 50
LONG_OCCUPATION = "x" * 47 + "😀 and more"
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def star(spark, dims, tmp_path_factory):
    airports = [
        *(
            {"ident": "K1", "elevation_ft": elevation}
            for elevation in (None, nan, 10.0, 9.0)
        ),
        *({"ident": "K2", "elevation_ft": elevation} for elevation in (None, nan)),
        {"ident": LONG_IDENT + "a", "type": "heliport"},
        {"ident": LONG_IDENT + "b", "type": "closed", "elevation_ft": -0.0},
        {"ident": "K3", "elevation_ft": 0.0},
        {"name": "No ident"},
    ]
    cities = [
        {"port_code": "AAA", "male_population": 2**31 - 1, "total_population": 2**31}
    ]
    visits = [{"entry_date": "09302016"}] * 2 + [
        {"cicid": None, "entry_date": "D/S", "occupation": LONG_OCCUPATION}
    ]
    star_store = StarStore(spark, str(tmp_path_factory.mktemp("star")))
    star_store.write(
        {
            **dims.tables,
            "dim_airport": table(spark, schemas.AIRPORT_DIMENSION, airports),
            "dim_city_demographics": table(spark, schemas.CITY_DIMENSION, cities * 2),
            FACT_TABLE: fact(spark, *visits),
        }
    )
    return star_store


@pytest.fixture(scope="module")
def conformed(spark, star, tmp_path_factory):
    target = ConformedStar(spark, str(tmp_path_factory.mktemp("conformed")))
    files_before = data_files(star.root)
    target.write(star)
    assert data_files(star.root) == files_before
    return target


def test_dimension_deduplication_keeps_smallest_row_per_truncated_key(conformed):
    expected_airports = [
        ("K1", None, "9.0"),
        ("K2", None, "NaN"),
        (LONG_IDENT, "closed", "0.0"),
        ("K3", None, "0.0"),
    ]
    assert_rows(
        conformed.read("dim_airport").select("ident", "type", "elevation_ft"),
        expected_airports,
    )
    assert_rows(
        conformed.read("dim_country"),
        [("101", "NORLAND"), ("007", "SUDLAND"), ("200", "NEW NAME")],
    )
    cities_df = conformed.read("dim_city_demographics").select(
        "male_population", "total_population"
    )
    assert_rows(cities_df, [(2**31 - 1, None)])


def test_fact_keeps_all_rows_and_casts_to_documented_types(conformed):
    fact_df = conformed.read(FACT_TABLE).select(
        "cicid", "entry_month", "visa_category_code", "entry_date", "occupation"
    )
    assert_rows(
        fact_df,
        [("1", "4", "2", date(2016, 9, 30), None)] * 2
        + [(None, "4", "2", None, "x" * 47)],
    )


def test_preserves_originals_of_dropped_and_truncated_rows(conformed):
    originals_df = conformed.read(ORIGINALS_TABLE)
    airport_counts = [
        ("dim_airport", "repeated_key", 5),
        ("dim_airport", "null_key", 1),
        ("dim_airport", "text_cut", 1),
    ]
    other_counts = [
        ("dim_country", "repeated_key", 1),
        ("dim_city_demographics", "repeated_key", 1),
    ]
    assert_rows(
        originals_df.groupBy("table_name", "reason").count(),
        [*airport_counts, *other_counts, (FACT_TABLE, "text_cut", 1)],
    )
    assert (
        json.loads(
            originals_df.filter(f"table_name = '{FACT_TABLE}'").first().original
        )["occupation"]
        == LONG_OCCUPATION
    )


def test_column_report_measures_bytes_only_when_source_and_target_are_strings(
    conformed,
):
    report_df = conformed.column_report().filter(
        "column_name IN ('occupation', 'gender', 'cicid', 'elevation_ft')"
    )
    string_stats = [("occupation", 3, 2, 1, 47), ("gender", 3, 3, 0, 0)]
    assert_rows(
        report_df.drop("table_name"),
        [*string_stats, ("cicid", 3, 1, 1, None), ("elevation_ft", 4, 0, 3, None)],
    )


def test_column_report_reads_one_column_per_scan(conformed, capsys):
    conformed.column_report().explain("formatted")
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    assert [read_schema.count(":") for read_schema in read_schemas] == [1] * 51


def test_string_truncation_codegen_stays_within_jit_method_limit(star, capsys):
    fact_df = star.read(FACT_TABLE)
    fact_df.select(
        *(
            truncate_to_bytes(fact_df[name], 50)
            for name, dtype in fact_df.dtypes
            if dtype == "string"
        )
    ).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= MAX_JIT_METHOD_BYTES
    )


def test_check_reports_each_violation(spark, star, tmp_path):
    target = ConformedStar(spark, str(tmp_path))
    target.write(star)
    invalid_visas = [("1", "é" * 26), ("1", "again"), (None, "no key")]
    store(
        table(spark, "visa_type_id string, visa_type string", invalid_visas),
        str(tmp_path / "dim_visa"),
    )
    with pytest.raises(
        QualityError,
        match="dim_visa has 2 null or repeated keys; dim_visa.visa_type holds 52 bytes",
    ):
        target.check()
    store(
        table(spark, "visa_type_id int, visa_type string", [(1, "Business")]),
        str(tmp_path / "dim_visa"),
    )
    with pytest.raises(
        QualityError, match="dim_visa.visa_type_id does not have the documented type"
    ):
        target.check()
    with pytest.raises(ValueError, match="would replace it"):
        ConformedStar(spark, star.root).write(star)
