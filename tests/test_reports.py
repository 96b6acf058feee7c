"""Test reports against hand-computed results on small inputs with ties, nulls and repeated filings."""

from datetime import date

from entrymart import schemas
from entrymart.analytics import airports, flows, linkage, stays, travelers
from entrymart.learning.nowcast import nowcast_arrivals
from entrymart.plans.calendar import date_dimension
from entrymart.plans.fact import build_fact, rejected_records
from entrymart.plans.staging import stage_records
from entrymart.quality import audits, codes
from tests.compare import assert_rows
from tests.samples import day_count, fact, records, table

NEW_YEAR = date(2017, 1, 1)


def _april(day):
    return date(2016, 4, day)


def test_monthly_flow_keeps_null_month_and_counts_distinct_countries(spark, dims):
    fact_df = fact(
        spark,
        {},
        {},
        {"origin_country_code": "007"},
        {"entry_month": None},
        {"us_state_code": "NY"},
    )
    california_rows = [
        ("CA", 2016, 4, "CALIFORNIA", 3, 2),
        ("CA", 2016, None, "CALIFORNIA", 1, 1),
    ]
    assert_rows(
        flows.monthly_flow_by_state(fact_df, dims),
        [*california_rows, ("NY", 2016, 4, "NEW YORK", 1, 1)],
    )


def test_top_city_breaks_ties_by_name_and_excludes_null_year_or_month(spark, dims):
    birch = {"port_code": "BBB"}
    may = {"entry_month": 5}
    fact_df = fact(
        spark,
        birch,
        {},
        may,
        birch | may,
        birch | may,
        {"entry_month": None},
        {"entry_year": None},
    )
    assert_rows(
        flows.top_city_by_month(fact_df, dims),
        [(2016, 4, "ALDER", "CA", 1), (2016, 5, "BIRCH", "NY", 2)],
    )


def test_top_ports_breaks_ties_by_code_and_computes_share_of_all_arrivals(spark, dims):
    fact_df = fact(spark, {"port_code": "BBB"}, {})
    assert_rows(
        flows.top_ports(fact_df, dims, places=1), [(1, "AAA", "ALDER", "CA", 1, 0.5)]
    )


def test_airport_counts_include_null_locations(spark):
    alder = {
        "continent": "NA",
        "country_code": "US",
        "municipality": "Alder",
        "type": "heliport",
    }
    large_airport = {"type": "large_airport", "iata_code": "ALD"}
    rows = [
        alder | {"iata_code": ""},
        alder | large_airport,
        alder | {"municipality": None},
    ]
    rollup_rows = [
        ("continent", "NA", None, None, None, 3, 1, 1),
        ("country", "NA", "US", None, None, 3, 1, 1),
    ]
    city_rows = [
        ("city", "NA", "US", None, "Alder", 2, 1, 1),
        ("city", "NA", "US", None, None, 1, 0, 0),
    ]
    assert_rows(
        airports.airports_by_location(table(spark, schemas.AIRPORT_DIMENSION, rows)),
        rollup_rows + city_rows,
    )


def test_null_and_empty_genders_are_grouped_separately(spark):
    fact_df = fact(spark, {"gender": "F"}, {"gender": "F"}, {"gender": ""}, {})
    assert_rows(
        travelers.by_gender(fact_df), [("F", 2, 0.5), ("", 1, 0.25), (None, 1, 0.25)]
    )


def test_visa_class_share_is_computed_within_category(spark, dims):
    fact_df = fact(
        spark,
        *[{"visa_type": "B2"}] * 3,
        {},
        {"visa_type_code": "1", "visa_type": "B2"},
    )
    expected = [
        ("2", "B2", "Pleasure", 3, 0.75),
        ("2", None, "Pleasure", 1, 0.25),
        ("1", "B2", "Business", 1, 1.0),
    ]
    assert_rows(travelers.by_visa(fact_df, dims), expected)


def test_origin_ranking_breaks_ties_by_name_and_deduplicates_country_codes(spark, dims):
    fact_df = fact(
        spark, *({"origin_country_code": code} for code in ("007", "007", "101", "200"))
    )
    expected = [
        ("007", "SUDLAND", 2, 0.5, 1),
        ("200", "NEW NAME", 1, 0.25, 2),
        ("101", "NORLAND", 1, 0.25, 3),
    ]
    assert_rows(travelers.origin_ranking(fact_df, dims), expected)


def test_open_then_closed_visit_counts_as_one_departure_despite_duplicate_dimension_keys(
    spark, dims
):
    filings_df = records(
        spark, {"i94res": 200.0}, {"i94res": 200.0, "depdate": day_count(2016, 4, 11)}
    )
    versions_df = build_fact(stage_records(filings_df), dims)
    assert versions_df.count() == 4
    assert_rows(stays.stay_survival(versions_df, NEW_YEAR), [("2", 10, 1, 1, 0, 0.0)])


def test_open_stays_are_censored_at_report_date(spark):
    fact_df = fact(
        spark,
        {"cicid": 1, "departure_date": _april(3)},
        {"cicid": 2, "arrival_date": _april(16)},
        {"cicid": 3, "departure_date": _april(11)},
        {"cicid": 4, "departure_date": _april(25)},
        {"cicid": 5, "arrival_date": _april(21)},
        {"cicid": 6, "departure_date": date(2016, 3, 1)},
        {"cicid": None},
    )
    expected_curve = [
        (2, 4, 1, 0, 0.75),
        (4, 3, 0, 1, 0.75),
        (10, 2, 1, 0, 0.375),
        (19, 1, 0, 1, 0.375),
    ]
    assert_rows(
        stays.stay_survival(fact_df, _april(21)),
        [("2", *point) for point in expected_curve],
    )


def test_nowcast_scales_recent_visits_by_historical_filing_delays(spark):
    def make_filing(cicid, arrival_day, filing_day):
        return {
            "cicid": cicid,
            "arrdate": day_count(2016, 4, arrival_day),
            "dtadfile": f"201604{filing_day:02}",
        }

    settled = [
        make_filing(1, 1, 1),
        make_filing(1, 1, 9),
        make_filing(2, 1, 2),
        make_filing(3, 1, 4),
        make_filing(4, 1, 4),
    ]
    recent = [
        make_filing(5, 20, 20),
        make_filing(6, 19, 19),
        make_filing(6, 19, 20),
        make_filing(7, 19, 20),
        make_filing(8, 19, 21),
    ]
    nowcast_df = nowcast_arrivals(
        records(spark, *settled, *recent), _april(20), settled_after_days=10
    )
    assert_rows(nowcast_df, [(_april(20), 1, 0.25, 4.0), (_april(19), 2, 0.5, 4.0)])


def test_cohorts_count_distinct_travelers(spark):
    june = {"arrdate": day_count(2016, 6, 15)}
    returning_rows = [
        {"cicid": 1, "admnum": 50},
        {"cicid": 2, "admnum": 50, "insnum": "F1"} | june,
    ]
    returning_rows.append({"cicid": 3, "insnum": "F1"} | june)
    single_visit_rows = [
        {"cicid": 4, "admnum": 0},
        {"cicid": 4, "admnum": 0, "i94port": "BBB"},
        {"cicid": 5, "admnum": 0} | june,
    ]
    expected = [
        (_april(1), 0, 2, 1.0),
        (_april(1), 2, 1, 0.5),
        (date(2016, 6, 1), 0, 1, 1.0),
    ]
    assert_rows(
        linkage.return_cohorts(records(spark, *returning_rows, *single_visit_rows)),
        expected,
    )


def test_drift_compares_consecutive_months_across_year_boundary(spark):
    december = {"entry_month": 12}
    january = {"entry_year": 2017, "entry_month": 1}
    fact_df = fact(
        spark,
        december,
        january,
        *[january | {"port_code": "BBB"}] * 3,
        january | {"entry_month": 3},
    )
    drift_df = codes.monthly_code_drift(fact_df).filter("lookup IN ('port', 'visa')")
    assert_rows(drift_df, [("port", 2017, 1, 4, 0.75), ("visa", 2017, 1, 4, 0.0)])


def test_overlapping_stays_ignores_record_versions_and_same_day_returns(spark):
    day_ranges = [(1, None), (1, 10), (7, 8), (10, None), (20, 21)]
    visits = [
        {"arrival_date": _april(start), "departure_date": end and _april(end)}
        for start, end in day_ranges
    ]
    fact_df = fact(
        spark,
        *(
            visit | {"admission_number": number}
            for visit in visits
            for number in (0, 50)
        ),
    )
    assert_rows(audits.overlapping_stays(fact_df), [(50, _april(7), _april(10), 3)])


def test_code_repair_recovers_only_records_without_other_errors(spark, dims):
    mistyped_rows = [{"i94port": " aaa"}] * 2 + [
        {"i94port": " aaa", "i94addr": "ca"},
        {"i94port": " aaa", "i94visa": 9.0},
    ]
    rejected_df = rejected_records(
        records(spark, {}, *mistyped_rows, {"i94port": "ZZZ", "i94addr": "ca"}), dims
    )
    assert_rows(
        codes.code_repairs(rejected_df, dims),
        [("port", " aaa", "AAA", 3, 2), ("state", "ca", "CA", 2, 1)],
    )


def test_date_dimension_includes_iso_week_and_fiscal_year(spark):
    stay = {"arrival_date": date(2016, 1, 3), "departure_date": date(2016, 9, 30)}
    fact_df = fact(
        spark,
        stay | {"entry_date": "10012016"},
        stay | {"entry_date": "D/S", "departure_date": None},
    )
    expected = [
        (date(2016, 1, 3), 2016, 1, 1, 2015, 53, 7, 2016),
        (date(2016, 9, 30), 2016, 3, 9, 2016, 39, 5, 2016),
        (date(2016, 10, 1), 2016, 4, 10, 2016, 39, 6, 2017),
    ]
    assert_rows(date_dimension(fact_df), expected)
