"""Tests that every job with a SQL definition matches that definition's columns, types and rows exactly."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from entrymart.definitions import definition, has_definition
from entrymart.queries import named_queries
from tests import dirty_tables
from tests.compare import assert_matches_sql
from tests.samples import LARGE_SCALE_OPTIONS

DEFINED_QUERIES = [name for name in named_queries() if has_definition(name)]

# Jobs that return rows even for empty input, or have steps that could fail on it.
EMPTY_TABLE_QUERIES = [
    "quality_gate",
    "quality_distinct_codes",
    "immigration_column_profile",
    "fact_plausibility_audit",
    "demographic_correlations",
    "state_visitor_load",
    "arrivals_cube",
    "flow_raking",
    "traveler_linkage",
    "nearest_large_airport",
    "fact_partitioned_write",
    "fact_daily_upsert",
    "codelist_revision_replay",
    "stream_fact_ingest",
    "stream_open_stays",
]

# Together, these jobs cover every kind of join that decides whether to broadcast from a measured size.
NO_BROADCAST_QUERIES = [
    "fact_wide_export",
    "load_reconciliation",
    "dim_city_demographics",
    "record_version_conflicts",
    "airport_coordinate_faults",
    "airport_upsert",
    "traveler_linkage",
    "nearest_large_airport",
    "stream_reject_monitor",
]

CASES = [
    *(
        (name, scenario)
        for name in DEFINED_QUERIES
        for scenario in ("supplied", "dirty")
    ),
    *((name, "empty") for name in EMPTY_TABLE_QUERIES),
    *((name, "as_if_huge") for name in NO_BROADCAST_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_root, dirty_folder, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since each uses only one core on inputs this small."""
    scenarios = {
        "supplied": (str(data_root / "sf0.001"), {"spark.sql.ansi.enabled": "false"}),
        "dirty": (dirty_folder, {"spark.sql.session.timeZone": "Pacific/Chatham"}),
        "empty": (dirty_tables.write(tmp_path_factory.mktemp("empty"), rows=0), {}),
        "as_if_huge": (dirty_folder, LARGE_SCALE_OPTIONS),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            _assert_matches_definition, spark, case["name"], *scenarios[case["tables"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def _assert_matches_definition(
    spark: SparkSession, name: str, folder: str, options: dict[str, str]
) -> None:
    session = spark.newSession()
    for key, value in options.items():
        session.conf.set(key, value)
    assert_matches_sql(named_queries()[name](session, folder), definition(name), folder)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
