"""Tests that sketch estimates stay within their error bounds of the exact results."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from entrymart.analytics.queries import (
    approx_distinct_admissions,
    approx_stay_quantiles,
)
from entrymart.analytics.summaries import admission_sketches, estimate_admissions
from entrymart.plans.queries import fact_immigration


@pytest.fixture(scope="module", params=["supplied", "dirty"])
def folder(request, data_root, dirty_folder):
    return str(data_root / "sf0.01") if request.param == "supplied" else dirty_folder


@pytest.fixture(scope="module")
def fact_rows(spark, folder):
    return fact_immigration(spark, folder).filter("arrival_date IS NOT NULL").collect()


def test_approx_distinct_admissions_within_tolerance(spark, folder, fact_rows):
    admission_numbers = defaultdict(list)
    for row in fact_rows:
        if (row.admission_number or 0) > 0:
            state = row.us_state_code
            for group_key in (
                (state, row.arrival_date.replace(day=1)),
                (state, None),
                (None, None),
            ):
                admission_numbers[group_key].append(row.admission_number)
    estimates = approx_distinct_admissions(spark, folder).collect()
    assert len(estimates) == len(admission_numbers)
    for state, month, arrivals, admissions in estimates:
        assert arrivals == len(admission_numbers[state, month])
        assert admissions == pytest.approx(
            len(set(admission_numbers[state, month])), rel=0.05, abs=2
        )


def test_sketches_have_bounded_size_and_deduplicate_across_states(spark):
    visits_df = spark.range(600_000).selectExpr(
        "string(id % 3) AS us_state_code",
        "DATE '2016-04-01' AS arrival_date",
        "1 + id div 3 AS admission_number",
    )
    sketches_df = admission_sketches(visits_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 20_000
    assert [
        row.admissions for row in estimate_admissions(sketches_df).collect()
    ] == pytest.approx([200_000] * 7, rel=0.05)


def test_approx_stay_quantiles_within_rank_error_bound(spark, folder, fact_rows):
    stay_lengths = defaultdict(list)
    for row in fact_rows:
        if row.departure_date and row.departure_date >= row.arrival_date:
            stay_lengths[row.origin_country_code].append(
                (row.departure_date - row.arrival_date).days
            )
    estimates = approx_stay_quantiles(spark, folder).collect()
    assert len(estimates) == len(stay_lengths)
    for country, count, *quantiles in estimates:
        assert count == len(stay_lengths[country]) and quantiles == sorted(quantiles)
        ranked = list(enumerate(sorted(stay_lengths[country]), 1))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in {
                days
                for rank, days in ranked
                if abs(rank - probability * count) <= 0.01 * count + 1
            }
