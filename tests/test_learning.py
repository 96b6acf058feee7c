"""Tests that the models beat naive baselines on holdout data, avoid target leakage and handle edge cases."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, mode

from entrymart.analytics.counts import count_daily_arrivals
from entrymart.analytics.stays import filter_completed_stays
from entrymart.learning import queries
from entrymart.learning.destination import backtest_destinations, with_known_state
from entrymart.learning.forecast import backtest_arrivals
from entrymart.learning.segments import QUARTER_SHARE_COLUMNS, season_segments
from entrymart.learning.stay_length import backtest_stay_lengths
from entrymart.plans.star import StarSchema
from tests.compare import assert_rows
from tests.samples import day_count, fact, records

HOLDOUT_START = date(2016, 11, 1)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def star(spark, folder):
    return StarSchema.from_folder(spark, folder)


def test_stay_length_model_beats_median_baseline(spark, folder, star):
    stays_df = filter_completed_stays(star.fact)
    median = (
        stays_df.where(col("arrival_date") < HOLDOUT_START)
        .agg(F.median("stay_days"))
        .first()[0]
    )
    holdout_pdf = queries.stay_length_model(spark, folder).toPandas()
    log_actual = np.log1p(holdout_pdf.stay_days)
    assert (
        len(holdout_pdf) == stays_df.where(col("arrival_date") >= HOLDOUT_START).count()
    )
    assert (
        abs(np.log1p(holdout_pdf.predicted_days) - log_actual).mean()
        <= 0.8 * abs(np.log1p(median) - log_actual).mean()
    )


@pytest.mark.parametrize("training_stays", [[], [0], [3, 3], [3, 30]])
def test_stay_length_model_ignores_departure_date_and_handles_unseen_values(
    spark, training_stays
):
    training_rows = [
        {"departure_date": date(2016, 4, 1) + timedelta(days), "age": days}
        for days in training_stays
    ]
    holdout_row = {
        "arrival_date": HOLDOUT_START,
        "origin_country_code": "new",
        "age": -4,
        "entry_date": "01011900",
    }
    fact_df = fact(
        spark,
        *training_rows,
        *({**holdout_row, "departure_date": day} for day in (HOLDOUT_START, date.max))
    )
    prediction_a, prediction_b = (
        row.predicted_days
        for row in backtest_stay_lengths(fact_df, HOLDOUT_START).collect()
    )
    assert 0 <= prediction_a == prediction_b <= 30


def test_destination_model_beats_majority_class_baseline(spark, folder, star):
    labeled_df = with_known_state(star.staged, star.dims).where(
        "known_state IS NOT NULL"
    )
    majority_state, training_count = (
        labeled_df.where(col("arrdate") < HOLDOUT_START)
        .agg(mode("known_state"), count("*"))
        .first()
    )
    predictions_pdf = queries.destination_state_model(spark, folder).toPandas()
    assert (
        len(predictions_pdf) == star.staged.count() - training_count
        and predictions_pdf.predicted_state.notna().all()
    )
    eval_pdf = predictions_pdf.dropna(subset="known_state")
    assert (eval_pdf.predicted_state == eval_pdf.known_state).mean() >= (
        eval_pdf.known_state == majority_state
    ).mean() + 0.25


def test_destination_model_predicts_only_training_labels_and_ignores_holdout_labels(
    spark, dims
):
    holdout_row = {"arrdate": day_count(2016, 11, 1), "i94addr": "NY"}
    edge_cases = [
        {"i94addr": None, "i94port": None, "i94res": float("nan")},
        {"arrdate": 0.0, "i94port": "new"},
    ]
    records_df = records(
        spark, {}, *({**holdout_row, "cicid": cicid} for cicid in range(5)), *edge_cases
    )
    assert_rows(
        backtest_destinations(records_df, dims, HOLDOUT_START).select(
            "predicted_state"
        ),
        [("CA",)] * 7,
    )


def test_forecast_beats_seasonal_naive_baseline(spark, folder, star):
    history = {
        (port, day): arrivals
        for port, day, arrivals in count_daily_arrivals(
            star.fact, "port_code"
        ).collect()
    }
    start_date = date(2016, 12, 4)
    forecast_rows = queries.port_arrival_forecast(spark, folder).collect()
    assert len(forecast_rows) == 28 * len(
        {port for port, day in history if day < start_date}
    )
    model_error = naive_error = 0.0
    for port, day, actual, forecast in forecast_rows:
        assert actual == history.get((port, day), 0) and forecast >= 0
        model_error += (forecast - actual) ** 2
        naive_error += (
            history.get(
                (port, start_date + timedelta((day - start_date).days % 7 - 7)), 0
            )
            - actual
        ) ** 2
    assert model_error < naive_error


def test_forecast_extends_weekly_pattern_regardless_of_holdout_actuals(spark):
    monday = date(2016, 12, 5)
    monday_arrivals = [
        {"arrival_date": monday - timedelta(weeks=weeks)} for weeks in (1, 2, 3)
    ] * 2
    fact_df = fact(
        spark,
        *monday_arrivals,
        {"arrival_date": None},
        {"arrival_date": monday + timedelta(1)}
    )
    assert_rows(
        backtest_arrivals(fact_df, monday, 2),
        [("AAA", monday, 0, 2.0), ("AAA", monday + timedelta(1), 1, 0.0)],
    )


def test_segments_are_compact_and_assign_countries_to_nearest_centroid(spark, folder):
    countries_pdf = queries.origin_season_segments(spark, folder).toPandas()
    profiles_pdf = countries_pdf[list(QUARTER_SHARE_COLUMNS.values())]
    centroid_distances = np.linalg.norm(
        profiles_pdf - profiles_pdf.groupby(countries_pdf.segment).transform("mean"),
        axis=1,
    )
    assert set(countries_pdf.segment) == set(range(5)) and np.allclose(
        profiles_pdf.sum(axis=1), 1
    )
    for centroid in profiles_pdf.groupby(countries_pdf.segment).mean().to_numpy():
        assert (
            centroid_distances <= np.linalg.norm(profiles_pdf - centroid, axis=1) + 0.01
        ).all()
    assert (centroid_distances**2).sum() <= 0.5 * (
        (profiles_pdf - profiles_pdf.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("months", [[], [1], [1, 2, 7]])
def test_handles_fewer_profiles_than_segments(spark, months):
    fact_df = fact(
        spark,
        *(
            {"origin_country_code": str(month), "arrival_date": date(2016, month, 1)}
            for month in months
        )
    )
    countries = season_segments(fact_df).collect()
    assert len(countries) == len(months)
    assert len({row.segment for row in countries}) == len(
        {row.q1_share for row in countries}
    )
