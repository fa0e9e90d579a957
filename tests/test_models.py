"""Tests that evaluate models on held-out data and compare PageRank with a direct linear solution."""

import math
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from footfall.functions.times import DAY, HOUR
from footfall.operators import groups, walks
from footfall.operators.forecast import forecast_views
from footfall.operators.propensity import predict_checkout
from footfall.plans import models, navigation, sessions
from footfall.plans.models import TRAINING_END
from footfall.sources.exports import ExportReader
from tests.support import (
    assert_rows,
    read_export_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
)

FLOW_SCHEMA = "from_page string, to_page string, move_count long"


def count_views_per_hour(data_dir):
    view_times = (
        time
        for time, _, _, event_type, _ in read_export_rows(data_dir, "lake_events")
        if event_type == "page_view" and time
    )
    return Counter(
        time.replace(minute=0, second=0, microsecond=0) for time in view_times
    )


def test_forecast_covers_every_hour_of_a_week(run_job, data_dir):
    result = collect_sorted_rows(run_job(models.forecast_hourly_page_views, data_dir))
    hourly_views = count_views_per_hour(data_dir)
    hours = [TRAINING_END + offset * HOUR for offset in range(168)]
    assert [row[:2] for row in result] == [(hour, hourly_views[hour]) for hour in hours]
    assert all(0 <= forecast < math.inf for *_, forecast in result)


def test_forecast_outperforms_naive_baselines(run_job, sample_data):
    hours, actual, forecast = map(
        np.array,
        zip(
            *collect_sorted_rows(
                run_job(models.forecast_hourly_page_views, sample_data)
            )
        ),
    )
    hourly_views = count_views_per_hour(sample_data)
    previous_week = np.array([hourly_views[hour - 7 * DAY] for hour in hours])
    forecast_mae, mean_baseline_mae, seasonal_naive_mae = (
        np.abs(actual - predicted).mean()
        for predicted in (forecast, previous_week.mean(), previous_week)
    )
    assert (
        forecast_mae <= 0.95 * mean_baseline_mae and forecast_mae <= seasonal_naive_mae
    )


def test_forecast_does_not_leak_future_data(spark, run_job, sample_data):
    training_df = (
        ExportReader(spark, sample_data).lake().where(col("event_time") < TRAINING_END)
    )
    full_data_forecast = run_job(models.forecast_hourly_page_views, sample_data).drop(
        "actual_views"
    )
    assert_rows(
        forecast_views(training_df, TRAINING_END).drop("actual_views"),
        collect_sorted_rows(full_data_forecast),
    )


def make_constant_rate_views(
    spark, lookback_days: int, n_days: int, views_per_hour: int
):
    """Generate `n_days` of page views at a constant rate, starting `lookback_days` before `TRAINING_END`."""
    start_seconds = int((TRAINING_END - lookback_days * DAY).timestamp())
    return spark.range(n_days * 24 * views_per_hour).selectExpr(
        f"timestamp_seconds({start_seconds} + id div {views_per_hour} * 3600) AS event_time",
        "'page_view' AS event_type",
    )


@pytest.mark.parametrize(
    "periods",
    [
        pytest.param([(84, 21, 10)], id="only old history"),
        pytest.param([(28, 28, 10), (3, 1, 20_000)], id="one flood"),
        pytest.param(
            [(3, 3, 10), (8800, 40, 1)], id="three days and clocks reset to 2001"
        ),
    ],
)
def test_forecast_is_robust_to_gaps_and_outliers(spark, periods):
    views_df = reduce(
        DataFrame.union,
        (make_constant_rate_views(spark, *period) for period in periods),
    )
    assert_rows(
        forecast_views(views_df, TRAINING_END).select("forecast_views"),
        [(10.0,)] * 168,
        tolerance=0.02,
    )


def test_every_holdout_session_has_label_and_probability(run_job, data_dir):
    lake_rows = read_export_rows(data_dir, "lake_events")
    payments = [
        (user, time)
        for time, user, page, event_type, _ in lake_rows
        if (page, event_type) == ("/pay", "page_view") and time
    ]
    expected = [
        (
            user,
            start_time,
            any(
                payer == user and start_time <= time <= end_time
                for payer, time in payments
            ),
        )
        for user, start_time, end_time, _ in collect_sorted_rows(
            run_sql(data_dir, sessions.COMPLETED_SESSIONS_SQL)
        )
        if start_time >= TRAINING_END
    ]
    result = run_job(models.predict_session_checkout, data_dir)
    assert_rows(result.drop("pay_probability"), expected)
    assert all(
        0 <= probability <= 1 for probability in result["pay_probability"].to_pylist()
    )


@pytest.mark.parametrize("sample", ["sample_data", "large_sample_data"])
def test_checkout_model_meets_minimum_auc(spark, request, sample):
    predictions = (
        models.predict_session_checkout(spark, request.getfixturevalue(sample))
        .toArrow()
        .to_pandas()
    )
    positive_scores, negative_scores = (
        predictions.pay_probability[predictions.reached_pay == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.70


def test_prediction_ignores_events_after_session_start(spark, run_job, sample_data):
    predictions = collect_sorted_rows(
        run_job(models.predict_session_checkout, sample_data)
    )
    user, start_time, _, probability = next(row for row in predictions if row[2])
    cutoff_filter = (col("event_time") <= start_time) | (
        col("event_type") == "session_end"
    )
    point_in_time_predictions = collect_sorted_rows(
        predict_checkout(
            ExportReader(spark, sample_data).lake().where(cutoff_filter), TRAINING_END
        )
    )
    assert (
        user,
        start_time,
        False,
        pytest.approx(probability),
    ) in point_in_time_predictions


def test_every_user_gets_exact_counts_and_a_segment(run_job, data_dir):
    timestamped_events = [
        (user, time, event_type)
        for time, user, _, event_type, _ in read_export_rows(data_dir, "lake_events")
        if time
    ]
    event_counts = Counter(
        (user, event_type) for user, _, event_type in timestamped_events
    )
    active_days = Counter(
        user
        for user, _ in {(user, time.date()) for user, time, _ in timestamped_events}
        if user is not None
    )
    counted_types = ("page_view", "click", "session_start")
    result = run_job(models.user_segments, data_dir)
    assert_rows(
        result.drop("segment"),
        [
            (
                user,
                *(event_counts[user, event_type] for event_type in counted_types),
                active_days[user],
            )
            for user in active_days
        ],
    )
    assert set(result["segment"].to_pylist()) <= {0, 1, 2, 3}


def test_segments_have_low_variance_and_are_ordered_by_view_count(run_job, sample_data):
    users = run_job(models.user_segments, sample_data).to_pandas().set_index("user_id")
    features = np.log1p(users.drop(columns="segment"))
    by_segment = features.groupby(users.segment)
    assert list(by_segment.view_count.mean().sort_values().index) == [0, 1, 2, 3]
    assert ((features - by_segment.transform("mean")) ** 2).sum().sum() <= (
        (features - features.mean()) ** 2
    ).sum().sum() / 3
    assert users.groupby(list(features.columns)).segment.nunique().max() == 1


def solve_page_rank(flows):
    page_index = {
        page: index
        for index, page in enumerate(sorted({source for source, _, _ in flows}))
    }
    transitions = np.zeros((len(page_index), len(page_index)))
    for source, target, count in flows:
        if target is not None:
            transitions[page_index[target], page_index[source]] = count
    transitions[:, transitions.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(len(page_index)) - 0.85 * transitions / transitions.sum(axis=0),
        np.ones(len(page_index)),
    )
    return zip(page_index, (ranks / ranks.sum()).tolist())


def test_page_rank_matches_direct_solution(run_job, data_dir):
    expected = solve_page_rank(
        collect_sorted_rows(run_sql(data_dir, navigation.PAGE_FLOWS_SQL))
    )
    assert_rows(run_job(navigation.page_importance, data_dir), expected, tolerance=1e-6)


def test_sharding_hub_pages_preserves_page_rank(spark, monkeypatch):
    monkeypatch.setattr(walks, "LINKS_PER_SHARD", 3)
    monkeypatch.setattr(groups, "SMALL_GROUP", 3)
    flows = [
        (f"/{page}", f"/{target}", page + target)
        for page in range(9)
        for target in range(page)
    ]
    flows += [("/0", None, 2), ("/1", "/8", 5), ("/8", "/8", 1), ("/8", None, 7)]
    assert_rows(
        walks.compute_page_rank(create_df(spark, flows, FLOW_SCHEMA)),
        solve_page_rank(flows),
        tolerance=1e-6,
    )


def test_sharding_hub_pages_preserves_reach_probability(spark, monkeypatch):
    monkeypatch.setattr(walks, "LINKS_PER_SHARD", 3)
    spokes = [f"/{i}" for i in range(20)]
    flows = [(spoke, target, 1) for spoke in spokes for target in ("/hub", None)]
    flows += [
        ("/hub", "/pay", 1),
        ("/hub", "/dead-end", 3),
        ("/pay", "/hub", 1),
        ("/dead-end", None, 3),
    ]
    probabilities_df = walks.reach_probability(
        create_df(spark, flows, FLOW_SCHEMA), moves=2
    )
    assert_rows(
        probabilities_df,
        [
            ("/pay", 1.0),
            ("/hub", 0.25),
            ("/dead-end", 0.0),
            *((spoke, 0.125) for spoke in spokes),
        ],
    )


def test_page_ids_are_rehashed_on_collision(spark, monkeypatch):
    original_hash = walks._number
    monkeypatch.setattr(
        walks,
        "_number",
        lambda url, seed: original_hash(url, seed) if seed else length(url),
    )
    flows = [("/buy", "/pay", 1), ("/buy", None, 3), ("/pay", None, 1)]
    probabilities_df = walks.reach_probability(
        create_df(spark, flows, FLOW_SCHEMA), moves=1
    )
    assert_rows(probabilities_df, [("/buy", 0.25), ("/pay", 1.0)])
