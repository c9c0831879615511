"""Tests that compare sketch estimates with exact values and evaluate models on held-out runs."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import mean, median

import pytest
from pyspark.sql.functions import expr

from landfall.monitoring import models
from landfall.operators.profiling import (
    profile_columns,
    find_hot_keys,
    compute_split_bounds,
)
from landfall.queries.monitoring import fleet
from landfall.queries.profiling import shipments
from tests.support import assert_rows_equal, get_data_dir, run_sql

HOLDOUT_START = datetime(2025, 3, 22)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_is_quantile(estimate, quantile, sorted_values):
    assert estimate in sorted_values
    assert (
        bisect_left(sorted_values, estimate)
        <= (quantile + 0.005) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (quantile - 0.005) * len(sorted_values) - 1
    )


def test_column_profile(spark, data_dir):
    columns, rows = run_sql("FROM shipment_revisions", data_dir)
    expected = {
        column: (
            len(values),
            values.count(None),
            approx_count(len(set(values) - {None})),
        )
        for column, values in zip(columns, zip(*rows))
    }
    assert {
        row[0]: row[1:]
        for row in shipments.approx_column_profile(spark, data_dir).collect()
    } == expected


def test_all_null_column_has_no_distinct_values_or_split_bounds(frame):
    nulls_df = frame([(None,), (None,)], "`a.b` int")
    assert_rows_equal(profile_columns(nulls_df), [("a.b", 2, 2, 0)])
    assert compute_split_bounds(nulls_df, "a.b", ranges=4).isEmpty()


def test_split_bounds(spark, data_dir):
    _, rows = run_sql("SELECT account_id FROM shipment_revisions", data_dir)
    sorted_ids = sorted(account_id for (account_id,) in rows if account_id is not None)
    bounds = sorted(shipments.approx_split_bounds(spark, data_dir).collect())
    assert [bound.cut_no for bound in bounds] == list(range(1, 16))
    for bound in bounds:
        assert_is_quantile(bound.upper_bound, bound.cut_no / 16, sorted_ids)
        assert (bound.value_count, bound.null_count) == (
            len(sorted_ids),
            len(rows) - len(sorted_ids),
        )


def test_distinct_rollup(spark, data_dir):
    _, rows = run_sql(
        "SELECT committed_at::DATE, tracking_no FROM shipment_revisions", data_dir
    )

    def get_tracking_numbers(day, window_days):
        return [
            tracking_no
            for load_date, tracking_no in rows
            if 0 <= (day - load_date).days < window_days
        ]

    expected = {
        day: (
            len(get_tracking_numbers(day, 1)),
            *(
                approx_count(len(set(get_tracking_numbers(day, window_days))))
                for window_days in (1, 7, math.inf)
            ),
        )
        for day in {day for day, _ in rows}
    }
    assert {
        row[0]: row[1:]
        for row in shipments.approx_distinct_rollup(spark, data_dir).collect()
    } == expected


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key = expr(
        "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END"
    )
    (hot_key_row,) = find_hot_keys(spark.range(400_000), [], key, share=0.01).collect()
    assert hot_key_row == ("hot", pytest.approx(4000, abs=400), 400_000)


def test_duration_model_beats_median_baselines_on_holdout_runs(spark):
    data_dir = get_data_dir("sf0.1")
    sql = f"""SELECT run_id, job_id, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6,
                     started_at < '{HOLDOUT_START}'
              FROM load_runs WHERE outcome = 'succeeded' AND rows_written >= 0 AND finished_at > started_at"""
    _, runs = run_sql(sql, data_dir)
    durations_by_job = defaultdict(list)
    for _, job_id, seconds, _ in filter(lambda run: run[3], runs):
        durations_by_job[job_id].append(seconds)
    global_median = median(
        seconds for durations in durations_by_job.values() for seconds in durations
    )

    predictions_df = fleet.load_duration_model(spark, data_dir)
    assert_rows_equal(
        predictions_df.drop("predicted_seconds"),
        [run[:3] for run in runs if not run[3]],
    )
    holdout_runs = predictions_df.collect()

    def mean_abs_log_error(predict):
        return mean(
            abs(math.log(predict(run) / run.actual_seconds)) for run in holdout_runs
        )

    model_error = mean_abs_log_error(lambda run: run.predicted_seconds)
    assert model_error <= 0.6 * mean_abs_log_error(lambda run: global_median)
    assert model_error <= mean_abs_log_error(
        lambda run: median(durations_by_job[run.job_id] or [global_median])
    )


def test_duration_model_handles_unseen_jobs_and_predicts_null_without_training_data(
    frame,
):
    past_runs = [(1, 0, 10.0), (1, 100, 110.0), (1, 200, 210.0)]
    train_df = frame(past_runs, "job_id int, rows_written int, actual_seconds double")
    test_df = frame([(1, 50), (2, 0)], "job_id int, rows_written int")
    assert_rows_equal(
        models.fit_duration_model(train_df).predict(test_df),
        [(1, 50, 60.0), (2, 0, 10.0)],
    )
    assert_rows_equal(
        models.fit_duration_model(train_df.limit(0)).predict(test_df),
        [(1, 50, None), (2, 0, None)],
    )


def test_volume_forecast_beats_per_job_mean_on_holdout_week(spark):
    data_dir = get_data_dir("sf0.1")
    sql = """SELECT job_id, started_at::DATE, sum(rows_written) FROM load_runs
             WHERE outcome = 'succeeded' AND rows_written >= 0 GROUP BY ALL"""
    volumes = {
        (job_id, day): row_count for job_id, day, row_count in run_sql(sql, data_dir)[1]
    }
    history = defaultdict(list)
    for (job_id, day), row_count in volumes.items():
        if day < HOLDOUT_START.date():
            history[job_id].append(row_count)
    holdout_days = [HOLDOUT_START.date() + timedelta(days=n) for n in range(7)]

    forecast_df = fleet.load_volume_forecast(spark, data_dir)
    expected = [
        (job, day, volumes.get((job, day)))
        for job in history
        for day in holdout_days
        if len(history[job]) >= 7
    ]
    assert_rows_equal(
        forecast_df.filter("forecast_rows >= 0").drop("forecast_rows"), expected
    )
    rows_with_actuals = forecast_df.dropna().collect()

    def median_abs_log_error(predict):
        return median(
            abs(math.log1p(predict(row)) - math.log1p(row.actual_rows))
            for row in rows_with_actuals
        )

    assert median_abs_log_error(
        lambda row: row.forecast_rows
    ) <= 0.9 * median_abs_log_error(lambda row: mean(history[row.job_id]))


def test_forecast_models_weekends_separately_and_ignores_backfill_outlier(frame):
    monday = date(2025, 3, 3)
    volumes = [100, 100, 10**9, 100, 100, 0, 0] + [100, 100, 100, 100, 100, 0, 0]
    history = [
        (1, monday + timedelta(days=n), row_count)
        for n, row_count in enumerate(volumes)
    ]
    forecast_df = models.forecast_volumes(
        frame(history, "job_id int, load_date date, actual_rows int"), date(2025, 3, 17)
    )
    assert [
        row.forecast_rows for row in sorted(forecast_df.collect())
    ] == pytest.approx(volumes[7:])
