"""Per-job models of load duration and output volume.

Both are fitted using grouped medians. This trains every job's model in a single aggregation with bounded memory, and
is robust to outliers such as hung runs and one-off backfills.
"""

import calendar
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    median,
    percentile_approx,
    sequence,
    to_date,
    weekday,
    when,
)

from landfall.functions.times import MICROS_PER_SECOND, micros_between
from landfall.monitoring.runs import JOB_KEY, get_successful_runs_with_counts
from landfall.operators.joins import skew_join
from landfall.operators.profiling import QUANTILE_ACCURACY

_SMALL_RUN_QUANTILE = 0.1


def get_run_durations(runs: DataFrame) -> DataFrame:
    """Return successful runs that have a row count and a positive duration, added as ``actual_seconds``."""
    seconds = micros_between(col("started_at"), col("finished_at")) / MICROS_PER_SECOND
    finished_runs = get_successful_runs_with_counts(runs).filter(
        col("finished_at") > col("started_at")
    )
    return finished_runs.withColumn("actual_seconds", seconds)


class DurationModel(NamedTuple):
    """Linear duration model: fixed ``overhead`` plus a ``per_row`` cost. Jobs not in ``jobs`` use the global values."""

    overhead: float | None
    per_row: float
    jobs: DataFrame

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` from ``job_id`` and ``rows_written``; null only if there were no training runs."""
        overhead = coalesce("_overhead", lit(self.overhead).cast("double"))
        seconds = overhead + coalesce("_per_row", lit(self.per_row)) * col(
            "rows_written"
        )
        return skew_join(runs, self.jobs, JOB_KEY, "left").select(
            *runs.columns, seconds.alias("predicted_seconds")
        )


def fit_duration_model(durations: DataFrame) -> DurationModel:
    """Estimate the overhead from the smallest runs of all jobs, and each job's per-row cost from the remaining time."""
    row_count = col("rows_written")
    seconds = col("actual_seconds")
    small_run_rows, median_rows = durations.agg(
        _approx_quantile(row_count, _SMALL_RUN_QUANTILE), _approx_quantile(row_count)
    ).first()
    overhead = (
        durations.filter(row_count <= lit(small_run_rows))
        .agg(_approx_quantile(seconds))
        .first()[0]
    )

    global_overhead = lit(overhead).cast("double")
    per_row = when(
        row_count > 0, greatest(seconds - global_overhead, lit(0.0)) / row_count
    )
    # Exclude small runs, where noise in the overhead dominates the per-row cost.
    global_per_row = (
        durations.filter(row_count >= lit(median_rows))
        .agg(_approx_quantile(per_row))
        .first()[0]
    )
    job_coefficients = durations.groupBy(JOB_KEY).agg(
        least(_approx_quantile(seconds), global_overhead).alias("_overhead"),
        _approx_quantile(per_row).alias("_per_row"),
    )
    return DurationModel(overhead, global_per_row or 0.0, job_coefficients)


def compute_daily_volumes(runs: DataFrame) -> DataFrame:
    """Return ``actual_rows`` per job and ``load_date``, omitting days on which no successful run has a row count."""
    daily_runs = get_successful_runs_with_counts(runs).groupBy(
        *JOB_KEY, to_date("started_at").alias("load_date")
    )
    return daily_runs.agg(F.sum("rows_written").alias("actual_rows"))


def forecast_volumes(
    history: DataFrame, start_date: date, days: int = 7, min_history: int = 7
) -> DataFrame:
    """Predict ``forecast_rows`` per ``load_date`` from ``start_date``, for jobs with at least ``min_history`` days.

    On a log scale, each job has one baseline for weekdays and one for weekends. All jobs share a single trend, the
    median week-over-week change.
    """
    is_weekend = weekday("load_date") >= calendar.SATURDAY
    log_volumes = history.select(
        *JOB_KEY, "load_date", log1p("actual_rows").alias("volume")
    )
    prior_week = log_volumes.select(
        *JOB_KEY,
        date_add("load_date", 7).alias("load_date"),
        col("volume").alias("earlier")
    )
    week_over_week = log_volumes.join(prior_week, [*JOB_KEY, "load_date"])
    weekly_change = (
        week_over_week.agg(_approx_quantile(col("volume") - col("earlier"))).first()[0]
        or 0.0
    )
    trend = datediff("load_date", lit(start_date)) * weekly_change / 7

    # Each job has one row per day here, so exact medians are cheap.
    detrended = col("volume") - trend
    baselines = log_volumes.groupBy(JOB_KEY).agg(
        count("*").alias("known_days"),
        median(when(is_weekend, detrended)).alias("weekend"),
        median(when(~is_weekend, detrended)).alias("workday"),
    )
    dates = explode(
        sequence(lit(start_date), lit(start_date + timedelta(days=days - 1)))
    )
    forecast_df = baselines.filter(col("known_days") >= min_history).withColumn(
        "load_date", dates
    )
    log_forecast = (
        coalesce(when(is_weekend, col("weekend")), "workday", "weekend") + trend
    )
    return forecast_df.select(
        *JOB_KEY,
        "load_date",
        greatest(expm1(log_forecast), lit(0.0)).alias("forecast_rows")
    )


def _approx_quantile(value: Column, quantile: float = 0.5) -> Column:
    return percentile_approx(value, quantile, QUANTILE_ACCURACY)
