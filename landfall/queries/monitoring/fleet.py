"""Health reports for jobs and their runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.times import time_literal
from landfall.monitoring import models, runs
from landfall.monitoring.specs import find_spec_errors
from landfall.queries.inputs import PERIOD_END, WEEK_4, read_table
from landfall.workspace import materialize


def job_spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all job spec validation errors, including targets and checkpoints shared by multiple jobs."""
    return find_spec_errors(read_table(spark, data_dir, "job_specs"))


def ledger_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's last success, fallback cursor and later failures; flag it stale after a day without success."""
    specs = read_table(spark, data_dir, "job_specs")
    return runs.get_latest_job_state(
        specs,
        _read_ledger(spark, data_dir),
        stale_before=PERIOD_END - timedelta(days=1),
    )


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started before an earlier run of the same job finished and may have loaded duplicates."""
    return runs.find_overlapping_runs(_read_ledger(spark, data_dir))


def cursor_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose saved cursor regressed or is in the future, causing source rows to be reloaded or skipped."""
    return runs.find_cursor_regressions(_read_ledger(spark, data_dir))


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads with row counts over three times, or under a third of, the median of the job's previous seven."""
    return runs.find_volume_anomalies(_read_ledger(spark, data_dir))


def load_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the final week's run durations with predictions from a model of earlier weeks to detect slow runs."""
    durations = models.get_run_durations(_read_ledger(spark, data_dir))
    is_training = col("started_at") < time_literal(WEEK_4)
    predictions = models.fit_duration_model(durations.filter(is_training)).predict(
        durations.filter(~is_training)
    )
    return predictions.select("run_id", "job_id", "actual_seconds", "predicted_seconds")


def load_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job's daily row counts in the final week with a forecast trained on earlier weeks."""
    volumes = materialize(models.compute_daily_volumes(_read_ledger(spark, data_dir)))
    forecast_start = WEEK_4.date()
    forecast = models.forecast_volumes(
        volumes.filter(col("load_date") < forecast_start), forecast_start
    )
    join_keys = ["job_id", "load_date"]
    return forecast.join(volumes, join_keys, "left").select(
        *join_keys, "actual_rows", "forecast_rows"
    )


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_runs")
