"""Reports over job run history. A job's runs are ordered by ``started_at``, then ``run_id``."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from landfall.functions.times import time_literal
from landfall.operators.joins import skew_join
from landfall.operators.ordered import (
    RunningAggregate,
    materialize_range_slices,
    with_preceding_values,
    with_running_aggregates,
)

JOB_KEY = ["job_id"]
RUN_ORDER = ["started_at", "run_id"]


def succeeded(runs: DataFrame) -> DataFrame:
    return runs.filter(col("outcome") == "succeeded")


def get_successful_runs_with_counts(runs: DataFrame) -> DataFrame:
    """Return successful runs that report a non-negative row count."""
    return succeeded(runs).filter(col("rows_written") >= 0)


def get_latest_job_state(
    specs: DataFrame, runs: DataFrame, stale_before: datetime
) -> DataFrame:
    """Return each job's last successful run, fallback cursor, failure count since that run, and ``is_stale`` flag."""
    sort_key = struct(*RUN_ORDER)
    successful_runs = succeeded(runs)
    last_success = successful_runs.groupBy(JOB_KEY).agg(
        F.max(sort_key).alias("last"),
        max_by("cursor_value", when(col("cursor_value").isNotNull(), sort_key)).alias(
            "saved_cursor"
        ),
    )
    failed_runs = skew_join(
        runs.filter(col("outcome") == "failed"), last_success, JOB_KEY, "left"
    )
    failure_counts = (
        failed_runs.filter(col("last").isNull() | (sort_key > col("last")))
        .groupBy(JOB_KEY)
        .count()
    )
    return (
        specs.join(last_success, JOB_KEY, "left")
        .join(failure_counts, JOB_KEY, "left")
        .select(
            "job_id",
            col("last.run_id").alias("last_run_id"),
            col("last.started_at").alias("last_success_at"),
            coalesce("saved_cursor", "cursor_start").alias("fallback_cursor"),
            zeroifnull("count").alias("failures_since"),
            coalesce(
                col("last.started_at") < time_literal(stale_before), lit(True)
            ).alias("is_stale"),
        )
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find runs that overlap earlier runs of the same job, with the count, first run ID and latest end time of those.

    Uses a sweep line over start and end events instead of a self-join. End events sort before start events at the
    same timestamp, so a run that starts exactly when another ends does not overlap it.
    """
    has_duration = col("finished_at") > col("started_at")
    start_event = struct(col("started_at").alias("at"), lit(True).alias("is_start"))
    end_event = struct(col("finished_at").alias("at"), lit(False).alias("is_start"))
    run_events = when(has_duration, array(start_event, end_event)).otherwise(
        array(start_event)
    )
    events = runs.select(*JOB_KEY, *RUN_ORDER, "finished_at", inline(run_events))

    is_start = col("is_start")
    event_order = ["at", "is_start", "run_id"]
    running_stats = with_running_aggregates(
        materialize_range_slices(events, JOB_KEY, event_order),
        JOB_KEY,
        event_order,
        open_runs=RunningAggregate(
            F.sum, when(has_duration, when(is_start, 1).otherwise(-1))
        ),
        open_until=RunningAggregate(F.max, col("finished_at")),
        # If any run is still open, the earliest-starting run among those that end later must be open too.
        first_open=RunningAggregate(
            F.min, when(~is_start, struct(*RUN_ORDER)), after=True
        ),
    )
    return running_stats.filter(is_start & (col("open_runs") > 0)).select(
        "run_id",
        "job_id",
        "open_runs",
        col("first_open.run_id").alias("first_open_run_id"),
        "open_until",
    )


def find_cursor_regressions(runs: DataFrame) -> DataFrame:
    """Find successful runs whose saved cursor is in the ``future`` or below ``previous_high`` (``fell_back``)."""
    cursor = col("cursor_value")
    cursors_df = (
        succeeded(runs)
        .filter(cursor.isNotNull())
        .select(*JOB_KEY, *RUN_ORDER, "finished_at", cursor)
    )
    cursors_df = with_running_aggregates(
        materialize_range_slices(cursors_df, JOB_KEY, RUN_ORDER),
        JOB_KEY,
        RUN_ORDER,
        previous_high=RunningAggregate(F.max, cursor),
    )
    fault = when(cursor > col("finished_at"), "future").when(
        cursor < col("previous_high"), "fell_back"
    )
    return cursors_df.select(
        "run_id", "job_id", cursor, "previous_high", fault.alias("fault")
    ).dropna(subset=["fault"])


def find_volume_anomalies(
    runs: DataFrame, window_size: int = 7, factor: int = 3
) -> DataFrame:
    """Find runs whose row count is over ``factor`` times above or below the median of the prior ``window_size`` runs."""
    row_counts = get_successful_runs_with_counts(runs).select(
        *JOB_KEY, *RUN_ORDER, "rows_written"
    )
    windowed_df = with_preceding_values(
        materialize_range_slices(row_counts, JOB_KEY, RUN_ORDER),
        JOB_KEY,
        RUN_ORDER,
        "rows_written",
        window_size,
    )
    # Cast to decimal because multiplying a 64-bit count could overflow.
    rows_written, median_rows = (
        col(name).cast("decimal(19,0)") for name in ("rows_written", "usual_rows")
    )
    direction = when(rows_written > median_rows * factor, "high").when(
        rows_written * factor < median_rows, "low"
    )
    return (
        windowed_df.filter(size("preceding") == window_size)
        .withColumn("usual_rows", get(sort_array("preceding"), window_size // 2))
        .select(
            "run_id",
            "job_id",
            "rows_written",
            "usual_rows",
            direction.alias("direction"),
        )
        .dropna(subset=["direction"])
    )
