"""Reports that join a storage listing with the run ledger and job configuration. They never delete files.

A job's *versions* are its successful, finished runs, ordered by finish time.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    count,
    count_if,
    greatest,
    inline_outer,
    lit,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)

from landfall.functions.columns import first_matching_label, is_true
from landfall.functions.times import MICROS_PER_SECOND, micros_between, time_literal
from landfall.monitoring.runs import JOB_KEY, succeeded
from landfall.operators.joins import skew_join
from landfall.operators.ordered import (
    RunningAggregate,
    materialize_range_slices,
    with_running_aggregates,
)
from landfall.tables.compaction import TARGET_FILE_BYTES

SMALL_FILE_BYTES = 32 * 1024 * 1024
_RUN_KEY = ["job_id", "run_id"]
_VERSION_ORDER = ["finished_at", "run_id"]


def find_expired_files(
    files_df: DataFrame, runs_df: DataFrame, specs_df: DataFrame, now: datetime
) -> DataFrame:
    """Return files whose version was superseded by an overwrite and exceeds all of the job's retention limits."""
    retain_hours = zeroifnull("retain_hours")
    retain_versions = zeroifnull("retain_versions")
    retention_df = specs_df.filter((retain_hours > 0) | (retain_versions > 0)).select(
        *JOB_KEY, "retain_hours", "retain_versions"
    )
    versions_df = skew_join(_versions(runs_df), retention_df, JOB_KEY)
    ranked_df = with_running_aggregates(
        materialize_range_slices(versions_df, JOB_KEY, _VERSION_ORDER),
        JOB_KEY,
        _VERSION_ORDER,
        superseded_at=RunningAggregate(
            F.min, when(col("overwrites"), col("finished_at")), after=True
        ),
        later_versions=RunningAggregate(F.sum, lit(1), after=True),
    )
    age_micros = micros_between(col("superseded_at"), time_literal(now))
    exceeds_age_limit = (retain_hours <= 0) | (
        age_micros > retain_hours.cast("decimal(10,0)") * 3600 * MICROS_PER_SECOND
    )
    expired_df = ranked_df.filter(
        col("superseded_at").isNotNull()
        & exceeds_age_limit
        & (col("later_versions") >= retain_versions)
    )
    return skew_join(files_df, expired_df, _RUN_KEY).select(
        "file_path", *_RUN_KEY, "size_bytes", "superseded_at"
    )


def find_orphan_files(
    files_df: DataFrame,
    runs_df: DataFrame,
    now: datetime,
    grace_period: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Return files older than ``grace_period`` that belong to no successful or running load, with the ``reason``."""
    candidates_df = files_df.filter(
        col("modified_at") < time_literal(now - grace_period)
    )
    reasons = {
        "no_run": col("run_id").isNull(),
        "unknown_run": col("outcome").isNull(),
        "failed_run": col("outcome") == "failed",
    }
    return (
        skew_join(candidates_df, runs_df.select(*_RUN_KEY, "outcome"), _RUN_KEY, "left")
        .select(
            "file_path",
            *_RUN_KEY,
            "size_bytes",
            first_matching_label(reasons).alias("reason")
        )
        .dropna(subset=["reason"])
    )


def find_compaction_candidates(files_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return folders with at least two small live files, and the number of ``target_files`` to compact them into."""
    versions_df = _versions(runs_df)
    version_key = struct(*_VERSION_ORDER)
    last_overwrites_df = (
        versions_df.filter("overwrites")
        .groupBy(JOB_KEY)
        .agg(F.max(version_key).alias("last_overwrite"))
    )
    live_versions_df = skew_join(
        versions_df, last_overwrites_df, JOB_KEY, "left"
    ).filter(~is_true(version_key < col("last_overwrite")))

    is_small = col("size_bytes") < SMALL_FILE_BYTES
    folder = regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder")
    live_files_df = skew_join(files_df, live_versions_df, _RUN_KEY, "left_semi")
    folder_stats_df = live_files_df.groupBy(*JOB_KEY, folder).agg(
        count("*").alias("live_files"),
        count_if(is_small).alias("small_files"),
        F.sum(when(is_small, col("size_bytes"))).alias("small_bytes"),
    )
    target_files = greatest(ceil(col("small_bytes") / TARGET_FILE_BYTES), lit(1))
    return folder_stats_df.filter(col("small_files") >= 2).withColumn(
        "target_files", target_files
    )


def storage_by_tag(files_df: DataFrame, specs_df: DataFrame) -> DataFrame:
    """Return the job count, file count and total bytes per tag.

    Untagged storage is reported under a null tag. Files are pre-aggregated per job.
    """
    job_totals_df = files_df.groupBy(JOB_KEY).agg(
        count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )
    tags = array_distinct(
        F.filter(
            "tags", lambda tag: tag.tag_key.isNotNull() & tag.tag_value.isNotNull()
        )
    )
    tagged_df = job_totals_df.join(
        specs_df.select(*JOB_KEY, "tags"), JOB_KEY, "left"
    ).select("files", "bytes", inline_outer(tags))
    return tagged_df.groupBy("tag_key", "tag_value").agg(
        count("*").alias("jobs"),
        F.sum("files").alias("file_count"),
        F.sum("bytes").alias("total_bytes"),
    )


def _versions(runs_df: DataFrame) -> DataFrame:
    is_overwrite = (col("write_mode") == "overwrite").alias("overwrites")
    return (
        succeeded(runs_df)
        .dropna(subset=["finished_at"])
        .select(*JOB_KEY, *_VERSION_ORDER, is_overwrite)
    )
