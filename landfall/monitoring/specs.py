"""Bulk validation of job specs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, lower

from landfall.functions.columns import is_true, matching_labels
from landfall.operators.joins import skew_join
from landfall.tables.bronze import WRITE_MODES

JOB_KINDS = ("incremental", "snapshot", "stream")


def find_spec_errors(specs: DataFrame) -> DataFrame:
    """Return one row per ``job_id`` and ``fault``, including paths shared by jobs. Null or empty values are unset."""

    def is_set(name: str) -> Column:
        return is_true(col(name) != "")

    kind = coalesce("job_kind", lit(""))
    mode = coalesce(lower("write_mode"), lit(""))
    error_conditions = {
        "bad_kind": ~kind.isin(*JOB_KINDS),
        "bad_source": sum(
            is_set(name).cast("int")
            for name in ("source_name", "query_text", "query_file")
        )
        != 1,
        "no_target": ~is_set("target_path"),
        "bad_mode": ~mode.isin(*WRITE_MODES),
        "no_cursor": (kind == "incremental")
        & (~is_set("cursor_column") | col("cursor_start").isNull()),
        "incremental_overwrite": (kind == "incremental") & (mode == "overwrite"),
        "no_checkpoint": (kind == "stream") & ~is_set("checkpoint_path"),
    }
    job_errors = specs.select(
        "job_id", explode(matching_labels(error_conditions)).alias("fault")
    )

    path_cols = [
        col("target_path").alias("shared_target"),
        col("checkpoint_path").alias("shared_checkpoint"),
    ]
    job_paths = specs.unpivot("job_id", path_cols, "fault", "path").filter(
        is_set("path")
    )
    duplicate_paths = (
        job_paths.groupBy("fault", "path").count().filter(col("count") > 1)
    )
    return job_errors.union(
        skew_join(job_paths, duplicate_paths, ["fault", "path"], "left_semi").select(
            "job_id", "fault"
        )
    )
