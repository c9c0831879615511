"""Shared test helpers."""

import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from landfall.queries.inputs import SCHEMAS

# Disable AQE partition coalescing so that even small inputs span multiple partitions and tasks.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# Make Spark plan queries over a megabyte of data as it would over many gigabytes.
SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
}


def get_data_dir(scale_factor: str) -> str:
    """Return the directory containing the platform tables for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def get_data_file_mtimes(directory: Path) -> dict[str, int]:
    """Map the relative path of each data file under a directory to its modification time in nanoseconds."""
    return {
        str(file.relative_to(directory)): file.stat().st_mtime_ns
        for file in directory.rglob("part-*")
    }


def frozen(value):
    """Recursively convert containers to tuples so that Spark and DuckDB rows compare and hash consistently."""
    if isinstance(value, dict):
        return tuple(map(frozen, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(frozen, value))
    return bytes(value) if isinstance(value, bytearray) else value


def assert_rows_equal(actual_df: DataFrame, expected: Iterable) -> None:
    """Assert that a DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(map(frozen, actual_df.collect()))
    expected_counts = Counter(map(frozen, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows: {extra[:3]}; {len(missing)} missing rows: {missing[:3]}"
        )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result.

    Wall-clock columns (the only timezone-aware timestamps) must be non-null but are not compared.
    """
    wall_clock_columns = [
        name for name, dtype in actual_df.dtypes if dtype == "timestamp"
    ]
    for name in wall_clock_columns:
        assert actual_df.filter(actual_df[name].isNull()).isEmpty()
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert actual_df.drop(*wall_clock_columns).columns == expected_columns
    assert_rows_equal(actual_df.drop(*wall_clock_columns), expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total shuffle bytes written by the Spark jobs it triggers."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )
