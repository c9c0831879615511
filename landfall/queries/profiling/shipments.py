"""Profiles of the shipment revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from landfall.operators import profiling
from landfall.queries.inputs import read_table
from landfall.queries.lake import ScratchLake


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and approximate distinct counts per column to help choose cursor, key and partition columns."""
    return profiling.profile_columns(read_table(spark, data_dir, "shipment_revisions"))


def approx_split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account ID bounds that split the table into 16 roughly equal partitions for a parallel database read."""
    return profiling.compute_split_bounds(
        read_table(spark, data_dir, "shipment_revisions"), "account_id", ranges=16
    )


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct parcel counts from one stored sketch per daily load."""
    revisions = read_table(spark, data_dir, "shipment_revisions")
    summaries = ScratchLake(spark, data_dir, "load_summaries").table("summaries")
    summaries.write(
        profiling.summarize_loads(revisions, to_date("committed_at"), "tracking_no")
    )
    parcel_counts = (
        col(period).alias(f"parcels_{period}") for period in ("day", "week", "total")
    )
    return profiling.roll_up_distinct_counts(summaries.read()).select(
        "load_date", col("rows").alias("revisions"), *parcel_counts
    )
