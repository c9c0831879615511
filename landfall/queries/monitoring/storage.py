"""Reports on storage usage and files eligible for deletion or compaction."""

from pyspark.sql import DataFrame, SparkSession

from landfall.monitoring import files
from landfall.queries.inputs import PERIOD_END, read_table
from landfall.queries.lake import ScratchLake


def retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the list of files expired under each table's retention policy, for a separate step to delete."""
    listing, runs, specs = (
        read_table(spark, data_dir, name)
        for name in ("bronze_files", "load_runs", "job_specs")
    )
    plan = ScratchLake(spark, data_dir, "retention").table("files_to_delete")
    plan.write(files.find_expired_files(listing, runs, specs, now=PERIOD_END))
    return plan.read()


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files orphaned by crashes, which belong to no successful or running load."""
    listing, runs = (
        read_table(spark, data_dir, name) for name in ("bronze_files", "load_runs")
    )
    return files.find_orphan_files(listing, runs, now=PERIOD_END)


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directories with multiple small active files that would benefit from compaction."""
    listing, runs = (
        read_table(spark, data_dir, name) for name in ("bronze_files", "load_runs")
    )
    return files.find_compaction_candidates(listing, runs)


def storage_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute storage usage to owners, projects and environments using table tags."""
    listing, specs = (
        read_table(spark, data_dir, name) for name in ("bronze_files", "job_specs")
    )
    return files.storage_by_tag(listing, specs)
