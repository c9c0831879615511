"""Scratch storage for tables written by queries."""

from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.destinations import get_catalog_entry
from landfall.plans.job_files import load_job
from landfall.plans.spec import Job
from landfall.tables.bronze import BronzeTable
from landfall.workspace import create_scratch_dir


class ScratchLake:
    """A new, empty directory for one query's tables, with a unique catalog table name."""

    def __init__(self, spark: SparkSession, data_dir: str, prefix: str):
        scratch_dir = create_scratch_dir(spark, prefix)
        self.spark = spark
        self.data_dir = data_dir
        self.path = scratch_dir.path
        self.table_name = scratch_dir.name.replace("-", "_")
        self.variables = {"data": data_dir, "lake": self.path, "table": self.table_name}

    def job(self, file: Path, **variables: Any) -> Job:
        """Load a job file, substituting this lake's values for ``${data}``, ``${lake}`` and ``${table}``."""
        return load_job(file, **self.variables, **variables)

    def table(self, name: str, **settings: Any) -> BronzeTable:
        """Return the bronze table in the ``name`` subdirectory."""
        return BronzeTable(self.spark, f"{self.path}/{name}", **settings)

    def read(self, job: Job) -> DataFrame:
        """Read a job's target table by its catalog name if it has one, otherwise by path."""
        return (
            get_catalog_entry(self.spark, job.target)
            or BronzeTable(self.spark, job.target.path)
        ).read()
