"""Intermediate results, written under ``spark.checkpoint.dir`` so that they outlive any executor.

They are removed as soon as they are known to be unneeded, and otherwise when the application ends.
"""

import io
import tempfile
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from landfall.errors import StorageError
from landfall.functions.columns import alias_columns
from landfall.session import runs_on_one_machine
from landfall.storage import Location, escape_glob


class MaterializedResult(NamedTuple):
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    figures: dict[str, Any]


def create_scratch_dir(spark: SparkSession, purpose: str) -> Location:
    """Return a new scratch folder in storage shared by all executors."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not runs_on_one_machine(spark):
            raise StorageError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
        root = context.getCheckpointDir()
    return Location(spark, root).new_folder(purpose)


@cache
def ship_library(spark: SparkSession) -> None:
    """Ship the library's source files to the executors, so that it does not have to be installed there."""
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                str(file.relative_to(package_dir.parent)), file.read_bytes()
            )
    folder = create_scratch_dir(spark, "sources")
    target = folder / f"{folder.name}.zip"
    target.write_bytes(buffer.getvalue())
    folder.remove_own_at_exit()
    spark.sparkContext.addPyFile(target.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame and read it back. This truncates the lineage and gives the optimizer accurate size statistics."""
    return materialize_with_metrics(rows).rows


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> MaterializedResult:
    """Like ``materialize``, but also compute aggregate metrics in the same pass."""
    folder = create_scratch_dir(rows.sparkSession, "rows")
    result = _write(rows, folder, aggregates)
    folder.remove_own_at_exit()
    return result


@contextmanager
def staged(rows: DataFrame, /, **aggregates: Column) -> Iterator[MaterializedResult]:
    """Like ``materialize_with_metrics``, but remove the materialized data when the ``with`` block exits."""
    folder = create_scratch_dir(rows.sparkSession, "staged")
    try:
        yield _write(rows, folder, aggregates)
    finally:
        folder.remove_own()


class IterationState:
    """Checkpoints a DataFrame between loop iterations. Only the latest checkpoint is kept in storage."""

    def __init__(self) -> None:
        self._folder: Location | None = None

    def save(self, rows: DataFrame, /, **aggregates: Column) -> MaterializedResult:
        """Like ``materialize_with_metrics``, but remove the previous checkpoint, making its DataFrame unreadable."""
        folder = create_scratch_dir(rows.sparkSession, "iteration")
        result = _write(rows, folder, aggregates)
        folder.remove_own_at_exit()
        if self._folder:
            self._folder.remove_own()
        self._folder = folder
        return result


def _write(
    rows: DataFrame, folder: Location, aggregates: Mapping[str, Column]
) -> MaterializedResult:
    observation = Observation()
    if aggregates:
        rows = rows.observe(observation, *alias_columns(aggregates))
    rows.write.parquet(folder.path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        escape_glob(folder.path)
    )
    return MaterializedResult(materialized_df, observation.get if aggregates else {})
