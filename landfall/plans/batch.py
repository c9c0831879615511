"""Incremental and snapshot loads."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from landfall.errors import InvalidJobError
from landfall.functions.columns import quoted_cols, quoted_col
from landfall.functions.times import with_ingested_at, utc_now
from landfall.operators.cursor import (
    resolve_field,
    serialize_watermark,
    require_temporal_cursor,
)
from landfall.plans.destinations import (
    CURSOR,
    LOAD_MAX_CURSOR,
    WATERMARK_AFTER,
    WATERMARK_BEFORE,
    TABLE_MAX_CURSOR,
    WriteBatch,
    WriteResult,
    open_destination,
)
from landfall.plans.spec import BatchJob
from landfall.session import session_settings
from landfall.storage import Location
from landfall.tables.ledger import RunEntry, RunLedger
from landfall.tables.loads import WriteTransaction
from landfall.tables.schemas import merge_schemas
from landfall.tables.state import StateTable


def run_batch(
    spark: SparkSession, job: BatchJob, at: datetime | None = None
) -> RunEntry:
    """Run a job once. ``at`` overrides the current time for timestamps and retention, to replay a past run."""
    run = BatchRun(spark, job, at)
    with run.ledger.recording_failure(run.entry):
        return run.finish(run.write())


@contextmanager
def sharing_source(spark: SparkSession, job: BatchJob) -> Iterator[None]:
    """Cache a job's source so that bronze loads partitioned like its target share one scan and one shuffle.

    The first load in the block persists the rebalanced rows to executor disk, and Spark reuses them for every
    equivalent plan. A job that filters rows, adds columns or uses different partitioning reads the source again.
    """
    df = job.source.read(spark)
    df = df.to(merge_schemas(None, df.schema, evolve=True))
    df = df.hint("rebalance", *quoted_cols(job.target.partition_by))
    # Without this, AQE would neither split skewed partitions of the cached plan nor coalesce small ones.
    with session_settings(
        spark, {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    ):
        df.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        df.unpersist()


def open_state_table(spark: SparkSession, job: BatchJob) -> StateTable | None:
    """Return the job's watermark state table, if it has one. Otherwise any watermark comes from the bronze table."""
    return (
        StateTable(spark, job.state_path, job.cursor.state.column)
        if job.state_path
        else None
    )


class BatchRun:
    """A single run of a batch job, safe to restart after an interruption at any point.

    The run number comes from the ledger, which is written last, so a retry gets the same number. The retry finds
    either nothing from the first attempt or its committed load, which then only needs to be recorded.
    """

    def __init__(self, spark: SparkSession, job: BatchJob, at: datetime | None = None):
        target_location = Location(spark, job.target.path)
        for name, table in job.source.files.items():
            if target_location.overlaps(Location(spark, table.path)):
                raise InvalidJobError(
                    f"target.path: overlaps the path of source table {name}"
                )
        self.spark = spark
        self.job = job
        self.at = at
        self.destination = open_destination(spark, job.target)
        self.state = open_state_table(spark, job)
        self.ledger = RunLedger(spark, job.ledger_path)
        self.entry = self.ledger.begin(job.name, job.target.mode)
        self.step = WriteTransaction(job.name, self.entry.run_no)

    def extract(self) -> WriteBatch:
        """Read this run's source rows and add the configured audit columns."""
        target, cursor = self.job.target, self.job.cursor
        stored = self._reached()
        watermark = cursor and cursor.mark(stored)
        df = self.job.source.read(
            self.spark, past=watermark, database_stamp=target.stamp == "database"
        )
        if cursor and cursor.lookback_hours:
            require_temporal_cursor(df, cursor.column)
        metrics = (
            _build_watermark_metrics(
                df, cursor.column, watermark and watermark.value, stored
            )
            if cursor
            else {}
        )
        if self.state or target.mode == "upsert":
            # In these cases, the stored watermark may differ from the table's maximum cursor value.
            del metrics[TABLE_MAX_CURSOR]
        if target.run_column:
            df = df.withColumn(target.run_column, lit(self.step.number))
        if target.stamp == "spark":
            df = with_ingested_at(df, self.at or utc_now())
        return WriteBatch(df, self.step, cursor and cursor.column, metrics, self.at)

    def write(self) -> WriteResult:
        """Write this run's rows, unless an earlier attempt already committed them."""
        return self.destination.landed(self.step) or self.destination.land(
            self.extract()
        )

    def finish(self, result: WriteResult) -> RunEntry:
        """Save the watermark, update the catalog and apply retention, then record the run as succeeded."""
        metrics = result.notes
        if self.state and metrics.get(LOAD_MAX_CURSOR) is not None:
            self.state.save(metrics[WATERMARK_AFTER], self.step)
        cleanup = self.destination.maintain(self.job.retention, self.at)
        watermarks = metrics.get(WATERMARK_BEFORE), metrics.get(WATERMARK_AFTER)
        return self.ledger.record_success(self.entry, result.rows, cleanup, *watermarks)

    def _reached(self) -> str | None:
        if (cursor := self.job.cursor) is None:
            return None
        return (
            self.state.mark()
            if self.state
            else self.destination.mark(self.job.name, cursor.column)
        )


def _build_watermark_metrics(
    df: DataFrame, column: str, start: str | None, stored: str | None
) -> dict[str, Column]:
    data_type = resolve_field(df, column).dataType
    start_watermark, stored_watermark = (
        lit(value).cast(data_type) for value in (start, stored)
    )
    max_cursor = F.max(quoted_col(column))
    watermarks = {
        WATERMARK_BEFORE: start_watermark,
        WATERMARK_AFTER: greatest(start_watermark, max_cursor),
        LOAD_MAX_CURSOR: max_cursor,
        TABLE_MAX_CURSOR: greatest(stored_watermark, max_cursor),
    }
    return {CURSOR: lit(column)} | {
        name: serialize_watermark(value, data_type)
        for name, value in watermarks.items()
    }
