"""Destinations that bind a job's target settings to a bronze or Delta table."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.errors import InvalidJobError, StorageError
from landfall.frames import create_empty_df
from landfall.functions.columns import (
    alias_columns,
    quoted_cols,
    quoted_col,
    quoted,
    sql_text,
)
from landfall.operators.cursor import get_max_cursor
from landfall.operators.ordered import get_latest_per_key
from landfall.plans.spec import Target
from landfall.session import has_class
from landfall.storage import Location
from landfall.tables.bronze import BronzeTable
from landfall.tables.catalog import TAG_PREFIX, CatalogEntry
from landfall.tables.compaction import compact
from landfall.tables.loads import CommittedTransaction, Load, WriteTransaction
from landfall.tables.merge import insert_absent, upsert
from landfall.tables.retention import (
    CleanupResult,
    RetentionPolicy,
    remove_expired_folders,
)

# Metadata keys that an incremental run stores with its load: the watermarks, the cursor column, and that column's
# maximum value in the written rows and in the whole table.
WATERMARK_BEFORE = "mark_before"
WATERMARK_AFTER = "mark_after"
CURSOR = "cursor"
LOAD_MAX_CURSOR = "load_peak"
TABLE_MAX_CURSOR = "table_peak"


@dataclass(frozen=True)
class WriteBatch:
    """The rows of one run or micro-batch. ``measures`` are aggregate metrics to compute during the write."""

    rows: DataFrame
    step: WriteTransaction
    cursor: str | None = None
    measures: Mapping[str, Column] = field(default_factory=dict)
    at: datetime | None = None


class WriteResult(NamedTuple):
    """The number of rows applied from a batch, and the values of its metrics."""

    rows: int
    notes: Mapping[str, Any]


EMPTY_WRITE_RESULT = WriteResult(0, {})


class Destination(ABC):
    """The interface to a job's target table."""

    def __init__(self, spark: SparkSession, target: Target):
        self.spark = spark
        self.target = target

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table."""

    @abstractmethod
    def declare(self, schema: StructType) -> None:
        """Create an empty table, or validate and evolve its schema, before any rows are written."""

    @abstractmethod
    def mark(self, writer_id: str, column: str) -> str | None:
        """Return a job's high watermark, or ``None`` if the table has none."""

    @abstractmethod
    def landed(self, txn: WriteTransaction) -> WriteResult | None:
        """Return the result of an earlier attempt at this transaction, if it is known to have committed."""

    @abstractmethod
    def land(self, batch: WriteBatch) -> WriteResult:
        """Write the batch atomically. Replaying a committed transaction is a no-op."""

    @abstractmethod
    def maintain(
        self, retention: RetentionPolicy, now: datetime | None = None
    ) -> CleanupResult:
        """Update the catalog and apply the retention policy."""

    def count(self) -> int:
        """Return the table's row count."""
        return self.read().count()

    def after_batch(self, txn: WriteTransaction, retention: RetentionPolicy) -> None:
        """Run maintenance after a micro-batch commits. The cost does not grow with the age of the stream."""


class BronzeDestination(Destination):
    """A bronze table stored as plain files."""

    def __init__(self, spark: SparkSession, target: Target):
        super().__init__(spark, target)
        self.table = BronzeTable(
            spark,
            target.path,
            file_format=target.format,
            partition_by=target.partition_by,
            evolve_schema=target.evolve_schema,
            rebalance=target.rebalance,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def declare(self, schema: StructType) -> None:
        self.table.declare(schema)

    def mark(self, writer_id: str, column: str) -> str | None:
        if self.target.mode != "upsert":
            return get_high_watermark(self.table, column)
        # Upserts can delete rows, so use the watermark saved with the writer's last commit.
        last_commit = self.table.last_step(writer_id)
        return last_commit.notes.get(WATERMARK_AFTER) if last_commit else None

    def landed(self, txn: WriteTransaction) -> WriteResult | None:
        commit = self.table.last_step(txn.writer)
        if commit is None or commit.number < txn.number:
            return None
        if commit.number > txn.number:
            raise StorageError(
                f"the table holds run {commit.number} of {txn.writer}, which its ledger has not reached"
            )
        return WriteResult(commit.rows, commit.notes)

    def land(self, batch: WriteBatch) -> WriteResult:
        load = self._write(batch)
        if self._compacts_at(batch.step):
            compact(self.table)
        return WriteResult(load.rows, load.notes) if load else EMPTY_WRITE_RESULT

    def maintain(
        self, retention: RetentionPolicy, now: datetime | None = None
    ) -> CleanupResult:
        # The catalog must point to the latest load before the data it superseded can be deleted.
        if entry := get_catalog_entry(self.spark, self.target):
            entry.register(
                self.table, self.target.catalog.tags, self.target.catalog.change_feed
            )
        return remove_expired_folders(self.table, retention, now)

    def count(self) -> int:
        return self.table.count()

    def after_batch(self, txn: WriteTransaction, retention: RetentionPolicy) -> None:
        if self._compacts_at(txn):
            self.maintain(retention)
        elif entry := get_catalog_entry(self.spark, self.target):
            entry.refresh(self.table)

    def _compacts_at(self, txn: WriteTransaction) -> bool:
        return (
            bool(self.target.compact_every and txn.number)
            and txn.number % self.target.compact_every == 0
        )

    def _write(self, batch: WriteBatch) -> Load | None:
        target = self.target
        txn = batch.step
        metrics = batch.measures
        if not target.key:
            return self.table.write(
                batch.rows, target.mode, step=txn, at=batch.at, measures=metrics
            )
        if target.mode == "insert_absent":
            latest_df = get_latest_per_key(
                batch.rows, target.key, [batch.cursor] if batch.cursor else target.key
            )
            return insert_absent(
                self.table, latest_df, target.key, step=txn, measures=metrics
            )
        return upsert(
            self.table,
            get_latest_per_key(
                batch.rows, target.key, [batch.cursor, *target.tie_break]
            ),
            target.key,
            deleted=quoted_col(target.deleted_flag) if target.deleted_flag else None,
            step=txn,
            measures=metrics,
        )


class DeltaDestination(Destination):
    """A Delta Lake table. The connector handles transactions and schema enforcement."""

    provider = "delta"

    def read(self) -> DataFrame:
        return self.spark.read.load(self.target.path, self.provider)

    def declare(self, schema: StructType) -> None:
        self._save(create_empty_df(self.spark, schema))

    def mark(self, writer_id: str, column: str) -> str | None:
        return None if self.version() is None else get_max_cursor(self.read(), column)

    def landed(self, txn: WriteTransaction) -> WriteResult | None:
        """Always return ``None``, since the connector itself skips transactions that are already committed."""
        return None

    def land(self, batch: WriteBatch) -> WriteResult:
        df = batch.rows
        observation = Observation()
        version = self.version()
        if self.target.partition_by and self.target.rebalance:
            df = df.hint("rebalance", *quoted_cols(self.target.partition_by))
        df = df.observe(
            observation, F.count("*").alias("rows"), *alias_columns(batch.measures)
        )
        self._save(df, txnAppId=batch.step.writer, txnVersion=batch.step.number)
        # If the connector skips the write, the DataFrame is never evaluated and observation.get would block forever.
        return (
            EMPTY_WRITE_RESULT
            if self.version() == version
            else WriteResult(observation.get["rows"], observation.get)
        )

    def maintain(
        self, retention: RetentionPolicy, now: datetime | None = None
    ) -> CleanupResult:
        """Update the catalog and report any ``VACUUM`` statement as pending cleanup.

        ``VACUUM`` deletes files written by other runs, so it is left for the table's owner to run.
        """
        path = Location(self.spark, self.target.path).path
        if entry := get_catalog_entry(self.spark, self.target):
            self._register(entry, sql_text(path), retention)
        vacuum_sql = f"VACUUM delta.{quoted(path)} RETAIN {retention.hours} HOURS"
        return CleanupResult(pending=[vacuum_sql] if retention.hours else [])

    def _register(
        self, entry: CatalogEntry, location: str, retention: RetentionPolicy
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {entry.name} USING {self.provider} LOCATION {location}"
        )
        properties = {
            TAG_PREFIX + key: value for key, value in self.target.catalog.tags.items()
        }
        if (change_feed := self.target.catalog.change_feed) is not None:
            properties["delta.enableChangeDataFeed"] = str(change_feed).lower()
        if retention.hours:
            properties["delta.deletedFileRetentionDuration"] = (
                f"interval {retention.hours} hours"
            )
        entry.set_properties(dict(properties.items() - entry.properties().items()))

    def version(self) -> int | None:
        """Return the latest table version, or ``None`` if the table does not exist."""
        location = Location(self.spark, self.target.path)
        if not (location / "_delta_log").exists():
            return None
        return (
            self.spark.sql(f"DESCRIBE HISTORY delta.{quoted(location.path)} LIMIT 1")
            .first()
            .version
        )

    def _save(self, df: DataFrame, **options: Any) -> None:
        writer = (
            df.write.format(self.provider)
            .mode(self.target.mode)
            .partitionBy(*self.target.partition_by)
        )
        writer.options(mergeSchema=self.target.evolve_schema, **options).save(
            self.target.path
        )


def open_destination(spark: SparkSession, target: Target) -> Destination:
    """Return the destination for the target's format, without writing anything."""
    if target.format != "delta":
        return BronzeDestination(spark, target)
    if not has_class(spark, "io.delta.tables.DeltaTable"):
        raise InvalidJobError(
            "target.format: delta needs the Delta Lake connector on Spark's classpath"
        )
    return DeltaDestination(spark, target)


def get_catalog_entry(spark: SparkSession, target: Target) -> CatalogEntry | None:
    """Return the target's catalog entry, or ``None`` if registration is disabled."""
    catalog = target.catalog
    return (
        CatalogEntry(spark, catalog.table, catalog.database)
        if catalog and catalog.enabled
        else None
    )


def get_high_watermark(table: BronzeTable, column: str) -> str | None:
    """Return the column's maximum value, or ``None`` if the table does not exist or the column has no values.

    If an incremental run made the table's last change, the value is read from the load metadata to avoid a scan.
    """
    if (latest := table.latest()) is None:
        return None
    for txn in map(CommittedTransaction._make, latest.steps.values()):
        if (
            txn.version == latest.last_change
            and txn.notes.get(CURSOR) == column
            and TABLE_MAX_CURSOR in txn.notes
        ):
            return txn.notes[TABLE_MAX_CURSOR]
    return get_max_cursor(table.read(), column)
