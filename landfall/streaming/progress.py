"""Log a stream's offsets and consumer lag to a table."""

import time
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from landfall.frames import create_empty_df
from landfall.functions.times import time_literal, utc_now
from landfall.sources.messages import TOPIC_PARTITION_COLUMNS, Subscription
from landfall.tables.bronze import BronzeTable
from landfall.tables.loads import WriteTransaction

_PROGRESS_SCHEMA = (
    "batch_id bigint, topic string, msg_partition int, records bigint, first_offset bigint, next_offset bigint, "
    "end_offset bigint, backlog bigint, started_at timestamp_ntz, duration_ms bigint"
)
# Per-partition offsets collected from the previous log entry, the current batch and the archive.
_OFFSETS_SCHEMA = (
    "topic string, msg_partition int, landed_offset bigint, next_offset bigint, "
    "archived_offset bigint, end_offset bigint, newest_file_us bigint"
)
_POLL_INTERVAL_SECONDS = 0.05


class ProgressLog:
    """Streaming progress log with one row per micro-batch and topic partition.

    ``records`` and ``first_offset`` describe the batch, and ``next_offset`` is the stream's position after it.
    ``end_offset`` is the source's end offset, and ``backlog`` is the lag (``end_offset - next_offset``). These two are
    only available for archive sources. For Kafka, Spark's own query progress reports them.
    """

    def __init__(self, spark: SparkSession, path: str, source: Subscription):
        self.spark = spark
        self.source = source
        self.table = BronzeTable(spark, path)

    def read(self) -> DataFrame:
        """Read the log, which is empty until the first micro-batch is committed."""
        empty_df = create_empty_df(self.spark, _PROGRESS_SCHEMA)
        return (
            self.table.read().select(empty_df.columns)
            if self.table.exists()
            else empty_df
        )

    def record(
        self, batch_df: DataFrame, step: WriteTransaction, started_at: datetime
    ) -> None:
        """Log a committed batch. Offsets carry over from the previous entry, so only new archive files are scanned."""
        duration_ms = (utc_now() - started_at) // timedelta(milliseconds=1)
        next_offset = coalesce(F.max("next_offset"), F.min("archived_offset"))
        offsets_by_partition = self._facts(batch_df, step.writer).groupBy(
            TOPIC_PARTITION_COLUMNS
        )
        progress_df = offsets_by_partition.agg(
            lit(step.number).cast("long").alias("batch_id"),
            count("landed_offset").alias("records"),
            F.min("landed_offset").alias("first_offset"),
            next_offset.alias("next_offset"),
            F.max("end_offset").alias("end_offset"),
            (F.max("end_offset") - next_offset).alias("backlog"),
            time_literal(started_at).alias("started_at"),
            lit(duration_ms).cast("long").alias("duration_ms"),
            F.max("newest_file_us").alias("newest_file_us"),
        )
        metrics = {
            "newest_file_us": F.max("newest_file_us"),
            "backlog": F.sum("backlog"),
        }
        self.table.write(progress_df, step=step, measures=metrics)

    def stop_when_caught_up(self, query: StreamingQuery) -> None:
        """Poll a query running on its normal trigger and stop it once a completed micro-batch leaves no backlog."""
        while query.isActive and not self._caught_up(query):
            time.sleep(_POLL_INTERVAL_SECONDS)
        query.stop()

    def _caught_up(self, query: StreamingQuery) -> bool:
        status = query.status
        if status["isTriggerActive"] or not status["message"].startswith("Waiting"):
            return False
        if not status["isDataAvailable"]:
            return True
        return bool(self.source.archive) and not self.table.current().notes["backlog"]

    def _facts(self, batch_df: DataFrame, writer_id: str) -> DataFrame:
        offset = col("msg_offset")
        dfs = [
            batch_df.select(
                *TOPIC_PARTITION_COLUMNS,
                offset.alias("landed_offset"),
                (offset + 1).alias("next_offset"),
            )
        ]
        if last_commit := self.table.last_step(writer_id):
            previous_df = self.table.written_by([last_commit.version])
            dfs.append(
                previous_df.select(
                    *TOPIC_PARTITION_COLUMNS,
                    "next_offset",
                    "end_offset",
                    "newest_file_us",
                )
            )
        if self.source.archive:
            dfs.append(
                self._arrivals(
                    last_commit.notes["newest_file_us"] if last_commit else None
                )
            )
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union, dfs, create_empty_df(self.spark, _OFFSETS_SCHEMA))

    def _arrivals(self, since_us: int | None) -> DataFrame:
        """Read offsets from archive files modified at or after ``since_us``, or from all files if it is None."""
        modified_at = col("_metadata.file_modification_time")
        archive_df = self.source.archived(self.spark)
        if since_us is not None:
            archive_df = archive_df.filter(
                modified_at >= timestamp_micros(lit(since_us))
            )
        return archive_df.select(
            *TOPIC_PARTITION_COLUMNS,
            col("msg_offset").alias("archived_offset"),
            (col("msg_offset") + 1).alias("end_offset"),
            unix_micros(modified_at).alias("newest_file_us"),
        )
