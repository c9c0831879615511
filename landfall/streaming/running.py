"""Run streaming queries with exactly-once micro-batch writes."""

import json
from collections.abc import Callable
from functools import cache

from pydantic import Field, PositiveInt
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landfall.session import session_settings
from landfall.settings import Settings
from landfall.storage import Location
from landfall.tables.bronze import WriteTransaction

# Called with each micro-batch and its write transaction.
Sink = Callable[[DataFrame, WriteTransaction], object]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Store state on executor disks instead of the heap, and upload only the changelog with each micro-batch.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Streaming(Settings):
    """Runs a micro-batch every ``trigger`` interval until stopped, or uses ``availableNow`` if ``until_drained``.

    Each stream needs its own ``checkpoint`` directory. ``state_partitions`` defaults to one per core and cannot be
    changed after the first run.
    """

    checkpoint: str = Field(min_length=1)
    trigger: str = Field(
        "30 seconds", pattern=r"^(\d+ +(millisecond|second|minute|hour|day)s? *)+$"
    )
    until_drained: bool = False
    state_partitions: PositiveInt | None = None

    def start(self, df: DataFrame, sink: Sink) -> StreamingQuery:
        """Start a query that calls ``sink`` with each micro-batch and its write transaction.

        The transaction's writer is the query ID stored in the checkpoint. A batch replayed after a crash keeps the same
        transaction, while a stream restarted with a new checkpoint is not mistaken for a replay.
        """
        spark = df.sparkSession
        # Spark disables AQE for stateful streams, but the sink's batch jobs need it to handle skewed keys.
        sink_conf = {
            "spark.sql.adaptive.enabled": "true",
            _SHUFFLE_PARTITIONS_KEY: spark.conf.get(_SHUFFLE_PARTITIONS_KEY),
        }

        @cache
        def get_query_id() -> str:
            return json.loads(
                (Location(spark, self.checkpoint) / "metadata").read_text()
            )["id"]

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with session_settings(batch_df.sparkSession, sink_conf):
                sink(batch_df, WriteTransaction(get_query_id(), batch_id))

        trigger = (
            {"availableNow": True}
            if self.until_drained
            else {"processingTime": self.trigger}
        )
        writer = (
            df.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        with session_settings(
            spark, {**_STATE_STORE_CONF, _SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
        ):
            return writer.start()

    def run(self, df: DataFrame, sink: Sink) -> None:
        """Start the query and block until it terminates."""
        self.start(df, sink).awaitTermination()
