"""Streaming message sources for Kafka and Parquet archives. Both produce the same schema."""

import json
from datetime import UTC, datetime
from typing import Any, Literal, Self

from pydantic import Field, PositiveInt, SecretStr, field_validator, model_validator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when
from pyspark.sql.types import StructType

from landfall.errors import SourceError
from landfall.frames import small_frame
from landfall.functions.times import to_naive_utc, time_literal, to_utc_ntz
from landfall.settings import Settings
from landfall.storage import Location, escape_glob
from landfall.tables.bronze import BronzeTable

RECORD_SCHEMA = (
    "msg_offset bigint, topic string, msg_partition int, msg_key binary, msg_value binary, "
    "msg_ts timestamp_ntz, ts_type int"
)
TOPIC_PARTITION_COLUMNS = ["topic", "msg_partition"]
OFFSET_KEY_COLUMNS = [*TOPIC_PARTITION_COLUMNS, "msg_offset"]
# Kafka's sentinel value for the latest offset of a partition.
_LATEST_OFFSET = -1


class KafkaSource(Settings):
    """Kafka connection settings. ``options`` are passed through to Spark's Kafka source unchanged."""

    bootstrap_servers: str
    max_offsets_per_trigger: PositiveInt | None = None
    options: dict[str, SecretStr] = {}


class Archive(Settings):
    """A Parquet file or a directory of incoming Parquet files, optionally partitioned (e.g. by topic).

    ``spread`` rebalances each micro-batch across all cores before decoding, which helps when batches have few files.
    Adaptive query execution (AQE) scales the task count to the size of the micro-batch. Spark disables AQE for
    stateful streams, which get one task per state partition instead.
    """

    path: str
    max_files_per_trigger: PositiveInt | None = None
    spread: bool = False

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the records of all topics using Spark's streaming file source."""
        location = Location(spark, self.path)
        if not location.exists():
            raise SourceError(f"there is no archive at {location.path}")
        reader = spark.readStream.schema(RECORD_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        if location.is_folder():
            records_df = reader.option("basePath", location.path).parquet(
                escape_glob(location.path)
            )
            return records_df.select(StructType.fromDDL(RECORD_SCHEMA).names)
        # Spark's file source only accepts a single file if it is given as a glob pattern.
        folder, _, file_name = escape_glob(location.path).rpartition("/")
        return reader.parquet(f"{folder}/{{{file_name}}}")


class Subscription(Settings):
    """The topics to subscribe to and the starting position for a new stream.

    ``start`` is ``earliest``, ``latest``, a UTC timestamp, or offsets as ``{topic: {partition: offset}}``. It is
    ignored once a checkpoint exists.
    """

    kafka: KafkaSource | None = None
    archive: Archive | None = None
    topics: list[str] | None = Field(None, min_length=1)
    topic_pattern: str | None = None
    start: Literal["earliest", "latest"] | dict[str, dict[int, int]] | datetime = (
        "earliest"
    )

    @field_validator("topics", mode="before")
    @classmethod
    def _split_topics(cls, topics: Any) -> Any:
        return (
            [topic.strip() for topic in topics.split(",")]
            if isinstance(topics, str)
            else topics
        )

    @field_validator("start", mode="before")
    @classmethod
    def _parse_offsets(cls, start: Any) -> Any:
        if isinstance(start, int | float):
            raise ValueError("offsets must be given per topic and partition")
        return (
            json.loads(start)
            if isinstance(start, str) and start.startswith("{")
            else start
        )

    @model_validator(mode="after")
    def _check(self) -> Self:
        self.require_one_of("kafka", "archive")
        self.require_one_of("topics", "topic_pattern")
        return self

    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the record stream. An archive that does not start at ``earliest`` also includes ``start_offset``."""
        if self.kafka:
            return rename_kafka_columns(
                spark.readStream.format("kafka").options(**self.kafka_options()).load()
            )
        df = self._subscribed(self.archive.stream(spark))
        if self.archive.spread:
            # Without partitioning columns, Spark may send each scan task's rows to one task, adding no parallelism.
            df = df.hint("rebalance", *OFFSET_KEY_COLUMNS)
        if (offsets_df := self._saved_starts(spark, checkpoint)) is None:
            return df
        start = col("start_offset")
        return df.join(offsets_df, TOPIC_PARTITION_COLUMNS, "left").filter(
            start.isNull() | (col("msg_offset") >= start)
        )

    def archived(self, spark: SparkSession) -> DataFrame:
        """Batch-read the records currently archived for the subscribed topics."""
        return self._subscribed(
            spark.read.schema(RECORD_SCHEMA).parquet(escape_glob(self.archive.path))
        )

    def start_offsets(self, spark: SparkSession) -> DataFrame:
        """Return ``start_offset`` per archived topic partition. Unlisted partitions start at their earliest offset."""
        if isinstance(self.start, dict):
            return self._listed_offsets(spark)
        offset = col("msg_offset")
        end = F.max("msg_offset") + 1
        if isinstance(self.start, datetime):
            start = coalesce(
                F.min(when(col("msg_ts") >= time_literal(self.start), offset)), end
            )
        else:
            start = end if self.start == "latest" else F.min(offset)
        return (
            self.archived(spark)
            .groupBy(TOPIC_PARTITION_COLUMNS)
            .agg(start.alias("start_offset"))
        )

    def kafka_options(self) -> dict[str, str]:
        """Convert these settings to options for Spark's Kafka source."""
        options = {"kafka.bootstrap.servers": self.kafka.bootstrap_servers}
        if self.topics:
            options["subscribe"] = ",".join(self.topics)
        else:
            options["subscribePattern"] = self.topic_pattern
        if isinstance(self.start, datetime):
            options["startingTimestamp"] = str(
                round(to_naive_utc(self.start).replace(tzinfo=UTC).timestamp() * 1000)
            )
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = (
                self.start if isinstance(self.start, str) else json.dumps(self.start)
            )
        if self.kafka.max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(self.kafka.max_offsets_per_trigger)
        return options | {
            name: value.get_secret_value() for name, value in self.kafka.options.items()
        }

    def _saved_starts(self, spark: SparkSession, checkpoint: str) -> DataFrame | None:
        """Resolve the starting offsets once and save them with the checkpoint, so restarts apply the same filter."""
        offsets_table = BronzeTable(spark, f"{checkpoint}/start_offsets")
        is_first_run = not (Location(spark, checkpoint) / "metadata").exists()
        if is_first_run and (self.start != "earliest" or offsets_table.exists()):
            offsets_table.write(self.start_offsets(spark), "overwrite")
        return offsets_table.read() if offsets_table.exists() else None

    def _listed_offsets(self, spark: SparkSession) -> DataFrame:
        offset_rows = [
            (topic, *entry)
            for topic, offsets in self.start.items()
            for entry in offsets.items()
        ]
        start_df = small_frame(
            spark, offset_rows, "topic string, msg_partition int, start_offset bigint"
        )
        if all(start != _LATEST_OFFSET for *_, start in offset_rows):
            return start_df
        end_df = (
            self.archived(spark)
            .groupBy(TOPIC_PARTITION_COLUMNS)
            .agg((F.max("msg_offset") + 1).alias("end"))
        )
        start = coalesce(nullif("start_offset", lit(_LATEST_OFFSET)), "end")
        return start_df.join(end_df, TOPIC_PARTITION_COLUMNS, "left").select(
            *TOPIC_PARTITION_COLUMNS, start.alias("start_offset")
        )

    def _subscribed(self, df: DataFrame) -> DataFrame:
        if self.topics:
            return df.filter(col("topic").isin(self.topics))
        return df.filter(col("topic").rlike(rf"\A(?:{self.topic_pattern})\z"))


def rename_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match the archive schema."""
    return df.select(
        col("offset").alias("msg_offset"),
        "topic",
        col("partition").alias("msg_partition"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        to_utc_ntz(col("timestamp")).alias("msg_ts"),
        col("timestampType").alias("ts_type"),
    )
