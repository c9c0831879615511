"""Derived tables that are updated incrementally by streaming queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from landfall.functions.avro_payloads import decode_avro
from landfall.functions.columns import is_true
from landfall.functions.json_payloads import flatten_payload
from landfall.operators.ordered import get_latest_per_key
from landfall.operators.time_joins import TimeRangeJoin
from landfall.queries.inputs import (
    SCAN_FIELDS,
    SCANS_TOPIC,
    WEIGHTS_TOPIC,
    decode_scans,
    get_latest_schema,
    read_table,
    table_path,
)
from landfall.queries.lake import ScratchLake
from landfall.sources.messages import Archive, Subscription
from landfall.streaming import sinks
from landfall.streaming.dedup import deduplicate_stream, message_digest
from landfall.streaming.pairing import StreamStreamJoin
from landfall.streaming.running import Sink, Streaming
from landfall.tables.bronze import BronzeTable
from landfall.tables.lookup import LookupTable
from landfall.tables.retention import RetentionPolicy

_POSITION_COLUMNS = ["msg_partition", "msg_offset"]
_MAINTENANCE_INTERVAL_BATCHES = 120


def message_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics into a table, preserving each record's raw bytes, partition and offset."""
    pipeline = _StreamPipeline(spark, data_dir, "records")
    return pipeline.drain(pipeline.records(), sinks.append_to(pipeline.table))


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scan messages, regardless of how often or how late they are resent or redelivered."""
    pipeline = _StreamPipeline(spark, data_dir, "distinct_scans")
    scans = pipeline.scans(*SCAN_FIELDS).select(
        message_digest().alias("digest"), *SCAN_FIELDS
    )
    return pipeline.drain(
        deduplicate_stream(scans, ["digest"]).drop("digest"),
        sinks.append_to(pipeline.table),
    )


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each parcel's latest scan by event time. A late-arriving older scan never overwrites a newer one."""
    pipeline = _StreamPipeline(spark, data_dir, "latest_scans", by_date=True)
    fields = ["tracking_no", "scan_id", "scan_type", "scanned_at"]
    sink = sinks.upsert_latest(
        pipeline.table, ["tracking_no"], "scanned_at", tie_break=_POSITION_COLUMNS
    )
    return pipeline.drain(
        pipeline.scans(*fields).select(*fields, *_POSITION_COLUMNS), sink
    )


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all scans, and those sent over an hour late, per hourly event-time window and scan type."""
    pipeline = _StreamPipeline(spark, data_dir, "hourly_scans", by_date=True)
    count_conditions = {
        "scans": lit(True),
        "late_scans": col("msg_ts") > col("scanned_at") + timedelta(hours=1),
    }
    sink = sinks.count_in_windows(
        pipeline.table, "scanned_at", "1 hour", ["scan_type"], **count_conditions
    )
    return pipeline.drain(
        pipeline.scans("scan_type", "scanned_at").select(
            "scan_type", "scanned_at", "msg_ts"
        ),
        sink,
    )


def stream_producer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each gateway's messages. Gaps of over 30 minutes separate sessions and indicate outages."""
    pipeline = _StreamPipeline(spark, data_dir, "gateway_sessions", by_date=True)
    records = pipeline.records().select(F.hex("msg_key").alias("key_hex"), "msg_ts")
    return pipeline.drain(
        records,
        sinks.track_sessions(
            pipeline.table, "key_hex", "msg_ts", timedelta(minutes=30)
        ),
    )


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each scan with the revision, sender and status from its parcel's current row, if there is one."""
    attributes = ["tracking_no", "revision_id", "account_id", "status"]
    revisions = read_table(spark, data_dir, "shipment_revisions").select(
        *attributes, "last_updated", "is_deleted"
    )
    latest_revisions = get_latest_per_key(
        revisions, ["tracking_no"], ["last_updated", "revision_id"]
    )
    parcels = LookupTable(
        spark, ScratchLake(spark, data_dir, "parcels").path, "tracking_no"
    )
    parcels.replace(latest_revisions.filter(~is_true("is_deleted")).select(attributes))

    pipeline = _StreamPipeline(spark, data_dir, "enriched_scans")
    scans = pipeline.scans("scan_id", "tracking_no").select(
        *_POSITION_COLUMNS, "scan_id", "tracking_no"
    )
    enriched = pipeline.drain(scans, sinks.append_enriched(pipeline.table, parcels))
    return enriched.select(*_POSITION_COLUMNS, "scan_id", *attributes)


def stream_topic_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scan to its parcel's weighings within an hour, to compare scanned and measured weights."""

    def select_join_columns(records: DataFrame, prefix: str, *fields: str) -> DataFrame:
        position = col("msg_partition").alias(f"{prefix}_partition"), col(
            "msg_offset"
        ).alias(f"{prefix}_offset")
        return records.select(*position, "tracking_no", *fields)

    pipeline = _StreamPipeline(spark, data_dir, "scan_weighings")
    scans = select_join_columns(
        pipeline.scans("tracking_no", "scanned_at", "weight_g"),
        "scan",
        "scanned_at",
        "weight_g",
    )
    decoded = decode_avro(
        pipeline.records(WEIGHTS_TOPIC),
        get_latest_schema(spark, data_dir, WEIGHTS_TOPIC),
    )
    weighings = select_join_columns(
        flatten_payload(decoded, _POSITION_COLUMNS), "weighing", "weighed_at", "grams"
    )

    stream_join = StreamStreamJoin(
        pipeline.table,
        TimeRangeJoin(["tracking_no"], "scanned_at", "weighed_at", timedelta(hours=1)),
    )
    joined = pipeline.drain(
        stream_join.combine(scans, weighings), stream_join.write, stream_join.seen
    )
    position_columns = [
        "scan_partition",
        "scan_offset",
        "weighing_partition",
        "weighing_offset",
    ]
    return joined.select(
        *position_columns, "tracking_no", "gap_us", "weight_g", "grams"
    )


class _StreamPipeline:
    """A streaming pipeline that reads the archived topics and writes to a new table."""

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, by_date: bool = False
    ):
        lake = ScratchLake(spark, data_dir, name)
        self.spark = spark
        self.archive = Archive(path=table_path(data_dir, "topic_records"))
        self.stream = Streaming(
            checkpoint=f"{lake.path}/checkpoint", until_drained=True
        )
        self.table = lake.table(
            name, partition_by=[sinks.EVENT_DATE] if by_date else []
        )

    def records(self, topic: str | None = None) -> DataFrame:
        """Read one topic as a stream, or all topics if none is given."""
        topic_options = {"topics": [topic]} if topic else {"topic_pattern": "(?s).*"}
        return Subscription(archive=self.archive, **topic_options).read(
            self.spark, self.stream.checkpoint
        )

    def scans(self, *fields: str) -> DataFrame:
        """Read the well-formed scans as a stream, adding the given payload fields as columns."""
        source = Subscription(
            archive=Archive(path=self.archive.path, spread=True), topics=[SCANS_TOPIC]
        )
        return decode_scans(source.read(self.spark, self.stream.checkpoint), *fields)

    def drain(self, df: DataFrame, sink: Sink, *state_tables: BronzeTable) -> DataFrame:
        """Consume the whole archive and return the output table. ``state_tables`` are the sink's other tables."""
        self.stream.run(
            df,
            sinks.with_table_maintenance(
                sink,
                [self.table, *state_tables],
                RetentionPolicy(hours=3),
                _MAINTENANCE_INTERVAL_BATCHES,
            ),
        )
        return self.table.read().drop(sinks.EVENT_DATE)
