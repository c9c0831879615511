"""Batch versions of the streaming decoding steps, for inspecting a topic without ingesting it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from landfall.functions.avro_payloads import decode_avro
from landfall.functions.json_payloads import (
    PAYLOAD_COLUMN,
    TYPE_MISMATCH_COLUMN,
    decode_json,
    flatten_payload,
    decode_utf8,
)
from landfall.queries.inputs import (
    SCANS_TOPIC,
    WEIGHTS_TOPIC,
    get_latest_schema,
    read_table,
    read_topic,
)
from landfall.sources.messages import OFFSET_KEY_COLUMNS
from landfall.sources.registry import parse_schema

_POSITION_COLUMNS = ["msg_partition", "msg_offset"]


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's value as UTF-8, replacing invalid bytes with U+FFFD."""
    records = read_table(spark, data_dir, "topic_records")
    return records.select(
        *OFFSET_KEY_COLUMNS, decode_utf8(col("msg_value")).alias("value")
    )


def scan_decoding_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scan message is a JSON object and which fields do not match the registered schema."""
    return _read_decoded_scans(spark, data_dir).select(
        *_POSITION_COLUMNS,
        col(PAYLOAD_COLUMN).isNotNull().alias("is_object"),
        array_join(TYPE_MISMATCH_COLUMN, ",").alias(TYPE_MISMATCH_COLUMN),
        f"{PAYLOAD_COLUMN}.scan_id",
    )


def flattened_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan message with the registered schema's top-level fields as columns."""
    return flatten_payload(_read_decoded_scans(spark, data_dir), _POSITION_COLUMNS)


def decoded_weighings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weighing message with its Avro fields as columns."""
    records = read_topic(spark, data_dir, WEIGHTS_TOPIC)
    return flatten_payload(
        decode_avro(records, get_latest_schema(spark, data_dir, WEIGHTS_TOPIC)),
        _POSITION_COLUMNS,
    )


def _read_decoded_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = parse_schema(get_latest_schema(spark, data_dir, SCANS_TOPIC))
    return decode_json(read_topic(spark, data_dir, SCANS_TOPIC), schema)
