"""Decode Avro messages, with or without the five-byte schema registry header."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode_outer,
    get,
    length,
    lit,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.avro.functions import from_avro

from landfall.functions.avro_expressions import STATE_COLUMN, DecodePlan, parse_type
from landfall.functions.columns import first_matching_label, quoted_col
from landfall.functions.json_payloads import PAYLOAD_COLUMN
from landfall.session import has_class

_HEADER_BYTES = 5
_PROJECTIONS_PER_RUN = 8
_CONNECTOR_CLASS = "org.apache.spark.sql.avro.AvroDataToCatalyst"


class SchemaVersion(NamedTuple):
    """A registered version of a subject's schema. ``schema_id`` is the header's four-byte ID in lowercase hex."""

    schema_id: str
    version_no: int
    schema_text: str


def decode_avro(
    records: DataFrame, schema_text: str, value: str = "msg_value"
) -> DataFrame:
    """Decode ``value`` as one unframed Avro record into ``payload`` (null if malformed). Trailing bytes are ignored."""
    return _with_payload(records, quoted_col(value), lit(0), [schema_text], schema_text)


def decode_framed_avro(
    records: DataFrame, versions: Sequence[SchemaVersion], value: str = "msg_value"
) -> DataFrame:
    """Add ``writer_version``, ``payload`` resolved to the latest schema, and ``fault``, the reason for a null payload."""
    message = quoted_col(value)
    has_header = (length(message) >= _HEADER_BYTES) & (
        substring(message, 1, 1) == lit(b"\0")
    )
    schema_id = when(has_header, F.hex(substring(message, 2, 4)))
    writer_index = (
        array_position(
            lit([version.schema_id.upper() for version in versions]), schema_id
        ).cast("int")
        - 1
    )
    latest = max(versions, key=lambda version: version.version_no)

    body = substr(message, lit(_HEADER_BYTES + 1))
    version_numbers = lit([version.version_no for version in versions])
    records = records.withColumn("writer_version", get(version_numbers, writer_index))
    decoded_df = _with_payload(
        records,
        body,
        writer_index,
        [version.schema_text for version in versions],
        latest.schema_text,
    )
    error_conditions = {
        "bad_frame": schema_id.isNull(),
        "unknown_schema": col("writer_version").isNull(),
        "undecodable": col(PAYLOAD_COLUMN).isNull(),
    }
    return decoded_df.withColumn("fault", first_matching_label(error_conditions))


def _with_payload(
    records: DataFrame,
    body: Column,
    writer_index: Column,
    writer_schemas: list[str],
    reader_schema: str,
) -> DataFrame:
    # The connector decodes a malformed message as all nulls, so use it only if a valid record has a non-nullable field.
    required_fields = [
        field["name"]
        for field in json.loads(reader_schema)["fields"]
        if not _is_nullable(field["type"])
    ]
    if required_fields and has_class(records.sparkSession, _CONNECTOR_CLASS):
        options = {"mode": "PERMISSIVE", "avroSchema": reader_schema}
        candidates = (
            when(writer_index == i, from_avro(body, schema, options))
            for i, schema in enumerate(writer_schemas)
        )
        valid_payloads = F.filter(
            array(coalesce(*candidates)),
            lambda payload: payload[required_fields[0]].isNotNull(),
        )
        decoded_df = records.select(
            struct("*").alias("row"), valid_payloads.alias("sound")
        )
    else:
        inputs = records.select(
            struct("*").alias("row"),
            body.alias("body"),
            writer_index.alias("writer_no"),
        )
        decoded_df = _decode_with_expressions(inputs, writer_schemas, reader_schema)
    # Unlike a projection, a generator blocks predicate pushdown, which would duplicate the decoding expression.
    return decoded_df.select("row.*", explode_outer("sound").alias(PAYLOAD_COLUMN))


def _is_nullable(spec: object) -> bool:
    return any(
        branch in ("null", {"type": "null"})
        for branch in (spec if isinstance(spec, list) else [spec])
    )


def _decode_with_expressions(
    inputs: DataFrame, writer_schemas: list[str], reader_schema: str
) -> DataFrame:
    """Return each ``row`` with ``sound``, a one-element array holding the decoded ``body`` or null."""
    plan = DecodePlan("body")
    reader_type = parse_type(json.loads(reader_schema), {})
    candidates = []
    for i, schema in enumerate(writer_schemas):
        start = plan.bind(f"IF(writer_no = {i} AND body IS NOT NULL, 1, NULL)")
        decoded = plan.read(parse_type(json.loads(schema), {}), reader_type, start)
        candidates.append(f"IF({decoded.end_if_sound} IS NULL, NULL, {decoded.value})")
    result = f"struct({plan.bind('row')} AS row, array(coalesce({', '.join(candidates)})) AS sound)"
    for i, projection in enumerate(plan.projections(result), start=1):
        inputs = inputs.selectExpr(f"{projection} AS {STATE_COLUMN}")
        # Break up the chain, because planning time is quadratic in the number of consecutive projections.
        if i % _PROJECTIONS_PER_RUN == 0:
            inputs = inputs.select(
                explode_outer(array(STATE_COLUMN)).alias(STATE_COLUMN)
            )
    return inputs.select(f"{STATE_COLUMN}.*")
