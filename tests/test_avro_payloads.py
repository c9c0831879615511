"""All messages built in this module, including the corrupted ones, are synthetic test data."""

import json
import math
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.frames import small_frame
from landfall.functions import avro_payloads
from landfall.functions.avro_expressions import parse_type
from landfall.functions.avro_payloads import (
    SchemaVersion,
    decode_avro,
    decode_framed_avro,
)
from landfall.queries.streams.decoding import decoded_weighings
from landfall.queries.streams.derived import stream_topic_join
from landfall.queries.streams.ingest import stream_avro_evolution, stream_ingest_avro
from landfall.queries.streams.sql import SCANS
from tests.avro_codec import decode, encode, encode_long
from tests.odd_tables import TIMESTAMP_MICROS_TYPE, record
from tests.support import assert_rows_equal, get_executed_plan, run_sql

ALL_TYPES_SCHEMA = record(
    flag="boolean",
    small="int",
    big="long",
    single="float",
    real=["double", "null"],
    text="string",
    blob="bytes",
    code={"type": "fixed", "name": "Code", "size": 2},
    colour={"type": "enum", "name": "Colour", "symbols": ["RED", "BLUE"]},
    day={"type": "int", "logicalType": "date"},
    time=TIMESTAMP_MICROS_TYPE,
    rough_time={"type": "long", "logicalType": "local-timestamp-millis"},
    price={"type": "bytes", "logicalType": "decimal", "precision": 20, "scale": 2},
    hops={
        "type": "array",
        "items": ["null", record(ms={"type": "array", "items": "int"})],
    },
    labels={"type": "map", "values": "long"},
)
SAMPLE_RECORD = {
    "flag": True,
    "small": -(2**31),
    "big": 2**63 - 1,
    "single": 0.5,
    "real": None,
    "text": "é📦",
    "blob": b"\xff",
    "code": b"ab",
    "colour": "BLUE",
    "day": date(1969, 12, 31),
    "time": datetime(2025, 3, 9, 2, 30, 0, 1),
    "rough_time": datetime(2025, 3, 9, 2, 30, 0, 1000),
    "price": Decimal("-123456789012345678.90"),
    "hops": [{"ms": [1, 2]}, None, {"ms": []}],
    "labels": {"a": 1, "": -1},
}
STRING_ARRAY_TYPE = {"type": "array", "items": "string"}
NESTED_SCHEMA = record(
    id="long",
    name=["null", "string"],
    lists={"type": "array", "items": STRING_ARRAY_TYPE},
)
# Limit the number of examples because each one runs a Spark job.
LARGE_BATCH_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=5
)


@pytest.fixture(scope="module")
def read(spark):
    def decode_messages(messages, writer_schema, reader_schema=None):
        versions = [SchemaVersion("00000001", 1, json.dumps(writer_schema))]
        versions += (
            [SchemaVersion("00000002", 2, json.dumps(reader_schema))]
            if reader_schema
            else []
        )
        framed_df = small_frame(
            spark,
            [(b"\0\0\0\0\1" + message,) for message in messages],
            "msg_value binary",
        )
        return [
            row.asDict(recursive=True)["payload"]
            for row in decode_framed_avro(framed_df, versions).collect()
        ]

    return decode_messages


def test_all_types_round_trip_and_truncated_messages_decode_to_null(spark):
    encoded = encode(ALL_TYPES_SCHEMA, SAMPLE_RECORD)
    values = [
        encoded,
        encoded + b"trailing",
        None,
        *(encoded[:size] for size in range(len(encoded))),
    ]
    messages_df = spark.createDataFrame(
        [(value,) for value in values], "msg_value binary"
    )
    decoded_df = decode_avro(messages_df, json.dumps(ALL_TYPES_SCHEMA))
    payloads = [row.asDict(recursive=True)["payload"] for row in decoded_df.collect()]
    assert payloads == [SAMPLE_RECORD] * 2 + [None] * (len(values) - 2)


def test_reference_encoder_is_compatible_with_java_avro(spark):
    avro = spark._jvm.org.apache.avro
    value = {"id": -300, "name": "é", "lists": [["a", ""], []]}
    reader = avro.generic.GenericDatumReader(
        getattr(avro, "Schema$Parser")().parse(json.dumps(NESTED_SCHEMA))
    )
    decoder = avro.io.DecoderFactory.get().binaryDecoder(
        encode(NESTED_SCHEMA, value), None
    )
    assert json.loads(reader.read(None, decoder).toString()) == value


@LARGE_BATCH_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.fixed_dictionaries(
                {
                    "id": st.integers(-(2**63), 2**63 - 1),
                    "name": st.none() | st.text(),
                    "lists": st.lists(st.lists(st.text(), max_size=3), max_size=3),
                }
            ),
            st.none() | st.integers(0, 30),
        ),
        min_size=40,
        max_size=60,
    )
)
def test_batch_decoding_matches_per_message_decoding(read, cases):
    messages = [
        encode(NESTED_SCHEMA, value)[:truncate_at] for value, truncate_at in cases
    ]
    assert read(messages, NESTED_SCHEMA) == [
        decode(NESTED_SCHEMA, message) for message in messages
    ]


@LARGE_BATCH_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 80), st.binary(max_size=12)),
        min_size=150,
        max_size=200,
    )
)
def test_corrupt_messages_do_not_affect_valid_messages(spark, corruptions):
    encoded = encode(ALL_TYPES_SCHEMA, SAMPLE_RECORD)
    corrupted = [
        encoded[:offset] + noise + encoded[offset + len(noise) :]
        for offset, noise in corruptions
    ]
    # Compare as strings because corrupted dates and timestamps may fall outside Python's supported year range.
    messages_df = small_frame(
        spark, zip([encoded, *corrupted, encoded]), "msg_value binary"
    )
    first, *_, last = (
        decode_avro(messages_df, json.dumps(ALL_TYPES_SCHEMA))
        .selectExpr("string(payload)")
        .collect()
    )
    assert first == last and "-123456789012345678.90" in first[0]


@pytest.mark.parametrize(
    ("field_type", "message"),
    [
        ("boolean", b"\x02"),
        ("int", encode_long(2**31)),
        ("long", b"\x80" * 11 + b"\x00"),
        ("string", encode_long(-1)),
        ("string", b"\x02\xff"),
        (["null", "int"], encode_long(2) + b"\x00"),
        ({"type": "enum", "name": "E", "symbols": ["A"]}, encode_long(1)),
        ({"type": "array", "items": "int"}, encode_long(2**62)),
    ],
)
def test_malformed_values_decode_to_null(read, field_type, message):
    assert read([message], record(value=field_type)) == [None]


def test_decodes_multi_block_arrays_with_size_prefix(read):
    message = (
        encode_long(-2)
        + encode_long(2)
        + b"\x02\x04"
        + encode_long(1)
        + b"\x06"
        + b"\x00"
    )
    assert read([message], record(items={"type": "array", "items": "int"})) == [
        {"items": [1, 2, 3]}
    ]


def test_resolves_records_to_reader_schema(read):
    colour = {"type": "enum", "name": "Colour", "symbols": ["RED", "TEAL"]}
    writer_schema = record(
        dropped="string", count="int", old_name="float", colour=colour
    )
    reader_schema = record(
        colour={**colour, "symbols": ["OTHER", "RED"], "default": "OTHER"},
        new_name="double",
        count=["null", "long"],
        added=({"type": "array", "items": "string"}, ["x"]),
    )
    reader_schema["fields"][1]["aliases"] = ["old_name"]
    message = encode(
        writer_schema,
        {"dropped": "gone", "count": 7, "old_name": 0.5, "colour": "TEAL"},
    )
    assert read([message], writer_schema, reader_schema) == [
        {"colour": "OTHER", "new_name": 0.5, "count": 7, "added": ["x"]}
    ]
    assert read([message], writer_schema, record(needed="int")) == [None]
    assert read([message], writer_schema, record(count="string")) == [None]


@pytest.mark.parametrize(
    ("kind", "least", "most"),
    [("float", 2.0**-149, 2.0**127), ("double", 5e-324, 1.7e308)],
)
def test_floating_point_values_round_trip_exactly(read, kind, least, most):
    numbers = [0.0, -0.0, least, -3 * least, most, -1.75, math.inf, -math.inf, math.nan]
    schema = record(value=kind)
    decoded = read([encode(schema, {"value": number}) for number in numbers], schema)
    assert [repr(row["value"]) for row in decoded] == list(map(repr, numbers))


def test_all_null_record_is_valid_when_connector_is_loaded(read, monkeypatch):
    monkeypatch.setattr(avro_payloads, "has_class", lambda *_: True)
    assert read([b"\0", b""], record(value=["null", "int"])) == [{"value": None}, None]


def test_decoding_uses_no_python_udfs(spark, odd_tables):
    assert not re.search(
        "Python|Arrow|Pandas", get_executed_plan(decoded_weighings(spark, odd_tables))
    )


def test_rejects_schemas_that_require_connector():
    with pytest.raises(ValueError, match="connector"):
        parse_type(record(value=["int", "string"]), {})


def read_registered_schemas(data_dir, topic):
    sql = f"SELECT schema_id, version_no, schema_text FROM schema_versions WHERE subject = '{topic}-value' ORDER BY 2"
    return {
        schema_id: (version, json.loads(text))
        for schema_id, version, text in run_sql(sql, data_dir)[1]
    }


def read_topic_rows(data_dir, topic):
    sql = f"SELECT msg_partition, msg_offset, msg_value FROM topic_records WHERE topic = '{topic}'"
    return run_sql(sql, data_dir)[1]


def weighings(data_dir):
    *_, (_, schema) = read_registered_schemas(data_dir, "dock-weights").values()
    null_record = {field["name"]: None for field in schema["fields"]}
    return [
        (*position, decode(schema, value) or null_record)
        for *position, value in read_topic_rows(data_dir, "dock-weights")
    ]


def test_weighings_match_reference_decoder(spark, data_dir):
    expected = [
        (*position, *fields.values()) for *position, fields in weighings(data_dir)
    ]
    assert_rows_equal(decoded_weighings(spark, data_dir), expected)
    ingested_df = (
        stream_ingest_avro(spark, data_dir)
        .where("Ingested_At IS NOT NULL")
        .drop("Ingested_At")
    )
    assert_rows_equal(ingested_df, [row[2:] for row in expected])


def test_sensor_readings_match_reference_decoder(spark, data_dir):
    versions = read_registered_schemas(data_dir, "parcel-sensors")
    *_, (_, latest_schema) = versions.values()
    expected = []
    for *position, value in read_topic_rows(data_dir, "parcel-sensors"):
        version, error_code, fields = None, "bad_frame", None
        if value and len(value) >= 5 and value[0] == 0:
            version, writer_schema = versions.get(value[1:5].hex(), (None, None))
            fields = writer_schema and decode(writer_schema, value[5:])
            error_code = (
                "unknown_schema"
                if writer_schema is None
                else "undecodable" if fields is None else None
            )
        resolved = [
            fields and fields.get(field["name"], field.get("default"))
            for field in latest_schema["fields"]
        ]
        expected.append((*position, version, error_code, *resolved))
    assert {row[3] for row in expected} == {
        None,
        "bad_frame",
        "unknown_schema",
        "undecodable",
    }
    assert_rows_equal(stream_avro_evolution(spark, data_dir), expected)


def test_topic_join_matches_brute_force_join(spark, data_dir):
    columns = "msg_partition, msg_offset, tracking_no, scanned_at, weight_g"
    _, scans = run_sql(
        f"SELECT DISTINCT {columns} FROM {SCANS} WHERE scanned_at IS NOT NULL", data_dir
    )
    weighings_by_parcel = {}
    for *position, fields in weighings(data_dir):
        if fields["tracking_no"] is not None:
            weighings_by_parcel.setdefault(fields["tracking_no"], {})[
                tuple(position)
            ] = fields
    expected = [
        (
            *scan_position,
            *position,
            parcel,
            (fields["weighed_at"] - scanned_at) // timedelta.resolution,
            weight,
            fields["grams"],
        )
        for *scan_position, parcel, scanned_at, weight in scans
        for position, fields in weighings_by_parcel.get(parcel, {}).items()
        if abs(fields["weighed_at"] - scanned_at) <= timedelta(hours=1)
    ]
    assert expected
    assert_rows_equal(stream_topic_join(spark, data_dir), expected)
