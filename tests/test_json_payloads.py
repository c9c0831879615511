"""Tests for JSON and UTF-8 payload decoding. All messages, including the malformed ones, are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.types import StructType

from landfall.functions.json_payloads import (
    decode_json,
    flatten_payload,
    filter_json_objects,
    decode_utf8,
)
from landfall.queries.streams.decoding import message_texts
from landfall.queries.streams.ingest import stream_append_sink, stream_raw_landing
from tests.support import assert_rows_equal, frozen, run_sql

SCHEMA = (
    "n bigint, s string, t timestamp_ntz, p struct<d: string, k: int>, l array<int>"
)
INVALID_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b'"text"',
    b'[{"n":1}]',
    b'{"n":1',
    b'{"n":1,"p":{"d"',
    b'{"n":1,}',
    b'{"n":1} trailing',
    b'{"n":1}{"n":2}',
    b'{"n":1},{"n":2}',
    b'{"n":1}]}',
    b'{"n":1}],"x":[{}',
    b"{'n':1}",
    b"{n:1}",
    b'{"n":01}',
    b'{"n":1,"x":NaN}',
    b'{"n":1,"s":"bad \\q escape"}',
    b'{"n":1,"x":"raw\ttab"}',
    b'{"n":1,"s":"\xff"}',
    b'{"n":"wrong type, and cut short"',
    b'{"n":1,"s":"never closed}',
    b'{"n":1},{"end":1}]} junk',
    b'{"n":1},{"_landfall_end":true}]} junk',
    b'{"n":1,"x":01.5}',
    b"{1.5:2}",
]
# Each case is (message, expected field values, fields reported as type mismatches).
JSON_OBJECT_CASES = [
    ("{}", {}, []),
    (' {\n"n" : 1 , "unknown": [1]}\n', {"n": 1}, []),
    ('{"N":1,"S":"x"}', {}, []),
    ('{"n":null,"s":""}', {"s": ""}, []),
    ('{"n":-9223372036854775808}', {"n": -(2**63)}, []),
    ('{"n":9223372036854775808,"s":"kept"}', {"s": "kept"}, ["n"]),
    ('{"n":"1"}', {}, ["n"]),
    ('{"n":""}', {}, ["n"]),
    ('{"n":1.0}', {}, ["n"]),
    ('{"n":1e2}', {}, ["n"]),
    ('{"n":1,"n":2}', {"n": 2}, []),
    ('{"n":1,"n":null}', {}, []),
    ('{"n":1,"n":"x"}', {}, ["n"]),
    ('{"n":"x","n":1}', {"n": 1}, []),
    ('{"s":"\\u00e9\\n\\ud83d\\udce6"}', {"s": "é\n📦"}, []),
    ('{"s":5}', {"s": "5"}, []),
    ('{"n":5,"end":"x","error":1,"_landfall_end":"x"}', {"n": 5}, []),
    ('{"p":{"k":1,"k":"x"}}', {"p": (None, None)}, []),
    ('{"s":1e400,"n":-0}', {"s": "1e400", "n": 0}, []),
    (
        '{"s":12345678901234567890.123456789}',
        {"s": "12345678901234567890.123456789"},
        [],
    ),
    (
        '{"s":[1.50, "1.50|", {"|\\"": -0.0}]}',
        {"s": '[1.50,"1.50|",{"|\\"":-0.0}]'},
        [],
    ),
    ('{"s":"|x 1.5, y","p":"{}","l":"[]"}', {"s": "|x 1.5, y"}, ["p", "l"]),
    ('{"s":{"b": [true, null], "a": 1}}', {"s": '{"b":[true,null],"a":1}'}, []),
    (
        '{"t":"2025-03-09T02:30:00.000001"}',
        {"t": datetime(2025, 3, 9, 2, 30, 0, 1)},
        [],
    ),
    (
        '{"t":"2025-03-09T02:30:00.5"}',
        {"t": datetime(2025, 3, 9, 2, 30, 0, 500000)},
        [],
    ),
    ('{"t":"2025-03-09"}', {}, ["t"]),
    ('{"t":"2025-03-09 02:30:00"}', {}, ["t"]),
    ('{"t":"2025-03-09T02:30:00Z"}', {}, ["t"]),
    ('{"t":"2025-03-09T02:30:00\\n"}', {}, ["t"]),
    ('{"t":"2025-03-09T02:30:00.1234567"}', {}, ["t"]),
    ('{"t":"2025-02-30T00:00:00"}', {}, ["t"]),
    ('{"t":1741487400}', {}, ["t"]),
    ('{"p":{"d":"x","k":2147483648},"n":1}', {"p": ("x", None), "n": 1}, []),
    ('{"p":[{"n":9}],"l":{"n":9},"s":"kept"}', {"s": "kept"}, ["p", "l"]),
    ('{"l":[1,null]}', {"l": (1, None)}, []),
    ('{"l":[1,"x",{"n":9}],"s":"kept"}', {"s": "kept"}, ["l"]),
]


def messages(spark, values):
    encoded = [value.encode() if isinstance(value, str) else value for value in values]
    return spark.createDataFrame(
        list(enumerate(encoded)), "place int, msg_value binary"
    )


def test_payload_is_null_unless_message_is_single_valid_json_object(spark):
    messages_df = messages(spark, INVALID_PAYLOADS)
    decoded_df = decode_json(messages_df, StructType.fromDDL(SCHEMA))
    assert_rows_equal(
        decoded_df.select("msg_value", "payload"),
        [(value, None) for value in INVALID_PAYLOADS],
    )
    assert filter_json_objects(messages_df).isEmpty()


def test_fields_are_decoded_or_nulled_independently(spark):
    schema = StructType.fromDDL(SCHEMA)
    decoded_rows = (
        decode_json(messages(spark, [text for text, *_ in JSON_OBJECT_CASES]), schema)
        .orderBy("place")
        .collect()
    )
    for row, (text, expected_fields, type_mismatches) in zip(
        decoded_rows, JSON_OBJECT_CASES, strict=True
    ):
        assert (frozen(row.payload), row.wrongly_typed) == (
            tuple(map(expected_fields.get, schema.names)),
            type_mismatches,
        ), text


def test_nested_dates_and_timestamps_are_parsed_strictly(spark):
    schema = StructType.fromDDL(
        "a array<struct<day: date>>, m map<string, timestamp_ntz>, z timestamp"
    )
    text = '{"a":[{"day":"2025-03-01"},{"day":3},null],"m":{"k":"2025-03-01T00:00:01"},"z":"1970-01-01T01:00:01+01:00"}'
    flattened_df = flatten_payload(
        decode_json(messages(spark, [text]), schema)
    ).withColumn("z", unix_seconds("z"))
    assert_rows_equal(
        flattened_df,
        [
            (
                [(date(2025, 3, 1),), (None,), None],
                {"k": datetime(2025, 3, 1, 0, 0, 1)},
                1,
            )
        ],
    )


def test_fields_differing_only_in_case_get_unique_column_names(spark):
    schema = StructType().add("kind", "string").add("Kind", "string").add("a.b", "long")
    flattened_df = flatten_payload(
        decode_json(
            messages(spark, ['{"Kind":"upper","kind":"lower","a.b":1}']), schema
        )
    )
    assert flattened_df.first().asDict() == {
        "kind": "lower",
        "Kind_2": "upper",
        "a.b": 1,
    }


def test_filtering_on_fields_does_not_reparse_json(spark):
    flattened_df = flatten_payload(
        decode_json(messages(spark, ["{}"]), StructType.fromDDL(SCHEMA))
    )
    plan = (
        flattened_df.filter("n > 0 AND t IS NOT NULL")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("from_json(StructField(items") == 1


def test_decode_utf8_replaces_each_invalid_sequence_once(spark):
    values = [None, b"", b"a\nb "]
    values += [
        b"\xff\xfd j",
        b"a\xe2\x82b",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"\xf1\x80\x80\xe1\x80\xc2b",
    ]
    decoded_df = messages(spark, values).select(
        decode_utf8(col("msg_value")).cast("binary")
    )
    assert_rows_equal(
        decoded_df,
        [(value and value.decode(errors="replace").encode(),) for value in values],
    )


@pytest.mark.parametrize(
    ("query", "columns", "topics"),
    [
        (
            stream_raw_landing,
            "topic, msg_partition, msg_offset",
            "'parcel-scans', 'gateway-logs'",
        ),
        (stream_append_sink, "msg_partition, msg_offset, msg_ts", "'gateway-logs'"),
        (message_texts, "topic, msg_partition, msg_offset", "topic"),
    ],
)
def test_text_queries_preserve_all_messages(spark, odd_tables, query, columns, topics):
    _, records = run_sql(
        f"SELECT {columns}, msg_value FROM topic_records WHERE topic IN ({topics})",
        odd_tables,
    )
    expected = [
        (*metadata, None if value is None else value.decode(errors="replace"))
        for *metadata, value in records
    ]
    assert_rows_equal(query(spark, odd_tables), expected)
