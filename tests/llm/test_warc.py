"""All pages and archives in this module, including the corrupt ones, are synthetic test data."""

import gzip
import random

import pytest
from pyspark.errors import AnalysisException

from landfall.llm.queries import warc_round_trip
from landfall.llm.sql import WARC_ROUND_TRIP
from landfall.llm.warc import read_warc, resolve_revisits, write_warc
from landfall.llm.warc_records import FramingError, extract_response_payload
from tests.llm.odd_corpus import PAGES, run_sql
from tests.support import assert_rows_equal

SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;note=x\r\nHello\r\nA\r\n, \r\n\r\nWARC\r\n0\r\nExpires: never\r\n\r\n"
)


def record(block: bytes, *fields: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *fields, f"Content-Length: {len(block)}\r\n\r\n"]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def segments(record_id: str, total_length: int = len(CHUNKED_RESPONSE)) -> list[bytes]:
    """Split the chunked response into over ten WARC segments, with boundaries inside the HTTP headers and chunk framing."""
    first, *rest = (
        CHUNKED_RESPONSE[start : start + 8]
        for start in range(0, len(CHUNKED_RESPONSE), 8)
    )
    headers = [
        "WARC-Type: response",
        f"WARC-Record-ID: {record_id}",
        "Content-Type:\r\n application/http",
    ]
    records = [record(first, *headers, "warc-segment-number: 1")]
    for segment_number, block in enumerate(rest, 2):
        fields = [
            "WARC-Type: continuation",
            f"WARC-Segment-Origin-ID: {record_id}",
            f"WARC-Segment-Number: {segment_number}",
        ]
        records.append(
            record(
                block,
                *fields,
                *[f"WARC-Segment-Total-Length: {total_length}"]
                * (segment_number == len(rest) + 1),
            )
        )
    return records


def test_round_trip_matches_reference_sql(spark, corpus_dir):
    assert_rows_equal(
        warc_round_trip(spark, corpus_dir), run_sql(WARC_ROUND_TRIP, corpus_dir)
    )


def test_payloads_round_trip_when_split_across_archives(spark, frame, tmp_path):
    output_dir = tmp_path / "é [archives] 100%"
    write_warc(
        frame(PAGES, SCHEMA), str(output_dir), segment_bytes=700, archive_bytes=30_000
    )
    assert len(list(output_dir.glob("*.warc.gz"))) > 5
    # Simulate an orphan file left by a task that failed mid-write.
    (output_dir / "pages-lost.warc.gz").write_bytes(
        gzip.compress(record(b"stray", "WARC-Type: resource"))
    )

    resolved_df = resolve_revisits(read_warc(spark, str(output_dir)), "payload")
    assert_rows_equal(
        resolved_df.select("page_id", "payload"),
        [(page_id, (html or "").encode()) for page_id, _, html in PAGES],
    )
    assert (
        resolved_df.filter("page_id = 3").first().url
        == "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20forged"
    )
    with pytest.raises(AnalysisException, match="exists"):
        write_warc(frame(PAGES, SCHEMA), str(output_dir))


def test_reassembles_external_segments_in_any_order_and_reports_corruption(
    spark, tmp_path
):
    records = [
        *segments("<whole>"),
        segments("<whole>")[3],
        *segments("<long>", 7),
        *segments("<endless>")[:-1],
    ]
    records += [
        *segments("<gap>")[:2],
        *segments("<gap>")[3:],
        *segments("<headless>")[1:],
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "a b+c.warc").write_bytes(
        b"".join(records[::2]) + record(b"plain", "WARC-Record-ID: <note>")
    )
    (tmp_path / "d.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2]))
        + gzip.compress(CHUNKED_RESPONSE)[:-12]
    )

    rows_by_id = {
        row.record_id: row for row in read_warc(spark, str(tmp_path)).collect()
    }
    assert rows_by_id.pop(None).problem.startswith(
        "the rest of the archive is unreadable"
    )
    assert {
        record_id: row.problem or row.payload for record_id, row in rows_by_id.items()
    } == {
        "<whole>": b"Hello, \r\n\r\nWARC",
        "<note>": b"plain",
        "<long>": f"the segments hold {len(CHUNKED_RESPONSE)} bytes, not the stated 7",
        **dict.fromkeys(["<gap>", "<endless>", "<headless>"], "segments are missing"),
    }


@pytest.mark.parametrize(
    "body",
    [b"", b"5\r\nHel", b"2\r\nHello\r\n0\r\n\r\n", b"x\r\n", b"F" * 40 + b"\r\n"],
)
def test_malformed_chunks_raise_framing_error(body):
    with pytest.raises(FramingError):
        extract_response_payload(CHUNKED_HEADERS + body)


def test_body_without_transfer_encoding_is_unchanged():
    assert (
        extract_response_payload(b"HTTP/1.0 200 OK\r\n\r\n" + CHUNKED_RESPONSE)
        == CHUNKED_RESPONSE
    )
