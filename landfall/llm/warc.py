"""Read and write WARC archives, with support for revisit records and segment reassembly.

Archives are gzip files with one member per record. A large record is split into a first segment and ``continuation``
records, which may span archives. The reader groups segments by origin id, sorts them by number and validates the total
length before decoding the chunked transfer encoding, since a segment boundary can fall anywhere in the chunk framing.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    first,
    length,
    lit,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from landfall.functions.columns import quoted_col
from landfall.llm.files import create_file, open_file, unique_name
from landfall.llm.rows import releasing_shuffles, store, utf8_of
from landfall.llm.tasks import map_rows
from landfall.llm.warc_records import (
    FramingError,
    format_record,
    format_response,
    parse_records,
    extract_response_payload,
)
from landfall.operators.joins import skew_join
from landfall.storage import Location, escape_glob

MIN_REVISIT_BYTES = 1000
SEGMENT_BYTES = 32 << 10
ARCHIVE_BYTES = 128 << 20
CHUNK_BYTES = 8 << 10

_MANIFEST = "_archives"
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, page_id long, url string, fetched_at string, "
    "refers_to_id string, payload binary, problem string"
)
_SEGMENT_SCHEMA = (
    "origin_id string, segment_number long, total_length long, is_http boolean"
)


class _Record(NamedTuple):
    """The record columns followed by the segment columns. Before decoding, ``payload`` holds the raw content block."""

    archive: str
    record_id: str | None = None
    record_type: str | None = None
    page_id: int | None = None
    url: str | None = None
    fetched_at: str | None = None
    refers_to_id: str | None = None
    payload: bytes | None = None
    problem: str | None = None
    origin_id: str | None = None
    segment_number: int | None = None
    total_length: int | None = None
    is_http: bool = False


def write_warc(
    pages_df: DataFrame,
    path: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    content_column: str = "html",
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per page, with its UTF-8 content as the payload and its integer id in ``WARC-Page-ID``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    ``response`` and the others become ``revisit`` records that refer to it. Null ids sort lowest, and rows tied for the
    largest id are all responses. Null content is written as empty, null URLs are omitted, and invalid URL characters
    are percent-encoded. Record ids derive from a page's id, URL and payload, so duplicate rows produce duplicate
    records. Empty input produces no archives. Fails if ``path`` has already been written to.
    """
    output_dir = Location(pages_df.sparkSession, path).path
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page_id = quoted_col(id_column).cast("long")
    url = quoted_col(url_column).cast("string")
    payload = utf8_of(content_column)
    page = struct(page_id.alias("id"), url.alias("url"))
    payloads_df = pages_df.select(
        page.alias("page"), sha1(payload).alias("digest"), payload.alias("payload")
    )

    # The archives record SHA-1 digests, but SHA-1 is vulnerable to collision attacks, so deduplicate on SHA-256.
    payloads_df = payloads_df.withColumn("content_key", unhex(sha2("payload", 256)))
    payload_groups = payloads_df.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content_key"
    )
    originals_df = payload_groups.agg(
        F.max("page").alias("original"), count("*").alias("copies")
    ).filter(col("copies") > 1)
    is_revisit = col("original").isNotNull() & ~col("original.id").eqNullSafe(
        col("page.id")
    )
    records_df = skew_join(
        payloads_df, store(originals_df).rows, ["content_key"], "left"
    ).select(
        "page",
        "digest",
        when(is_revisit, col("original")),
        when(~is_revisit, col("payload")),
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        records = (
            record
            for row in rows
            for record in _format_page_records(*row, warc_date, segment_bytes)
        )
        for first_record in records:
            file_name = unique_name("pages", ".warc.gz")
            file_size = 0
            with create_file(f"{output_dir}/{file_name}") as archive:
                for record in chain([first_record], records):
                    file_size += archive.write(
                        gzip.compress(record, compresslevel=3, mtime=0)
                    )
                    if file_size >= archive_bytes:
                        break
            yield file_name, file_size

    with releasing_shuffles(pages_df):
        archives_df = map_rows(
            records_df.toDF("page", "digest", "original", "payload"),
            write_partition,
            "file string, bytes long",
        )
        archives_df.write.parquet(f"{output_dir}/{_MANIFEST}/list")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of archives into one row per logical record.

    Reads the archives listed in the ``write_warc`` manifest, or all archives if there is no manifest.

    The columns are ``archive``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``fetched_at``, ``refers_to_id``,
    ``payload`` and ``problem``. The payload is the body for HTTP messages, null for revisits, and the content block
    otherwise. Nothing is dropped silently: a record with missing segments, a total length mismatch or malformed framing
    has a ``problem`` instead of a payload. The unreadable remainder of a corrupt archive is reported as one such row.

    Each task streams one archive at a time, and only segments are shuffled.
    """
    archives_df = _list_archives(spark, path)
    schema = f"{_RECORD_SCHEMA}, {_SEGMENT_SCHEMA}"

    def read_unsegmented_records(rows: Iterator[tuple]) -> Iterator[_Record]:
        return (
            _decode_record(record)
            for (file,) in rows
            for record in _scan(file)
            if record.origin_id is None
        )

    def read_segments(rows: Iterator[tuple]) -> Iterator[_Record]:
        return (
            record
            for (file,) in rows
            for record in _scan(file)
            if record.origin_id is not None
        )

    segments_df = map_rows(archives_df, read_segments, schema).repartition("origin_id")
    reassembled_df = map_rows(
        segments_df.sortWithinPartitions("origin_id", "segment_number"),
        _reassemble_segments,
        schema,
    )
    return (
        map_rows(archives_df, read_unsegmented_records, schema)
        .union(reassembled_df)
        .drop(*_Record._fields[-4:])
    )


def resolve_revisits(records_df: DataFrame, *payload_columns: str) -> DataFrame:
    """Fill each revisit's ``payload_columns`` from its original record and add that record's page id as ``refers_to``.

    The columns may be the payload or anything derived from it. They are null if the original record is missing.
    ``records_df`` is read twice, so it is best materialized first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    original_values = first(struct(col("page_id").alias("refers_to"), *payload_columns))
    originals_df = (
        records_df.filter(~is_revisit)
        .groupBy(col("record_id").alias("refers_to_id"))
        .agg(original_values.alias("it"))
    )
    revisits_df = records_df.filter(is_revisit).drop("refers_to", *payload_columns)
    resolved_df = skew_join(
        revisits_df,
        originals_df.select("refers_to_id", "it.*"),
        ["refers_to_id"],
        "left",
    )
    return (
        records_df.filter(~is_revisit)
        .withColumn("refers_to", lit(None).cast("long"))
        .unionByName(resolved_df)
    )


def _record_id(page: dict, digest: str, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['id'], page['url'], digest, segment_number))).urn}>"


def _target_uri(page: dict) -> str | None:
    return (
        None if page["url"] is None else quote(page["url"], safe=_URI_SAFE_CHARACTERS)
    )


def _format_page_records(
    page: dict,
    digest: str,
    original: dict | None,
    payload: bytes | None,
    warc_date: str,
    segment_bytes: int,
) -> Iterator[bytes]:
    block = format_response(payload, "text/html; charset=utf-8", CHUNK_BYTES)
    record_id = _record_id(page, digest)
    common_headers = {"WARC-Date": warc_date, "WARC-Target-URI": _target_uri(page)}
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
        }
    if original or len(block) <= segment_bytes:
        yield format_record(headers, block)
        return
    yield format_record(headers | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page, digest, segment_number),
            **common_headers,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation_headers, block[start : start + segment_bytes])


def _list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the archive paths, repartitioned to roughly one per task."""
    directory = Location(spark, path)
    if (manifest := directory / _MANIFEST / "list").exists():
        paths_df = spark.read.parquet(escape_glob(manifest.path)).select(
            concat(lit(f"{directory.path}/"), "file")
        )
    else:
        reader = spark.read.format("binaryFile").options(
            pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
        )
        paths_df = reader.load(escape_glob(directory.path)).select("path")
    return paths_df.toDF("path").repartition(max(1, paths_df.count()))


def _scan(archive: str) -> Iterator[_Record]:
    def parse_long(text: str | None) -> int | None:
        return (
            int(text)
            if text
            and text.removeprefix("-").isdecimal()
            and -(1 << 63) <= int(text) < 1 << 63
            else None
        )

    with io.BufferedReader(open_file(archive), 1 << 20) as buffered:
        stream = (
            gzip.GzipFile(fileobj=buffered) if archive.endswith(".gz") else buffered
        )
        try:
            for headers, block in parse_records(stream):
                record_id, segment_number = headers.get("warc-record-id"), parse_long(
                    headers.get("warc-segment-number")
                )
                yield _Record(
                    archive=archive,
                    record_id=record_id,
                    record_type=headers.get("warc-type"),
                    page_id=parse_long(headers.get("warc-page-id")),
                    url=headers.get("warc-target-uri"),
                    fetched_at=headers.get("warc-date"),
                    refers_to_id=headers.get("warc-refers-to"),
                    payload=block,
                    origin_id=(
                        None
                        if segment_number is None
                        else headers.get("warc-segment-origin-id", record_id)
                    ),
                    segment_number=segment_number,
                    total_length=parse_long(headers.get("warc-segment-total-length")),
                    is_http=headers.get("content-type", "").startswith(
                        "application/http"
                    ),
                )
        except (FramingError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            yield _Record(
                archive, problem=f"the rest of the archive is unreadable: {exc}"
            )


def _reassemble_segments(rows: Iterator[tuple]) -> Iterator[_Record]:
    """Reassemble records from segments sorted by origin id and segment number.

    Segments are deduplicated, but each copy of the first segment yields its own row.
    """
    for origin_id, group in groupby(
        map(_Record._make, rows), key=lambda segment: segment.origin_id
    ):
        segments, first_segment_count = {}, 0
        for segment in group:
            segments.setdefault(segment.segment_number, segment)
            first_segment_count += segment.segment_number == 1
        block = b"".join(segment.payload for segment in segments.values())
        record = segments[min(segments)]._replace(record_id=origin_id, payload=None)
        total_length = segments[max(segments)].total_length
        if list(segments) != list(range(1, len(segments) + 1)) or total_length is None:
            record = record._replace(problem="segments are missing")
        elif total_length != len(block):
            record = record._replace(
                problem=f"the segments hold {len(block)} bytes, not the stated {total_length}"
            )
        else:
            record = _decode_record(record._replace(payload=block))
        for _ in range(max(first_segment_count, 1)):
            yield record


def _decode_record(record: _Record) -> _Record:
    if record.record_type == "revisit":
        return record._replace(payload=None)
    try:
        return (
            record._replace(payload=extract_response_payload(record.payload))
            if record.is_http
            else record
        )
    except FramingError as exc:
        return record._replace(payload=None, problem=str(exc))
