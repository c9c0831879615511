"""Serialize and parse WARC/1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)


class FramingError(ValueError):
    """Raised when a WARC record or HTTP message is malformed or truncated."""


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is ``None``."""
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise FramingError("a record does not start with a WARC version")
        headers, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                headers[name] = f"{headers[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip(" \t")
        content_length = headers.get("content-length", "")
        if not content_length.isdecimal() or len(
            block := stream.read(int(content_length))
        ) < int(content_length):
            raise FramingError("a record is cut short")
        yield headers, block


def format_response(
    payload: bytes | None, content_type: str, chunk_bytes: int
) -> bytes:
    """Serialize an HTTP response with chunked transfer encoding, omitting the body if ``payload`` is ``None``."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nTransfer-Encoding: chunked\r\n\r\n".encode()
    if payload is None:
        return header
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            header,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_response_payload(message: bytes) -> bytes:
    """Return the HTTP body without chunk sizes, chunk extensions or trailers. ``Content-Encoding`` is not decoded."""
    if not (header_end := _HEADER_END_PATTERN.search(message)):
        raise FramingError("the HTTP head does not end")
    position = header_end.end()
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, position):
        return message[position:]
    chunks = []
    while chunk_header := _CHUNK_HEADER_PATTERN.match(message, position):
        if not (chunk_size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        chunk_end = min(chunk_header.end() + chunk_size, len(message))
        if not (line_end := _LINE_END_PATTERN.match(message, chunk_end)):
            break
        chunks.append(message[chunk_header.end() : chunk_end])
        position = line_end.end()
    raise FramingError("the chunked body is damaged")
