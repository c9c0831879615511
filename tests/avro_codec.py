"""A simple, non-vectorized Avro codec, used to build test messages and as a reference for the batch decoder."""

import io
import struct
from datetime import date, datetime, timedelta
from decimal import Decimal

EPOCH = datetime(1970, 1, 1)


def encode_long(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    encoded = b""
    while zigzag > 0x7F:
        encoded = encoded + bytes([zigzag & 0x7F | 0x80])
        zigzag = zigzag >> 7
    return encoded + bytes([zigzag])


def encode(schema, value) -> bytes:
    if isinstance(schema, list):
        branch_index = next(
            index
            for index, branch in enumerate(schema)
            if (branch == "null") == (value is None)
        )
        return encode_long(branch_index) + encode(schema[branch_index], value)
    schema = schema if isinstance(schema, dict) else {"type": schema}
    if isinstance(value, datetime):
        value = (value - EPOCH) // timedelta(
            microseconds=1000 if schema["logicalType"].endswith("millis") else 1
        )
    elif isinstance(value, date):
        value = (value - EPOCH.date()).days
    elif isinstance(value, Decimal):
        value = int(value.scaleb(schema["scale"])).to_bytes(
            schema.get("size", 9), signed=True
        )
    match schema["type"]:
        case "null":
            return b""
        case "boolean":
            return bytes([value])
        case "int" | "long":
            return encode_long(value)
        case "float" | "double":
            return struct.pack(f"<{schema['type'][0]}", value)
        case "string":
            return encode("bytes", value.encode())
        case "bytes":
            return encode_long(len(value)) + value
        case "fixed":
            return value
        case "enum":
            return encode_long(schema["symbols"].index(value))
        case "record":
            return b"".join(
                encode(field["type"], value[field["name"]])
                for field in schema["fields"]
            )
        case "array":
            items = [encode(schema["items"], item) for item in value]
        case _:
            items = [
                encode("string", key) + encode(schema["values"], item)
                for key, item in value.items()
            ]
    return (encode_long(len(items)) + b"".join(items) if items else b"") + b"\0"


def decode(schema, message: bytes | None) -> dict | None:
    """Decode a record, or return ``None`` if it is missing or malformed. Supports only the types in the platform's topics."""
    try:
        return _read(schema, io.BytesIO(message or b""))
    except (ValueError, KeyError):
        return None


def _read_exact(stream: io.BytesIO, size: int) -> bytes:
    if size < 0 or len(data := stream.read(size)) < size:
        raise ValueError("cut short")
    return data


def _read(schema, stream: io.BytesIO):
    if isinstance(schema, list):
        return _read(dict(enumerate(schema))[_read("long", stream)], stream)
    schema = schema if isinstance(schema, dict) else {"type": schema}
    if schema.get("logicalType") == "local-timestamp-micros":
        return EPOCH + timedelta(microseconds=_read("long", stream))
    match schema["type"]:
        case "null":
            return None
        case "boolean":
            return {0: False, 1: True}[_read_exact(stream, 1)[0]]
        case "int" | "long":
            zigzag = shift = 0
            while (byte := _read_exact(stream, 1)[0]) > 0x7F:
                zigzag = zigzag | (byte & 0x7F) << shift
                shift = shift + 7
            zigzag |= byte << shift
            return (zigzag >> 1) ^ -(zigzag & 1)
        case "float" | "double":
            float_format = struct.Struct(f"<{schema['type'][0]}")
            return float_format.unpack(_read_exact(stream, float_format.size))[0]
        case "string":
            return _read_exact(stream, _read("long", stream)).decode()
        case "record":
            return {
                field["name"]: _read(field["type"], stream)
                for field in schema["fields"]
            }
    items = []
    while count := _read("long", stream):
        if count < 0:
            _read("long", stream)
        items += [_read(schema["items"], stream) for _ in range(abs(count))]
    return items
