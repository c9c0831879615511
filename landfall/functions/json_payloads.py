"""Strict JSON decoding with Spark's built-in parser.

On its own, ``from_json`` ignores trailing text after the first value, keeps fields of a truncated message, rounds
numbers that it reads as strings, and reports a type mismatch in one field the same way as malformed JSON. We therefore
parse every field as a string, which accepts any value, and cast to the target types afterwards.

Before parsing, each message is *marked*: the string ``"a"`` becomes ``"|a"``, and the number ``1.50`` becomes
``"1.50|"``. This preserves each value's JSON type and exact digits. The message is then wrapped in an envelope that
ends in a sentinel item, which the parser reaches only if the message is exactly one value. A message cannot forge the
sentinel, because all of its own keys are marked and the sentinel's key is not.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    make_valid_utf8,
    map_entries,
    map_from_arrays,
    regexp_replace,
    rtrim,
    size,
    struct,
    substr,
    substring_index,
    transform,
    try_to_binary,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from landfall.functions.columns import quoted_cols, matching_labels, quoted_col

PAYLOAD_COLUMN = "payload"
TYPE_MISMATCH_COLUMN = "wrongly_typed"
STRING_MARKER = "|"

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
# An unterminated string matches to the end of the input, so the regex does not rescan it from each quote inside it.
_STRING_OR_FLOAT_PATTERN = (
    rf'(?s)"({_STRING_BODY_PATTERN})(?:"|\\?\z)'
    r"|(?<!\d)(-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0)(?=\s*+[,\]}])"
)
_MARKED_VALUE_PATTERN = rf'(?s)(")\|({_STRING_BODY_PATTERN}")|"([^"|]*+)\|"'
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_DATETIME_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(\.\d{1,6})?"
_ISO_PATTERNS = {
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATETIME_PATTERN,
    TimestampType: _DATETIME_PATTERN + r"(Z|[+-]\d\d:\d\d)?",
}


def decode_utf8(value: Column) -> Column:
    """Decode message bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def decode_json(
    records: DataFrame, schema: StructType, value_column: str = "msg_value"
) -> DataFrame:
    """Add ``payload`` (the decoded struct) and ``wrongly_typed`` (the top-level fields with a type mismatch).

    ``payload`` is null unless the value is a single well-formed UTF-8 JSON object. At every nesting level, keys are
    case-sensitive, the last duplicate key wins, and a missing or mismatched field becomes null without affecting other
    fields. One mismatched element makes its whole array or map a mismatch. Integer fields accept only integer literals,
    dates and timestamps accept only ISO strings, and string fields accept any value, keeping non-strings as JSON.
    """
    item_schema = _to_string_schema(schema).add("end", StringType())
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(item_schema)),
            StructField("error", StringType()),
        ]
    )
    message = concat(
        lit('{"items":['), to_marked_json(quoted_col(value_column)), lit(',{"end":1}]}')
    )
    # Unlike a projection, a generator blocks predicate pushdown, which would duplicate the parse in later filters.
    parsed = records.withColumn(
        "_parsed",
        explode_outer(array(from_json(message, envelope_schema, _JSON_OPTIONS))),
    )

    items = col("_parsed.items").cast(ArrayType(disambiguate_field_names(item_schema)))
    raw_fields = get(items, 0)
    is_object = (
        col("_parsed.error").isNull() & (size(items) == 2) & raw_fields.isNotNull()
    )
    is_object &= get(items, 1)["end"].isNotNull()
    decoded = parsed.withColumn(
        PAYLOAD_COLUMN, when(is_object, _cast_fields(raw_fields, schema))
    )
    names = disambiguate_field_names(schema).names
    mismatches = {
        name: col(PAYLOAD_COLUMN)[name].isNull()
        & raw_fields[STRING_MARKER + name].isNotNull()
        for name in names
    }
    mismatched_fields = when(is_object, matching_labels(mismatches)).alias(
        TYPE_MISMATCH_COLUMN
    )
    return decoded.select(
        *quoted_cols(records.columns), PAYLOAD_COLUMN, mismatched_fields
    )


def filter_json_objects(
    records: DataFrame, value_column: str = "msg_value"
) -> DataFrame:
    """Return the records whose value is a single well-formed UTF-8 JSON object."""
    return (
        decode_json(records, StructType(), value_column)
        .filter(col(PAYLOAD_COLUMN).isNotNull())
        .drop(PAYLOAD_COLUMN, TYPE_MISMATCH_COLUMN)
    )


def with_string_field(
    records: DataFrame, field_name: str, value_column: str = "msg_value"
) -> DataFrame:
    """Add a column for one top-level field. It is null unless the field is a JSON string in a well-formed object."""
    entries = F.filter(
        parse_object_entries(to_marked_json(quoted_col(value_column))),
        lambda entry: entry["key"] == field_name,
    )
    field_value = _bind_once(
        get(entries, 0)["value"],
        lambda marked: when(marked.startswith(STRING_MARKER), _strip_marker(marked)),
    )
    validated = decode_json(records, StructType(), value_column)
    return validated.withColumn(
        field_name, when(col(PAYLOAD_COLUMN).isNotNull(), field_value)
    ).drop(PAYLOAD_COLUMN, TYPE_MISMATCH_COLUMN)


def flatten_payload(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns followed by the payload's top-level fields. Deeper levels are not flattened."""
    return decoded.select(*keep, f"{PAYLOAD_COLUMN}.*")


def to_marked_json(value: Column) -> Column:
    """Convert message bytes to marked JSON, or null if they are not valid UTF-8."""
    return regexp_replace(
        try_validate_utf8(value.cast("string")), _STRING_OR_FLOAT_PATTERN, '"$2|$1"'
    )


def parse_object_entries(marked: Column) -> Column:
    """Parse a marked JSON object into ``key`` and marked ``value`` pairs.

    The last duplicate key wins. Returns null if the input is not an object.
    """

    def deduplicate_keys(entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~array_contains(
                F.slice(entries["key"], index + 2, size(entries)), entry["key"]
            )

        has_duplicates = size(array_distinct(entries["key"])) < size(entries)
        deduplicated = when(
            has_duplicates, F.filter(entries, is_last_occurrence)
        ).otherwise(entries)
        return transform(
            deduplicated,
            lambda entry: entry.withField("key", _strip_marker(entry["key"])),
        )

    parsed = when(
        marked.startswith("{"),
        from_json(marked, MapType(StringType(), StringType()), _JSON_OPTIONS),
    )
    return _bind_once(map_entries(parsed), deduplicate_keys)


def parse_array_elements(marked: Column) -> Column:
    """Parse a marked JSON array into its marked elements, or null if the input is not an array."""
    return when(
        marked.startswith("["),
        from_json(marked, ArrayType(StringType()), _JSON_OPTIONS),
    )


def disambiguate_field_names(data_type: DataType) -> DataType:
    """Add a numeric suffix to field names that differ from an earlier one only in case and are ambiguous to Spark."""
    match data_type:
        case ArrayType():
            return ArrayType(disambiguate_field_names(data_type.elementType))
        case MapType():
            return MapType(
                data_type.keyType, disambiguate_field_names(data_type.valueType)
            )
        case StructType():
            renamed, used_names = StructType(), set()
            for field in data_type:
                name, suffix = field.name, 1
                while name.lower() in used_names:
                    suffix += 1
                    name = f"{field.name}_{suffix}"
                used_names.add(name.lower())
                renamed.add(name, disambiguate_field_names(field.dataType))
            return renamed
    return data_type


def _to_string_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(STRING_MARKER + name, StringType()) for name in schema.names]
    )


def _cast_fields(raw_fields: Column, schema: StructType) -> Column:
    fields = zip(disambiguate_field_names(schema).names, schema, strict=True)
    return struct(
        *(
            _cast_value(raw_fields[STRING_MARKER + name], field.dataType).alias(name)
            for name, field in fields
        )
    )


def _cast_value(marked: Column, data_type: DataType) -> Column:
    """Cast a marked value to ``data_type``, returning null on a type mismatch."""
    match data_type:
        case StringType():
            as_json = regexp_replace(
                rtrim(marked, lit(STRING_MARKER)), _MARKED_VALUE_PATTERN, "$1$2$3"
            )
            return when(
                marked.startswith(STRING_MARKER), _strip_marker(marked)
            ).otherwise(as_json)
        case NumericType():
            return substring_index(marked, STRING_MARKER, 1).try_cast(data_type)
        case BooleanType():
            return when(marked.isin("true", "false"), marked == "true")
        case BinaryType():
            return when(
                marked.startswith(STRING_MARKER),
                try_to_binary(_strip_marker(marked), lit("base64")),
            )
        case DateType() | TimestampType() | TimestampNTZType():
            return when(
                marked.rlike(rf"\A\|{_ISO_PATTERNS[type(data_type)]}\z"),
                _strip_marker(marked).try_cast(data_type),
            )
        case StructType():
            parsed = from_json(
                marked, _to_string_schema(data_type), _JSON_OPTIONS
            ).cast(disambiguate_field_names(_to_string_schema(data_type)))
            return when(
                marked.startswith("{"),
                _bind_once(
                    parsed, lambda raw_fields: _cast_fields(raw_fields, data_type)
                ),
            )
        case ArrayType():
            return _bind_once(
                parse_array_elements(marked),
                lambda elements: _cast_elements(elements, data_type.elementType),
            )
        case MapType(keyType=StringType()):
            return _bind_once(
                parse_object_entries(marked),
                lambda entries: map_from_arrays(
                    entries["key"],
                    _cast_elements(entries["value"], data_type.valueType),
                ),
            )
    raise ValueError(f"a JSON payload cannot have the type {data_type.simpleString()}")


def _cast_elements(elements: Column, data_type: DataType) -> Column:
    """Cast each marked element to ``data_type``, returning null if any element has a type mismatch."""
    typed = transform(elements, lambda element: _cast_value(element, data_type))
    if isinstance(data_type, StringType):
        return typed
    return _bind_once(
        typed,
        lambda values: when(
            size(array_compact(values)) == size(array_compact(elements)), values
        ),
    )


def _strip_marker(marked: Column) -> Column:
    return substr(marked, lit(len(STRING_MARKER) + 1))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]
