"""Spark SQL expressions that decode binary Avro, for clusters without the Avro connector.

A schema is unrolled into *steps*: named expressions that may reference earlier ones. Each read takes a value's start
position and returns the position after it. Malformed input makes that position null, and the null propagates through
all later steps. Messages are never processed in Python.
"""

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from landfall.functions.columns import quoted, sql_text

STATE_COLUMN = "_state"

_SQL_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "bytes": "binary",
    "fixed": "binary",
    "string": "string",
    "enum": "string",
}
_TIMESTAMP_NTZ_TEMPLATE = (
    "try_add(TIMESTAMP_NTZ '1970-01-01', {} * INTERVAL '0.000001' SECOND)"
)
# Maps each Avro logical type to its Spark type and the SQL template that converts the underlying number.
_LOGICAL_TYPES = {
    "date": ("date", "date_from_unix_date({})"),
    "timestamp-millis": ("timestamp_ltz", "timestamp_micros(try_multiply({}, 1000))"),
    "timestamp-micros": ("timestamp_ltz", "timestamp_micros({})"),
    "local-timestamp-millis": (
        "timestamp_ntz",
        _TIMESTAMP_NTZ_TEMPLATE.format("try_multiply({}, 1000)"),
    ),
    "local-timestamp-micros": ("timestamp_ntz", _TIMESTAMP_NTZ_TEMPLATE),
}
# Writer-to-reader type promotions allowed by the Avro specification.
_TYPE_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}
# IEEE 754 layouts as (size in bytes, fraction bits).
_FLOAT_LAYOUTS = {"float": (4, 23), "double": (8, 52)}
_STEP_NAME_PATTERN = re.compile(r"_avro_\d+")
_INVALID_POSITION = "CAST(NULL AS int)"


@dataclass(frozen=True)
class AvroType:
    """An Avro schema with its named types resolved, and the corresponding Spark type."""

    kind: str
    sql_type: str
    spec: dict[str, Any]
    children: dict[str, "AvroType"] = field(default_factory=dict)
    # For a union, whether each branch is non-null.
    branches: tuple[bool, ...] = ()


class Read(NamedTuple):
    """SQL expressions for a decoded value, the position after it, and whether all its parts are valid for their types."""

    value: str
    end: str
    is_sound: str = "true"

    @property
    def end_if_sound(self) -> str:
        return f"IF({self.is_sound}, {self.end}, NULL)"


def parse_type(spec: Any, named_types: dict[str, AvroType]) -> AvroType:
    """Parse an Avro JSON schema. Recursive types and unions of multiple non-null types require the connector."""
    if isinstance(spec, list):
        branches = tuple(branch not in ("null", {"type": "null"}) for branch in spec)
        if sum(branches) != 1:
            raise ValueError(
                "an Avro union of several types needs Spark's Avro connector"
            )
        return replace(
            parse_type(spec[branches.index(True)], named_types), branches=branches
        )
    spec = {"type": spec} if isinstance(spec, str) else spec
    kind, children = spec["type"], {}
    if kind == "record":
        children = {
            field_spec["name"]: parse_type(field_spec["type"], named_types)
            for field_spec in spec["fields"]
        }
        sql_type = f"struct<{', '.join(f'{quoted(name)}: {child.sql_type}' for name, child in children.items())}>"
    elif kind in ("array", "map"):
        children = {
            "item": parse_type(
                spec["items" if kind == "array" else "values"], named_types
            )
        }
        sql_type = ("array<{}>" if kind == "array" else "map<string, {}>").format(
            children["item"].sql_type
        )
    elif spec.get("logicalType") == "decimal":
        sql_type = f"decimal({int(spec['precision'])}, {int(spec.get('scale', 0))})"
    elif kind in _SQL_TYPES:
        sql_type, *_ = _LOGICAL_TYPES.get(spec.get("logicalType"), [_SQL_TYPES[kind]])
    elif kind.rpartition(".")[2] in named_types:
        return named_types[kind.rpartition(".")[2]]
    else:
        raise ValueError(f"the Avro type {kind} needs Spark's Avro connector")
    parsed = AvroType(kind, sql_type, spec, children)
    if "name" in spec:
        named_types[spec["name"].rpartition(".")[2]] = parsed
    return parsed


class DecodePlan:
    """The steps that decode values from the binary column ``body``. Positions are 1-based."""

    def __init__(self, body: str, step_ids: Iterator[int] | None = None):
        """Pass ``step_ids`` to nest this plan in a parent plan that has already bound ``body``."""
        self.bound: list[tuple[str, str]] = []
        self._numbers = step_ids or itertools.count()
        self.body = body if step_ids else self.bind(body)

    def bind(self, expression: str) -> str:
        """Add a step and return the name that later steps use to reference it."""
        self.bound.append((name := self._new_name(), expression))
        return name

    def read(self, writer: AvroType, reader: AvroType, pos: str) -> Read:
        """Read a value written as ``writer`` and convert it to ``reader`` using Avro's schema resolution rules."""
        if writer.branches:
            return self._read_union(writer, reader, pos)
        if reader.kind not in (writer.kind, *_TYPE_PROMOTIONS.get(writer.kind, ())):
            return Read(f"CAST(NULL AS {reader.sql_type})", _INVALID_POSITION)
        if writer.kind == "record":
            return self._read_record(writer, reader, pos)
        if writer.kind in ("array", "map"):
            return self._read_blocks(writer, reader, pos)
        raw, end, _ = self._read_scalar(writer, reader, pos)
        value = self.bind(_convert_scalar(raw, reader))
        return Read(value, self.bind(end), f"{value} IS NOT NULL")

    def projections(self, result: str) -> list[str]:
        """Return SQL for successive projections. Each produces a ``STATE_COLUMN`` struct; the last produces ``result``.

        Independent steps share a projection, and values are dropped after their last use. Passing a single column
        between projections makes Spark compile each into its own method, small enough for the JVM to optimize.
        """
        depths, last_uses, levels = {}, {}, defaultdict(dict)
        for name, expression in self.bound:
            dependencies = _STEP_NAME_PATTERN.findall(expression)
            depths[name] = (
                max((depths.get(dep, -1) for dep in dependencies), default=-1) + 1
            )
            last_uses |= {
                dep: max(last_uses.get(dep, 0), depths[name]) for dep in dependencies
            }
            levels[depths[name]][name] = expression
        last_uses |= dict.fromkeys(_STEP_NAME_PATTERN.findall(result), len(levels))

        def qualify_refs(expression: str) -> str:
            return _STEP_NAME_PATTERN.sub(
                lambda match: (
                    f"{STATE_COLUMN}.{match[0]}" if match[0] in depths else match[0]
                ),
                expression,
            )

        def build_state(depth: int) -> str:
            passthrough = {
                name: name
                for name in depths
                if depths[name] < depth < last_uses.get(name, 0)
            }
            values = {
                name: qualify_refs(value)
                for name, value in (passthrough | levels[depth]).items()
            }
            # Spark treats this field as non-deterministic, so it spends no time trying to collapse the projections.
            return _struct_sql(**values, barrier="spark_partition_id()")

        return [*map(build_state, range(len(levels))), qualify_refs(result)]

    def _new_name(self) -> str:
        return f"_avro_{next(self._numbers)}"

    def _read_bytes(self, size: str | int, pos: str) -> Read:
        in_bounds = f"{size} >= 0 AND {size} <= length({self.body}) - {pos} + 1"
        value = f"IF({in_bounds}, substr({self.body}, {pos}, int({size})), NULL)"
        return Read(value, f"IF({in_bounds}, {pos} + int({size}), NULL)")

    def _read_long(self, pos: str) -> Read:
        """Decode a zigzag varint: seven bits per byte, least significant first, until a byte has its high bit clear."""
        size_cases = (
            f"WHEN substr({self.body}, {pos} + {n}, 1) < X'80' THEN {n + 1}"
            for n in range(10)
        )
        size = self.bind(
            f"CASE WHEN {pos} IS NULL THEN NULL {' '.join(size_cases)} END"
        )

        def read_word(offset: int) -> str:
            """Read up to eight bytes as a left-aligned, big-endian 64-bit integer."""
            count = f"least({size} - {offset}, 8)"
            number = f"bigint(conv(hex(substr({self.body}, {pos} + {offset}, {count})), 16, -10))"
            return self.bind(
                f"IF({size} > {offset}, shiftleft({number}, 64 - 8 * {count}), 0)"
            )

        words = read_word(0), read_word(8)
        bit_groups = (
            f"shiftleft(shiftright({words[n // 8]}, {56 - 8 * (n % 8)}) & 127, {7 * n})"
            for n in range(10)
        )
        zigzag = self.bind(" | ".join(bit_groups))
        end = f"IF({pos} + {size} - 1 <= length({self.body}), {pos} + {size}, NULL)"
        return Read(f"(shiftrightunsigned({zigzag}, 1) ^ -({zigzag} & 1))", end)

    def _read_float(self, kind: str, pos: str) -> Read:
        size, fraction_bits = _FLOAT_LAYOUTS[kind]
        raw, end, _ = self._read_bytes(size, pos)
        hex_digits = self.bind(f"hex({raw})")
        big_endian = " || ".join(
            f"substr({hex_digits}, {2 * byte_index + 1}, 2)"
            for byte_index in reversed(range(size))
        )
        bits = self.bind(f"bigint(conv({big_endian}, 16, -10))")
        exponent_mask = (1 << 8 * size - 1 - fraction_bits) - 1
        exponent = f"(shiftright({bits}, {fraction_bits}) & {exponent_mask})"
        fraction = f"({bits} & {(1 << fraction_bits) - 1})"
        min_exponent = 1 - exponent_mask // 2 - fraction_bits
        magnitude = (
            f"CASE {exponent} WHEN 0 THEN {fraction} * pow(2, {min_exponent}) "
            f"WHEN {exponent_mask} THEN double(IF({fraction} = 0, 'Infinity', 'NaN')) "
            f"ELSE ({fraction} + {1 << fraction_bits}) * pow(2, {exponent} - 1 + {min_exponent}) END"
        )
        return Read(
            f"IF(shiftright({bits}, {8 * size - 1}) = 0, 1, -1) * {magnitude}", end
        )

    def _read_scalar(self, writer: AvroType, reader: AvroType, pos: str) -> Read:
        """Decode a scalar. The value is null if the bytes are invalid for its type."""
        if writer.kind in _FLOAT_LAYOUTS:
            return self._read_float(writer.kind, pos)
        if writer.kind == "fixed":
            return self._read_bytes(int(writer.spec["size"]), pos)
        if writer.kind == "boolean":
            value = f"CASE substr({self.body}, {pos}, 1) WHEN X'00' THEN false WHEN X'01' THEN true END"
            return Read(value, f"{pos} + 1")
        number, end, _ = self._read_long(pos)
        if writer.kind == "enum":
            reader_symbols = reader.spec["symbols"]
            default = reader.spec.get("default")
            symbols = (
                name if name in reader_symbols else default
                for name in writer.spec["symbols"]
            )
            return Read(
                f"get(array({', '.join(map(sql_text, symbols))}), try_cast({number} AS int))",
                end,
            )
        if writer.kind in ("bytes", "string"):
            return self._read_bytes(self.bind(number), self.bind(end))
        return Read(f"try_cast({number} AS {_SQL_TYPES[writer.kind]})", end)

    def _read_union(self, writer: AvroType, reader: AvroType, pos: str) -> Read:
        def matches_branch(non_null: bool) -> str:
            return f"substr({self.body}, {pos}, 1) = X'{2 * writer.branches.index(non_null):02x}'"

        start = self.bind(f"IF({matches_branch(True)}, {pos} + 1, NULL)")
        value, end, is_valid = self.read(replace(writer, branches=()), reader, start)
        if False in writer.branches and False in reader.branches:
            end = self.bind(f"IF({matches_branch(False)}, {pos} + 1, {end})")
        return Read(
            f"IF({start} IS NULL, NULL, {value})",
            end,
            f"({start} IS NULL OR {is_valid})",
        )

    def _read_record(self, writer: AvroType, reader: AvroType, pos: str) -> Read:
        fields = reader.spec["fields"]
        alias_to_name = {
            alias: field_spec["name"]
            for field_spec in fields
            for alias in field_spec.get("aliases", ())
        }
        values = {
            f["name"]: _default_literal(f["default"], reader.children[f["name"]])
            for f in fields
            if "default" in f
        }
        checks = ["true"]
        for writer_name, writer_type in writer.children.items():
            name = (
                writer_name
                if writer_name in reader.children
                else alias_to_name.get(writer_name)
            )
            values[name], pos, is_valid = self.read(
                writer_type, reader.children.get(name, writer_type), pos
            )
            checks.append(is_valid)
        if any(name not in values for name in reader.children):
            return Read(f"CAST(NULL AS {reader.sql_type})", _INVALID_POSITION)
        return Read(
            _struct_sql(**{name: values[name] for name in reader.children}),
            pos,
            " AND ".join(checks),
        )

    def _read_blocks(self, writer: AvroType, reader: AvroType, pos: str) -> Read:
        """Decode array or map blocks until an empty one. Each iteration reads a count or an item, so at least one byte."""
        state = self._new_name()
        item_type = reader.children["item"].sql_type
        header_plan = DecodePlan(self.body, self._numbers)
        item_plan = DecodePlan(self.body, self._numbers)

        # A negative count is followed by the block's size in bytes.
        count, count_end = map(
            header_plan.bind, header_plan._read_long(f"{state}.pos")[:2]
        )
        start = f"IF({count} < 0, {header_plan._read_long(count_end).end}, {count_end})"
        remaining = f"IF({count} < 0, try_subtract(0L, {count}), {count})"
        header_state = _struct_sql(
            pos=start, todo=remaining, items=f"{state}.items", done=f"{count} = 0"
        )

        if writer.kind == "map":
            key = item_plan.read(*[parse_type("string", {})] * 2, f"{state}.pos")
            decoded = item_plan.read(
                writer.children["item"],
                reader.children["item"],
                item_plan.bind(key.end_if_sound),
            )
            item = _struct_sql(key=key.value, value=decoded.value)
            item_type = f"struct<key: string, value: {item_type}>"
        else:
            decoded = item_plan.read(
                writer.children["item"], reader.children["item"], f"{state}.pos"
            )
            item = decoded.value
        items = f"{state}.items || array({item})"
        item_state = _struct_sql(
            pos=decoded.end_if_sound,
            todo=f"{state}.todo - 1",
            items=items,
            done="false",
        )

        initial_state = _struct_sql(
            pos=pos,
            todo="0L",
            items=f"CAST(array() AS array<{item_type}>)",
            done="false",
        )
        final_state = self.bind(
            f"aggregate(sequence({pos}, length({self.body})), {initial_state}, ({state}, {self._new_name()}) -> "
            f"CASE WHEN {state}.done OR {state}.pos IS NULL THEN {state} "
            f"WHEN {state}.todo = 0 THEN {header_plan._inlined(header_state)} ELSE {item_plan._inlined(item_state)} END)"
        )
        items = f"{final_state}.items"
        if writer.kind == "map":
            is_last_for_key = f"NOT array_contains(slice({items}.key, place + 2, size({items})), entry.key)"
            items = f"map_from_entries(filter({items}, (entry, place) -> entry.key IS NOT NULL AND {is_last_for_key}))"
        return Read(
            items, self.bind(f"IF({final_state}.done, {final_state}.pos, NULL)")
        )

    def _inlined(self, result: str) -> str:
        """Inline the steps into one expression for use in a lambda, where intermediate columns are unavailable.

        Aggregating an empty array passes the initial value straight to the finish function, which binds it to a name.
        """
        for name, expression in reversed(self.bound):
            result = f"aggregate(array(), {expression}, (value, unused) -> value, {name} -> {result})"
        return result


def _struct_sql(**fields: str) -> str:
    return f"named_struct({', '.join(f'{sql_text(name)}, {value}' for name, value in fields.items())})"


def _convert_scalar(raw: str, target: AvroType) -> str:
    """Return SQL that converts a scalar to its Spark type, or to null if the type cannot represent it."""
    logical_type = target.spec.get("logicalType")
    if logical_type == "decimal":
        unscaled = (
            f"aggregate(regexp_extract_all(hex({raw}), '..', 0), CAST(IF({raw} >= X'80', -1, 0) AS decimal(38)), "
            "(total, digits) -> try_add(try_multiply(total, 256), int(conv(digits, 16, 10))))"
        )
        return f"try_cast(string({unscaled}) || 'E-{int(target.spec.get('scale', 0))}' AS {target.sql_type})"
    primitive = f"CAST({raw} AS {_SQL_TYPES[target.kind]})"
    if logical_type in _LOGICAL_TYPES:
        return _LOGICAL_TYPES[logical_type][1].format(primitive)
    return f"try_validate_utf8({primitive})" if target.kind == "string" else primitive


def _default_literal(default: Any, target: AvroType) -> str:
    """Convert a field's JSON default value to a SQL expression of the target type."""
    if default is None:
        value = "NULL"
    elif target.kind == "record":
        defaults = {
            field_spec["name"]: field_spec.get("default")
            for field_spec in target.spec["fields"]
        } | default
        value = _struct_sql(
            **{
                name: _default_literal(defaults[name], child)
                for name, child in target.children.items()
            }
        )
    elif target.kind == "array":
        value = f"array({', '.join(_default_literal(item, target.children['item']) for item in default)})"
    elif target.kind == "map":
        entries = (
            f"{sql_text(key)}, {_default_literal(item, target.children['item'])}"
            for key, item in default.items()
        )
        value = f"map({', '.join(entries)})"
    elif target.kind in ("bytes", "fixed"):
        value = _convert_scalar(f"X'{default.encode('latin-1').hex()}'", target)
    else:
        value = _convert_scalar(sql_text(str(default)), target)
    return f"CAST({value} AS {target.sql_type})"
