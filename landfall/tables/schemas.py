"""Schema enforcement and evolution: validate a load's schema and merge it into the table's."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StructField,
    StructType,
)

from landfall.errors import SchemaMismatchError


def merge_schemas(
    existing: StructType | None, incoming: StructType, *, evolve: bool
) -> StructType:
    """Return the table's schema after merging in the incoming schema.

    Columns match by name at every nesting level, case-insensitively as in Spark. The incoming schema may omit columns.
    It may add columns only with ``evolve``, and may never change a type.
    """
    if existing is None:
        return _merge_fields(StructType(), incoming, "", evolve=True)
    return _merge_fields(existing, incoming, "", evolve)


def _merge_fields(
    existing: StructType, incoming: StructType, prefix: str, evolve: bool
) -> StructType:
    unmatched_fields = {field.name.lower(): field for field in incoming}
    if len(unmatched_fields) < len(incoming):
        raise SchemaMismatchError(
            f"the load names a column twice: {', '.join(incoming.names)}"
        )
    merged_fields = []
    for field in existing:
        match = unmatched_fields.pop(field.name.lower(), field)
        merged_fields.append(
            StructField(
                field.name,
                _merge_type(
                    field.dataType, match.dataType, prefix + field.name, evolve
                ),
            )
        )
    if unmatched_fields and not evolve:
        unknown_columns = ", ".join(
            prefix + field.name for field in unmatched_fields.values()
        )
        raise SchemaMismatchError(
            f"unknown column {unknown_columns}; schema evolution is off"
        )
    return StructType(
        merged_fields
        + [
            StructField(field.name, field.dataType)
            for field in unmatched_fields.values()
        ]
    ).toNullable()


def _merge_type(
    existing: DataType, incoming: DataType, path: str, evolve: bool
) -> DataType:
    match existing, incoming:
        case StructType(), StructType():
            return _merge_fields(existing, incoming, f"{path}.", evolve)
        case ArrayType(), ArrayType():
            return ArrayType(
                _merge_type(
                    existing.elementType, incoming.elementType, f"{path}[]", evolve
                )
            )
        case MapType(), MapType() if existing.keyType == incoming.keyType:
            return MapType(
                existing.keyType,
                _merge_type(
                    existing.valueType, incoming.valueType, f"{path}[]", evolve
                ),
            )
        case _ if existing == incoming or isinstance(incoming, NullType):
            return existing
    raise SchemaMismatchError(
        f"column {path} is {existing.simpleString()}, but the load has {incoming.simpleString()}"
    )
