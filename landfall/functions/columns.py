"""Small helpers for building column expressions."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    equal_null,
    get,
    lit,
    when,
)


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str | None) -> str:
    """Return a Spark SQL string literal or NULL. Braces are also escaped to prevent ``${...}`` variable substitution."""
    return "NULL" if value is None else "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, which in source data may contain dots, spaces or backticks."""
    return col(quoted(name))


def quoted_cols(names: Iterable[str]) -> list[Column]:
    return [quoted_col(name) for name in names]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def is_true(condition: Column | str) -> Column:
    """Treat a null condition as false, so that it can be negated without dropping those rows."""
    return equal_null(condition, lit(True))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def bucketize(value: Column, boundaries: Column, num_boundaries: int) -> Column:
    """Count the ascending ``boundaries`` that are at most ``value``, using binary search. A null value returns 0."""
    strides = lit(
        [1 << bit for bit in reversed(range(num_boundaries.bit_length()))]
    ).cast("array<int>")

    def advance(bucket: Column, stride: Column) -> Column:
        return when(
            get(boundaries, bucket + stride - 1) <= value, bucket + stride
        ).otherwise(bucket)

    return aggregate(strides, lit(0), advance)
