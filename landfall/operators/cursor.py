"""High watermarks for tracking incremental load progress and selecting new rows.

Watermarks are serialized as strings and cast to the cursor column's type, avoiding precision loss and time zone shifts.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, make_dt_interval
from pyspark.sql.types import (
    DataType,
    DateType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from landfall.errors import SourceError
from landfall.functions.columns import quoted_col
from landfall.functions.times import to_utc_ntz


class Watermark(NamedTuple):
    """A cursor column's watermark. If ``lookback_hours`` is set, a load starts that many hours before it."""

    column: str
    value: str
    lookback_hours: int = 0

    def threshold(self, df: DataFrame) -> Column:
        """Return the watermark minus the lookback, as a literal of the cursor column's type."""
        data_type = resolve_field(df, self.column).dataType
        value = lit(self.value).cast(data_type)
        if not self.lookback_hours:
            return value
        require_temporal_cursor(df, self.column)
        return (value - make_dt_interval(hours=lit(self.lookback_hours))).cast(
            data_type
        )

    def rows_above(self, df: DataFrame) -> DataFrame:
        """Return rows strictly above the threshold, excluding ties and null cursors.

        The literal is cast rather than the column, so the predicate is pushed down to the database or file scan.
        """
        return df.filter(quoted_col(self.column) > self.threshold(df))


def resolve_field(df: DataFrame, column: str) -> StructField:
    """Return a column's schema field, matching the name case-insensitively as Spark does."""
    for field in df.schema:
        if field.name.lower() == column.lower():
            return field
    raise SourceError(f"there is no column {column} among {', '.join(df.columns)}")


def require_temporal_cursor(df: DataFrame, column: str) -> None:
    """Raise ``SourceError`` unless the cursor column is a date or timestamp, as a lookback requires."""
    data_type = resolve_field(df, column).dataType
    if not isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        raise SourceError(
            f"a lookback needs a date or time, but {column} is {data_type.simpleString()}"
        )


def serialize_watermark(watermark: Column, data_type: DataType) -> Column:
    """Serialize a cursor value to a string that casts back to the same value in any session."""
    if isinstance(data_type, TimestampType):
        return concat(to_utc_ntz(watermark).cast("string"), lit("Z"))
    return watermark.cast("string")


def get_max_cursor(df: DataFrame, column: str) -> str | None:
    """Return the column's maximum as a string, or ``None`` if it has no non-null values."""
    return df.agg(
        serialize_watermark(
            F.max(quoted_col(column)), resolve_field(df, column).dataType
        )
    ).first()[0]
