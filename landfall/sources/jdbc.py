"""JDBC source for reading tables and query results from a relational database."""

from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise
from typing import Self

from pydantic import PositiveInt, SecretStr, StrictInt, model_validator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import TimestampNTZType

from landfall.errors import SourceError
from landfall.functions.columns import quoted_col
from landfall.functions.times import INGESTED_AT, to_naive_utc
from landfall.operators.cursor import Watermark, resolve_field, get_max_cursor
from landfall.settings import Settings

PartitionBound = StrictInt | date | datetime


class JdbcPartitioning(Settings):
    """Partitioning for a parallel read. Bounds and split points do not filter: every row is read exactly once.

    Set ``ranges`` for equal-width partitions between ``lower`` and ``upper``, which default to the column's min and
    max over the rows to be read. For a skewed column, set ``cuts`` to explicit split points, such as those from
    ``operators.profiling.compute_split_bounds``.
    """

    column: str
    ranges: PositiveInt | None = None
    lower: PartitionBound | None = None
    upper: PartitionBound | None = None
    cuts: list[PartitionBound] = []

    @model_validator(mode="after")
    def _check(self) -> Self:
        self.require_one_of("ranges", "cuts")
        if type(self.lower) is not type(self.upper):
            raise ValueError(
                "set both lower and upper, to values of one kind, or neither"
            )
        return self


class JdbcSource(Settings):
    """A JDBC connection. ``options`` are passed to Spark's reader unchanged."""

    url: SecretStr
    driver: str | None = None
    user: str | None = None
    password: SecretStr | None = None
    fetch_size: PositiveInt = 10_000
    split: JdbcPartitioning | None = None
    options: dict[str, SecretStr] = {}
    # Spark shifts TIMESTAMP_NTZ values by the JVM's UTC offset. Reading them as strings avoids the shift, and is the
    # default when the JVM's time zone is not UTC.
    times_as_text: bool | None = None

    def read(
        self,
        spark: SparkSession,
        relation: str,
        *,
        past: Watermark | None = None,
        stamp: bool = False,
    ) -> DataFrame:
        """Read a table or a parenthesized SELECT.

        Only rows after the watermark ``past`` are fetched. ``stamp`` adds ``Ingested_At`` from the database clock.
        """
        options = {}
        if stamp:
            relation = f"(SELECT s.*, CURRENT_TIMESTAMP AS {self._quoted(spark, INGESTED_AT)} FROM {relation} s)"
            options["customSchema"] = f"{INGESTED_AT} TIMESTAMP"
        source_df = self._scan(spark, relation, **options)
        ranges = self._ranges(source_df, relation, past)
        row_filter = self._increment(source_df, relation, past) if past else lit(True)

        text_aliases = self._text_twins(source_df)
        if text_aliases:
            casts = (
                f"CAST(z.{self._quoted(spark, name)} AS CHAR(32)) AS {alias}"
                for name, alias in text_aliases.items()
            )
            relation = f"(SELECT z.*, {', '.join(casts)} FROM {relation} z)"
        timestamp_columns = {
            name: quoted_col(alias).cast("timestamp_ntz")
            for name, alias in text_aliases.items()
        }
        return (
            self._scan(spark, relation, ranges, **options)
            .filter(row_filter)
            .withColumns(timestamp_columns)
            .drop(*text_aliases.values())
        )

    def _scan(
        self,
        spark: SparkSession,
        relation: str,
        ranges: list[str] | None = None,
        **extra_options: str,
    ) -> DataFrame:
        secrets = {"password": self.password, **self.options}
        options = {
            "driver": self.driver,
            "user": self.user,
            "fetchsize": self.fetch_size,
            "preferTimestampNTZ": "true",
        }
        options |= {
            name: value.get_secret_value()
            for name, value in secrets.items()
            if value is not None
        }
        properties = {
            name: str(value)
            for name, value in (options | extra_options).items()
            if value is not None
        }
        return spark.read.jdbc(
            self.url.get_secret_value(),
            f"{relation} r",
            predicates=ranges,
            properties=properties,
        )

    def _increment(
        self, source_df: DataFrame, relation: str, past: Watermark
    ) -> Column:
        """Build the incremental filter for rows after the watermark.

        A partitioned read is also capped at the cursor's current maximum. Partitions are read at different times, so
        a later one could otherwise advance the watermark beyond new rows that an earlier one missed.
        """
        spark = source_df.sparkSession
        cursor = quoted_col(past.column)
        if self.split is None:
            return cursor > past.threshold(source_df)
        query = f"(SELECT MAX({self._column(source_df, past.column)}) AS newest FROM {relation} e)"
        max_cursor = get_max_cursor(
            self.model_copy(update={"split": None}).read(spark, query), "newest"
        )
        upper_bound = Watermark(
            past.column, past.value if max_cursor is None else max_cursor
        )
        return (cursor > past.threshold(source_df)) & (
            cursor <= upper_bound.threshold(source_df)
        )

    def _ranges(
        self, source_df: DataFrame, relation: str, past: Watermark | None
    ) -> list[str] | None:
        """Build one SQL predicate per partition. Spark's ``partitionColumn`` does not support TIMESTAMP_NTZ."""
        if (split := self.split) is None:
            return None
        column, split_points = self._column(source_df, split.column), split.cuts
        if split.ranges:
            lower, upper = (
                self._extremes(source_df, relation, past)
                if split.lower is None
                else (split.lower, split.upper)
            )
            if lower is not None:
                split_points = [
                    lower + (upper - lower) * n // split.ranges
                    for n in range(1, split.ranges)
                ]
        if not (
            literals := [_to_sql_literal(point) for point in sorted(set(split_points))]
        ):
            return None
        inner_predicates = [
            f"{column} > {low} AND {column} <= {high}"
            for low, high in pairwise(literals)
        ]
        return [
            f"{column} <= {literals[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} > {literals[-1]}",
        ]

    def _extremes(
        self, source_df: DataFrame, relation: str, past: Watermark | None
    ) -> list[PartitionBound | None]:
        """Query the partition column's min and max over new rows. Full-table bounds would put them all in one task."""
        spark = source_df.sparkSession
        column = self._column(source_df, self.split.column)
        query = f"SELECT MIN({column}) AS least_value, MAX({column}) AS greatest_value FROM {relation} e"
        threshold = (
            spark.range(1, numPartitions=1).select(past.threshold(source_df)).first()[0]
            if past
            else None
        )
        if isinstance(threshold, int | Decimal | date):
            query += f" WHERE {self._column(source_df, past.column)} > {_to_sql_literal(threshold)}"
        bounds = self._scan(spark, f"({query})").first()
        if not isinstance(bounds[0], int | float | Decimal | date | None):
            raise SourceError(
                f"split column {self.split.column} must hold numbers, dates or times"
            )
        return [
            int(value) if isinstance(value, float | Decimal) else value
            for value in bounds
        ]

    def _text_twins(self, df: DataFrame) -> dict[str, str]:
        """Map each TIMESTAMP_NTZ column that must be read as a string to a temporary column alias."""
        as_text = self.times_as_text
        if as_text is None:
            as_text = (
                df.sparkSession._jvm.java.time.ZoneId.systemDefault()
                .normalized()
                .getId()
                != "Z"
            )
        ntz_columns = (
            field.name
            for field in df.schema
            if as_text and isinstance(field.dataType, TimestampNTZType)
        )
        return {
            name: f"landfall_text_{index}" for index, name in enumerate(ntz_columns)
        }

    def _column(self, df: DataFrame, name: str) -> str:
        """Resolve a column name against the source schema and quote it for the database dialect."""
        return self._quoted(df.sparkSession, resolve_field(df, name).name)

    def _quoted(self, spark: SparkSession, name: str) -> str:
        dialects = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url.get_secret_value()).quoteIdentifier(name)


def _to_sql_literal(value: PartitionBound | Decimal) -> str:
    """Format a value as a SQL literal. Dates and timestamps use JDBC escape syntax for portability across databases."""
    if isinstance(value, datetime):
        return f"{{ts '{to_naive_utc(value)}'}}"
    return f"{{d '{value}'}}" if isinstance(value, date) else str(value)
