"""Helpers for naive UTC timestamps. Nothing here depends on the session or system time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    expr,
    lit,
    pmod,
    unix_micros,
)

INGESTED_AT = "Ingested_At"
MICROS_PER_SECOND = 1_000_000
_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return to_naive_utc(datetime.now(UTC))


def to_naive_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def time_literal(moment: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal. ``F.lit`` would interpret a naive datetime in the system time zone."""
    return lit(to_naive_utc(moment).isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, expr("INTERVAL 1 MICROSECOND"))


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(time_literal(_EPOCH), timestamp)


def time_bucket(micros: Column, width: timedelta) -> Column:
    """Floor an ``epoch_micros`` value to the start of its ``width``-sized bucket, in microseconds."""
    return micros - pmod(micros, lit(max(timedelta_to_micros(width), 1)))


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return time_literal(_EPOCH) + unix_micros(timestamp) * expr(
        "INTERVAL 1 MICROSECOND"
    )


def with_ingested_at(df: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Add or replace ``Ingested_At``. Defaults to ``current_timestamp``, evaluated once per query or micro-batch."""
    return df.withColumn(
        INGESTED_AT,
        current_timestamp() if ingested_at is None else time_literal(ingested_at),
    )
