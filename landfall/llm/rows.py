"""DataFrame helpers shared by the operators. None of them run Python on executors."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    shiftright,
    substring,
    unhex,
    xxhash64,
)

from landfall.functions.columns import quoted_col
from landfall.session import session_settings
from landfall.workspace import MaterializedResult, materialize_with_metrics

# monotonically_increasing_id() puts the row number within a partition in the low bits and the partition id above them.
_ROW_BITS = 33
_SHORT_WORD_BYTES = 32


class RankedRows(NamedTuple):
    """Sorted, materialized rows, with expressions for each row's zero-based global ``rank`` and its ``run``.

    ``run`` is the id of the row's range partition. Each partition holds a contiguous range of ranks.
    """

    rows: DataFrame
    rank: Column
    run: Column
    count: int


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().int % 10**12}"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(quoted_col(column).cast("string"), lit(""))


def utf8_of(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as the empty string."""
    return text_or_empty(column).cast("binary")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a 16-byte key that is stable across retries and distinguishes documents with duplicate or null ids."""
    text_digest = sha2(text_or_empty(text_column), 256)
    return unhex(
        substring(
            sha2(
                concat_ws(":", text_digest, quoted_col(id_column).cast("string")), 256
            ),
            1,
            32,
        )
    )


@contextmanager
def releasing_shuffles(rows: DataFrame) -> Iterator[None]:
    """Within this context, delete shuffle files when each job ends instead of waiting for JVM garbage collection."""
    with session_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        yield


def store(rows: DataFrame, /, **aggregates: Column) -> MaterializedResult:
    """Materialize rows in the shared workspace, compute aggregates in the same pass, and clean up shuffle files."""
    with releasing_shuffles(rows):
        return materialize_with_metrics(rows, **aggregates)


def rank_globally(rows: DataFrame, order_by: Sequence[Column]) -> RankedRows:
    """Rank all rows with one range shuffle. Only per-partition row counts are collected to the driver."""
    row_id_column = temp_column_name("place")
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = store(
        sorted_rows.withColumn(row_id_column, monotonically_increasing_id())
    ).rows
    partition_id = shiftright(row_id_column, _ROW_BITS).cast("int")
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=0,
        )
    )
    rank = get(lit(offsets).cast("array<long>"), partition_id) + col(row_id_column) % (
        1 << _ROW_BITS
    )
    return RankedRows(materialized, rank, partition_id, offsets[-1])


def bounded_sample(rows: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows by key hash.

    Filtering before the limit avoids having every task send up to ``max_rows`` rows.
    """
    hash_bucket = pmod(xxhash64(key), lit(max(rows.count(), 1)))
    return (
        rows.filter(hash_bucket < 2 * max_rows + 64)
        .orderBy(hash_bucket, xxhash64(key))
        .limit(max_rows)
    )


def get_most_frequent_words(word_counts: DataFrame, max_words: int) -> DataFrame:
    """Return at most ``max_words`` rows with a short ``word`` and the highest ``count``, small enough to broadcast.

    Only the distinct counts are collected to the driver. A corpus of ``n`` words has fewer than ``sqrt(2n)`` of them.
    """
    short_words = word_counts.filter(octet_length("word") <= _SHORT_WORD_BYTES)
    cumulative_words = 0
    for count, num_words in sorted(
        short_words.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_words += num_words
        if cumulative_words > max_words:
            return short_words.filter(col("count") > count)
    return short_words
