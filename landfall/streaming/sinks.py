"""Sinks that update a table incrementally. State is kept in the table itself, so late data is never dropped.

Sinks that update existing rows first aggregate or deduplicate the micro-batch, then write only the changed rows.
Their target tables should be partitioned by ``EVENT_DATE``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, window

from landfall.functions.columns import is_true
from landfall.operators.joins import anti_join
from landfall.operators.ordered import get_latest_per_key
from landfall.operators.sessions import sessionize, merge_sessions
from landfall.streaming.running import Sink
from landfall.tables.bronze import BronzeTable
from landfall.tables.compaction import compact
from landfall.tables.loads import WriteTransaction
from landfall.tables.lookup import LookupTable
from landfall.tables.merge import upsert_aggregates, upsert
from landfall.tables.retention import RetentionPolicy, remove_expired_folders
from landfall.workspace import staged

EVENT_DATE = "event_date"


def with_table_maintenance(
    sink: Sink, tables: Sequence[BronzeTable], retention: RetentionPolicy, every: int
) -> Sink:
    """Wrap ``sink`` to compact ``tables`` and delete their expired files once per ``every`` micro-batches."""

    def write_batch(batch_df: DataFrame, txn: WriteTransaction) -> None:
        sink(batch_df, txn)
        if (txn.number + 1) % every == 0:
            for table in tables:
                compact(table)
                remove_expired_folders(table, retention)

    return write_batch


def append_to(table: BronzeTable) -> Sink:
    """Return a sink that appends each micro-batch exactly once."""

    def write_batch(batch_df: DataFrame, txn: WriteTransaction) -> None:
        if table.write(batch_df, step=txn) is None:
            # The batch is already committed, but it must still be evaluated for stateful operators to save their state.
            batch_df.write.format("noop").mode("append").save()

    return write_batch


def append_enriched(table: BronzeTable, dimension: LookupTable) -> Sink:
    """Return a sink that left-joins each micro-batch to the current dimension snapshot and appends the result."""

    def write_batch(batch_df: DataFrame, txn: WriteTransaction) -> None:
        if not table.has_applied(txn):
            with staged(batch_df) as (staged_df, _):
                table.write(dimension.look_up(staged_df), step=txn)

    return write_batch


def upsert_latest(
    table: BronzeTable, keys: Sequence[str], time: str, tie_break: Sequence[str]
) -> Sink:
    """Return a sink that upserts the latest row per key, ordered by ``time`` and then ``tie_break``.

    Late-arriving rows that are older than the stored row are ignored.
    """
    order_columns = [time, *tie_break]

    def write_batch(batch_df: DataFrame, txn: WriteTransaction) -> None:
        valid_df = batch_df.dropna(subset=[*keys, time]).withColumn(
            EVENT_DATE, to_date(time)
        )
        upsert(
            table,
            get_latest_per_key(valid_df, keys, order_columns),
            keys,
            order=order_columns,
            step=txn,
        )

    return write_batch


def count_in_windows(
    table: BronzeTable,
    time: str,
    length: str,
    group_by: Sequence[str],
    **conditions: Column
) -> Sink:
    """Return a sink that counts rows matching each named condition, per tumbling event-time window and group."""
    keys = [EVENT_DATE, "window_start", *group_by]

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).agg(*(F.sum(name).alias(name) for name in conditions))

    def write_batch(batch_df: DataFrame, txn: WriteTransaction) -> None:
        match_flags = (
            is_true(condition).cast("long").alias(name)
            for name, condition in conditions.items()
        )
        flags_df = batch_df.select(
            window(time, length).start.alias("window_start"), *group_by, *match_flags
        )
        upsert_aggregates(
            table,
            flags_df.withColumn(EVENT_DATE, to_date("window_start")),
            keys,
            sum_counts,
            step=txn,
        )

    return write_batch


def track_sessions(table: BronzeTable, key: str, time: str, gap: timedelta) -> Sink:
    """Return a sink that sessionizes rows per key, starting a new session after more than ``gap`` of inactivity.

    A late-arriving row can extend a session or merge two sessions.
    """

    def find_merge_candidates(
        existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        bounds_df = incoming_df.groupBy(key).agg(
            (F.min("first_ts") - gap).alias("reach_from"),
            (F.max("last_ts") + gap).alias("reach_to"),
        )
        min_date = bounds_df.agg(F.min(to_date("reach_from"))).first()[0]
        df = existing_df.filter(col(EVENT_DATE) >= lit(min_date))
        return (
            df.join(bounds_df, key)
            .filter("last_ts >= reach_from AND first_ts <= reach_to")
            .select(incoming_df.columns)
        )

    def write_batch(batch_df: DataFrame, txn: WriteTransaction) -> None:
        if table.has_applied(txn):
            return
        with staged(sessionize(batch_df, key, time, gap)) as (incoming_df, _):
            candidates_df = (
                find_merge_candidates(table.read(), incoming_df)
                if table.exists()
                else incoming_df.limit(0)
            )
            merged_df = merge_sessions(candidates_df.unionByName(incoming_df), key, gap)
            deletes_df = anti_join(
                candidates_df, merged_df, [key, "first_ts"], unique=True
            ).withColumn("gone", lit(True))
            changes_df = merged_df.unionByName(deletes_df, allowMissingColumns=True)
            changes_df = changes_df.withColumn(EVENT_DATE, to_date("last_ts"))
            upsert(
                table,
                changes_df,
                [key, "first_ts"],
                deleted=col("gone"),
                drop=["gone"],
                step=txn,
            )

    return write_batch
