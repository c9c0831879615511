"""Check that streaming results are independent of batch boundaries, arrival order, crashes and restarts."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, input_file_name, lit

from landfall.operators.time_joins import TimeRangeJoin
from landfall.session import session_settings
from landfall.streaming import sinks
from landfall.streaming.dedup import deduplicate_stream, message_digest
from landfall.streaming.pairing import StreamStreamJoin
from landfall.streaming.running import Streaming
from landfall.streaming.sinks import EVENT_DATE
from landfall.tables.bronze import BronzeTable
from landfall.tables.lookup import LookupTable
from landfall.tables.retention import RetentionPolicy
from tests.support import (
    NO_COALESCE_CONF,
    SMALL_PARTITIONS_CONF,
    assert_rows_equal,
    get_data_file_mtimes,
)

SCHEMA = "id int, key string, time timestamp_ntz"
HALF_HOUR = timedelta(minutes=30)


def generate_events():
    """Yield out-of-order events around midnight, with timestamps on or just after half-hour boundaries."""
    rng = random.Random(3)
    for event_id in range(60):
        event_time = datetime(2025, 3, 1) + rng.randrange(-12, 12) * HALF_HOUR
        event_time += rng.choice([0, 0, 1]) * timedelta.resolution
        yield event_id, rng.choice(["hot", "hot", "a", "", None]), rng.choice(
            [event_time] * 9 + [None]
        )


EVENTS = list(generate_events())
NON_NULL_EVENTS = [event for event in EVENTS if None not in event]


@pytest.fixture
def run_disturbed(spark, frame, tmp_path):
    """Stream the events over three runs. The second fails after writing, so the third replays that batch."""

    def run(sink, transform=lambda events_df: events_df, resend=0):
        def write_then_fail(batch_df, transaction):
            sink(batch_df, transaction)
            raise InterruptedError("power cut")

        def ingest_events(events, batch_sink):
            frame(events, SCHEMA).coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/events"
            )
            runner = Streaming(
                checkpoint=f"{tmp_path}/checkpoint",
                until_drained=True,
                state_partitions=2,
            )
            runner.run(
                transform(
                    spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/events")
                ),
                batch_sink,
            )

        ingest_events(EVENTS[:20], sink)
        with pytest.raises(StreamingQueryException, match="power cut"):
            ingest_events(EVENTS[20:40], write_then_fail)
        ingest_events(EVENTS[40:] + EVENTS[:resend], sink)

    return run


@pytest.fixture
def table(spark, tmp_path):
    return BronzeTable(spark, f"{tmp_path}/table")


@pytest.fixture
def dated_table(spark, tmp_path):
    return BronzeTable(spark, f"{tmp_path}/table", partition_by=[EVENT_DATE])


def test_removes_duplicates_across_restarts(run_disturbed, table):
    run_disturbed(
        sinks.append_to(table),
        lambda events_df: deduplicate_stream(events_df.drop("id"), ["key", "time"]),
    )
    assert_rows_equal(table.read(), {event[1:] for event in EVENTS})


def test_stream_stream_join_matches_late_rows_on_either_side(run_disturbed, table):
    stream_join = StreamStreamJoin(
        table, TimeRangeJoin(["key"], "time", "other_time", HALF_HOUR)
    )
    sink = sinks.with_table_maintenance(
        stream_join.write, [stream_join.seen], RetentionPolicy(versions=1), every=2
    )
    run_disturbed(
        sink,
        lambda events_df: stream_join.combine(
            events_df, events_df.toDF("other_id", "key", "other_time")
        ),
        resend=9,
    )
    expected = [
        (event_id, other_id, (other_time - event_time) // timedelta.resolution)
        for event_id, key, event_time in NON_NULL_EVENTS
        for other_id, other_key, other_time in NON_NULL_EVENTS
        if key == other_key and abs(other_time - event_time) <= HALF_HOUR
    ]
    assert_rows_equal(table.read().select("id", "other_id", "gap_us"), expected)
    assert stream_join.seen.load(2).kind == "compaction"


def test_upsert_keeps_latest_row_per_key(run_disturbed, dated_table):
    run_disturbed(sinks.upsert_latest(dated_table, ["key"], "time", ["id"]))
    latest_by_key = {
        event[1]: event for event in sorted(NON_NULL_EVENTS, key=lambda event: event[2])
    }
    assert_rows_equal(
        dated_table.read().select("id", "key", "time"), latest_by_key.values()
    )


def test_late_rows_update_window_counts(run_disturbed, dated_table):
    conditions = {"rows": lit(True), "hot_rows": col("key") == "hot"}
    run_disturbed(
        sinks.count_in_windows(dated_table, "time", "1 hour", ["key"], **conditions)
    )
    counts = Counter(
        (event_time.replace(minute=0, microsecond=0), key)
        for _, key, event_time in EVENTS
        if event_time
    )
    expected = [
        (hour, key, row_count, row_count * (key == "hot"))
        for (hour, key), row_count in counts.items()
    ]
    assert_rows_equal(dated_table.read().drop(EVENT_DATE), expected)


def test_late_rows_merge_sessions(run_disturbed, dated_table):
    run_disturbed(sinks.track_sessions(dated_table, "key", "time", HALF_HOUR))
    sessions = []
    for previous_event, (key, event_time) in pairwise(
        [(None, None), *sorted(event[1:] for event in NON_NULL_EVENTS)]
    ):
        if key != previous_event[0] or event_time - previous_event[1] > HALF_HOUR:
            sessions.append((key, []))
        sessions[-1][1].append(event_time)
    expected = [
        (key, event_times[0], event_times[-1], len(event_times))
        for key, event_times in sessions
    ]
    assert_rows_equal(dated_table.read().drop(EVENT_DATE), expected)


def test_enrichment_does_not_drop_or_duplicate_rows(
    spark, run_disturbed, table, frame, tmp_path
):
    dimension = LookupTable(spark, f"{tmp_path}/sizes", "key")
    dimension.replace(
        frame([("hot", 1), ("", 2), (None, 3), ("unused", 4)], "key string, size int")
    )
    run_disturbed(sinks.append_enriched(table, dimension))
    expected = [(event_id, {"hot": 1, "": 2}.get(key)) for event_id, key, _ in EVENTS]
    assert_rows_equal(table.read().select("id", "size"), expected)


def test_lookup_reads_latest_version_and_prunes_key_ranges(spark, frame, tmp_path):
    lookup_table = LookupTable(spark, str(tmp_path), "id")
    keys_df = frame([(0,), (-1,), (None,), (10**6,)], "id long")
    for state in ("old", "new"):
        with session_settings(spark, NO_COALESCE_CONF):
            LookupTable(spark, str(tmp_path), "id").replace(
                spark.range(800).withColumn("state", lit(state))
            )
        for file_path in get_data_file_mtimes(tmp_path):
            if "key_range=3" in file_path:
                (tmp_path / file_path).write_text("damaged for the test")
        assert_rows_equal(
            lookup_table.look_up(keys_df),
            [(0, state), (-1, None), (None, None), (10**6, None)],
        )


def test_message_digest_distinguishes_null_empty_and_shifted_bytes(frame):
    byte_values = [None, b"", b"1", b"11", b":"]
    messages_df = frame(
        [(key, value) for key in byte_values for value in byte_values] * 2,
        "msg_key binary, msg_value binary",
    )
    assert (
        messages_df.select(message_digest()).dropna().distinct().count()
        == len(byte_values) ** 2
    )


def test_stateful_stream_sink_splits_skewed_key_across_tasks(spark, table, tmp_path):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )
    skewed_df.write.parquet(f"{tmp_path}/events")
    runner = Streaming(
        checkpoint=f"{tmp_path}/checkpoint", until_drained=True, state_partitions=8
    )
    events_df = (
        spark.readStream.schema(skewed_df.schema)
        .parquet(f"{tmp_path}/events")
        .dropDuplicates(["text"])
    )
    dimension = LookupTable(spark, f"{tmp_path}/keys", "key")
    dimension.replace(spark.range(10).toDF("key"))
    sink = sinks.append_enriched(table, dimension)
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        runner.run(events_df, sink)
    assert (
        table.read().filter("key = 0").select(input_file_name()).distinct().count() > 3
    )
