"""All messages here, including the corrupted ones, are made up for the tests."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from landfall.errors import SchemaMismatchError, SourceError
from landfall.plans.job_files import parse_job
from landfall.plans.stream import StreamRun, replay_dead_letters, run_stream
from landfall.session import session_settings
from landfall.sources.messages import (
    RECORD_SCHEMA,
    Archive,
    Subscription,
    rename_kafka_columns,
)
from landfall.storage import Location
from landfall.streaming.running import Streaming
from landfall.tables.bronze import BronzeTable
from landfall.tables.catalog import CHANGE_FEED_PROPERTY, CatalogEntry
from landfall.tables.formats import FILE_FORMATS
from landfall.tables.ledger import RunLedger
from tests.avro_codec import encode
from tests.odd_tables import record, write_table
from tests.support import assert_rows_equal

NOON = datetime(2025, 3, 1, 12)


def message(offset, value=None, partition=0, topic="clicks"):
    """A record that is sent ``offset`` minutes after noon, and by default holds its offset as ``id``."""
    value = (
        json.dumps({"id": offset, "page": "home"}).encode() if value is None else value
    )
    return offset, topic, partition, None, value, NOON + timedelta(minutes=offset), 0


@pytest.fixture
def deliver(tmp_path):
    archive = tmp_path / "archive"
    archive.mkdir()

    def write_file(*records):
        write_table(
            archive / f"{len(list(archive.iterdir()))}.parquet",
            "topic_records",
            records,
        )

    return write_file


@pytest.fixture
def target(spark, tmp_path):
    return BronzeTable(spark, f"{tmp_path}/target")


@pytest.fixture
def make_job(tmp_path):
    def make(start="earliest", payload=None, stream=None, target=None, **more):
        archive = {"path": f"{tmp_path}/archive", "max_files_per_trigger": 1}
        return parse_job(
            {
                "name": "clicks",
                "kind": "stream",
                "source": {"archive": archive, "topics": ["clicks"], "start": start},
                "payload": payload or {"format": "json", "schema": "id BIGINT"},
                "stream": {
                    "checkpoint": f"{tmp_path}/checkpoint",
                    "until_drained": True,
                    **(stream or {}),
                },
                "target": {
                    "path": f"{tmp_path}/target",
                    "stamp": "none",
                    **(target or {}),
                },
                **more,
            }
        )

    return make


class CrashingRun(StreamRun):
    """Dies after landing a micro-batch, before Spark can record it as done."""

    def write_batch(self, batch, step):
        super().write_batch(batch, step)
        raise InterruptedError("power cut")


def test_a_restart_lands_every_record_and_dead_letter_once(
    spark, deliver, target, make_job, tmp_path
):
    job = make_job(
        dead_letters={
            "path": f"{tmp_path}/dead",
            "check_types": ["id"],
            "require": {"id": "no_id"},
        }
    )
    deliver(message(1), message(1), message(2, b'{"id":'), message(3, topic="Clicks"))
    dying = CrashingRun(spark, job)
    with pytest.raises(StreamingQueryException, match="power cut"):
        dying.finish(dying.start())
    deliver(message(4), message(5, b""), message(6, b'{"id":"6"}'), message(7, b"{}"))
    for _ in range(2):
        run_stream(spark, job)

    assert_rows_equal(target.read(), [(1,), (1,), (4,)])
    dead_letters = (
        BronzeTable(spark, job.dead_letters.path)
        .read()
        .select("msg_offset", "msg_value", "reason")
    )
    expected = [
        (2, b'{"id":', "malformed"),
        (5, b"", "no_value"),
        (6, b'{"id":"6"}', "wrong_type"),
    ]
    assert_rows_equal(dead_letters, [*expected, (7, b"{}", "no_id")])
    ledger = (
        RunLedger(spark, job.ledger_path)
        .read()
        .select("run_no", "outcome", "rows_written")
    )
    assert_rows_equal(
        ledger, [(1, "failed", None), (1, "succeeded", 1), (2, "succeeded", 0)]
    )


def test_an_interrupted_replay_lands_each_dead_letter_once(
    spark, deliver, target, make_job, tmp_path, monkeypatch
):
    def publish_only_to_bronze(table, *arguments, **options):
        if table.location.name == "dead":
            raise InterruptedError
        return publish(table, *arguments, **options)

    strict = make_job(
        dead_letters={"path": f"{tmp_path}/dead", "require": {"id": "no_id"}}
    )
    relaxed = make_job(dead_letters={"path": f"{tmp_path}/dead"})
    deliver(message(1, b"{}"), message(2, b"junk"))
    run_stream(spark, strict)
    publish = BronzeTable.publish
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BronzeTable, "publish", publish_only_to_bronze)
        replay_dead_letters(spark, relaxed)
    deliver(message(3, b"{}"))
    run_stream(spark, strict)

    assert [replay_dead_letters(spark, relaxed) for _ in range(3)] == [1, 1, 0]
    assert_rows_equal(target.read(), [(None,), (None,)])
    assert_rows_equal(
        BronzeTable(spark, strict.dead_letters.path).read().select("msg_offset"), [(2,)]
    )


def test_a_held_batch_keeps_the_raw_bytes_of_dead_letters_only(
    spark, deliver, target, make_job, tmp_path
):
    class WatchedRun(StreamRun):
        def write_batch(self, batch, step):
            held.extend(batch.select("msg_offset", "msg_key", "msg_value").collect())
            super().write_batch(batch, step)

    payload = {
        "format": "json",
        "schema": "id BIGINT",
        "keep": ["msg_key", "msg_value"],
    }
    job = make_job(payload=payload, dead_letters={"path": f"{tmp_path}/dead"})
    held = []
    deliver(
        (1, "clicks", 0, b"a", b'{"id":1}', NOON, 0),
        (2, "clicks", 0, b"b", b"junk", NOON, 0),
    )
    run = WatchedRun(spark, job)
    run.finish(run.start())

    assert sorted(held) == [(1, None, None), (2, b"b", b"junk")]
    assert_rows_equal(target.read(), [(b"a", b'{"id":1}', 1)])
    assert_rows_equal(
        run.dead_letters.read().select("msg_key", "msg_value", "reason"),
        [(b"b", b"junk", "malformed")],
    )


def test_a_larger_micro_batch_is_spread_over_more_tasks_not_larger_ones(
    spark, deliver, tmp_path
):
    source = Subscription(
        archive=Archive(path=f"{tmp_path}/archive", spread=True), topics=["clicks"]
    )
    small_tasks = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }

    def task_sizes(name):
        sizes = []
        stream = Streaming(checkpoint=f"{tmp_path}/{name}", until_drained=True)
        tasks = source.read(spark, stream.checkpoint).select(
            spark_partition_id().alias("task"), "*"
        )
        with session_settings(spark, small_tasks):
            stream.run(
                tasks,
                lambda batch, _: sizes.extend(
                    n for _, n in batch.groupBy("task").count().collect()
                ),
            )
        return sizes

    deliver(*map(message, range(2000)))
    small = task_sizes("small")
    for partition in range(1, 6):
        deliver(*(message(offset, partition=partition) for offset in range(2000)))
    large = task_sizes("large")

    assert (sum(small), sum(large)) == (2000, 12_000)
    assert len(small) == spark.sparkContext.defaultParallelism
    assert max(large) < 2 * max(small)


def test_a_new_checkpoint_is_not_mistaken_for_a_repeat(
    spark, deliver, target, make_job, tmp_path
):
    deliver(message(1))
    for checkpoint in ("first", "second"):
        run_stream(spark, make_job(stream={"checkpoint": f"{tmp_path}/{checkpoint}"}))
    assert_rows_equal(target.read(), [(1,), (1,)])


@pytest.mark.parametrize(
    ("start", "first_ids"),
    [
        ("latest", []),
        ({"clicks": {0: 3}}, [2, 3, 4]),
        ({"clicks": {0: -2, 1: -1}}, [1, 3]),
        (NOON + timedelta(minutes=4), [4]),
    ],
)
def test_the_start_applies_only_without_a_checkpoint(
    spark, deliver, target, make_job, start, first_ids
):
    deliver(message(1), message(3), message(2, partition=1), message(4, partition=1))
    run_stream(spark, make_job(start))
    deliver(message(5), message(0, partition=2))
    run_stream(spark, make_job({"clicks": {0: 99}}))
    assert_rows_equal(target.read(), [(number,) for number in [*first_ids, 5, 0]])


def test_a_wider_schema_needs_evolution_and_shows_in_the_catalog(
    spark, deliver, make_job, table_name
):
    catalog = {"table": table_name, "tags": {"owner": "ingest"}, "change_feed": True}
    wider = {"format": "json", "schema": "id BIGINT, page STRING"}
    deliver(message(1))
    run_stream(spark, make_job(target={"catalog": catalog}))
    deliver(message(2))
    with pytest.raises(SchemaMismatchError, match="unknown column page"):
        run_stream(spark, make_job(payload=wider))
    run_stream(
        spark,
        make_job(payload=wider, target={"catalog": catalog, "evolve_schema": True}),
    )

    entry = CatalogEntry(spark, table_name)
    assert_rows_equal(entry.read(), [(1, None), (2, "home")])
    assert {
        "tag.owner": "ingest",
        CHANGE_FEED_PROPERTY: "true",
    }.items() <= entry.properties().items()


def test_a_triggered_stream_stamps_and_logs_each_micro_batch(
    spark, deliver, target, make_job, tmp_path
):
    deliver(message(10), message(11))
    deliver(message(12), message(5, partition=1))
    on_trigger = {"until_drained": False, "trigger": "100 milliseconds"}
    run = StreamRun(
        spark,
        make_job(
            stream=on_trigger, target={"stamp": "spark"}, progress_log=f"{tmp_path}/log"
        ),
    )
    query = run.start()
    run.progress.stop_when_caught_up(query)
    assert run.finish(query).rows_written == 4

    assert_rows_equal(
        target.read()
        .groupBy("Ingested_At")
        .agg(F.sum("id"))
        .dropna()
        .drop("Ingested_At"),
        [(21,), (17,)],
    )
    log = run.progress.read().filter("duration_ms > 0")
    assert_rows_equal(
        log.select(
            "batch_id",
            "msg_partition",
            "records",
            "first_offset",
            "next_offset",
            "backlog",
        ),
        [
            (0, 0, 2, 10, 12, 1),
            (0, 1, 0, None, 5, 1),
            (1, 0, 1, 12, 13, 0),
            (1, 1, 1, 5, 6, 0),
        ],
    )


def test_schemas_are_fetched_from_a_registry(
    spark, deliver, target, make_job, monkeypatch, tmp_path
):
    old = record(id="int")
    new = record(id="long", page=("string", "unknown"))
    replies = {
        "versions": [2, 1],
        "versions/1": {"id": 17, "version": 1, "schema": json.dumps(old)},
        "versions/2": {"id": 300, "version": 2, "schema": json.dumps(new)},
    }

    def urlopen(url, timeout):
        reply = tmp_path / "reply.json"
        reply.write_text(
            json.dumps(
                replies[url.removeprefix("https://registry.example/subjects/a%2Fb/")]
            )
        )
        return reply.open()

    monkeypatch.setattr("landfall.sources.registry.urlopen", urlopen)
    deliver(
        message(1, (17).to_bytes(5) + encode(old, {"id": 1})),
        message(2, (300).to_bytes(5) + encode(new, {"id": 2, "page": "home"})),
    )
    payload = {
        "format": "framed_avro",
        "registry_url": "https://registry.example/",
        "subject": "a/b",
    }
    run_stream(spark, make_job(payload=payload))
    assert_rows_equal(target.read(), [(1, "unknown"), (2, "home")])


def test_a_sample_file_gives_the_avro_schema(
    spark, deliver, target, make_job, tmp_path
):
    spark.range(1, numPartitions=1).write.save(
        f"{tmp_path}/sample", FILE_FORMATS["avro"].provider
    )
    (sample,) = (tmp_path / "sample").glob("*.avro")
    deliver(message(1, encode(record(id="long"), {"id": -64})))
    run_stream(spark, make_job(payload={"format": "avro", "schema_file": str(sample)}))
    assert_rows_equal(target.read(), [(-64,)])


@pytest.mark.parametrize(
    "archive", ["by topic", "by topic, [copy]", "one,{file}.parquet"]
)
def test_an_archive_may_be_partitioned_or_oddly_named(
    spark, frame, target, make_job, tmp_path, archive
):
    records = [message(1), message(2, topic="taps")]
    if archive.endswith(".parquet"):
        write_table(tmp_path / archive, "topic_records", records)
    else:
        frame(records, RECORD_SCHEMA).write.partitionBy("topic").parquet(
            f"{tmp_path}/{archive}"
        )
    run_stream(
        spark,
        make_job(
            source={"archive": {"path": f"{tmp_path}/{archive}"}, "topics": ["clicks"]}
        ),
    )
    assert_rows_equal(target.read(), [(1,)])


def test_a_missing_archive_fails_before_the_table_is_made(spark, target, make_job):
    with pytest.raises(SourceError, match="no archive"):
        run_stream(spark, make_job())
    assert not target.exists()


def test_kafka_records_get_the_columns_of_archived_ones(spark, frame):
    from_broker = spark.sql(
        "SELECT X'01' AS key, X'02' AS value, 'clicks' AS topic, 3 AS partition, 4L AS offset, "
        "TIMESTAMP '2025-03-01T12:00:00Z' AS timestamp, 1 AS timestampType"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        records = rename_kafka_columns(from_broker)
        assert records.dtypes == frame([], RECORD_SCHEMA).dtypes
        assert_rows_equal(records, [(4, "clicks", 3, b"\x01", b"\x02", NOON, 1)])


def test_a_late_micro_batch_costs_no_more_than_an_early_one(
    spark, deliver, make_job, table_name, monkeypatch
):
    def counted(method):
        def call(*arguments, **options):
            calls.append(method.__name__)
            return method(*arguments, **options)

        return call

    class CountingRun(StreamRun):
        def write_batch(self, batch, step):
            calls.clear()
            super().write_batch(batch, step)
            costs.append(list(calls))
            shown.append(spark.table(table_name).count())

    calls, costs, shown = [], [], []
    watched = {
        type(spark): ["sql"],
        type(spark.range(0)): ["collect"],
        Location: ["exists", "_matches"],
    }
    for owner, names in watched.items():
        for name in names:
            monkeypatch.setattr(owner, name, counted(getattr(owner, name)))
    for offset in range(6):
        deliver(message(offset))
    CountingRun(
        spark, make_job(target={"catalog": {"table": table_name}})
    ).start().awaitTermination()
    assert (
        costs == [costs[0]] * 6
        and "collect" not in costs[0]
        and "_matches" not in costs[0]
    )
    assert shown == [1, 2, 3, 4, 5, 6]
