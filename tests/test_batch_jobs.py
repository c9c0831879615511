from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit, timestamp_micros

from landfall import storage
from landfall.errors import InvalidJobError, SourceError, StorageError
from landfall.functions.times import utc_now
from landfall.plans.batch import BatchRun, open_state_table, run_batch
from landfall.plans.job_files import parse_job
from landfall.session import session_settings
from landfall.tables.bronze import BronzeTable
from landfall.tables.catalog import CatalogEntry
from landfall.tables.ledger import RunLedger
from landfall.tables.listing import live_files
from tests.support import assert_rows_equal, get_data_file_mtimes

SCHEMA = "id int, changed int"


@pytest.fixture
def source(spark, tmp_path):
    return BronzeTable(spark, f"{tmp_path}/source", evolve_schema=True)


@pytest.fixture
def target(spark, tmp_path):
    return BronzeTable(spark, f"{tmp_path}/target")


@pytest.fixture
def make_job(tmp_path):
    def build_job(cursor=None, relation=None, retention=None, **target_options):
        files = {"orders": {"path": f"{tmp_path}/source", "format": "bronze"}}
        return parse_job(
            {
                "name": "orders",
                "kind": "snapshot" if cursor is None else "incremental",
                "source": {"files": files, **(relation or {"table": "orders"})},
                "cursor": (
                    None
                    if cursor is None
                    else {"column": "changed", "start": 0, **cursor}
                ),
                "target": {
                    "path": f"{tmp_path}/target",
                    "stamp": "none",
                    **target_options,
                },
                "retention": retention or {},
            }
        )

    return build_job


def ledger(spark, job, *columns):
    return RunLedger(spark, job.ledger_path).read().select("run_no", *columns)


def test_loads_only_rows_strictly_above_watermark(
    spark, frame, source, target, make_job
):
    job = make_job(cursor={}, run_column="run_no")
    for batch in (
        [(1, 0), (2, None)],
        [(3, 9), (4, 10)],
        [(5, 10), (6, 2), (7, 11)],
        [],
    ):
        source.write(frame(batch, SCHEMA))
        run_batch(spark, job)
    assert_rows_equal(target.read(), [(3, 9, 2), (4, 10, 2), (7, 11, 3)])
    expected = [
        (1, "0", 0, "0"),
        (2, "0", 2, "10"),
        (3, "10", 1, "11"),
        (4, "11", 0, "11"),
    ]
    assert_rows_equal(
        ledger(spark, job, "mark_before", "rows_written", "mark_after"), expected
    )


@pytest.mark.parametrize(
    ("stored", "landed"), [(None, [(3, 101)]), (5, [(2, 6), (3, 101)])]
)
def test_start_value_applies_only_when_no_watermark_exists(
    spark, frame, source, target, make_job, stored, landed
):
    target.write(frame([(1, stored)], SCHEMA))
    source.write(frame([(2, 6), (3, 101)], SCHEMA))
    run_batch(spark, make_job(cursor={"start": 100}))
    assert_rows_equal(target.read(), [(1, stored), *landed])


def test_timestamp_cursor_preserves_microseconds_across_time_zones(
    spark, frame, source, target, make_job
):
    job = make_job(cursor={"start": "1970-01-01T00:00:00Z"})
    # These timestamps fall in the ambiguous hour at the end of daylight saving time in Berlin.
    base_micros = 1_761_442_200_000_000
    for i, zone in enumerate(["Europe/Berlin", "Europe/Berlin", "Asia/Tokyo"]):
        source.write(
            frame([(i,)], "id int").withColumn(
                "changed", timestamp_micros(lit(base_micros + i))
            )
        )
        with session_settings(spark, {"spark.sql.session.timeZone": zone}):
            assert run_batch(spark, job).rows_written == 1
    assert_rows_equal(target.read().select("id"), [(0,), (1,), (2,)])


def test_run_interrupted_after_write_is_recorded_without_rewriting(
    spark, frame, source, target, make_job
):
    job = make_job()
    source.write(frame([(1, 1)], SCHEMA))
    BatchRun(spark, job).write()
    run_batch(spark, job)
    assert_rows_equal(target.read(), [(1, 1)])
    assert_rows_equal(ledger(spark, job, "rows_written"), [(1, 1)])


def test_uncommitted_write_does_not_advance_watermark(
    spark, frame, source, target, make_job
):
    job = make_job(cursor={})
    source.write(frame([(1, 1)], SCHEMA))
    run_batch(spark, job)
    source.write(frame([(2, 2), (3, 3)], SCHEMA))
    target.stage(frame([(3, 3)], SCHEMA))
    run_batch(spark, job)
    assert_rows_equal(target.read(), source.read().collect())


def test_unreadable_target_fails_run_instead_of_reloading(
    spark, frame, source, target, make_job, tmp_path
):
    job = make_job(cursor={})
    source.write(frame([(1, 1)], SCHEMA))
    run_batch(spark, job)
    # A load from another writer forces the watermark to be read from the data files.
    target.write(frame([(2, 2)], SCHEMA))
    for name in get_data_file_mtimes(tmp_path / "target"):
        (tmp_path / "target" / name).write_text("damaged for the test")
    with pytest.raises(Py4JJavaError):
        run_batch(spark, job)
    assert_rows_equal(
        ledger(spark, job, "outcome", "mark_after"),
        [(1, "succeeded", "1"), (2, "failed", None)],
    )


def test_state_table_is_sole_watermark_source_and_must_be_readable(
    spark, frame, source, target, make_job, tmp_path
):
    job = make_job(
        cursor={"start": None, "state": {"table": "marks"}}, run_column="run_no"
    )
    source.write(frame([(1, None), (2, 5), (3, 10)], SCHEMA))
    BatchRun(spark, job).write()
    assert open_state_table(spark, job).mark() is None
    for _ in range(2):
        run_batch(spark, job)
    open_state_table(spark, job).save("7")
    run_batch(spark, job)
    assert_rows_equal(target.read(), [(1, None, 1), (2, 5, 1), (3, 10, 1), (3, 10, 3)])
    assert open_state_table(spark, job).mark() == "10"

    for name in get_data_file_mtimes(tmp_path / "target" / "_state"):
        (tmp_path / "target" / "_state" / name).write_text("damaged for the test")
    with pytest.raises(Py4JJavaError):
        run_batch(spark, job)


def test_insert_absent_deduplicates_keys_within_batch(
    spark, frame, source, target, make_job
):
    source.write(frame([(1, 1), (1, 2), (2, 2), (2, 2)], SCHEMA))
    run_batch(spark, make_job(cursor={}, mode="insert_absent", key=["id"]))
    assert_rows_equal(target.read(), [(1, 2), (2, 2)])


def test_new_process_reports_expired_data_as_pending_cleanup(
    spark, frame, source, target, make_job, monkeypatch
):
    job = make_job(mode="overwrite", retention={"hours": 3})
    source.write(frame([(1, 1)], SCHEMA))
    for day in (1, 2, 3):
        monkeypatch.setattr(storage, "_own_folders", set())
        entry = run_batch(spark, job, at=datetime(2025, 3, day))
    assert entry.pending_bytes == target.generation_folder(0).total_bytes()
    assert_rows_equal(
        ledger(spark, job, "pending_cleanup"),
        [(1, []), (2, []), (3, [target.generation_folder(0).path])],
    )


def test_missing_ledger_raises_when_target_has_prior_runs(
    spark, frame, source, make_job, tmp_path
):
    job = make_job()
    source.write(frame([(1, 1)], SCHEMA))
    for _ in range(2):
        run_batch(spark, job)
    with pytest.raises(StorageError, match="holds run 2"):
        run_batch(spark, job.model_copy(update={"ledger": f"{tmp_path}/new_ledger"}))


def test_upsert_deletes_do_not_lower_watermark(spark, frame, source, target, make_job):
    job = make_job(cursor={}, mode="upsert", key=["id"], deleted_flag="gone")
    for batch in (
        [(1, 1, False), (2, 2, None), (2, 3, None)],
        [(2, 9, True)],
        [(3, 5, False)],
    ):
        source.write(frame(batch, f"{SCHEMA}, gone boolean"))
        run_batch(spark, job)
    assert_rows_equal(target.read(), [(1, 1, False)])
    assert_rows_equal(
        ledger(spark, job, "rows_written", "mark_after"),
        [(1, 2, "3"), (2, 1, "9"), (3, 0, "9")],
    )


def test_cursor_filter_applies_to_arbitrary_sql_query(
    spark, frame, source, target, make_job, tmp_path
):
    (tmp_path / "query.sql").write_text(
        "\n WITH o AS (SELECT * FROM orders) SELECT id, max(changed) AS changed, '{x}' AS note FROM o\n"
        "WHERE id = 1 OR id = 2 GROUP BY id ORDER BY id -- newest change\n;\n"
    )
    source.write(frame([(1, 1), (2, 5), (2, 7), (3, 99)], SCHEMA))
    entry = run_batch(
        spark,
        make_job(cursor={"start": 1}, relation={"query_file": f"{tmp_path}/query.sql"}),
    )
    assert_rows_equal(target.read(), [(2, 7, "{x}")])
    assert entry.mark_after == "7"
    assert not spark.catalog.tableExists("orders")


def test_snapshot_is_timestamped_registered_tagged_and_vacuumed(
    spark, frame, source, make_job, table_name, tmp_path
):
    catalog = {"table": table_name, "tags": {"owner": "ingest"}}
    job = make_job(
        mode="overwrite", stamp="spark", catalog=catalog, retention={"hours": 3}
    )
    for day in (1, 2, 3):
        source.write(frame([(day, day)], SCHEMA), "overwrite")
        run_batch(spark, job, at=datetime(2025, 3, day))
    entry = CatalogEntry(spark, table_name)
    assert_rows_equal(entry.read(), [(3, 3, datetime(2025, 3, 3))])
    assert_rows_equal(entry.tags(), [("owner", "ingest")])
    assert len(get_data_file_mtimes(tmp_path / "target")) == 2


def test_live_run_after_replay_uses_current_timestamp(
    spark, frame, source, target, make_job
):
    source.write(frame([(1, 1)], SCHEMA))
    replayed_at = datetime(2025, 3, 1)
    started_at = utc_now()
    for run_at in (replayed_at, None):
        run_batch(spark, make_job(stamp="spark"), run_at)
    replay_ts, live_ts = sorted(row.Ingested_At for row in target.read().collect())
    assert replay_ts == replayed_at and started_at <= live_ts <= utc_now()


def test_compaction_and_schema_evolution_preserve_watermark(
    spark, frame, source, target, make_job
):
    job = make_job(cursor={}, compact_every=2, evolve_schema=True)
    for df in (
        frame([(1, 1)], SCHEMA),
        frame([(2, 2, "x")], f"{SCHEMA}, note string"),
        frame([(3, 2)], SCHEMA),
    ):
        source.write(df)
        run_batch(spark, job)
    assert_rows_equal(target.read(), [(1, 1, None), (2, 2, "x")])
    assert live_files(target).count() == 1


@pytest.mark.parametrize(
    ("settings", "error", "fault"),
    [
        ({"format": "delta"}, InvalidJobError, "connector"),
        ({"cursor": {"column": "modified"}}, SourceError, "no column modified"),
        (
            {"cursor": {"lookback_hours": 1}, "mode": "insert_absent", "key": ["id"]},
            SourceError,
            "date or time",
        ),
        ({"relation": {"query_file": "absent.sql"}}, SourceError, "absent.sql"),
    ],
)
def test_misconfigured_job_writes_nothing(
    spark, frame, source, target, make_job, settings, error, fault
):
    source.write(frame([(1, 1)], SCHEMA))
    with pytest.raises(error, match=fault):
        run_batch(spark, make_job(**settings))
    assert not target.exists()


def test_rejects_overlapping_source_and_target_paths(spark, make_job, tmp_path):
    with pytest.raises(InvalidJobError, match="overlaps"):
        run_batch(spark, make_job(mode="overwrite", path=str(tmp_path)))
    assert list(tmp_path.iterdir()) == []
