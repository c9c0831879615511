import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import count, count_distinct, lit

from landfall.errors import (
    SchemaMismatchError,
    StorageError,
    TableExistsError,
    UnreadableTableError,
)
from landfall.session import session_settings
from landfall.tables.bronze import BronzeTable
from landfall.tables.formats import FILE_FORMATS
from landfall.tables.loads import WriteTransaction
from tests.support import assert_rows_equal, get_data_file_mtimes, get_executed_plan

SCHEMA = "id int, part string"


@pytest.fixture
def table(spark, tmp_path):
    return BronzeTable(spark, str(tmp_path), partition_by=["part"])


def test_appends_keep_duplicates(table, frame):
    for _ in range(2):
        table.write(frame([(1, "a"), (2, None)], SCHEMA))
    assert_rows_equal(table.read(), [(1, "a"), (2, None)] * 2)


def test_overwrite_replaces_all_partitions_and_keeps_previous_version_readable(
    table, frame
):
    table.write(frame([(1, "a"), (2, "b")], SCHEMA))
    table.write(table.read().filter("part = 'a'").withColumn("id", lit(3)), "overwrite")
    assert_rows_equal(table.read(), [(3, "a")])
    assert_rows_equal(table.read(version=0), [(1, "a"), (2, "b")])


def test_empty_overwrite_preserves_schema(table, frame):
    table.write(frame([(1, "a")], SCHEMA))
    table.write(frame([], SCHEMA), "overwrite")
    assert table.read().dtypes == [("id", "int"), ("part", "string")]
    assert table.read().isEmpty()


def test_ignore_and_errorifexists_modes_leave_existing_table_unchanged(
    table, frame, tmp_path
):
    table.write(frame([(1, "a")], SCHEMA), "errorifexists")
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert table.write(frame([(2, "b")], SCHEMA), "ignore") is None
    with pytest.raises(TableExistsError):
        table.write(frame([(2, "b")], SCHEMA), "errorifexists")
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_transactions_are_idempotent_per_writer(table, frame):
    for i, txn in enumerate(
        [
            WriteTransaction("a", 1),
            WriteTransaction("a", 1),
            WriteTransaction("b", 1),
            WriteTransaction("a", 0),
            WriteTransaction("a", 2),
        ]
    ):
        table.write(frame([(i, "x")], SCHEMA), step=txn)
    assert_rows_equal(table.read().select("id"), [(0,), (2,), (4,)])


def test_failed_or_uncommitted_writes_are_not_visible(spark, table, frame):
    table.stage(frame([(0, "a")], SCHEMA))
    assert not table.exists()
    table.write(frame([(1, "a")], SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "int(if(id = 7, raise_error('source lost'), id)) AS id", "'a' AS part"
    )
    with pytest.raises(PySparkException, match="source lost"):
        table.write(failing_df, "overwrite")
    assert_rows_equal(table.read(), [(1, "a")])


@pytest.mark.parametrize("rebalance", [True, False])
def test_retried_tasks_write_and_count_rows_exactly_once(spark, tmp_path, rebalance):
    def fail_on_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 3 and TaskContext.get().attemptNumber() == 0:
                raise SystemError("executor lost")
            yield batch.append_column(
                "attempt", pa.repeat(TaskContext.get().attemptNumber(), len(batch))
            )

    df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long, attempt long"
    )
    table = BronzeTable(
        spark, str(tmp_path), partition_by=["attempt"], rebalance=rebalance
    )
    assert table.write(df).rows == 100_000
    assert_rows_equal(
        table.read().groupBy("attempt").agg(count("*"), count_distinct("id")),
        [(1, 100_000, 100_000)],
    )


def test_concurrent_write_conflict_fails_the_later_commit(
    spark, table, frame, tmp_path
):
    staged_load = table.stage(frame([(1, "a")], SCHEMA))
    BronzeTable(spark, str(tmp_path), partition_by=["part"]).write(
        frame([(2, "a")], SCHEMA)
    )
    with pytest.raises(StorageError, match="one writer"):
        table.publish(staged_load)
    assert_rows_equal(table.read(), [(2, "a")])


def test_exists_raises_when_path_contains_unrelated_files(table, tmp_path):
    (tmp_path / "report.csv").write_text("id\n1")
    with pytest.raises(UnreadableTableError, match="report.csv"):
        table.exists()


def test_corrupt_commit_marker_raises(table, tmp_path):
    marker_dir = tmp_path / "generation-00000000" / "_load=00000000" / "_marker"
    marker_dir.mkdir(parents=True)
    # The JSON is deliberately truncated to simulate a corrupt marker.
    (marker_dir / "load.json").write_text('{"version": 0, "file_')
    with pytest.raises(UnreadableTableError, match="version 0"):
        table.read()


def test_read_requires_only_latest_commit_marker(spark, table, frame, tmp_path):
    batches = [[(i, "a"), (i, "b")] for i in range(4)]
    for batch in batches:
        table.write(frame(batch, SCHEMA))
    for marker in sorted(tmp_path.rglob("load.json"))[:-1]:
        marker.write_text("")
    assert_rows_equal(BronzeTable(spark, str(tmp_path)).read(), sum(batches, []))


def test_direct_parquet_read_never_returns_uncommitted_or_overwritten_rows(
    spark, table, frame, tmp_path
):
    table.write(frame([(1, "a")], SCHEMA))
    table.stage(frame([(2, "a")], SCHEMA))
    assert spark.read.parquet(str(tmp_path)).count() == 1
    table.write(frame([(3, "a")], SCHEMA), "overwrite")
    with pytest.raises(PySparkException, match="CONFLICTING_DIRECTORY_STRUCTURES"):
        spark.read.parquet(str(tmp_path))


def test_write_resolves_columns_by_name_and_fills_missing_with_null(table, frame):
    table.write(frame([(1, "a", "x")], f"{SCHEMA}, note string"))
    table.write(frame([("b", 2)], "part string, ID int"))
    assert_rows_equal(table.read(), [(1, "a", "x"), (2, "b", None)])


@pytest.mark.parametrize(
    ("columns", "evolve", "fault"),
    [
        ("id int, part string, extra int", False, "unknown column extra"),
        ("id bigint, part string", True, "column id is int"),
        ("id int, ID int", True, "twice"),
    ],
)
def test_schema_mismatch_leaves_table_unchanged(
    spark, table, frame, tmp_path, columns, evolve, fault
):
    table.write(frame([(1, "a")], SCHEMA))
    with pytest.raises(SchemaMismatchError, match=fault):
        BronzeTable(spark, str(tmp_path), evolve_schema=evolve).write(
            frame([], columns)
        )
    assert table.current().version == 0


@pytest.mark.parametrize("layout", [{"file_format": "orc"}, {"partition_by": []}])
def test_format_and_partitioning_cannot_change(spark, table, frame, tmp_path, layout):
    table.write(frame([(1, "a")], SCHEMA))
    with pytest.raises(SchemaMismatchError):
        BronzeTable(spark, str(tmp_path), **layout).write(frame([(2, "a")], SCHEMA))


def test_rejects_schema_missing_partition_column(table, frame):
    with pytest.raises(SchemaMismatchError, match="partition column part"):
        table.declare(frame([], "id int").schema)
    assert not table.exists()


def test_schema_evolution_adds_nested_fields_without_rewriting_files(
    spark, frame, tmp_path
):
    table = BronzeTable(spark, str(tmp_path), evolve_schema=True)
    table.write(frame([({"x": 1},)], "place struct<x: int>"))
    mtimes_before = get_data_file_mtimes(tmp_path)
    table.write(
        frame([("new", {"y": 3, "x": 2})], "note string, place struct<y: int, x: int>")
    )
    assert_rows_equal(table.read(), [((1, None), None), ((2, 3), "new")])
    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_every_format_round_trips_values_and_types(spark, frame, tmp_path, file_format):
    rows = [
        (
            date(1999, 12, 31),
            datetime(2025, 3, 9, 2, 30, 0, 1),
            Decimal("-0.10"),
            0.1,
            'é "q"\n',
            b"\xff",
            [1, None],
        ),
        (None, None, None, None, "", b"", []),
        (None, None, None, None, None, None, None),
    ]
    source_df = frame(
        rows,
        "day date, at timestamp_ntz, price decimal(12,2), kg double, s string, b binary, l array<int>",
    )
    path = f"{tmp_path}/odd [name] {{*}}"
    BronzeTable(spark, path, file_format=file_format, partition_by=["day"]).write(
        source_df
    )
    stored_df = BronzeTable(spark, path).read()
    assert stored_df.dtypes == source_df.dtypes
    assert_rows_equal(stored_df, rows)


def test_reads_prune_partitions_and_push_filters_down(table, frame):
    table.write(frame([(1, "a"), (2, "b")], SCHEMA))
    plan = get_executed_plan(table.read().filter("part = 'a' AND id > 0"))
    assert re.search(r"PartitionFilters: \[[^]]*\(part#\d+ = a\)", plan)
    assert "GreaterThan(id,0)" in plan


def test_write_splits_skewed_partition_and_coalesces_small_partition(
    spark, table, tmp_path
):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "hash(id) AS id", "if(id % 5000 = 0, 'a', 'hot') AS part"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        table.write(df)
    partition_dirs = [name.split("/")[-2] for name in get_data_file_mtimes(tmp_path)]
    assert partition_dirs.count("part=a") == 1
    assert partition_dirs.count("part=hot") > 3
