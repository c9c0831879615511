import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, raise_error

from landfall.errors import SchemaMismatchError
from landfall.tables.bronze import BronzeTable
from landfall.tables.compaction import compact
from landfall.tables.loads import WriteTransaction
from landfall.tables.merge import insert_absent, replace_partitions, upsert
from landfall.tables.quarantine import (
    flag_unmatched_keys,
    append_or_quarantine,
    apply_validation_rules,
)
from tests.support import assert_rows_equal, get_data_file_mtimes

SCHEMA = "id int, note string, day int"
EXISTING_ROWS = [(1, "one", 1), (2, "two", 1), (3, "three", 2), (None, "no id", None)]


@pytest.fixture
def table(spark, frame, tmp_path):
    table = BronzeTable(spark, str(tmp_path), partition_by=["day"])
    table.write(frame(EXISTING_ROWS, SCHEMA))
    return table


def test_upsert_updates_deletes_and_inserts_across_partitions(table, frame):
    changes = [
        (1, None, 9, None),
        (2, "", 1, True),
        (4, "four", 2, False),
        (5, "", 1, True),
        (None, "new", 9, False),
    ]
    load = upsert(
        table,
        frame(changes, f"{SCHEMA}, gone boolean"),
        ["id"],
        deleted=col("gone"),
        drop=["gone"],
    )
    assert table.current().kind == "fold"
    for version in (load.version, None):
        assert_rows_equal(
            table.read(version),
            [(1, None, 9), (3, "three", 2), (4, "four", 2), (None, "new", 9)],
        )


def test_small_upsert_into_large_partition_writes_only_changed_rows(
    spark, frame, tmp_path
):
    table = BronzeTable(spark, str(tmp_path), partition_by=["day"])
    rows_by_id = {row_id: (row_id, "old", 1) for row_id in range(1000)}
    table.write(frame(rows_by_id.values(), SCHEMA))
    mtimes_before = get_data_file_mtimes(tmp_path)
    for change in [
        (7, "first", 1),
        (8, None, 1),
        (7, "second", 2),
        (9, None, 1),
        (9, "back", 1),
    ]:
        upsert(table, frame([change], SCHEMA), ["id"], deleted=col("note").isNull())
        rows_by_id[change[0]] = change
    assert compact(table) == 3
    assert_rows_equal(table.read(), [row for row in rows_by_id.values() if row[1]])
    assert_rows_equal(table.history().select("rows"), zip([1000, 1, 1, 1, 1, 1, 3]))
    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()

    table.write(frame([(7, "appended", 1)], SCHEMA))
    assert_rows_equal(
        table.read().filter("id IN (7, 8)"), [(7, "second", 2), (7, "appended", 1)]
    )


def test_upsert_is_idempotent_per_transaction(table, frame):
    transaction = WriteTransaction("job", 1)
    assert upsert(table, frame([(1, "first", 1)], SCHEMA), ["id"], step=transaction)
    assert (
        upsert(table, frame([(1, "second", 1)], SCHEMA), ["id"], step=transaction)
        is None
    )
    assert_rows_equal(table.read().filter("id = 1"), [(1, "first", 1)])


def test_failed_upsert_leaves_table_unchanged(table):
    with pytest.raises(PySparkException, match="disk full"):
        upsert(
            table,
            table.read().withColumn("note", raise_error("disk full").cast("string")),
            ["id"],
        )
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_only_absent_keys_are_inserted(table, frame):
    load = insert_absent(
        table,
        frame([(3, "again", 7), (None, "again", 7), (4, "four", 7)], SCHEMA),
        ["id"],
    )
    assert (load.rows, load.kind) == (1, "append")
    assert_rows_equal(table.read(), [*EXISTING_ROWS, (4, "four", 7)])


def test_backfill_clears_matching_partitions_without_replacement_rows(table, frame):
    replace_partitions(table, frame([(7, "seven", 3)], SCHEMA), col("day") >= 2)
    assert_rows_equal(
        table.read(),
        [(1, "one", 1), (2, "two", 1), (None, "no id", None), (7, "seven", 3)],
    )
    assert_rows_equal(
        table.stored_rows(table.current()).select("day", "_load").distinct(),
        [(1, 0), (None, 0), (3, 1)],
    )


def test_backfill_rejects_out_of_range_rows_and_non_partition_predicates(table, frame):
    with pytest.raises(SchemaMismatchError, match="1 rows lie outside"):
        replace_partitions(
            table, frame([(7, "", 2), (8, "", None)], SCHEMA), col("day") == 2
        )
    with pytest.raises(AnalysisException):
        replace_partitions(table, frame([(1, "", 1)], SCHEMA), col("id") == 1)
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_rows_are_appended_or_quarantined_with_all_failed_rules(spark, frame, tmp_path):
    flagged_df = flag_unmatched_keys(
        frame(EXISTING_ROWS, SCHEMA),
        frame([(1,), (1,)], "id bigint"),
        ["id"],
        "unknown",
    )
    validated_df = apply_validation_rules(
        flagged_df, {"unknown_id": col("unknown"), "too_late": col("day") > 1}
    ).drop("unknown")
    valid_table = BronzeTable(spark, f"{tmp_path}/good")
    quarantine_table = BronzeTable(spark, f"{tmp_path}/bad")
    for _ in range(2):
        append_or_quarantine(
            validated_df, valid_table, quarantine_table, WriteTransaction("job", 1)
        )
    assert_rows_equal(valid_table.read(), [(1, "one", 1), (None, "no id", None)])
    assert_rows_equal(
        quarantine_table.read(),
        [(2, "two", 1, "unknown_id"), (3, "three", 2, "unknown_id,too_late")],
    )
