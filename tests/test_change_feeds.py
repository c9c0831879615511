from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from landfall.operators.extracts import Snapshots
from landfall.tables.bronze import BronzeTable
from landfall.tables.changes import (
    COMMIT_TIMESTAMP_COLUMN,
    Replica,
    table_changes,
    update_totals,
)
from landfall.tables.compaction import compact
from tests.support import assert_rows_equal

SCHEMA = "id int, note string"
# Key 1 is updated to null, key 2 is deleted and reinserted, and key 3 never changes.
EXTRACTS = {
    10: [(1, "a"), (2, "b"), (3, None)],
    20: [(1, None), (3, None)],
    30: [(1, None), (2, "b"), (3, None)],
}


@pytest.fixture
def table(spark, tmp_path):
    return BronzeTable(spark, f"{tmp_path}/table")


@pytest.fixture
def extracts(frame):
    rows = [(*row, day) for day, extract in EXTRACTS.items() for row in extract]
    return Snapshots(frame(rows, f"{SCHEMA}, day int"), ["id"], "day")


def test_overwrite_is_diffed_by_key_or_reported_as_full_replacement(table, frame):
    table.write(frame(EXTRACTS[10], SCHEMA), at=datetime(2025, 3, 1))
    table.write(
        frame([*EXTRACTS[20], (4, "d")], SCHEMA), "overwrite", at=datetime(2025, 3, 2)
    )
    keyed_changes = [
        (1, "a", "update_preimage"),
        (1, None, "update_postimage"),
        (2, "b", "delete"),
        (4, "d", "insert"),
    ]
    assert_rows_equal(
        table_changes(table, first=1, key=["id"]),
        [(*row, 1, datetime(2025, 3, 2)) for row in keyed_changes],
    )
    counts_df = table_changes(table).groupBy("_commit_version", "_change_type").count()
    assert_rows_equal(counts_df, [(0, "insert", 3), (1, "delete", 3), (1, "insert", 3)])


def test_appends_emit_inserts_and_compaction_emits_no_changes(table, frame):
    for row_id in range(2):
        table.write(frame([(row_id, "a")], SCHEMA))
    assert compact(table)
    assert_rows_equal(
        table_changes(table).drop(COMMIT_TIMESTAMP_COLUMN),
        [(0, "a", "insert", 0), (1, "a", "insert", 1)],
    )


def test_update_totals_applies_each_commit_exactly_once(spark, table, frame, tmp_path):
    def refresh_totals():
        totals_table = BronzeTable(spark, f"{tmp_path}/totals")
        update_totals(totals_table, table, ["note"], id_sum=col("id"))
        return totals_table.read()

    table.write(frame([(1, "a"), (None, None)], SCHEMA))
    assert_rows_equal(refresh_totals(), [("a", 1, 1, 1), (None, 1, 0, 1)])
    table.write(frame([(5, "a"), (5, "a")], SCHEMA))
    for _ in range(2):
        assert_rows_equal(refresh_totals(), [("a", 3, 11, 2), (None, 1, 0, 0)])


@pytest.mark.parametrize("position", [0, 1])
@pytest.mark.parametrize("result", [Snapshots.change_feed, Snapshots.history])
def test_extract_with_duplicate_key_is_rejected(table, extracts, result, position):
    snapshots_with_duplicate = Snapshots(
        extracts.rows.union(extracts.extract(position).filter("id = 3")), ["id"], "day"
    )
    with pytest.raises(
        PySparkException, match=f'extract number {position} holds key {{"id":3}} twice'
    ):
        table.write(result(snapshots_with_duplicate))
    assert not table.exists()


def test_replica_matches_each_extract_and_skips_applied_versions(table, extracts):
    changes_df = extracts.change_feed()
    for version, extract in enumerate(EXTRACTS.values()):
        restarted_replica = Replica(table, ["id"], "notes")
        assert restarted_replica.catch_up(
            changes_df.filter(col("commit_version") <= version)
        ) == [version]
        assert not restarted_replica.apply(changes_df, 0)
        assert_rows_equal(table.read().drop("changed_on"), extract)
    assert_rows_equal(
        table.read().select("id", "changed_on"), [(1, 20), (2, 30), (3, 10)]
    )
