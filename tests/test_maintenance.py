from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from landfall import storage
from landfall.errors import StorageError
from landfall.tables.bronze import BronzeTable
from landfall.tables.compaction import compact
from landfall.tables.listing import FILE_COLUMN, live_files
from landfall.tables.merge import replace_partitions
from landfall.tables.retention import (
    CleanupResult,
    RetentionPolicy,
    find_deletable_folders,
    remove_expired_folders,
    plan_expiry,
    count_stored_rows_by_version,
)
from tests.support import assert_rows_equal, get_data_file_mtimes

SCHEMA = "id int, part string"


def at(hour):
    return datetime(2024, 2, 1, hour)


@pytest.fixture
def table(spark, tmp_path):
    return BronzeTable(spark, str(tmp_path), partition_by=["part"])


@pytest.fixture
def snapshots(table, frame):
    for hour in (0, 2, 4, 9, 11):
        table.write(frame([(hour, "a"), (hour, "b")], SCHEMA), "overwrite", at=at(hour))
    return table


def test_version_expires_after_exceeding_all_configured_limits(snapshots, tmp_path):
    def get_expired_versions(**limits):
        return {
            int(folder[-8:])
            for (folder,) in plan_expiry(
                snapshots, RetentionPolicy(**limits), at(12)
            ).collect()
        }

    mtimes_before = get_data_file_mtimes(tmp_path)
    assert get_expired_versions() == set()
    assert get_expired_versions(versions=1) == {0, 1, 2, 3}
    assert get_expired_versions(versions=3) == {0, 1}
    assert get_expired_versions(hours=2) == {0, 1, 2}
    assert get_expired_versions(hours=3) == {0, 1}
    assert (
        get_expired_versions(hours=2, versions=4)
        == get_expired_versions(hours=9, versions=1)
        == {0}
    )
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_expiry_removes_old_versions_and_keeps_retained_versions_readable(snapshots):
    assert remove_expired_folders(
        snapshots, RetentionPolicy(versions=3)
    ) == CleanupResult(2, [], 0)
    assert_rows_equal(count_stored_rows_by_version(snapshots), [(2, 2), (3, 2), (4, 2)])
    assert_rows_equal(snapshots.read(version=2), [(4, "a"), (4, "b")])
    assert find_deletable_folders(snapshots, RetentionPolicy(versions=3)) == []


def test_appended_rows_never_expire(table, frame):
    for hour in range(3):
        table.write(frame([(hour, "a")], SCHEMA), at=at(hour))
    assert remove_expired_folders(
        table, RetentionPolicy(hours=1, versions=1), at(23)
    ) == CleanupResult(0, [], 0)
    assert table.read().count() == 3


def test_compaction_does_not_count_toward_version_limit(spark, tmp_path):
    table = BronzeTable(spark, str(tmp_path))
    for row_count in (4, 5, 6):
        table.write(spark.range(row_count, numPartitions=2), "overwrite")
        assert compact(table) == row_count
    assert remove_expired_folders(table, RetentionPolicy(versions=3)).removed == 0
    assert table.read(version=0).count() == 4


def test_folders_from_earlier_processes_are_reported_but_not_removed(
    table, frame, tmp_path, monkeypatch
):
    table.write(frame([(1, "a"), (2, "b")], SCHEMA))
    orphaned_load = table.stage(frame([(3, "a")], SCHEMA))
    replace_partitions(table, frame([(4, "a")], SCHEMA), col("part") == "a")
    table.stage(frame([(5, "still being written")], SCHEMA))
    mtimes_before = get_data_file_mtimes(tmp_path)

    monkeypatch.setattr(storage, "_own_folders", set())
    cleanup = remove_expired_folders(table, RetentionPolicy(versions=1))
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    replaced_path = (
        f"{table.location.path}/generation-00000000/_load=00000000/_kind=append/part=a"
    )
    assert cleanup.pending == [replaced_path] and cleanup.pending_bytes > 0
    assert find_deletable_folders(table, RetentionPolicy(versions=1)) == [
        replaced_path,
        f"{table.location.path}/{orphaned_load.staged_in}",
    ]


def test_generation_appended_to_by_another_process_is_not_removed(
    table, frame, monkeypatch
):
    table.write(frame([(1, "a")], SCHEMA))
    with monkeypatch.context() as other_process:
        other_process.setattr(storage, "_own_folders", set())
        table.write(frame([(2, "a")], SCHEMA))
    table.write(frame([(3, "a")], SCHEMA), "overwrite")
    assert remove_expired_folders(table, RetentionPolicy(versions=1))[:2] == (
        0,
        [table.generation_folder(0).path],
    )


@pytest.fixture
def fragmented(table, frame):
    table.write(frame([(0, "whole")], SCHEMA))
    for _ in range(3):
        table.write(frame([(1, "a"), (2, None)], SCHEMA))
    return table


def test_compaction_merges_small_files_and_preserves_duplicates(fragmented):
    rows = fragmented.read().collect()
    assert compact(fragmented) == 6
    assert_rows_equal(fragmented.read(), rows)
    partitions = [file.part for file in live_files(fragmented).collect()]
    assert sorted(partitions, key=str) == [None, "a", "whole"]
    assert compact(fragmented) == 0


def test_repeated_compaction_and_expiry_do_not_accumulate_folders_or_filters(
    table, frame
):
    for cycle in range(3):
        for _ in range(2):
            table.write(frame([(cycle, "a")], SCHEMA))
        compact(table)
        remove_expired_folders(table, RetentionPolicy(hours=1), datetime.max)
        assert (table.history().count(), len(table.current().hidden)) == (1, 1)
    assert_rows_equal(
        BronzeTable(table.spark, table.location.path).read(),
        [(cycle, "a") for cycle in range(3)] * 2,
    )


def test_large_partition_is_compacted_to_target_size_only_once(spark, tmp_path):
    table = BronzeTable(
        spark, f"{tmp_path}/é 100%", partition_by=["path"], rebalance=False
    )
    columns = [
        "'a/b c' AS path",
        "hash(id) AS noise",
        *(f"md5(string(hash(id, {n}) % 3)) AS t{n}" for n in range(6)),
    ]
    table.write(spark.range(160_000, numPartitions=32).selectExpr(*columns))
    target_bytes = 200_000
    assert compact(table, target_bytes) == 160_000
    assert all(
        target_bytes / 2 < file[FILE_COLUMN].length < target_bytes * 1.5
        for file in live_files(table).collect()
    )
    assert compact(table, target_bytes) == 0


def test_compaction_leaves_table_unchanged_on_row_count_mismatch(
    fragmented, monkeypatch
):
    state_before = fragmented.current()
    original_stage = fragmented.stage
    monkeypatch.setattr(
        fragmented,
        "stage",
        lambda df, **kwargs: replace(original_stage(df, **kwargs), rows=5),
    )
    with pytest.raises(StorageError, match="5 of 6 rows"):
        compact(fragmented)
    assert fragmented.current() == state_before
