import pytest
from pyspark.sql import functions as F

from landfall import workspace
from landfall.errors import StorageError
from landfall.storage import AppendOnlyLog, Location
from landfall.workspace import IterationState, materialize, staged


def test_only_folders_created_by_current_process_can_be_removed(spark, tmp_path):
    base_dir = Location(spark, str(tmp_path))
    owned_dir = base_dir.new_folder("work")
    (owned_dir / "note").write_text("é")
    assert (owned_dir / "note").read_text() == "é"

    for unowned_dir in (base_dir, base_dir / "other", owned_dir / ".."):
        with pytest.raises(StorageError, match="refusing"):
            unowned_dir.remove_own()
    owned_dir.remove_own()
    assert base_dir.exists() and not owned_dir.exists()


def test_path_overlap_compares_whole_segments(spark, tmp_path):
    table_dir = Location(spark, f"{tmp_path}/table")
    assert table_dir.overlaps(Location(spark, f"file:{tmp_path}/other/../table/part"))
    assert table_dir.overlaps(Location(spark, str(tmp_path)))
    assert not table_dir.overlaps(Location(spark, f"{tmp_path}/table_2"))


def test_append_only_log_persists_entries_and_rejects_duplicate_sequence_numbers(
    spark, tmp_path
):
    log_dir = Location(spark, str(tmp_path))
    for sequence_number in range(11):
        assert len(AppendOnlyLog(log_dir)) == sequence_number
        AppendOnlyLog(log_dir).add(sequence_number, {"number": sequence_number})
    with pytest.raises(StorageError, match="another job"):
        AppendOnlyLog(log_dir).add(4, {"number": -1})
    assert AppendOnlyLog(log_dir).get(4) == {"number": 4}


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        Location(spark, checkpoint_dir).overlaps(Location(spark, file))
        for file in files
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "runs_on_one_machine", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        workspace.create_scratch_dir(spark, "rows")


def test_staged_collects_metrics_and_removes_files_on_exit(spark):
    with staged(spark.range(5), total=F.sum("id")) as (staged_df, metrics):
        assert (staged_df.count(), metrics) == (5, {"total": 10})
        file = Location(spark, staged_df.inputFiles()[0])
    assert not file.exists()


def test_iteration_state_retains_only_latest_save(spark):
    state = IterationState()
    first_df = state.save(spark.range(3)).rows
    second_df = state.save(first_df.union(first_df)).rows
    assert second_df.count() == 6
    assert not Location(spark, first_df.inputFiles()[0]).exists()
