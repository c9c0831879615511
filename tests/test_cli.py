"""CLI tests that run in the shared test Spark session. All credentials are fake."""

import json
from pathlib import Path

import pytest
import yaml

from landfall.cli import main
from landfall.queries import find_queries
from landfall.queries.loads import JOBS_DIR
from tests.support import get_data_file_mtimes

EXAMPLES = Path(__file__).parents[1] / "examples"
PASSWORD = "made-up-secret"


@pytest.fixture
def landfall(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and parsed JSON output lines."""

    def run_cli(*args):
        exit_code = main(list(map(str, args)))
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


@pytest.fixture
def jobs(tmp_path, odd_tables):
    # A class-not-found error includes the class name, so using the password as the driver simulates a leak.
    sources = {
        "a_unreachable": {
            "jdbc": {"url": "jdbc:nowhere", "driver": PASSWORD, "password": PASSWORD}
        },
        "b_invalid": {},
        "c_sound": {
            "files": {"users": {"path": f"{odd_tables}/directory_users.parquet"}}
        },
    }
    jobs_dir = tmp_path / "jobs"
    jobs_dir.mkdir()
    for name, source in sources.items():
        job_config = {
            "kind": "snapshot",
            "source": {**source, "table": "users"},
            "target": {"path": f"${{lake}}/{name}"},
        }
        (jobs_dir / f"{name}.yaml").write_text(yaml.safe_dump(job_config))
    return jobs_dir


def test_rejected_and_failed_jobs_do_not_block_other_jobs(
    landfall, jobs, tmp_path, caplog
):
    exit_code, lines = landfall("run", jobs, "--var", f"lake={tmp_path}/lake")
    outcomes = {
        line["job_name"]: (line["outcome"], line["table_rows"]) for line in lines
    }
    assert exit_code == 1
    assert outcomes == {
        "a_unreachable": ("failed", 0),
        "b_invalid": ("rejected", 0),
        "c_sound": ("succeeded", 15),
    }
    assert PASSWORD not in json.dumps(lines) + caplog.text
    assert not (tmp_path / "lake" / "b_invalid").exists()


def test_check_validates_jobs_without_writing(landfall, jobs, tmp_path):
    exit_code, lines = landfall("check", jobs, "--var", f"lake={tmp_path}/lake")
    assert (exit_code, [line["job_name"] for line in lines if not line["valid"]]) == (
        1,
        ["b_invalid"],
    )
    assert not (tmp_path / "lake").exists()


def test_compacts_table_and_lists_orphaned_staging_dirs(landfall, jobs, tmp_path):
    job_args = [jobs / "c_sound.yaml", "--var", f"lake={tmp_path}"]
    for _ in range(2):
        assert landfall("run", *job_args)[0] == 0
    orphaned_dir = tmp_path / "c_sound" / "_staging-00000001-crashed"
    orphaned_dir.mkdir()
    assert landfall("compact", *job_args) == (
        0,
        [{"job_name": "c_sound", "rows_rewritten": 30}],
    )
    assert landfall("deletable", *job_args) == (
        0,
        [{"job_name": "c_sound", "folder": f"file:{orphaned_dir}"}],
    )
    assert orphaned_dir.exists()


def test_syncs_example_access_list(landfall, odd_tables, tmp_path):
    users_path, groups_path = (
        f"{odd_tables}/directory_{name}.parquet" for name in ("users", "groups")
    )
    command = [
        "sync-directory",
        EXAMPLES / "access.yaml",
        "--users",
        users_path,
        "--groups",
        groups_path,
        "--store",
        tmp_path,
    ]
    assert landfall(*command, "--dry-run") == (0, [{"requests": 8}])
    assert not (tmp_path / "users").exists()
    assert landfall(*command) == (0, [{"requests": 8}])
    assert get_data_file_mtimes(tmp_path / "users")

    exit_code, (applied,) = landfall("apply-access", *command[1:])
    assert exit_code == 0 and applied["permissions"] > 0
    exit_code, (removed,) = landfall(
        "offboard", *command[1:], "--acls", tmp_path / "acls"
    )
    assert (exit_code, removed["target_kind"]) == (0, "group")


def test_set_mark_rewinds_watermark(landfall, odd_tables, tmp_path):
    job_args = [
        JOBS_DIR / "shipments_with_state.yaml",
        "--var",
        f"lake={tmp_path}",
        "--var",
        f"data={odd_tables}",
    ]
    initial_count, rerun_count = (
        landfall("run", *job_args)[1][0]["rows_written"] for _ in range(2)
    )
    assert landfall("set-mark", *job_args, "--to", "2025-03-10T00:00:00")[0] == 0
    assert (
        initial_count
        > landfall("run", *job_args)[1][0]["rows_written"]
        > rerun_count
        == 0
    )


def test_publishes_example_grant_list(landfall, tmp_path):
    result = landfall(
        "publish-acls",
        EXAMPLES / "grants.yaml",
        "--store",
        tmp_path / "a",
        "--export",
        tmp_path / "b",
    )
    assert result == (0, [{"documents": 2}])
    assert len(get_data_file_mtimes(tmp_path / "b")) == 2


def test_every_query_is_documented():
    guide = (EXAMPLES.parent / "docs" / "queries.md").read_text()
    assert [name for name in find_queries() if f"`{name}`" not in guide] == []


def test_queries_are_listed_and_run_by_name(spark, landfall, odd_tables, tmp_path):
    assert [line["name"] for line in landfall("queries")[1]] == list(find_queries())
    assert landfall(
        "query", "storage_by_tag", "--data", odd_tables, "--out", tmp_path / "out"
    ) == (0, [])
    assert "total_bytes" in spark.read.parquet(f"{tmp_path}/out").columns
    assert landfall("query", "no_such_query", "--data", odd_tables) == (1, [])
