"""Tests for job file parsing and validation. All addresses and credentials are fake."""

from copy import deepcopy
from pathlib import Path
from textwrap import dedent

import pytest
import yaml

from landfall.errors import InvalidJobError
from landfall.plans.job_files import load_job, parse_job
from landfall.plans.runner import validate_job_files

PASSWORD = "made-up-secret"
INCREMENTAL = {
    "name": "orders",
    "kind": "incremental",
    "source": {
        "jdbc": {"url": "jdbc:postgresql://db.example/shop", "password": PASSWORD},
        "table": "orders",
    },
    "cursor": {"column": "changed_at", "start": "2020-01-01"},
    "target": {"path": "/lake/orders"},
}
STREAM = {
    "name": "clicks",
    "kind": "stream",
    "source": {
        "kafka": {"bootstrap_servers": "broker.example:9092"},
        "topics": "clicks, taps",
    },
    "payload": {"format": "json", "schema": "id BIGINT"},
    "stream": {"checkpoint": "/lake/checkpoints/clicks"},
    "target": {"path": "/lake/clicks"},
}


def changed(settings, path, value):
    updated = node = deepcopy(settings)
    *sections, key = path.split(".")
    for section in sections:
        node = node.setdefault(section, {})
    node[key] = value
    return updated


@pytest.fixture
def load(tmp_path):
    def load_from_text(text, **variables):
        (tmp_path / "job.yaml").write_text(dedent(text))
        return load_job(tmp_path / "job.yaml", **variables)

    return load_from_text


@pytest.mark.parametrize(
    ("settings", "path", "value", "fault"),
    [
        (INCREMENTAL, "kind", "nightly", "kind: must be one of"),
        (
            INCREMENTAL,
            "source.jdbc.pasword",
            PASSWORD,
            "source.jdbc.pasword: unknown key",
        ),
        (INCREMENTAL, "target", {}, "target.path: missing key"),
        (INCREMENTAL, "source.query", "SELECT 1", "found table and query"),
        (INCREMENTAL, "source.table", None, "found none"),
        (INCREMENTAL, "cursor", None, "cursor is needed"),
        (INCREMENTAL, "target.mode", "Overwrite", "conflicts with mode overwrite"),
        (INCREMENTAL, "target.mode", "upsert", "key is needed"),
        (INCREMENTAL, "target.format", "xlsx", "target.format"),
        (INCREMENTAL, "cursor.lookback_hours", 2, "needs mode insert_absent"),
        (INCREMENTAL, "retention.hours", -1, "retention.hours"),
        (
            INCREMENTAL,
            "source.jdbc.split",
            {"column": "id", "ranges": 4, "lower": 1},
            "both lower and upper",
        ),
        (STREAM, "target.mode", "overwrite", "a stream only appends"),
        (STREAM, "stream.trigger", "soon", "stream.trigger"),
        (
            STREAM,
            "stream.checkpoint",
            "/lake/clicks/",
            "target.path and stream.checkpoint name the same folder",
        ),
        (STREAM, "source.start", 5, "per topic and partition"),
        (STREAM, "payload.format", "framed_avro", "needs a registry"),
        (
            STREAM,
            "payload",
            {"format": "json", "schema_file": "schema.py"},
            "not executed",
        ),
    ],
)
def test_invalid_job_error_names_problem_without_leaking_password(
    settings, path, value, fault
):
    with pytest.raises(InvalidJobError, match=fault) as exc_info:
        parse_job(changed(settings, path, value))
    assert PASSWORD not in str(exc_info.value)


@pytest.mark.parametrize(
    "text", ["", "- a list", f"password: '{PASSWORD}", "path: ${unset}"]
)
def test_malformed_file_is_rejected_without_leaking_contents(load, text):
    with pytest.raises(InvalidJobError) as exc_info:
        load(text)
    assert PASSWORD not in str(exc_info.value)


def test_variables_resolve_from_caller_file_and_environment(load, monkeypatch):
    monkeypatch.setenv("SHOP_PASSWORD", PASSWORD)
    settings = changed(INCREMENTAL, "source.jdbc.password", "${env.SHOP_PASSWORD}")
    settings |= {
        "variables": {"root": "/dev", "table": "orders"},
        "target": {"path": "${root}/${table}"},
    }
    job = load(yaml.safe_dump(settings), root="/prod")
    assert job.target.path == "/prod/orders"
    assert job.source.jdbc.password.get_secret_value() == PASSWORD
    assert PASSWORD not in repr(job) + job.model_dump_json() + job.redact(
        f"login failed for {PASSWORD}"
    )


def test_later_job_with_duplicate_checkpoint_is_rejected(tmp_path):
    (tmp_path / "a.yaml").write_text(yaml.safe_dump(STREAM))
    (tmp_path / "b.yml").write_text(
        yaml.safe_dump(changed(STREAM, "target.path", "/lake/other"))
    )
    (job,), (rejected,) = validate_job_files([tmp_path])
    assert (job.name, rejected.job_name) == ("clicks", "b")
    assert rejected.message == "stream.checkpoint: is also written by job clicks"


@pytest.mark.parametrize(
    ("start", "options"),
    [
        ("latest", {"startingOffsets": "latest"}),
        (
            '{"clicks": {"0": 7, "1": -1}}',
            {"startingOffsets": '{"clicks": {"0": 7, "1": -1}}'},
        ),
        (
            "1970-01-01T01:00:02+01:00",
            {
                "startingTimestamp": "2000",
                "startingOffsetsByTimestampStrategy": "latest",
            },
        ),
    ],
)
def test_subscription_maps_to_kafka_source_options(start, options):
    source = parse_job(changed(STREAM, "source.start", start)).source
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "clicks,taps",
    }
    assert source.kafka_options() == common_options | options


def test_cursor_layout_is_converted_to_incremental_job(load):
    job = load("""
        database: {url: "jdbc:x", user: etl, password: made-up, dbtable: orders, query: null, incremental_load: true,
                   last_updated_column: changed_at, last_run_time: "2020-05-01T00:00:00"}
        delta: {bronze_path: /lake/orders, load_type: append, use_partitioning: false, partition_columns: [day],
                enable_schema_evolution: true}
        unity_catalog: {enable: true, database: shop, table_name: orders}
        """)
    assert (job.kind, job.source.table, job.cursor.column) == (
        "incremental",
        "orders",
        "changed_at",
    )
    assert (job.target.format, job.target.partition_by, job.target.evolve_schema) == (
        "delta",
        [],
        True,
    )
    assert (job.target.catalog.database, job.target.stamp) == ("shop", "none")


@pytest.mark.parametrize(
    ("use_query", "source", "stamp"),
    [(False, "orders", "database"), (True, "SELECT 1", "none")],
)
def test_table_layout_is_converted_to_snapshot_job(load, use_query, source, stamp):
    job = load(
        """
        database: {jdbc_url: "jdbc:x"}
        table: {name: orders, delta_path: /lake/orders, overwrite: true, retain_versions: 48, file_format: parquet,
                create_table: false, tags: {team: shop}}
        query: {use_query: "${use_query}", query_text: SELECT 1, query_file: ""}
        """,
        use_query=use_query,
    )
    assert (job.kind, job.target.mode, job.target.format) == (
        "snapshot",
        "overwrite",
        "parquet",
    )
    assert (job.source.table or job.source.query, job.target.stamp) == (source, stamp)
    assert (job.retention.hours, job.target.catalog) == (48, None)


def test_stream_layout_is_converted_and_validated(load):
    text = """
        kafka: {bootstrap_servers: "broker.example:9092", topic: clicks, starting_offsets: latest}
        schema: {use_schema_registry: true, schema_registry_url: "https://registry.example",
                 schema_registry_subject: clicks-value, schema_fallback_python_file: unused.py}
        streaming: {output_path: /lake/clicks, checkpoint_location: /lake/checkpoint, table_name: clicks,
                    trigger_processing_time: 1 minute, enable_cdf: true, tags: {year: 2025}}
        """
    job = load(text)
    assert (job.payload.format, job.source.topics, job.stream.trigger) == (
        "framed_avro",
        ["clicks"],
        "1 minute",
    )
    assert (job.target.catalog.change_feed, job.target.catalog.tags) == (
        True,
        {"year": "2025"},
    )
    with pytest.raises(InvalidJobError, match="kafka.topik: unknown key"):
        load(text.replace("topic:", "topik:"))


def test_example_jobs_are_valid(monkeypatch):
    monkeypatch.setenv("SHOP_DB_PASSWORD", PASSWORD)
    valid, rejected = validate_job_files(
        [Path(__file__).parents[1] / "examples" / "jobs"], {"lake": "/lake"}
    )
    assert rejected == []
    assert {job.kind for job in valid} == {"incremental", "snapshot", "stream"}
