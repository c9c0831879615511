"""Schemas and readers for the platform's input tables, and the cutoff dates used to replay their history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from landfall.access.directory import Directory
from landfall.functions.json_payloads import PAYLOAD_COLUMN, decode_json
from landfall.operators.extracts import Snapshots
from landfall.sources.access_lists import (
    GROUP_PERMISSIONS_SCHEMA,
    OBJECT_GRANTS_SCHEMA,
    DESIRED_USERS_SCHEMA,
)
from landfall.sources.messages import RECORD_SCHEMA
from landfall.sources.registry import read_subject_versions

SCHEMAS = {
    "topic_records": RECORD_SCHEMA,
    "schema_versions": "schema_id string, subject string, version_no int, schema_format string, schema_text string",
    "shipment_revisions": (
        "revision_id bigint, tracking_no string, account_id bigint, status string, region_code string, ship_date date, "
        "weight_kg double, charge decimal(12,2), is_deleted boolean, service_level string, remarks string, "
        "last_updated timestamp_ntz, committed_at timestamp_ntz"
    ),
    "account_snapshots": (
        "account_id bigint, snapshot_date date, account_name string, region_code string, renewal_date date, "
        "tier string, balance decimal(12,2), is_active boolean, notes string"
    ),
    "wanted_users": DESIRED_USERS_SCHEMA,
    "group_permissions": GROUP_PERMISSIONS_SCHEMA,
    "object_grants": f"{OBJECT_GRANTS_SCHEMA}, listed_at timestamp_ntz",
    "directory_users": "user_id string, user_name string, emails array<string>, is_active boolean",
    "directory_groups": "group_id string, display_name string, members array<struct<member_id string>>",
    "job_specs": (
        "job_id bigint, job_kind string, table_name string, source_name string, query_text string, query_file string, "
        "cursor_column string, cursor_start timestamp_ntz, target_path string, write_mode string, "
        "partition_columns array<string>, checkpoint_path string, retain_hours int, retain_versions int, "
        "tags array<struct<tag_key string, tag_value string>>"
    ),
    "load_runs": (
        "run_id bigint, job_id bigint, write_mode string, outcome string, started_at timestamp_ntz, "
        "finished_at timestamp_ntz, rows_written bigint, cursor_value timestamp_ntz"
    ),
    "bronze_files": "file_path string, job_id bigint, run_id bigint, size_bytes bigint, modified_at timestamp_ntz",
}

SCANS_TOPIC = "parcel-scans"
WEIGHTS_TOPIC = "dock-weights"
SCAN_FIELDS = {
    "scan_id": "bigint",
    "tracking_no": "string",
    "scan_type": "string",
    "scanned_at": "timestamp_ntz",
    "weight_g": "bigint",
}

CURSOR_START = datetime(2021, 1, 1)
# The tables cover four weeks. These timestamps (all midnight) mark the start of each week and the end of the period.
WEEK_1, WEEK_2, WEEK_3, WEEK_4, PERIOD_END = (
    datetime(2025, 3, day) for day in (1, 8, 15, 22, 29)
)


def committed_before(cutoff: datetime | None) -> str | None:
    """Return a SQL predicate for revisions committed before ``cutoff``, or ``None`` (no filter) without a cutoff."""
    return f"committed_at < TIMESTAMP_NTZ '{cutoff}'" if cutoff else None


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_snapshots(spark: SparkSession, data_dir: str) -> Snapshots:
    """Read the weekly snapshots of the accounts table."""
    return Snapshots(
        read_table(spark, data_dir, "account_snapshots"),
        ["account_id"],
        "snapshot_date",
    )


def read_directory(spark: SparkSession, data_dir: str) -> Directory:
    """Load the directory from its user and group exports."""
    users, groups = (
        read_table(spark, data_dir, name)
        for name in ("directory_users", "directory_groups")
    )
    return Directory.from_export(users, groups)


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read a topic's archived records."""
    return read_table(spark, data_dir, "topic_records").filter(col("topic") == topic)


def get_latest_schema(spark: SparkSession, data_dir: str, topic: str) -> str:
    """Return the text of the latest value schema registered for a topic."""
    return read_subject_versions(
        read_table(spark, data_dir, "schema_versions"), f"{topic}-value"
    )[-1].schema_text


def decode_scans(records: DataFrame, *fields: str) -> DataFrame:
    """Decode the given scan fields into additional columns, dropping records whose payload is not a JSON object."""
    schema = StructType.fromDDL(
        ", ".join(f"{name} {SCAN_FIELDS[name]}" for name in fields)
    )
    return (
        decode_json(records, schema)
        .filter(col(PAYLOAD_COLUMN).isNotNull())
        .select(*records.columns, f"{PAYLOAD_COLUMN}.*")
    )
