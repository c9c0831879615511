"""Readers for manually maintained access lists, stored as tables or YAML files."""

from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
import yaml
from pydantic import BaseModel, ConfigDict, TypeAdapter, ValidationError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from landfall.errors import SourceError
from landfall.frames import small_frame
from landfall.sources.files import FileTable
from landfall.storage import Location, escape_glob
from landfall.workspace import materialize_with_metrics, ship_library

DESIRED_USERS_SCHEMA = "email string, group_names array<string>"
GROUP_PERMISSIONS_SCHEMA = "group_name string, permissions array<string>"
OBJECT_GRANTS_SCHEMA = "object_name string, permissions array<struct<user_name string, group_name string, permission string>>"
_ENTRY_SCHEMA = pa.schema(
    {"section": pa.string(), "name": pa.string(), "items": pa.list_(pa.string())}
)


class _Entry(BaseModel):
    model_config = ConfigDict(extra="forbid", coerce_numbers_to_str=True)


class _User(_Entry):
    email: str | None = None
    groups: list[str | None] | None = None


class _Group(_Entry):
    name: str | None = None
    permissions: list[str | None] | None = None


class _AccessList(_Entry):
    users: list[_User] | None = None
    groups: list[_Group] | None = None


class _Grant(_Entry):
    user: str | None = None
    group: str | None = None
    permission: str | None = None


class _Object(_Entry):
    object: str | None = None
    permissions: list[_Grant] | None = None


class AccessConfig(NamedTuple):
    """The two access file sections, with schemas ``DESIRED_USERS_SCHEMA`` and ``GROUP_PERMISSIONS_SCHEMA``."""

    wanted_users: DataFrame
    group_permissions: DataFrame


def read_access_files(spark: SparkSession, path: str) -> AccessConfig:
    """Read a YAML file, or a folder of them, with ``users: [{email, groups}]`` and ``groups: [{name, permissions}]``.

    Files are parsed in parallel, each by a single task. A file may contain multiple documents and either section.
    """
    location = Location(spark, path)
    if not location.exists():
        raise SourceError(f"there is no access list at {path}")
    ship_library(spark)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(location.path))
    )
    parsed = files.select("path", "content").mapInArrow(
        _parse_access_files, from_arrow_schema(_ENTRY_SCHEMA)
    )
    section = col("section")
    entries, metrics = materialize_with_metrics(
        parsed, fault=F.min(when(section == "fault", col("name")))
    )
    if metrics["fault"]:
        raise SourceError(metrics["fault"])
    users, groups = (
        entries.where(section == name).drop("section") for name in ("users", "groups")
    )
    return AccessConfig(
        users.toDF("email", "group_names"), groups.toDF("group_name", "permissions")
    )


def read_desired_users(spark: SparkSession, path: str) -> DataFrame:
    """Read the desired group memberships from a Parquet table or the ``users`` section of a YAML access file."""
    return (
        read_access_files(spark, path).wanted_users
        if _is_yaml(path)
        else _read_table(spark, path, DESIRED_USERS_SCHEMA)
    )


def read_object_grants(spark: SparkSession, path: str) -> DataFrame:
    """Read object grants from Parquet, or from YAML as ``[{object, permissions: [{user or group, permission}]}]``."""
    if not _is_yaml(path):
        return _read_table(spark, path, OBJECT_GRANTS_SCHEMA)
    entries = [
        (
            entry.object,
            [
                (grant.user, grant.group, grant.permission)
                for grant in entry.permissions or []
            ],
        )
        for entry in _read_yaml(spark, path, list[_Object])
    ]
    return small_frame(spark, entries, OBJECT_GRANTS_SCHEMA)


def _parse_access_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        entries = []
        try:
            for document in filter(None, yaml.safe_load_all(file["content"])):
                access_list = _AccessList.model_validate(document)
                entries += (
                    ("users", user.email, user.groups)
                    for user in access_list.users or ()
                )
                entries += (
                    ("groups", group.name, group.permissions)
                    for group in access_list.groups or ()
                )
        except (yaml.YAMLError, ValidationError) as error:
            entries = [
                ("fault", f"{file['path']} is not a valid access list: {error}", None)
            ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(entries, pa.struct(_ENTRY_SCHEMA))
        )


def _is_yaml(path: str) -> bool:
    return path.endswith((".yaml", ".yml"))


def _read_table(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    df = FileTable(path=path).read(spark)
    if missing_columns := [
        name for name in StructType.fromDDL(schema_ddl).names if name not in df.columns
    ]:
        raise SourceError(f"{path} lacks column {', '.join(missing_columns)}")
    return df


def _read_yaml(spark: SparkSession, path: str, expected_type: Any) -> Any:
    file = Location(spark, path)
    if not file.exists():
        raise SourceError(f"there is no access list at {path}")
    try:
        return TypeAdapter(expected_type).validate_python(
            yaml.safe_load(file.read_text())
        )
    except (yaml.YAMLError, ValidationError, UnicodeDecodeError) as error:
        raise SourceError(
            f"{path} is empty or not a valid access list: {error}"
        ) from error
