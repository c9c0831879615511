"""Load payload schemas from a schema registry and parse Spark schemas from text."""

import json
from typing import Any
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from landfall.errors import SourceError
from landfall.functions.avro_payloads import SchemaVersion

_TIMEOUT_SECONDS = 30


def read_subject_versions(registry_df: DataFrame, subject: str) -> list[SchemaVersion]:
    """Read a subject's schemas, oldest first, from a table with ``subject`` and the ``SchemaVersion`` fields."""
    rows = (
        registry_df.filter(col("subject") == subject)
        .select(*SchemaVersion._fields)
        .collect()
    )
    if not rows:
        raise SourceError(f"the registry has no schema for subject {subject}")
    return sorted(
        (SchemaVersion(*row) for row in rows), key=lambda version: version.version_no
    )


def fetch_subject_versions(url: str, subject: str) -> list[SchemaVersion]:
    """Fetch a subject's schemas, oldest first, from the schema registry REST API."""
    subject_url = f"{url.rstrip('/')}/subjects/{quote(subject, safe='')}"

    def fetch_json(path: str) -> Any:
        try:
            with urlopen(f"{subject_url}/{path}", timeout=_TIMEOUT_SECONDS) as response:
                return json.load(response)
        except (OSError, ValueError) as error:
            raise SourceError(
                f"the registry gave no schema for subject {subject}: {error}"
            ) from error

    entries = (
        fetch_json(f"versions/{version}") for version in sorted(fetch_json("versions"))
    )
    return [
        SchemaVersion(f"{entry['id']:08x}", entry["version"], entry["schema"])
        for entry in entries
    ]


def parse_schema(text: str) -> StructType:
    """Parse a Spark schema from DDL (``id BIGINT, name STRING``) or ``StructType.json()`` output."""
    return (
        StructType.fromJson(json.loads(text))
        if text.lstrip().startswith("{")
        else StructType.fromDDL(text)
    )
