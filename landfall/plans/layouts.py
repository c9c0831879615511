"""Compatibility layer for job files written for standalone loader scripts.

These files have no ``kind`` and use one of three layouts, each identified by a single section. The mappings below
translate their keys to those of ``plans.spec``; ``None`` marks a key that is either a control flag or unused.
"""

from collections.abc import Mapping
from typing import Any, NamedTuple

from landfall.errors import InvalidJobError

_CONNECTION_KEYS = {
    "database.user": "source.jdbc.user",
    "database.password": "source.jdbc.password",
    "database.driver": "source.jdbc.driver",
}
_CURSOR_LAYOUT = {
    "database.url": "source.jdbc.url",
    **_CONNECTION_KEYS,
    "database.dbtable": "source.table",
    "database.query": "source.query",
    "database.query_text": "source.query",
    "database.query_file": "source.query_file",
    "database.incremental_load": None,
    "database.last_updated_column": "cursor.column",
    "database.last_run_time": "cursor.start",
    "delta.bronze_path": "target.path",
    "delta.file_format": "target.format",
    "delta.load_type": "target.mode",
    "delta.use_partitioning": None,
    "delta.partition_columns": "target.partition_by",
    "delta.enable_schema_evolution": "target.evolve_schema",
    "unity_catalog.enable": "target.catalog.enabled",
    "unity_catalog.database": "target.catalog.database",
    "unity_catalog.table_name": "target.catalog.table",
}
_TABLE_LAYOUT = {
    "database.type": None,
    "database.jdbc_url": "source.jdbc.url",
    **_CONNECTION_KEYS,
    "database.files": "source.files",
    "database.table": "source.table",
    "table.name": "source.table",
    "table.unity_catalog_table": "target.catalog.table",
    "table.delta_path": "target.path",
    "table.load_type": None,
    "table.overwrite": None,
    # Despite its name, this key is a duration in hours.
    "table.retain_versions": "retention.hours",
    "table.create_table": "target.catalog.enabled",
    "table.file_format": "target.format",
    "table.partition_by": "target.partition_by",
    "table.run_column": "target.run_column",
    "table.tags": "target.catalog.tags",
    "query.use_query": None,
    "query.query_text": "source.query",
    "query.query_file": "source.query_file",
    "incremental.column": "cursor.column",
    "incremental.start": "cursor.start",
    "incremental.last_value_table": "cursor.state.table",
    "incremental.last_value_column": "cursor.state.column",
}
_STREAM_LAYOUT = {
    "kafka.bootstrap_servers": "source.kafka.bootstrap_servers",
    "kafka.topic": "source.topics",
    "kafka.starting_offsets": "source.start",
    "schema.use_schema_registry": None,
    "schema.schema_registry_url": "payload.registry_url",
    "schema.schema_registry_subject": "payload.subject",
    "schema.schema_fallback_python_file": "payload.schema_file",
    "streaming.output_path": "target.path",
    "streaming.checkpoint_location": "stream.checkpoint",
    "streaming.trigger_processing_time": "stream.trigger",
    "streaming.table_name": "target.catalog.table",
    "streaming.database_name": "target.catalog.database",
    "streaming.enable_cdf": "target.catalog.change_feed",
    "streaming.tags": "target.catalog.tags",
    "streaming.file_format": "target.format",
}
_LAYOUTS = {"delta": _CURSOR_LAYOUT, "table": _TABLE_LAYOUT, "kafka": _STREAM_LAYOUT}


def normalize_layout(settings: Mapping[str, Any]) -> Mapping[str, Any]:
    """Convert settings from a loader script layout to the standard one. Other settings are returned unchanged."""
    layout = next(
        (key_map for section, key_map in _LAYOUTS.items() if section in settings), None
    )
    if "kind" in settings or layout is None:
        return settings
    if not all(isinstance(section, dict) for section in settings.values()):
        raise InvalidJobError("kind: missing key")
    flattened = {
        f"{name}.{key}": value
        for name, section in settings.items()
        for key, value in section.items()
    }
    if unknown_keys := [key for key in flattened if key not in layout]:
        raise InvalidJobError("; ".join(f"{key}: unknown key" for key in unknown_keys))

    flags = (
        _resolve_stream_flags(flattened)
        if layout is _STREAM_LAYOUT
        else _resolve_batch_flags(flattened)
    )
    renamed = {
        layout[key]: value
        for key, value in flattened.items()
        if layout[key] and value not in (None, "")
    }
    disabled_prefixes = tuple(
        prefix for prefix, enabled in flags.groups.items() if not enabled
    )
    merged = {"target.format": "delta", **flags.implied, **renamed}
    return _unflatten(
        {
            path: value
            for path, value in merged.items()
            if not path.startswith(disabled_prefixes)
        }
    )


class _LayoutFlags(NamedTuple):
    """The settings implied by a file's flags, and whether each key prefix is enabled."""

    implied: dict[str, str]
    groups: dict[str, bool]


def _resolve_batch_flags(settings: Mapping[str, Any]) -> _LayoutFlags:
    is_incremental = (
        settings.get("database.incremental_load")
        or settings.get("table.load_type") == "incremental"
    )
    has_sql = any(
        settings.get(f"database.{key}") for key in ("query", "query_text", "query_file")
    )
    use_query = settings.get("query.use_query", has_sql)
    return _LayoutFlags(
        implied={
            "kind": "incremental" if is_incremental else "snapshot",
            "target.mode": "overwrite" if settings.get("table.overwrite") else "append",
            "target.stamp": (
                "database"
                if "database.jdbc_url" in settings and not use_query
                else "none"
            ),
        },
        groups={
            "cursor.": is_incremental,
            "source.table": not use_query,
            "source.query": use_query,
            "target.partition_by": settings.get("delta.use_partitioning", True),
            "target.catalog.": settings.get(
                "table.create_table", settings.get("unity_catalog.enable", True)
            ),
        },
    )


def _resolve_stream_flags(settings: Mapping[str, Any]) -> _LayoutFlags:
    registry = bool(settings.get("schema.use_schema_registry"))
    return _LayoutFlags(
        implied={
            "kind": "stream",
            "payload.format": "framed_avro" if registry else "json",
        },
        groups={
            "payload.schema_file": not registry,
            "payload.registry_url": registry,
            "payload.subject": registry,
        },
    )


def _unflatten(flattened: Mapping[str, Any]) -> dict[str, Any]:
    nested: dict[str, Any] = {}
    for path, value in flattened.items():
        *sections, key = path.split(".")
        node = nested
        for section in sections:
            node = node.setdefault(section, {})
        node[key] = value
    return nested
