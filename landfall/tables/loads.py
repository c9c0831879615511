"""Commit markers for bronze table loads, and the SQL that reads a table as of a load."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any, Literal, NamedTuple

from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from landfall.functions.columns import quoted, sql_text

LOAD_COLUMN = "_load"
KIND_COLUMN = "_kind"
DELETED_COLUMN = "_deleted"

Kind = Literal["append", "overwrite", "replace", "upsert", "compaction", "fold"]
# These load kinds change only the physical layout, not the table's contents.
REWRITE_KINDS = ("compaction", "fold")


class WriteTransaction(NamedTuple):
    """An idempotency key for a writer's unit of work, such as a run or micro-batch. A table commits each only once."""

    writer: str
    number: int


class CommittedTransaction(NamedTuple):
    """A transaction number, with the version, row count and metrics (``notes``) of the load that committed it."""

    number: int
    version: int
    rows: int
    notes: dict[str, Any]


class PendingChanges(NamedTuple):
    """Merge-on-read state: loads from ``first_load`` on hold ``rows`` changes, by ``key``, to ``base_rows`` rows."""

    key: list[str]
    order: list[str]
    first_load: int
    rows: int
    base_rows: int


@dataclass(frozen=True)
class Load:
    """A load's commit metadata plus the full table state, so readers and writers never replay earlier markers."""

    version: int
    file_format: str
    partition_by: list[str]
    schema_json: str
    kind: Kind = "append"
    rows: int = 0
    notes: dict[str, Any] = field(default_factory=dict)
    written_at: str = ""
    staged_in: str = ""

    # The first version of this generation, the last version that changed data, and the last non-append version.
    generation: int = 0
    last_change: int = 0
    last_non_append: int = 0
    # The table's row count, or None if it cannot be known without a scan.
    table_rows: int | None = 0
    # The last ``CommittedTransaction`` of each writer.
    steps: dict[str, Sequence] = field(default_factory=dict)
    # SQL predicates on the load and partition columns that match this generation's superseded directories.
    hidden: list[str] = field(default_factory=list)
    changes: Sequence | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))

    @property
    def stored_schema(self) -> StructType:
        """The physical schema, including the internal columns stored in the files and directory names."""
        tombstone_fields = (
            [StructField(DELETED_COLUMN, BooleanType())] if self.changes else []
        )
        return StructType(
            [*self.schema, *tombstone_fields, StructField(LOAD_COLUMN, LongType())]
        )

    @property
    def pending(self) -> PendingChanges | None:
        return PendingChanges(*self.changes) if self.changes else None

    @property
    def is_live(self) -> str:
        """The SQL predicate that excludes superseded directories. Spark applies it through partition pruning."""
        return f"NOT {build_or_predicate(self.hidden)}" if self.hidden else "true"

    def select_sql(self, source: str) -> str:
        """Build the query that derives the table's rows from ``source``, a relation of the generation's stored rows."""
        rows_sql = f"(SELECT * FROM {source} WHERE {self.is_live})"
        if (pending := self.pending) and pending.rows:
            changes_sql = f"{rows_sql} WHERE {LOAD_COLUMN} >= {pending.first_load}"
            join_condition = " AND ".join(
                f"stored.{name} <=> changed.{name}" for name in map(quoted, pending.key)
            )
            changed_keys_join = f"(SELECT DISTINCT {_format_column_list(pending.key)} FROM {changes_sql}) AS changed ON {join_condition}"
            # With ordering columns, an existing row may be newer than the change, so it must be a candidate too.
            candidates_sql = (
                f"{rows_sql} AS stored LEFT SEMI JOIN {changed_keys_join}"
                if pending.order
                else changes_sql
            )
            latest_row_expr = f"max_by(struct(*), struct({_format_column_list([*pending.order, LOAD_COLUMN])}))"
            rows_sql = (
                f"(SELECT * FROM {rows_sql} AS stored LEFT ANTI JOIN {changed_keys_join} UNION ALL "
                f"SELECT winner.* FROM (SELECT {latest_row_expr} AS winner FROM {candidates_sql} GROUP BY {_format_column_list(pending.key)}))"
            )
        tombstone_filter = f" WHERE {DELETED_COLUMN} IS NOT TRUE" if pending else ""
        return f"SELECT {_format_column_list(self.schema.names)} FROM {rows_sql}{tombstone_filter}"


def build_or_predicate(predicates: Sequence[str]) -> str:
    """Build the logical OR of SQL predicates as an expression that stays flat however many there are."""
    return f"array_contains(array(false, {', '.join(predicates) or 'false'}), true)"


def build_partition_key_expr(partition_by: Sequence[str]) -> str:
    """Build a SQL expression for a row's partition key string. Empty strings become null, as in Spark's writer."""
    cast_exprs = (f"CAST({quoted(name)} AS STRING)" for name in partition_by)
    values_sql = ", ".join(f"IF({expr} = '', NULL, {expr})" for expr in cast_exprs)
    return f"to_json(array({values_sql}))" if partition_by else "''"


def build_partition_predicate(partition_by: Sequence[str], keys: Sequence[str]) -> str:
    """Build a SQL predicate matching the given partition keys, as produced by ``build_partition_key_expr``."""
    return (
        f"{build_partition_key_expr(partition_by)} IN ({', '.join(map(sql_text, sorted(keys)))})"
        if keys
        else "false"
    )


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))
