"""Changing stored rows at a cost that follows the change, not the table.

An upsert only appends its changes, and readers apply them with a join. Once they amount to ``FOLD_SHARE`` of the
table, it is written anew with them folded in, so that a change costs a constant number of written rows on average.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit
from pyspark.sql.types import IntegralType

from landfall.errors import SchemaMismatchError
from landfall.functions.columns import quoted_cols, is_true, quoted_col
from landfall.operators.joins import semi_join, anti_join
from landfall.tables.bronze import BronzeTable
from landfall.tables.listing import live_files
from landfall.tables.loads import (
    DELETED_COLUMN,
    Load,
    PendingChanges,
    WriteTransaction,
    build_partition_predicate,
    build_partition_key_expr,
)
from landfall.workspace import staged

MAX_PENDING_CHANGE_RATIO = 0.5


def upsert(
    table: BronzeTable,
    changes: DataFrame,
    key: Sequence[str],
    *,
    deleted: Column | None = None,
    order: Sequence[str] = (),
    drop: Sequence[str] = (),
    step: WriteTransaction | None = None,
    measures: Mapping[str, Column] | None = None,
) -> Load | None:
    """Apply at most one change per key: remove the row where ``deleted`` is true, else insert or replace it whole.

    With ``order``, a change loses to a stored row that is greater in those columns. Columns named in ``drop`` only
    describe the change and are not stored. No stored row is read. Returns ``None`` if the table has taken the step.
    """
    if table.has_applied(step):
        return None
    key, order = list(key), list(order)
    if (
        (latest := table.latest())
        and latest.pending
        and (latest.pending.key, latest.pending.order) != (key, order)
    ):
        table.fold()
    flagged = changes.withColumn(
        DELETED_COLUMN, lit(False) if deleted is None else is_true(deleted)
    )
    load = table.stage(flagged.drop(*drop), measures)

    if load.pending:
        pending = load.pending._replace(rows=load.pending.rows + load.rows)
    elif load.table_rows == 0:
        pending = PendingChanges(key, order, load.version + 1, 0, load.rows)
    else:
        pending = PendingChanges(key, order, load.version, load.rows, table.count())
    load = table.publish(replace(load, changes=pending), "upsert", step=step)
    if pending.rows > MAX_PENDING_CHANGE_RATIO * pending.base_rows:
        table.fold()
    return load


def upsert_aggregates(
    table: BronzeTable,
    rows: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    *,
    step: WriteTransaction | None = None,
) -> Load | None:
    """Add rows to a table of one row per key. ``combine`` reduces any rows to that form, as a sum does."""
    if table.has_applied(step) or not table.exists():
        return upsert(table, combine(rows), key, step=step)
    with staged(combine(rows)) as (incoming, _):
        stored = semi_join(
            _read_candidate_partitions(table, incoming, key), incoming, key, unique=True
        )
        return upsert(table, combine(stored.unionByName(incoming)), key, step=step)


def insert_absent(
    table: BronzeTable,
    rows: DataFrame,
    key: Sequence[str],
    *,
    step: WriteTransaction | None = None,
    measures: Mapping[str, Column] | None = None,
) -> Load | None:
    """Of rows with one per key, append those whose key the table lacks."""
    if table.has_applied(step) or not table.exists():
        return table.write(rows, step=step, measures=measures)
    leading = quoted_col(key[0])
    is_numbered = isinstance(rows.select(leading).schema[0].dataType, IntegralType)
    extremes = {"least": F.min(leading)} if is_numbered else {}
    with staged(rows, **extremes) as (incoming, figures):
        stored = _read_candidate_partitions(table, incoming, key)
        if figures.get("least") is not None:
            # New rows tend to have high ids, so the files' statistics rule out most of the table.
            stored = stored.filter((leading >= figures["least"]) | leading.isNull())
        # Two joins instead of one, so that a small increment is what moves and the table's keys are not shuffled.
        present = semi_join(stored.select(quoted_cols(key)), incoming, key, unique=True)
        return table.write(
            anti_join(incoming, present, key), step=step, measures=measures
        )


def replace_partitions(
    table: BronzeTable,
    rows: DataFrame,
    where: Column,
    *,
    step: WriteTransaction | None = None,
) -> Load | None:
    """Replace the partitions that satisfy ``where``, a condition on partition columns, with ``rows``.

    Such a partition ends empty if ``rows`` has nothing for it. Rows that belong elsewhere make the load fail.
    """
    if table.has_applied(step):
        return None
    table.fold()
    replaced = build_affected_partitions_predicate(
        table, live_files(table).filter(where)
    )
    load = table.stage(rows, {"strays": count_if(~is_true(where))})
    if load.notes["strays"]:
        raise SchemaMismatchError(
            f"{load.notes['strays']} rows lie outside the partitions to replace"
        )
    return table.publish(replace(load, notes={}), "replace", hides=replaced, step=step)


def build_affected_partitions_predicate(table: BronzeTable, rows: DataFrame) -> str:
    """The SQL condition for the table's partitions that rows fall into. One text per partition is collected."""
    partition_by = table.current().partition_by
    keys = rows.selectExpr(build_partition_key_expr(partition_by)).distinct().collect()
    return build_partition_predicate(partition_by, [key for (key,) in keys])


def _read_candidate_partitions(
    table: BronzeTable, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """The table, or only the partitions of ``rows`` if the key decides the partition."""
    partition_by = table.current().partition_by
    is_fixed = partition_by and set(partition_by) <= set(key)
    return (
        table.read().filter(build_affected_partitions_predicate(table, rows))
        if is_fixed
        else table.read()
    )
