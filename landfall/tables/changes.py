"""Change data feed for bronze tables, plus aggregates and replicas maintained incrementally from a feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from landfall.functions.columns import alias_columns, quoted_cols
from landfall.operators.extracts import Snapshots
from landfall.operators.joins import semi_join
from landfall.tables.bronze import BronzeTable
from landfall.tables.loads import LOAD_COLUMN, REWRITE_KINDS, Load, WriteTransaction
from landfall.tables.merge import upsert

CHANGE_TYPE_COLUMN = "_change_type"
COMMIT_VERSION_COLUMN = "_commit_version"
COMMIT_TIMESTAMP_COLUMN = "_commit_timestamp"


def table_changes(
    table: BronzeTable, first: int = 0, last: int | None = None, key: Sequence[str] = ()
) -> DataFrame:
    """Return the rows changed in versions ``first`` through ``last``, with change type, version and UTC commit time.

    Appended rows are read directly from their load's files as inserts. A load that replaced rows is diffed against
    them by ``key``, producing inserts, deletes, and update preimages and postimages. Without a key, every replaced row
    is a delete and every written row is an insert. Compaction produces no changes.
    """
    versions = range(first, (table.current().version if last is None else last) + 1)
    history_df = table.history(versions)
    non_append_kinds = dict(
        history_df.filter(col("kind") != "append").select("version", "kind").collect()
    )

    appended_df = table.written_by(
        version for version in versions if version not in non_append_kinds
    )
    changes_df = appended_df.withColumns(
        {CHANGE_TYPE_COLUMN: lit("insert"), COMMIT_VERSION_COLUMN: col(LOAD_COLUMN)}
    ).drop(LOAD_COLUMN)
    for version, kind in non_append_kinds.items():
        if kind not in REWRITE_KINDS:
            changes_df = changes_df.unionByName(
                _diff_load(table, table.load(version), key)
            )

    commit_times_df = history_df.select(
        col("version").alias(COMMIT_VERSION_COLUMN),
        col("written_at").alias(COMMIT_TIMESTAMP_COLUMN),
    )
    return changes_df.join(commit_times_df, COMMIT_VERSION_COLUMN).select(
        *quoted_cols(changes_df.columns), COMMIT_TIMESTAMP_COLUMN
    )


def update_totals(
    totals: BronzeTable, source: BronzeTable, group_by: Sequence[str], **sums: Column
) -> None:
    """Apply new source commits to a totals table of net ``inserts``, the named sums, and ``last_read_inserts``.

    The last processed source version is committed atomically with the totals, so no commit is counted twice.
    """
    txn = WriteTransaction(source.location.path, source.current().version)
    if totals.has_applied(txn):
        return
    last_txn = totals.last_step(txn.writer)
    changes_df = table_changes(
        source, last_txn.number + 1 if last_txn else 0, txn.number
    )

    sign = when(col(CHANGE_TYPE_COLUMN) == "insert", 1).otherwise(-1)
    signed_sums = {name: sign * coalesce(value, lit(0)) for name, value in sums.items()}
    metrics = {"inserts": sign, **signed_sums, "last_read_inserts": sign}
    metrics_df = changes_df.select(*group_by, *alias_columns(metrics))
    if last_txn:
        metrics_df = metrics_df.unionByName(
            totals.read().withColumn("last_read_inserts", lit(0))
        )
    totals.write(
        metrics_df.groupBy(*group_by).agg(
            *(F.sum(name).alias(name) for name in metrics)
        ),
        "overwrite",
        step=txn,
    )


def _diff_load(table: BronzeTable, load: Load, key: Sequence[str]) -> DataFrame:
    """Compute a non-append load's changes by comparing the affected rows before and after it."""
    after_df = table.written_by([load.version])
    before_df = table.read(load.version - 1) if load.version else after_df.limit(0)
    if load.kind == "replace":
        before_df = table.stored_rows(table.load(load.version - 1)).filter(
            load.hidden[-1]
        )
    elif load.kind == "upsert":
        before_df, after_df = (
            semi_join(df, after_df, load.pending.key)
            for df in (before_df, table.read(load.version))
        )
    before_df, after_df = (
        df.to(table.current().schema) for df in (before_df, after_df)
    )
    if key:
        snapshots_df = before_df.withColumn("_side", lit(0)).union(
            after_df.withColumn("_side", lit(1))
        )
        feed_df = (
            Snapshots(snapshots_df, key, "_side", versions=[0, 1])
            .change_feed()
            .filter(col("commit_version") == 1)
        )
        changes_df = feed_df.drop("commit_version", "commit_date").withColumnRenamed(
            "change_type", CHANGE_TYPE_COLUMN
        )
    else:
        changes_df = before_df.withColumn(CHANGE_TYPE_COLUMN, lit("delete")).union(
            after_df.withColumn(CHANGE_TYPE_COLUMN, lit("insert"))
        )
    return changes_df.withColumn(COMMIT_VERSION_COLUMN, lit(load.version).cast("long"))


class Replica:
    """A table replicated from ``Extracts.change_feed``. Its ``changed_on`` column holds each row's last change date.

    The last applied version is committed atomically with its rows, so no version is applied twice or partially.
    """

    def __init__(self, table: BronzeTable, key: Sequence[str], feed_name: str):
        self.table = table
        self.key = list(key)
        self.feed_name = feed_name

    def apply(self, feed_df: DataFrame, version: int) -> bool:
        """Merge one feed version. Returns ``False`` without writing if this or a later version was already applied."""
        changes_df = feed_df.filter(
            (col("commit_version") == version)
            & (col("change_type") != "update_preimage")
        )
        load = upsert(
            self.table,
            changes_df.drop("commit_version").withColumnRenamed(
                "commit_date", "changed_on"
            ),
            self.key,
            deleted=col("change_type") == "delete",
            drop=["change_type"],
            step=WriteTransaction(self.feed_name, version),
        )
        return load is not None

    def catch_up(self, feed_df: DataFrame) -> list[int]:
        """Apply all feed versions after the last applied one, in order, and return their version numbers."""
        last_txn = self.table.last_step(self.feed_name)
        start_version = last_txn.number + 1 if last_txn else 0
        latest_version = (
            feed_df.filter(col("commit_version") >= start_version)
            .agg(F.max("commit_version"))
            .first()[0]
        )
        pending_versions = (
            []
            if latest_version is None
            else list(range(start_version, latest_version + 1))
        )
        for version in pending_versions:
            self.apply(feed_df, version)
        return pending_versions
