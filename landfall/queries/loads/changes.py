"""Change data capture, history and reconciliation queries over the weekly account snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from landfall.operators.reconciliation import reconcile
from landfall.queries.inputs import read_snapshots, read_table
from landfall.queries.lake import ScratchLake
from landfall.tables.changes import Replica

_ACCOUNT_KEY = ["account_id"]


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the inserts, updates and deletes between consecutive snapshots, readable from any version."""
    feed = ScratchLake(spark, data_dir, "account_changes").table(
        "feed", partition_by=["commit_version"]
    )
    feed.write(read_snapshots(spark, data_dir).change_feed())
    return feed.read()


def change_feed_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an accounts replica from the change feed alone, then redeliver the first version, which is a no-op."""
    feed = change_feed(spark, data_dir)
    replica = Replica(
        ScratchLake(spark, data_dir, "account_replica").table("replica"),
        _ACCOUNT_KEY,
        "accounts",
    )
    replica.catch_up(feed)
    replica.apply(feed, version=0)
    attributes = read_snapshots(spark, data_dir).attributes
    return replica.table.read().select(*_ACCOUNT_KEY, *attributes, "changed_on")


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 history: one row per account version, with its validity period."""
    history = ScratchLake(spark, data_dir, "account_history").table("history")
    history.write(read_snapshots(spark, data_dir).history())
    return history.read()


def snapshot_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each revision with the sender's tier, balance and active flag from the snapshot as of its update date."""
    revisions = read_table(spark, data_dir, "shipment_revisions")
    attributes = ["tier", "balance", "is_active"]
    enriched = read_snapshots(spark, data_dir).as_of(
        revisions, to_date("last_updated"), attributes, "account_found"
    )
    return enriched.select(
        "revision_id", "account_id", "snapshot_date", "account_found", *attributes
    )


def source_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the previous snapshot against the latest, and return the partitions that differ and need reloading."""
    snapshots = read_snapshots(spark, data_dir)
    source, target = (
        snapshots.extract(index).drop("snapshot_date") for index in (-1, -2)
    )
    return reconcile(source, target, _ACCOUNT_KEY, ["renewal_date", "region_code"])
