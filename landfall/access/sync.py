"""Directory tables and the additive sync that populates them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, concat, count, lit, sha2

from landfall.access.directory import (
    Directory,
    get_member_permissions,
    plan_sync_changes,
)
from landfall.access.scim import build_change_requests, build_removal_requests
from landfall.operators.joins import skew_join, semi_join, anti_join
from landfall.sources.access_lists import read_access_files, read_desired_users
from landfall.tables.bronze import BronzeTable
from landfall.tables.merge import insert_absent, upsert
from landfall.workspace import materialize, materialize_with_metrics, staged

_MEMBERSHIP_KEY = ["group_id", "member_id"]


class DirectoryStore:
    """The synced directory tables under one path: ``users``, ``groups``, ``memberships`` and ``permissions``.

    Rows created by a sync are flagged ``added``. The ``outbox`` holds SCIM requests for entries missing from the latest
    export, and ``removals`` holds those for offboarded users. Requests are only stored here; a connector sends them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.users = BronzeTable(spark, f"{path}/users")
        self.groups = BronzeTable(spark, f"{path}/groups")
        self.memberships = BronzeTable(spark, f"{path}/memberships")
        self.permissions = BronzeTable(spark, f"{path}/permissions")
        self.outbox = BronzeTable(
            spark, f"{path}/outbox", partition_by=["phase"], rebalance=False
        )
        self.removals = BronzeTable(spark, f"{path}/removals")

    def read(self) -> Directory:
        """Read the current state of the synced directory."""
        return Directory(self.users.read(), self.groups.read(), self.memberships.read())

    def plan(self, desired_df: DataFrame, export: Directory) -> None:
        """Perform a dry run that writes only the outbox."""
        self.outbox.write(
            build_change_requests(plan_sync_changes(desired_df, export)), "overwrite"
        )

    def sync(self, desired_df: DataFrame, export: Directory) -> None:
        """Ingest a directory export and add the desired users, groups and memberships missing from it.

        New users and groups get a hash of their name as a placeholder ID until an export supplies the real one. Only
        missing rows are inserted, so the sync is idempotent: rerunning completes an interrupted sync, and a second full
        run adds nothing.
        """
        self._adopt_real_ids(export)
        with staged(plan_sync_changes(desired_df, export)) as (changes, _):
            self.outbox.write(build_change_requests(changes), "overwrite")
            user_id = coalesce("user_id", _placeholder_id("user", "email"))
            group_id = coalesce("group_id", _placeholder_id("group", "group_name"))

            def select_added(action: str, *columns: Column | str) -> DataFrame:
                return changes.filter(col("action") == action).select(
                    *columns, lit(True)
                )

            users = _mark_preexisting(export.users, "user_id", "user_name")
            insert_absent(
                self.users,
                users.union(select_added("create_user", user_id, "email")),
                ["user_id"],
            )

            groups = _mark_preexisting(export.groups, "group_id", "group_name")
            insert_absent(
                self.groups,
                groups.union(select_added("create_group", group_id, "group_name")),
                ["group_id"],
            )

            memberships = _mark_preexisting(export.memberships, *_MEMBERSHIP_KEY)
            insert_absent(
                self.memberships,
                memberships.union(select_added("add_member", group_id, user_id)),
                _MEMBERSHIP_KEY,
            )

    def remove_members(self, offboarded_df: DataFrame, export: Directory) -> DataFrame:
        """Remove each ``user_id`` from all groups. Groups that become empty are kept.

        Returns the ``removed`` and ``remaining`` member counts for each affected ``group_id``.
        """
        ids = offboarded_df.select(col("user_id").alias("member_id"))
        self.removals.write(
            build_removal_requests(semi_join(export.memberships, ids, ["member_id"])),
            "overwrite",
        )
        removed_df, metrics = materialize_with_metrics(
            semi_join(self.memberships.read(), ids, ["member_id"]), members=count("*")
        )
        if metrics["members"]:
            upsert(self.memberships, removed_df, _MEMBERSHIP_KEY, deleted=lit(True))
        remaining_df = (
            self.memberships.read()
            .groupBy("group_id")
            .agg(count("*").alias("remaining"))
        )
        return (
            removed_df.groupBy("group_id")
            .agg(count("*").alias("removed"))
            .join(remaining_df, "group_id", "left")
            .fillna(0)
        )

    def _adopt_real_ids(self, export: Directory) -> None:
        """Remap memberships to the real IDs found in the export, then delete the resolved placeholders."""
        if not self.users.exists():
            return
        real_ids = export.user_ids().select(_placeholder_id("user", "email"), "user_id")
        real_ids = real_ids.union(
            export.group_ids().select(
                _placeholder_id("group", "group_name"), "group_id"
            )
        )
        tables = [table for table in (self.users, self.groups) if table.exists()]
        stored_df = reduce(DataFrame.union, map(BronzeTable.read, tables))
        added_df = stored_df.toDF("placeholder", "name", "added").filter("added")
        id_mapping = materialize(
            semi_join(
                real_ids.toDF("placeholder", "real_id"), added_df, ["placeholder"]
            )
        )
        if id_mapping.isEmpty():
            return
        if self.memberships.exists():
            remapped_df = self.memberships.read()
            for column in _MEMBERSHIP_KEY:
                remapped_df = skew_join(
                    remapped_df, id_mapping.toDF(column, "real_id"), [column], "left"
                )
                remapped_df = remapped_df.withColumn(
                    column, coalesce("real_id", column)
                ).drop("real_id")
            self.memberships.write(
                remapped_df.groupBy(_MEMBERSHIP_KEY).agg(
                    bool_or("added").alias("added")
                ),
                "overwrite",
            )
        for table in tables:
            df = table.read()
            table.write(
                anti_join(
                    df, id_mapping.toDF(df.columns[0], "real_id"), df.columns[:1]
                ),
                "overwrite",
            )


def sync_directory(
    spark: SparkSession, access_list: str, export: Directory, store_path: str
) -> DirectoryStore:
    """Sync the store at ``store_path`` with an access list read from YAML files or a Parquet table."""
    store = DirectoryStore(spark, store_path)
    store.sync(read_desired_users(spark, access_list), export)
    return store


def apply_access_files(
    spark: SparkSession, location: str, export: Directory, store_path: str
) -> DirectoryStore:
    """Sync the ``users`` in YAML access files, then store the permissions that their ``groups`` grant to members.

    All files are read first, so nothing changes if any of them is unreadable.
    """
    desired_df, group_permissions = read_access_files(spark, location)
    store = DirectoryStore(spark, store_path)
    store.sync(desired_df, export)
    store.permissions.write(
        get_member_permissions(desired_df, group_permissions, store.read()), "overwrite"
    )
    return store


def _placeholder_id(kind: str, name_column: str) -> Column:
    return concat(lit(f"{kind}-"), sha2(name_column, 256))


def _mark_preexisting(export_df: DataFrame, *columns: str) -> DataFrame:
    return export_df.select(*columns, lit(False).alias("added"))
