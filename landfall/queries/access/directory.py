"""Queries that sync the directory to the desired state and audit its contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from landfall.access import directory, hygiene
from landfall.access.sync import DirectoryStore, sync_directory
from landfall.functions.columns import is_true
from landfall.operators.joins import skew_join
from landfall.queries.inputs import read_directory, read_table, table_path
from landfall.queries.lake import ScratchLake


def directory_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync and return all memberships with names and an ``added`` flag. Generated IDs are returned as null."""
    users, groups, memberships = _run_sync(spark, data_dir).read()
    users = users.withColumnsRenamed({"user_id": "member_id", "added": "is_new_user"})
    groups = groups.withColumnRenamed("added", "is_new_group")
    return skew_join(
        skew_join(memberships, groups, ["group_id"]), users, ["member_id"], "left"
    ).select(
        when(~is_true("is_new_group"), col("group_id")).alias("group_id"),
        "group_name",
        when(~is_true("is_new_user"), col("member_id")).alias("member_id"),
        "user_name",
        "added",
    )


def merge_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync and return the stored memberships by ID, both existing and newly added."""
    return _run_sync(spark, data_dir).memberships.read()


def directory_change_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sync and return the outbox of SCIM requests that would create users and groups and add members."""
    store = DirectoryStore(spark, ScratchLake(spark, data_dir, "directory").path)
    store.plan(*_read_desired_and_actual(spark, data_dir))
    return store.outbox.read().drop("phase")


def explode_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the desired users into distinct (email, group name) pairs."""
    return directory.get_desired_memberships(
        read_table(spark, data_dir, "wanted_users")
    )


def resolve_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each desired email to its matching directory user, if any."""
    return directory.resolve_users(*_read_desired_and_actual(spark, data_dir))


def resolve_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each desired group name to its matching directory group, if any."""
    return directory.resolve_groups(*_read_desired_and_actual(spark, data_dir))


def resolve_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all desired users and groups, showing which exist, are ambiguous or would be created by a sync."""
    users = resolve_users(spark, data_dir).select(lit("user").alias("kind"), "*")
    return users.union(resolve_groups(spark, data_dir).select(lit("group"), "*"))


def membership_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the desired memberships that already exist in the directory."""
    return directory.find_existing_memberships(
        *_read_desired_and_actual(spark, data_dir)
    )


def memberships_to_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the desired memberships that are missing from the directory."""
    return directory.find_missing_memberships(
        *_read_desired_and_actual(spark, data_dir)
    )


def membership_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare desired and actual memberships, including unlisted ones that an add-only sync never removes."""
    return directory.detect_membership_drift(*_read_desired_and_actual(spark, data_dir))


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the permissions that each desired user inherits from their groups."""
    desired_users = read_table(spark, data_dir, "wanted_users")
    return directory.get_effective_permissions(
        desired_users, read_table(spark, data_dir, "group_permissions")
    )


def nested_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users in each group, expanding nested groups to any depth."""
    return hygiene.expand_nested_members(read_directory(spark, data_dir))


def group_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups in membership cycles, which silently give every group in the cycle the same members."""
    return hygiene.find_group_cycles(read_directory(spark, data_dir)).withColumnRenamed(
        "group_name", "display_name"
    )


def duplicate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate accounts that exact-match lookups miss, by linking them on shared email addresses."""
    return hygiene.find_duplicate_accounts(
        read_table(spark, data_dir, "directory_users")
    )


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates: pairs of groups whose member sets have a Jaccard similarity of at least 0.8."""
    return hygiene.find_similar_groups(read_table(spark, data_dir, "directory_groups"))


def _read_desired_and_actual(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, directory.Directory]:
    return read_table(spark, data_dir, "wanted_users"), read_directory(spark, data_dir)


def _run_sync(spark: SparkSession, data_dir: str) -> DirectoryStore:
    store_path = ScratchLake(spark, data_dir, "directory").path
    return sync_directory(
        spark,
        table_path(data_dir, "wanted_users"),
        read_directory(spark, data_dir),
        store_path,
    )
