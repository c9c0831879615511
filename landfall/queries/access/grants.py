"""Queries that publish grants as ACL documents and report effective access."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from landfall.access import acl, reach
from landfall.access.offboarding import offboard
from landfall.access.publishing import AclStore, publish_acls
from landfall.access.roles import mine_roles
from landfall.access.sync import DirectoryStore
from landfall.functions.times import time_literal
from landfall.operators.joins import skew_join
from landfall.queries.inputs import WEEK_3, read_directory, read_table, table_path
from landfall.queries.lake import ScratchLake


def acl_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the ACL documents: one JSON list of grants per object."""
    store = publish_acls(
        spark,
        table_path(data_dir, "object_grants"),
        ScratchLake(spark, data_dir, "acls").path,
    )
    return store.documents().drop("published_at")


def acl_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the grants as of mid-period, then republish the full list and return the action taken per document."""
    entries = _read_object_grants(spark, data_dir)
    store = AclStore(spark, ScratchLake(spark, data_dir, "acls").path)
    store.publish(
        entries.filter(
            col("listed_at").isNull() | (col("listed_at") < time_literal(WEEK_3))
        )
    )
    return store.publish(entries)


def explode_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the grant list into one row per grant, skipping grants with no principal."""
    return acl.explode_grants(_read_object_grants(spark, data_dir))


def permission_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw permission value with its normalized permission level and grant count."""
    counts = (
        explode_grants(spark, data_dir)
        .groupBy("permission")
        .agg(count("*").alias("grants"))
    )
    return counts.select(
        "permission",
        acl.permission_level(col("permission")).alias("permission_level"),
        "grants",
    )


def ordered_access_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's distinct grants with their ``position`` in its ACL document."""
    grants = acl.build_access_lists(_read_object_grants(spark, data_dir))
    return grants.select(
        "object_name", "position", "kind", "principal", "permission_level"
    )


def unpublished_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ACL documents without publishing them."""
    return acl.build_acl_documents(_read_object_grants(spark, data_dir))


def grant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grants that publishing skips or interprets unexpectedly, or whose principal is unknown or inactive."""
    return reach.audit_grants(
        _read_object_grants(spark, data_dir), read_directory(spark, data_dir)
    )


def effective_object_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's effective permissions per object, from direct and group grants."""
    return reach.get_object_access(
        _read_object_grants(spark, data_dir), read_directory(spark, data_dir)
    )


def access_gained_by_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the object access each user would gain from a sync, so it can be approved beforehand."""
    desired = read_table(spark, data_dir, "wanted_users")
    return reach.preview_new_access(
        desired, _read_object_grants(spark, data_dir), read_directory(spark, data_dir)
    )


def nested_object_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects each user can access, in total and only via nested groups, where access is easily missed."""
    return reach.summarize_nested_access(
        _read_object_grants(spark, data_dir), read_directory(spark, data_dir)
    )


def role_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct user grants that roles could replace, with each role's size and savings."""
    roles, replaceable_grants = mine_roles(
        _read_object_grants(spark, data_dir), read_directory(spark, data_dir)
    )
    return skew_join(replaceable_grants, roles, ["role_id"])


def user_offboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offboard inactive and unlisted users, and return the affected groups and ACL documents."""
    lake = ScratchLake(spark, data_dir, "offboarding")
    export = read_directory(spark, data_dir)
    desired_users = read_table(spark, data_dir, "wanted_users")
    directory = DirectoryStore(spark, f"{lake.path}/directory")
    acls = AclStore(spark, f"{lake.path}/acls")
    directory.sync(desired_users.limit(0), export)
    acls.publish(_read_object_grants(spark, data_dir))
    return offboard(desired_users, export, directory, acls)


def _read_object_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_grants")
