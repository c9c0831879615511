"""Revoke access for departed users, which the add-only sync never does."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit, when

from landfall.access.directory import Directory
from landfall.access.publishing import AclStore
from landfall.access.sync import DirectoryStore
from landfall.functions.columns import is_true
from landfall.operators.joins import skew_join
from landfall.workspace import materialize


def flag_users_to_offboard(desired_users: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``user_id``, ``user_name`` and a ``leaves`` flag, set if the user is inactive or not in the desired state.

    As a safeguard, a desired state with no emails is treated as bad input and no users are flagged.
    """
    desired_names = (
        desired_users.select(
            col("email").alias("user_name"), lit(True).alias("is_listed")
        )
        .dropna()
        .distinct()
    )
    should_offboard = (is_true(~col("is_active")) | col("is_listed").isNull()) & lit(
        not desired_names.isEmpty()
    )
    return skew_join(users, desired_names, ["user_name"], "left").select(
        "user_id", "user_name", should_offboard.alias("leaves")
    )


def offboard(
    desired_users: DataFrame,
    export: Directory,
    directory_store: DirectoryStore,
    acl_store: AclStore,
) -> DataFrame:
    """Remove flagged users from stored groups, and revoke a user name's grants if all of its accounts are flagged.

    Returns one row per ``target_kind`` and changed ``target``, with the ``action`` and the number of members or grants
    ``removed`` and ``remaining`` in storage. Idempotent: a rerun completes an interrupted run and is otherwise a no-op.
    """
    users = materialize(flag_users_to_offboard(desired_users, export.users))
    group_changes = directory_store.remove_members(users.filter("leaves"), export)
    names_to_revoke = (
        users.groupBy("user_name")
        .agg(bool_and("leaves").alias("all_leave"))
        .filter("all_leave")
    )
    object_changes = acl_store.revoke(names_to_revoke)
    action = when(col("remaining") == 0, "withdrawn").otherwise("updated")
    changes = group_changes.select(
        lit("group"), "group_id", lit("updated"), "removed", "remaining"
    )
    changes = changes.union(
        object_changes.select(
            lit("object"), "object_name", action, "removed", "remaining"
        )
    )
    return changes.toDF("target_kind", "target", "action", "removed", "remaining")
