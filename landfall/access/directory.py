"""Model the directory's users, groups and memberships, and diff them against the desired state.

Names are matched exactly. A name shared by several entries resolves to the smallest id.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    explode_outer,
    inline,
    lit,
    struct,
    when,
)

from landfall.operators.joins import skew_join, spread_join
from landfall.workspace import materialize

_PAIR_COLUMNS = ["email", "group_name", "user_id", "group_id"]


class Directory(NamedTuple):
    """``users(user_id, user_name)``, ``groups(group_id, group_name)`` and ``memberships(group_id, member_id)``."""

    users: DataFrame
    groups: DataFrame
    memberships: DataFrame

    @classmethod
    def from_export(cls, users: DataFrame, groups: DataFrame) -> Self:
        """Build a directory from an export with ``group_id``, ``display_name`` and a ``members`` array per group."""
        member_id = explode(array_distinct("members.member_id")).alias("member_id")
        group_names = groups.select("group_id", col("display_name").alias("group_name"))
        return cls(users, group_names, groups.select("group_id", member_id).dropna())

    def user_ids(self) -> DataFrame:
        """Return a lookup table from ``email`` to ``user_id``."""
        return self.users.groupBy(col("user_name").alias("email")).agg(
            F.min("user_id").alias("user_id")
        )

    def group_ids(self) -> DataFrame:
        """Return a lookup table from ``group_name`` to ``group_id``."""
        return self.groups.groupBy("group_name").agg(
            F.min("group_id").alias("group_id")
        )

    def user_memberships(self) -> DataFrame:
        """Return ``group_id``, ``user_id`` and ``user_name`` for memberships whose member is a user."""
        memberships = self.memberships.select(
            "group_id", col("member_id").alias("user_id")
        )
        return skew_join(
            memberships, self.users.select("user_id", "user_name"), ["user_id"]
        )

    def nesting(self) -> DataFrame:
        """Return the group nesting edges, from parent group ``src`` to child group ``dst``."""
        edges = self.memberships.select(
            col("group_id").alias("src"), col("member_id").alias("dst")
        )
        groups = self.groups.select(col("group_id").alias("dst"))
        return skew_join(edges, groups, ["dst"], "left_semi").select("src", "dst")


def get_desired_memberships(desired_users: DataFrame) -> DataFrame:
    """Return the distinct ``(email, group_name)`` pairs in the desired state, dropping any with a null field."""
    return (
        desired_users.select("email", explode("group_names").alias("group_name"))
        .dropna()
        .distinct()
    )


def resolve_users(desired_users: DataFrame, directory: Directory) -> DataFrame:
    """Return ``matches``, ``existing_id`` and ``to_create`` for each desired email, including those with no groups."""
    return _resolve_names(
        desired_users.select("email"), directory.users.select("user_name", "user_id")
    )


def resolve_groups(desired_users: DataFrame, directory: Directory) -> DataFrame:
    """Return ``matches``, ``existing_id`` and ``to_create`` for each group with at least one desired member."""
    group_names = desired_users.dropna(subset=["email"]).select(explode("group_names"))
    return _resolve_names(
        group_names, directory.groups.select("group_name", "group_id")
    )


def resolve_memberships(desired_users: DataFrame, directory: Directory) -> DataFrame:
    """Return the desired memberships with ``user_id`` and ``group_id``. Names not in the directory get a null id."""
    return _with_ids(get_desired_memberships(desired_users), directory)


def find_existing_memberships(
    desired_users: DataFrame, directory: Directory
) -> DataFrame:
    """Return the resolved memberships that already exist in the directory."""
    return _join_memberships(desired_users, directory, "left_semi")


def find_missing_memberships(
    desired_users: DataFrame, directory: Directory
) -> DataFrame:
    """Return the resolved memberships that a sync needs to add."""
    return _join_memberships(desired_users, directory, "left_anti")


def plan_sync_changes(desired_users: DataFrame, directory: Directory) -> DataFrame:
    """Return one row per sync ``action``: ``create_user``, ``create_group`` or ``add_member``.

    The other columns match ``resolve_memberships`` and are null where they do not apply.
    """
    email = col("email")
    group_name = col("group_name")
    null_string = lit(None).cast("string")
    pairs = (
        desired_users.dropna(subset=["email"])
        .select(email, explode_outer("group_names").alias("group_name"))
        .distinct()
    )
    memberships = directory.memberships.select("group_id", "member_id", lit(True))
    memberships = memberships.toDF("group_id", "user_id", "is_member")
    resolved = skew_join(
        _with_ids(pairs, directory), memberships, ["group_id", "user_id"], "left"
    )

    def build_change(action: str, condition: Column, *populated_columns: str) -> Column:
        values = (
            (col(name) if name in populated_columns else null_string).alias(name)
            for name in _PAIR_COLUMNS
        )
        return when(condition, struct(*values, lit(action).alias("action")))

    changes = array(
        build_change("create_user", col("user_id").isNull(), "email"),
        build_change(
            "create_group",
            group_name.isNotNull() & col("group_id").isNull(),
            "group_name",
        ),
        build_change(
            "add_member",
            group_name.isNotNull() & col("is_member").isNull(),
            *_PAIR_COLUMNS
        ),
    )
    return resolved.select(inline(changes)).dropna(subset=["action"]).distinct()


def detect_membership_drift(
    desired_users: DataFrame, directory: Directory
) -> DataFrame:
    """Label each desired or actual user membership with a ``state``: ``present``, ``missing`` or ``unlisted``."""
    key_columns = ["user_name", "group_name", "user_id", "group_id"]
    desired = resolve_memberships(desired_users, directory).withColumnRenamed(
        "email", "user_name"
    )
    actual = skew_join(directory.user_memberships(), directory.groups, ["group_id"])
    # Group by names as well as ids to avoid skew: unresolved pairs have null ids and would all go to one task.
    combined = desired.select(*key_columns, lit(True).alias("is_listed")).union(
        actual.select(*key_columns, lit(False))
    )
    state = (
        when(count("*") > 1, "present")
        .when(bool_or("is_listed"), "missing")
        .otherwise("unlisted")
    )
    return combined.groupBy(key_columns).agg(state.alias("state"))


def get_effective_permissions(
    desired_users: DataFrame, group_permissions: DataFrame
) -> DataFrame:
    """For each email and inherited permission, return the number of granting groups and the first one by name."""
    return (
        spread_join(
            get_desired_memberships(desired_users),
            _explode_group_permissions(group_permissions),
            ["group_name"],
        )
        .groupBy("email", "permission")
        .agg(count("*").alias("via_groups"), F.min("group_name").alias("first_group"))
    )


def get_member_permissions(
    desired_users: DataFrame, group_permissions: DataFrame, synced: Directory
) -> DataFrame:
    """Return the permissions of all direct group members in a synced directory, even those not in the desired state.

    Each user and ``permission`` has a count of granting groups and an ``is_listed`` flag, set if any of those
    memberships is desired. ``user_id`` is null for users created by a sync that have no directory-assigned id yet.
    """
    desired = resolve_memberships(desired_users, synced).select(
        "group_id", "user_id", lit(True).alias("is_listed")
    )
    memberships = synced.memberships.select(
        "group_id", col("member_id").alias("user_id")
    )
    memberships = skew_join(
        skew_join(memberships, synced.users, ["user_id"]),
        desired,
        ["group_id", "user_id"],
        "left",
    )
    permissions = skew_join(
        _explode_group_permissions(group_permissions),
        synced.group_ids(),
        ["group_name"],
    )
    return (
        spread_join(materialize(memberships), materialize(permissions), ["group_id"])
        .groupBy(
            when(~col("added"), col("user_id")).alias("user_id"),
            "user_name",
            "permission",
        )
        .agg(
            count("*").alias("via_groups"), (count("is_listed") > 0).alias("is_listed")
        )
    )


def _explode_group_permissions(group_permissions: DataFrame) -> DataFrame:
    return (
        group_permissions.select(
            "group_name", explode("permissions").alias("permission")
        )
        .dropna()
        .distinct()
    )


def _with_ids(pairs: DataFrame, directory: Directory) -> DataFrame:
    with_user_ids = skew_join(pairs, directory.user_ids(), ["email"], "left")
    return skew_join(
        with_user_ids, directory.group_ids(), ["group_name"], "left"
    ).select(_PAIR_COLUMNS)


def _resolve_names(names: DataFrame, principals: DataFrame) -> DataFrame:
    """Look up a single-column DataFrame of names in a ``(name, id)`` table of principals."""
    lookup = (
        principals.toDF("principal_name", "id")
        .groupBy("principal_name")
        .agg(count("*").alias("matches"), F.min("id").alias("existing_id"))
    )
    resolved = (
        names.toDF("principal_name")
        .dropna()
        .distinct()
        .join(lookup, "principal_name", "left")
    )
    return resolved.fillna({"matches": 0}).withColumn("to_create", col("matches") == 0)


def _join_memberships(
    desired_users: DataFrame, directory: Directory, how: str
) -> DataFrame:
    desired = resolve_memberships(desired_users, directory)
    actual = directory.memberships.select("group_id", col("member_id").alias("user_id"))
    return skew_join(desired, actual, ["group_id", "user_id"], how).select(
        desired.columns
    )
