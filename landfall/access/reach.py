"""Analyze effective access before and after a sync, and audit for ineffective or misleading grants.

Throughout this module, ``object_grants`` is the grant list: ``object_name`` and its ``permissions`` array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
)

from landfall.access.acl import get_valid_grants
from landfall.access.directory import Directory, find_missing_memberships
from landfall.functions.columns import is_true, matching_labels
from landfall.operators.counting import count_reachable_targets
from landfall.operators.graphs import collapse_cycles, rings, shortest_paths
from landfall.operators.joins import skew_join, spread_join, semi_join
from landfall.workspace import materialize

ENTITLEMENT_COLUMNS = ["object_name", "permission_level"]


def user_grants(object_grants: DataFrame, directory: Directory) -> DataFrame:
    """Return the distinct grants to users that exist in the directory, keyed by ``user_id``."""
    grants = _get_grants_by_kind(object_grants, "user", "email")
    return skew_join(grants, directory.user_ids(), ["email"]).select(
        "user_id", *ENTITLEMENT_COLUMNS
    )


def group_grants(object_grants: DataFrame, directory: Directory) -> DataFrame:
    """Return the distinct grants to groups that exist in the directory, keyed by ``group_id``."""
    grants = _get_grants_by_kind(object_grants, "group", "group_name")
    return skew_join(grants, directory.group_ids(), ["group_name"]).select(
        "group_id", *ENTITLEMENT_COLUMNS
    )


def get_object_access(object_grants: DataFrame, directory: Directory) -> DataFrame:
    """Return ``is_direct`` and the number of granting groups per object, user and level. Group nesting is ignored."""
    memberships = materialize(directory.user_memberships().drop("user_name"))
    inherited_access = spread_join(
        memberships, materialize(group_grants(object_grants, directory)), ["group_id"]
    )
    all_access = inherited_access.unionByName(
        user_grants(object_grants, directory), allowMissingColumns=True
    )
    return all_access.groupBy("object_name", "user_id", "permission_level").agg(
        bool_or(col("group_id").isNull()).alias("is_direct"),
        count("group_id").alias("via_groups"),
    )


def preview_new_access(
    desired_users: DataFrame, object_grants: DataFrame, directory: Directory
) -> DataFrame:
    """Return the entitlements each email would gain from a sync, with the number of desired groups granting each.

    Only missing memberships can add access, so current access is computed only for the users they affect.
    """
    grants_by_name = materialize(
        _get_grants_by_kind(object_grants, "group", "group_name")
    )
    new_memberships = materialize(
        semi_join(
            find_missing_memberships(desired_users, directory),
            grants_by_name,
            ["group_name"],
        )
    )
    candidate_access = spread_join(
        new_memberships.select("email", "group_name"), grants_by_name, ["group_name"]
    )

    affected_users = new_memberships.select(
        "email", col("user_id").alias("member_id")
    ).distinct()
    current_memberships = skew_join(
        directory.memberships, affected_users, ["member_id"]
    )
    current_memberships = skew_join(
        current_memberships, directory.group_ids(), ["group_id"]
    ).select("email", "group_name")
    inherited_access = spread_join(
        materialize(current_memberships), grants_by_name, ["group_name"]
    )
    current_access = inherited_access.drop("group_name").unionByName(
        _get_grants_by_kind(object_grants, "user", "email")
    )

    return (
        candidate_access.unionByName(current_access, allowMissingColumns=True)
        .groupBy("email", *ENTITLEMENT_COLUMNS)
        .agg(
            count("group_name").alias("via_groups"),
            bool_or(col("group_name").isNull()).alias("is_held"),
        )
        .filter(~col("is_held"))
        .drop("is_held")
    )


def summarize_nested_access(
    object_grants: DataFrame, directory: Directory
) -> DataFrame:
    """Count each user's ``reachable_objects`` at any depth, and those reachable only via nesting (``nested_only``)."""
    holder = col("user_id").alias("holder")
    target = col("object_name").alias("target")
    holders = materialize(
        _union_by_principal(directory.user_memberships(), directory.users, holder)
    )
    targets = materialize(
        _union_by_principal(
            group_grants(object_grants, directory),
            user_grants(object_grants, directory),
            target,
        ).distinct()
    )
    direct_counts = count_reachable_targets(holders, targets).toDF(
        "user_id", "directly"
    )

    edges = directory.nesting().select(
        _principal_key("group", "src").alias("src"),
        _principal_key("group", "dst").alias("dst"),
    )
    # All groups in a cycle reach the same objects, so collapse each cycle into a single node.
    cycle_members = materialize(rings(edges))
    holders, targets = (
        materialize(collapse_cycles(df, "via", cycle_members).distinct())
        for df in (holders, targets)
    )
    condensed_edges = collapse_cycles(
        collapse_cycles(edges, "src", cycle_members), "dst", cycle_members
    )
    ancestor_paths = shortest_paths(
        condensed_edges, targets.withColumnRenamed("via", "src")
    ).toDF("src", "via", "hops")
    transitive_holders = spread_join(
        holders, ancestor_paths, ["via"], may_broadcast=False
    ).select("src", "holder")
    total_counts = count_reachable_targets(
        materialize(holders.union(transitive_holders).distinct()), targets
    )

    return (
        directory.users.select("user_id")
        .join(total_counts.toDF("user_id", "reachable_objects"), "user_id", "left")
        .join(direct_counts, "user_id", "left")
        .fillna(0)
        .select(
            "user_id",
            "reachable_objects",
            (col("reachable_objects") - col("directly")).alias("nested_only"),
        )
    )


def audit_grants(object_grants: DataFrame, directory: Directory) -> DataFrame:
    """Count the ``occurrences`` of invalid, ambiguous or ineffective grants per object, principal and ``finding``."""
    user_name = col("user_name")
    group_name = col("group_name")
    grants = (
        object_grants.select("object_name", inline("permissions"))
        .groupBy(
            "object_name",
            user_name,
            group_name,
            col("permission").isNull().alias("no_permission"),
        )
        .count()
    )
    users = directory.users.groupBy(user_name).agg(
        bool_and(is_true(~col("is_active"))).alias("inactive")
    )
    groups = directory.groups.select(group_name, lit(True).alias("known")).distinct()
    grants = skew_join(
        skew_join(grants, users, ["user_name"], "left"), groups, ["group_name"], "left"
    )
    finding_conditions = {
        "no_object": col("object_name").isNull(),
        "no_principal": user_name.isNull() & group_name.isNull(),
        "group_ignored": user_name.isNotNull() & group_name.isNotNull(),
        "no_permission": col("no_permission"),
        "unknown_user": user_name.isNotNull() & col("inactive").isNull(),
        "inactive_user": col("inactive"),
        "unknown_group": user_name.isNull()
        & group_name.isNotNull()
        & col("known").isNull(),
    }
    return (
        grants.withColumn("finding", explode(matching_labels(finding_conditions)))
        .groupBy(
            "object_name", coalesce(user_name, group_name).alias("principal"), "finding"
        )
        .agg(F.sum("count").alias("occurrences"))
    )


def _get_grants_by_kind(
    object_grants: DataFrame, kind: str, name_column: str
) -> DataFrame:
    grants = get_valid_grants(object_grants).filter(col("kind") == kind)
    return grants.select(col("principal").alias(name_column), *ENTITLEMENT_COLUMNS)


def _principal_key(kind: str, id_column: str) -> Column:
    """Build a key that lets a user act as a single-member group. The prefix prevents user and group id collisions."""
    return concat(lit(f"{kind}:"), id_column).alias("via")


def _union_by_principal(
    group_df: DataFrame, user_df: DataFrame, value: Column
) -> DataFrame:
    return group_df.select(_principal_key("group", "group_id"), value).union(
        user_df.select(_principal_key("user", "user_id"), value)
    )
