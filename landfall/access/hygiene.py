"""Hygiene checks for an add-only directory: nested groups, cycles, duplicate accounts and near-duplicate groups."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    lit,
    lower,
    trim,
)

from landfall.access.directory import Directory
from landfall.operators.graphs import connected_components, rings, shortest_paths
from landfall.operators.joins import skew_join, spread_join, with_group_size
from landfall.operators.similarity import find_similar_sets
from landfall.workspace import materialize


def expand_nested_members(directory: Directory) -> DataFrame:
    """Return each group's direct and transitive users with their shortest-path ``depth`` (1 for a direct member).

    The traversal runs upward from groups that contain users. Users far outnumber groups, so they are joined in last.
    """
    direct_members = materialize(
        directory.user_memberships().select("group_id", "user_id")
    )
    reversed_edges = directory.nesting().toDF("dst", "src")
    paths = shortest_paths(
        reversed_edges, direct_members.withColumnRenamed("group_id", "src")
    ).withColumnRenamed("src", "group_id")
    nested_members = spread_join(direct_members, paths, ["group_id"]).select(
        "dst", "user_id", col("hops") + 1
    )
    all_members = direct_members.withColumn("depth", lit(1)).union(nested_members)
    return all_members.groupBy("group_id", "user_id").agg(F.min("depth").alias("depth"))


def find_group_cycles(directory: Directory) -> DataFrame:
    """Find groups in a membership cycle, with ``ring_id`` (the cycle's smallest group id) and ``ring_size``."""
    cycle_members = rings(directory.nesting()).toDF("group_id", "ring_id")
    return directory.groups.join(
        with_group_size(cycle_members, ["ring_id"], "ring_size"), "group_id"
    )


def find_duplicate_accounts(users: DataFrame) -> DataFrame:
    """Find accounts linked transitively by shared email addresses, with their ``person_id`` and ``accounts`` count.

    Addresses are trimmed and lowercased before matching. Each account links only to the smallest account id with the
    same address, so a widely shared address produces a star graph rather than an edge for every pair.
    """
    addresses = array_append(coalesce("emails", array()), col("user_name"))
    user_addresses = (
        users.select(col("user_id").alias("src"), explode(addresses).alias("address"))
        .withColumn("address", lower(trim("address")))
        .filter(col("address") != "")
    )
    shared_addresses = (
        user_addresses.groupBy("address")
        .agg(F.min("src").alias("dst"), F.max("src").alias("last"))
        .filter("dst != last")
    )
    components = connected_components(
        skew_join(user_addresses, shared_addresses, ["address"])
    ).toDF("user_id", "person_id")
    return users.select("user_id", "user_name").join(
        with_group_size(components, ["person_id"], "accounts"), "user_id"
    )


def find_similar_groups(
    groups: DataFrame, threshold: Fraction = Fraction(4, 5), min_members: int = 5
) -> DataFrame:
    """Find pairs of exported groups whose member sets have a Jaccard similarity of at least ``threshold``."""
    member_sets = groups.select(
        col("group_id").alias("id"), col("members.member_id").alias("items")
    )
    return find_similar_sets(member_sets, threshold, min_members).toDF(
        "group_a", "group_b", "shared_members", "similarity"
    )
