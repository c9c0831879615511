"""Role mining: propose groups that could replace direct user grants.

A role is a set of users and a set of entitlements where every user has a direct grant for every entitlement. Moving
those grants to the role therefore leaves effective access unchanged.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
    lit,
    lower,
    struct,
    xxhash64,
    zeroifnull,
)

from landfall.access.directory import Directory
from landfall.access.reach import ENTITLEMENT_COLUMNS, user_grants
from landfall.operators.joins import skew_join, with_group_size
from landfall.operators.ordered import (
    RunningAggregate,
    get_latest_per_key,
    materialize_range_slices,
    with_running_aggregates,
)
from landfall.workspace import IterationState, materialize, materialize_with_metrics

_USER_KEY = ["user_id"]
_GRANT_KEY = [*_USER_KEY, *ENTITLEMENT_COLUMNS]


class MinedRoles(NamedTuple):
    """``roles`` has one row per role; ``replaced`` has one row per direct grant that a role replaces."""

    roles: DataFrame
    replaced: DataFrame


def mine_roles(
    object_grants: DataFrame, directory: Directory, *, min_saving: int = 2
) -> MinedRoles:
    """Greedily propose roles until no new role would save at least ``min_saving`` grants.

    A role replaces one grant per user and entitlement with one per entitlement; ``grants_saved`` is the difference.
    Each role also reports its ``users`` and ``entitlements`` counts and the existing group with the most similar
    membership, scored by Jaccard ``group_similarity``. A group with a similarity of 1 can be reused as the role.
    """
    state, covered_batches = IterationState(), []
    uncovered_grants = state.save(user_grants(object_grants, directory)).rows
    while True:
        covered_grants, metrics = materialize_with_metrics(
            _greedy_cover_step(uncovered_grants, max(min_saving, 1)), grants=count("*")
        )
        covered_batches.append(covered_grants)
        if not metrics["grants"]:
            break
        uncovered_grants = state.save(
            uncovered_grants.join(covered_grants, _GRANT_KEY, "left_anti")
        ).rows
    replaced_grants = reduce(DataFrame.union, covered_batches)

    roles = materialize(
        replaced_grants.groupBy("role_id")
        .agg(count_distinct("user_id").alias("users"), count("*").alias("grants"))
        .withColumn("entitlements", expr("grants div users"))
        .withColumn("grants_saved", col("grants") - col("entitlements"))
        .drop("grants")
    )
    return MinedRoles(
        roles.join(
            _find_closest_groups(roles, replaced_grants, directory), "role_id", "left"
        ),
        replaced_grants,
    )


def _greedy_cover_step(grants: DataFrame, min_saving: int) -> DataFrame:
    """Run one parallel greedy set cover step and return the covered grants with their ``role_id``.

    Each grant votes for its user's highest-saving candidate bundle that contains it. A user is assigned a bundle when
    all of their grants in it voted for it, so the globally best bundle is always selected. Each grant generates only
    one candidate of each of two types, which avoids enumerating pairs of users or entitlements:

    - an equivalence class of entitlements held by exactly the same users;
    - a prefix of the user's entitlements, sorted by descending holder count.
    """
    entitlement_stats = grants.groupBy(ENTITLEMENT_COLUMNS).agg(
        count("*").alias("holders"), F.sum(_element_hash(_USER_KEY)).alias("holder_set")
    )
    entitlement_stats = entitlement_stats.filter("holders > 1")
    equivalence_classes = entitlement_stats.groupBy("holder_set").agg(
        count("*").alias("length"),
        F.sum(_element_hash(ENTITLEMENT_COLUMNS)).alias("bundle"),
    )
    shared_entitlements = skew_join(
        entitlement_stats, equivalence_classes, ["holder_set"]
    ).select(
        *ENTITLEMENT_COLUMNS,
        (-col("holders")).alias("rarity"),
        "holder_set",
        _bundle_rank_key().alias("twin_offer")
    )

    sort_columns = ["rarity", "holder_set", *ENTITLEMENT_COLUMNS]
    prefix_aggs = {
        "bundle": RunningAggregate(F.sum, _element_hash(ENTITLEMENT_COLUMNS)),
        "length": RunningAggregate(F.sum, lit(1)),
    }
    prefixes = with_running_aggregates(
        materialize_range_slices(
            skew_join(grants, shared_entitlements, ENTITLEMENT_COLUMNS),
            _USER_KEY,
            sort_columns,
        ),
        _USER_KEY,
        sort_columns,
        **prefix_aggs
    )
    prefixes = prefixes.withColumns(
        {name: zeroifnull(name) + agg.value for name, agg in prefix_aggs.items()}
    )
    candidates = with_group_size(
        materialize(prefixes), ["bundle"], "holders"
    ).withColumn("run_offer", _bundle_rank_key())

    best_longer_prefix = RunningAggregate(F.max, col("run_offer"), after=True)
    candidates = with_running_aggregates(
        materialize_range_slices(candidates, _USER_KEY, ["length"]),
        _USER_KEY,
        ["length"],
        longer_offer=best_longer_prefix,
    )
    best_candidate = greatest("twin_offer", "run_offer", "longer_offer")
    votes = materialize(candidates.select(*_GRANT_KEY, inline(array(best_candidate))))
    unanimous_bundles = (
        votes.groupBy(*_USER_KEY, "bundle", "length").count().filter("count = length")
    )
    selected_bundles = with_group_size(unanimous_bundles, ["bundle"], "holders").filter(
        _bundle_rank_key()["saving"] >= min_saving
    )
    role_id = concat(lit("role-"), lower(F.hex(xxhash64("bundle"))))
    return skew_join(
        votes, selected_bundles, [*_USER_KEY, "bundle"], "left_semi"
    ).select(role_id.alias("role_id"), *_GRANT_KEY)


def _element_hash(columns: list[str]) -> Column:
    """Hash a set element. Summing these hashes gives an order-independent fingerprint of the set."""
    return xxhash64(*columns).cast("decimal(20,0)")


def _bundle_rank_key() -> Column:
    grants_saved = col("length") * (col("holders") - 1)
    return struct(
        grants_saved.alias("saving"),
        "length",
        col("bundle").cast("decimal(38,0)").alias("bundle"),
    )


def _find_closest_groups(
    roles: DataFrame, replaced_grants: DataFrame, directory: Directory
) -> DataFrame:
    role_members = replaced_grants.select(
        "role_id", col("user_id").alias("member_id")
    ).distinct()
    group_sizes = directory.memberships.groupBy("group_id").agg(
        count("*").alias("members")
    )
    similarity = col("shared") / (col("users") + col("members") - col("shared"))
    scored = (
        skew_join(directory.memberships, role_members, ["member_id"])
        .groupBy("role_id", "group_id")
        .agg(count("*").alias("shared"))
        .join(group_sizes, "group_id")
        .join(roles, "role_id")
        .select(
            "role_id",
            col("group_id").alias("closest_group_id"),
            similarity.alias("group_similarity"),
        )
    )
    return get_latest_per_key(
        scored, ["role_id"], ["group_similarity", "closest_group_id"]
    )
