"""Distinct counts over a many-to-many join without enumerating every pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_sort,
    arrays_overlap,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
)

from landfall.functions.columns import is_true
from landfall.operators.joins import (
    PAIRS_PER_TASK,
    count_rows_per_join_key,
    skew_join,
    spread_join,
    semi_join,
    anti_join,
)
from landfall.workspace import materialize, materialize_with_metrics


def count_reachable_targets(
    holders: DataFrame, targets: DataFrame, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Count the exact distinct targets ``reached`` per holder, given ``(holder, via)`` and ``(via, target)`` rows.

    Enumerating the pairs for a *hot* ``via`` key, one shared by many holders and many targets, would be quadratic.
    Instead, holders and targets are each grouped into equivalence classes by their set of hot keys, and counts are
    computed between classes. Only the pairs for the remaining cold keys are enumerated.
    """
    key_counts = count_rows_per_join_key(holders, targets, ["via"])
    hot_keys, metrics = materialize_with_metrics(
        key_counts.filter(col("pairs") > pairs_per_task).select("via").dropna(),
        vias=count("*"),
    )
    if not metrics["vias"]:
        return _count_distinct_targets(skew_join(holders, targets, ["via"]))

    def split_by_hot_keys(df: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
        hot_key_set = array_sort(collect_set("via")).alias(f"{side}_class")
        classes = materialize(
            semi_join(df, hot_keys, ["via"], unique=True).groupBy(side).agg(hot_key_set)
        )
        return classes, skew_join(
            anti_join(df, hot_keys, ["via"], unique=True), classes, [side], "left"
        )

    holder_classes, cold_holders = split_by_hot_keys(holders, "holder")
    target_classes, cold_targets = split_by_hot_keys(targets, "target")
    hot_counts = _count_by_equivalence_class(
        holder_classes, target_classes, pairs_per_task
    )
    cold_pairs = spread_join(cold_holders, cold_targets, ["via"], pairs_per_task)
    shares_hot_key = is_true(arrays_overlap("holder_class", "target_class"))
    cold_only_counts = _count_distinct_targets(cold_pairs.filter(~shares_hot_key))
    return (
        hot_counts.union(cold_only_counts)
        .groupBy("holder")
        .agg(F.sum("reached").alias("reached"))
    )


def _count_distinct_targets(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("holder").agg(count_distinct("target").alias("reached"))


def _count_by_equivalence_class(
    holders: DataFrame, targets: DataFrame, pairs_per_task: int
) -> DataFrame:
    """For each holder, count the targets whose class shares a ``via`` key with the holder's class."""
    holder_classes = (
        holders.select("holder_class")
        .distinct()
        .withColumn("via", explode("holder_class"))
    )
    target_classes = (
        targets.groupBy("target_class")
        .count()
        .withColumn("via", explode("target_class"))
    )
    # Two classes match once per shared key, so keep only the smallest shared key to avoid double counting.
    class_counts = (
        spread_join(holder_classes, target_classes, ["via"], pairs_per_task)
        .filter(
            col("via") == array_min(array_intersect("holder_class", "target_class"))
        )
        .groupBy("holder_class")
        .agg(F.sum("count").alias("reached"))
    )
    return skew_join(holders, class_counts, ["holder_class"]).select(
        "holder", "reached"
    )
