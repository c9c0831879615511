"""An exact set-similarity self-join."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from landfall.operators.joins import skew_join, spread_join, with_group_size
from landfall.workspace import materialize


def find_similar_sets(
    df: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs ``id_a < id_b`` of ``(id, items)`` rows with a Jaccard ``similarity`` of at least ``threshold``.

    Identical sets are first deduplicated by content hash (``kind``). Prefix filtering then generates candidates: two
    sets can be similar only if they share one of their rarest items (Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008), so an item common to most sets generates no candidates. Every candidate pair is
    verified against the full sets, so no pair is missed and all similarities are exact.
    """
    df = materialize(
        df.select(
            "id", sort_array(array_distinct(array_compact("items"))).alias("items")
        )
        .filter(F.size("items") >= min_size)
        .withColumn("kind", unhex(sha2(to_json("items"), 256)))
    )
    unique_df = materialize(
        df.groupBy("kind").agg(first("items").alias("items"), count("*").alias("sets"))
    )

    identical_df = unique_df.filter(col("sets") > 1).select(
        "kind", "kind", F.size("items"), lit(1.0)
    )
    pairs_df = _verify_candidates(
        _find_candidate_pairs(unique_df, threshold), unique_df, threshold
    ).union(identical_df)
    for side in "ab":
        ids_df = df.select(col("kind").alias(f"kind_{side}"), col("id").alias(side))
        pairs_df = spread_join(materialize(pairs_df), ids_df, [f"kind_{side}"])
    pairs_df = pairs_df.filter((col("kind_a") != col("kind_b")) | (col("a") < col("b")))
    return pairs_df.select(
        least("a", "b").alias("id_a"),
        greatest("a", "b").alias("id_b"),
        "shared",
        "similarity",
    )


def _find_candidate_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of distinct sets that could reach the threshold, using prefix and positional filtering."""
    num = threshold.numerator
    denom = threshold.denominator
    probes = materialize(_get_prefix_items(sets_df, threshold))
    # The smaller set in a pair must share a larger fraction of its items, so a shorter prefix is enough on that side.
    index = probes.filter(col("rest") * (num + denom) >= col("size") * 2 * num)
    matches_df = spread_join(
        index.toDF("item", "kind_a", "size_a", "rest_a"),
        probes.toDF("item", "kind_b", "size_b", "rest_b"),
        ["item"],
    )
    is_ordered = struct("size_a", "kind_a") < struct("size_b", "kind_b")
    # Positional filter: the overlap cannot exceed the shorter suffix starting at the first shared item.
    can_meet_threshold = (
        least("rest_a", "rest_b") * (num + denom)
        >= (col("size_a") + col("size_b")) * num
    )
    return (
        matches_df.filter(can_meet_threshold & is_ordered)
        .select("kind_a", "kind_b")
        .distinct()
    )


def _get_prefix_items(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix items that also occur in another set.

    Each row has the ``item``, the set's hash (``kind``) and ``size``, and the suffix length from that item (``rest``).
    """
    items_df = with_group_size(
        sets_df.select("kind", explode("items").alias("item")), ["item"], "holders"
    )
    # Rebuild each set in ascending item frequency. The collected list is bounded, since each set was one input row.
    sorted_df = items_df.groupBy("kind").agg(
        sort_array(collect_list(struct("holders", "item"))).alias("items")
    )
    size = F.size("items").cast("long")
    min_overlap = ceil(size * threshold.numerator / threshold.denominator)
    prefix = F.slice("items", 1, (size - min_overlap + 1).cast("int"))
    return (
        sorted_df.select(
            "kind", size.alias("size"), posexplode(prefix).alias("position", "holding")
        )
        .filter(col("holding.holders") > 1)
        .select(
            "holding.item",
            "kind",
            "size",
            (col("size") - col("position")).alias("rest"),
        )
    )


def _verify_candidates(
    candidates_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    for side in "ab":
        items_df = sets_df.select(
            col("kind").alias(f"kind_{side}"), col("items").alias(f"items_{side}")
        )
        candidates_df = skew_join(candidates_df, items_df, [f"kind_{side}"])
    intersection_size = col("shared")
    union_size = F.size("items_a") + F.size("items_b") - intersection_size
    return (
        candidates_df.withColumn(
            "shared", F.size(array_intersect("items_a", "items_b")).cast("long")
        )
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            "kind_a",
            "kind_b",
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )
