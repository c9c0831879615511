"""Graph algorithms implemented as iterative joins over ``(src, dst)`` edges.

Each iteration is materialized to the workspace. This truncates the lineage, limits recomputation after an executor
loss to one iteration, and provides the metrics used to check convergence.

Path and cycle searches use shuffle joins only. Spark estimates a materialized iteration's size from its compressed
files, and would otherwise collect the whole graph on the driver and broadcast it in every iteration.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from landfall.operators.joins import PAIRS_PER_TASK, skew_join, spread_join, semi_join
from landfall.workspace import IterationState, materialize_with_metrics

_HOPS_PER_ITERATION = 3
_shuffle_join = partial(skew_join, may_broadcast=False)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest node in its component) for every node connected to another.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The edge count never grows, and a chain converges in a logarithmic number of iterations.
    """
    src = col("src")
    dst = col("dst")
    min_neighbour = col("least")

    def with_min_neighbour(df: DataFrame) -> DataFrame:
        return skew_join(
            df, df.groupBy("src").agg(least(F.min(dst), src).alias("least")), ["src"]
        )

    state = IterationState()
    oriented_edges = edges.select(
        greatest(src, dst).alias("src"), least(src, dst).alias("dst")
    )
    edges = state.save(oriented_edges.filter(src != dst).distinct()).rows
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select(dst, src))
        large_star = (
            with_min_neighbour(symmetric_edges)
            .filter(dst > src)
            .select(dst.alias("src"), min_neighbour.alias("dst"))
        )
        small_star = with_min_neighbour(large_star).select(
            explode(array(src, dst)).alias("src"), min_neighbour.alias("dst")
        )
        edges = state.save(small_star.filter(src != dst).distinct()).rows
    return edges.union(edges.select(dst, dst).distinct()).toDF("node", "component")


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and minimum ``hops`` (at least one) for each node reachable from a ``src`` in ``sources``.

    Uses breadth-first search, so the work scales with the subgraph reachable from the sources. Several hops run in
    one iteration when the joins are guaranteed to be small.
    """
    adjacency, edge_metrics = materialize_with_metrics(
        edges.select(col("src").alias("via"), "dst").distinct(), edges=count("*")
    )
    max_out_degree = (
        adjacency.groupBy("via").count().agg(F.max("count")).first()[0]
        if edge_metrics["edges"]
        else 0
    )
    one_hop_paths = semi_join(
        adjacency.toDF("src", "dst"), sources, ["src"], may_broadcast=False
    ).withColumn("hops", lit(1))
    visited, metrics = materialize_with_metrics(one_hop_paths, frontier=count("*"))
    frontier, hops = visited, 1
    while max_paths := metrics["frontier"]:
        candidates = visited.limit(0)
        for _ in range(_HOPS_PER_ITERATION):
            max_paths = max_paths * max_out_degree
            hops = hops + 1
            join_fn = spread_join if max_paths > PAIRS_PER_TASK else skew_join
            extended_paths = join_fn(
                frontier.select("src", col("dst").alias("via")),
                adjacency,
                ["via"],
                may_broadcast=False,
            )
            frontier = (
                extended_paths.select("src", "dst")
                .distinct()
                .withColumn("hops", lit(hops))
            )
            candidates = candidates.union(frontier)
            if max_paths * max_out_degree > PAIRS_PER_TASK:
                break
        shortest_candidates = candidates.groupBy("src", "dst").agg(
            F.min("hops").alias("hops")
        )
        new_paths = shortest_candidates.join(
            visited.hint("merge"), ["src", "dst"], "left_anti"
        )
        new_paths, metrics = materialize_with_metrics(
            new_paths, frontier=count_if(col("hops") == hops)
        )
        frontier = new_paths.filter(col("hops") == hops)
        visited = visited.union(new_paths)
    return visited


def collapse_cycles(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` that is on a cycle with its strongly connected component ID from ``rings``."""
    joined_df = skew_join(
        df, components.withColumnRenamed("node", column), [column], "left"
    )
    return joined_df.withColumn(column, coalesce("ring", column)).select(df.columns)


def rings(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with its ``ring``, the smallest node in its strongly connected component (SCC).

    Each node is labelled with its minimum descendant and minimum ancestor in hash order. If both are the same node,
    it belongs to that node's SCC. An edge between nodes with different labels is not on any cycle. Removing those
    nodes and edges splits the graph, and the remainder is relabelled. This requires only linear space.
    """
    src = col("src")
    dst = col("dst")
    forward_label = col("ahead")
    backward_label = col("behind")
    null_label = lit(None).cast(edges.schema["src"].dataType)
    cycle_nodes = edges.filter(src == dst).select(
        src.alias("node"), null_label.alias("label")
    )

    state = IterationState()
    remaining_edges, metrics = state.save(
        edges.select(src, dst).filter(src != dst).distinct(), edges=count("*")
    )
    while metrics["edges"]:
        labels = _find_min_reachable_nodes(remaining_edges)
        resolved = labels.filter(
            (forward_label == backward_label) & (forward_label != col("node"))
        )
        cycle_nodes = cycle_nodes.union(
            resolved.select(explode(array("node", forward_label)), forward_label)
        )
        unresolved = labels.filter(forward_label != backward_label)
        same_label_edges = _shuffle_join(
            remaining_edges, unresolved.withColumnRenamed("node", "src"), ["src"]
        )
        same_label_edges = _shuffle_join(
            same_label_edges,
            unresolved.withColumnRenamed("node", "dst"),
            ["dst", "ahead", "behind"],
        )
        remaining_edges, metrics = state.save(
            same_label_edges.select(src, dst), edges=count("*")
        )

    members = cycle_nodes.groupBy("node").agg(
        coalesce(F.max("label"), "node").alias("label")
    )
    return _shuffle_join(
        members, members.groupBy("label").agg(F.min("node").alias("ring")), ["label"]
    ).drop("label")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints = (
        edges.select("src", lit(True))
        .union(edges.select("dst", lit(False)))
        .toDF("node", "points")
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's minimum descendant (``ahead``) and ancestor (``behind``) in hash order, including itself."""
    label = col("label")
    min_label = min_by(label, struct(xxhash64(label), label))

    def get_direction_label(forward: bool) -> Column:
        return F.max(when(col("forward") == forward, label))

    adjacency = edges.select(
        lit(True).alias("forward"), col("src").alias("node"), col("dst").alias("label")
    )
    adjacency = adjacency.union(edges.select(lit(False), "dst", "src"))
    nodes = adjacency.select(
        "forward", explode(array("node", label)).alias("node")
    ).distinct()

    state = IterationState()
    labels, metrics = state.save(
        nodes.withColumn("label", col("node")), changed=count("*")
    )
    while metrics["changed"]:
        labels = labels.drop("before")
        # Pointer jumping: read from the label's node as well as the neighbours, to propagate faster along long paths.
        lookups = adjacency.union(labels).withColumnRenamed("label", "asked")
        propagated = _shuffle_join(
            lookups, labels.withColumnRenamed("node", "asked"), ["forward", "asked"]
        ).drop("asked")
        candidates = labels.withColumn("before", label).unionByName(
            propagated, allowMissingColumns=True
        )
        new_labels = candidates.groupBy("forward", "node").agg(
            min_label.alias("label"), F.max("before").alias("before")
        )
        labels, metrics = state.save(
            new_labels, changed=count_if(label != col("before"))
        )
    return labels.groupBy("node").agg(
        get_direction_label(True).alias("ahead"),
        get_direction_label(False).alias("behind"),
    )
