"""Tests that compare the graph and similarity operators with brute-force reference implementations."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from landfall import workspace
from landfall.operators.graphs import connected_components, rings, shortest_paths
from landfall.operators.similarity import find_similar_sets
from tests.support import assert_rows_equal, get_executed_plan

CHAIN = random.Random(1).sample(range(100, 120), 20)
# A long chain with shuffled node IDs, two cycles joined by a bridge, a hub, a duplicate edge and a self-loop.
EDGES = [
    *pairwise(CHAIN),
    *pairwise([1, 2, 3, 4, 5, 1, 6, 7, 8, 9, 7, 10]),
    *((20, spoke) for spoke in range(21, 26)),
    (2, 4),
    (2, 4),
    (30, 30),
]


def compute_shortest_path_lengths(edges):
    distances, frontier = {}, dict.fromkeys(edges, 1)
    while frontier:
        distances |= frontier
        candidates = (
            (start, dst, hops)
            for (start, end), hops in frontier.items()
            for src, dst in edges
            if src == end
        )
        frontier = {
            (start, dst): hops + 1
            for start, dst, hops in candidates
            if (start, dst) not in distances
        }
    return distances


def reference_strongly_connected_components(edges):
    paths = compute_shortest_path_lengths(edges)
    return {
        src: dst for src, dst in sorted(paths, reverse=True) if (dst, src) in paths
    }.items()


@pytest.fixture
def edges(frame):
    return frame(EDGES, "src int, dst int")


def test_connected_components(edges):
    undirected_edges = [
        pair for src, dst in EDGES if src != dst for pair in ((src, dst), (dst, src))
    ]
    assert_rows_equal(
        connected_components(edges),
        reference_strongly_connected_components(undirected_edges),
    )


def test_shortest_paths(edges):
    assert_rows_equal(
        shortest_paths(edges, edges),
        [(*pair, hops) for pair, hops in compute_shortest_path_lengths(EDGES).items()],
    )


def test_shortest_paths_in_star_graph_start_only_from_source_nodes(frame):
    spokes = range(1, 5001)
    star_df = frame(
        [edge for spoke in spokes for edge in ((0, spoke), (spoke, 0))],
        "src int, dst int",
    )
    assert_rows_equal(
        shortest_paths(star_df, frame([(1,)], "src int")),
        [(1, 0, 1), *((1, spoke, 2) for spoke in spokes)],
    )


def test_rings_match_strongly_connected_components(edges):
    assert_rows_equal(rings(edges), reference_strongly_connected_components(EDGES))


@pytest.mark.parametrize(
    "search",
    [rings, lambda edges: shortest_paths(edges, edges)],
    ids=["rings", "paths"],
)
def test_iterations_do_not_broadcast_graph(frame, monkeypatch, search):
    plans, original_write = [], workspace._write

    def capture_plan_and_write(df, *args):
        plans.append(get_executed_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(workspace, "_write", capture_plan_and_write)
    plans.append(
        get_executed_plan(
            search(frame(pairwise([1, 2, 1, 3, 4, 3, 5]), "src int, dst int"))
        )
    )
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)], ids=str)
def test_similar_sets_match_brute_force_jaccard(frame, threshold):
    rng = random.Random(5)
    item_lists = [
        [item for item in range(size) if rng.random() < 0.9]
        for size in rng.choices(range(1, 16), k=70)
    ]
    item_lists += [
        None,
        [],
        [None],
        [*item_lists[0], *item_lists[0], None],
        [1, 2, 3, 4, 50],
        [1, 2, 3, 4],
        [1, 2, 3, 4, 51],
    ]
    sets = {
        set_id: set(items or ()) - {None} for set_id, items in enumerate(item_lists)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            [set_id for set_id in sets if len(sets[set_id]) >= 2], 2
        )
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert_rows_equal(
        find_similar_sets(
            frame(enumerate(item_lists), "id int, items array<int>"),
            threshold,
            min_size=2,
        ),
        expected,
    )
