import numpy as np
import pytest

from landfall.llm.neighbours import build_index
from landfall.llm.queries import nearest_neighbours
from tests.llm.odd_corpus import EMBEDDINGS, INVALID_VECTORS, read_rows
from tests.support import assert_rows_equal, get_data_dir

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, queries, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    for query_id, query in queries:
        scores = (vectors * query).sum(axis=1)
        nearest = [idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id][
            :k
        ]
        yield from (
            (query_id, rank, int(ids[idx]), scores[idx])
            for rank, idx in enumerate(nearest, 1)
        )


def compute_recall(results, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in results}) / len(
        expected_pairs
    )


def test_nearest_neighbours_has_high_recall_and_exact_scores(spark):
    data_dir = get_data_dir("sf0.1")
    rows = read_rows(data_dir, "embeddings", "vec_id", "embedding")
    expected = list(
        brute_force_knn(rows, [row for row in rows if row[0] % 20 == 0], 20)
    )
    results = nearest_neighbours(spark, data_dir).collect()
    vectors = dict(rows)
    assert sorted(row[:2] for row in results) == sorted(row[:2] for row in expected)
    assert compute_recall(results, expected) >= 0.95
    assert max(row.footrule_rank for row in results) < len(rows) / 3
    exact_scores = [
        np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in results
    ]
    assert [row.score for row in results] == pytest.approx(exact_scores, abs=1e-14)


def test_recall_with_clusters_unequal_norms_many_segments_and_unseen_queries(frame):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(8, 24))[rng.integers(8, size=4000)] + rng.normal(
        size=(4000, 24)
    )
    rows = list(enumerate((vectors * rng.lognormal(0, 0.5, (4000, 1))).tolist()))
    index = build_index(
        frame(rows, SCHEMA), pivots=256, pivots_per_vector=32, segment_size=1000
    )
    depth = index.depth_for_recall(frame(rows[:100], SCHEMA), 10)
    results = index.search(
        frame(rows[100:300], SCHEMA), 10, depth, queries_per_block=64
    ).collect()
    assert depth < 1000
    assert (
        compute_recall(results, list(brute_force_knn(rows, rows[100:300], 10))) >= 0.93
    )


def test_ties_between_identical_vectors_are_broken_by_smallest_id(frame):
    rng = np.random.default_rng(2)
    rows = [
        (vec_id, [3.0, 3.1, 3.2] if vec_id % 3 else rng.normal(size=3).tolist())
        for vec_id in range(600)
    ]
    results_df = build_index(frame(rows, SCHEMA), segment_size=100).search(
        frame(rows[4:5] * 2, SCHEMA), 5, depth=5
    )
    assert_rows_equal(
        results_df.select("rank", "vec_id"), list(enumerate([1, 2, 5, 7, 8], 1)) * 2
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, odd_corpus
):
    valid_rows = EMBEDDINGS[: -len(INVALID_VECTORS)]
    expected = brute_force_knn(
        valid_rows, [row for row in valid_rows if row[0] % 20 == 0], 20
    )
    assert_rows_equal(
        nearest_neighbours(spark, odd_corpus).drop("footrule_rank"), expected
    )


def test_pads_shorter_vectors_and_preserves_duplicate_rows(frame):
    index = build_index(
        frame([(1, [2.0]), (1, [2.0]), (2, [1.0, 5.0]), (None, [9.0])], SCHEMA)
    )
    results_df = index.search(frame([(3, [1.0, 1.0, 7.0])], SCHEMA), 5, None)
    assert_rows_equal(
        results_df.select("vec_id", "score"), [(2, 6.0), (1, 2.0), (1, 2.0)]
    )


def test_empty_table_returns_no_neighbours(spark, empty_corpus):
    assert nearest_neighbours(spark, empty_corpus).collect() == []
