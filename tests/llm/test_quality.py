"""The documents built in this module are synthetic test data."""

from itertools import combinations

import numpy as np
import pytest

from landfall.llm.corpus import (
    QUALITY_FOLD,
    train_corpus_quality_model,
    in_fold,
    read_corpus_table,
)
from landfall.llm.quality import (
    Features,
    QualityModel,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from landfall.llm.queries import quality_scores
from tests.llm.odd_corpus import read_rows
from tests.support import assert_rows_equal, get_data_dir


def test_linear_time_logit_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = QualityModel(
        (), rng.normal(size=1), rng.normal(size=50), rng.normal(size=(50, 4))
    )
    indices = rng.permutation(50)[:12]
    values = rng.normal(size=12)
    pairs = combinations(zip(indices, values, strict=True), 2)
    interactions = sum(
        model.factors[i] @ model.factors[j] * x * y for (i, x), (j, y) in pairs
    )
    linear = model.bias[0] + values @ model.weights[indices]
    assert model.logit(Features(indices, values)) == pytest.approx(
        linear + interactions
    )


def test_predicts_held_out_labels(spark):
    data_dir = get_data_dir("sf0.1")
    labels = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    held_out = [
        row
        for row in quality_scores(spark, data_dir).filter("held_out").collect()
        if row.doc_id in labels
    ]
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels[row.doc_id] == label
                ]
            )
            >= min_recall
        )


def test_learns_interaction_between_word_and_metadata(frame):
    rows = [
        (doc_id, ["north", "south"][doc_id % 2], ["a", None][doc_id // 2 % 2])
        for doc_id in range(1200)
    ]
    documents_df = frame(rows, "doc_id int, text string, score string")
    positive_rows = [row for row in rows if (row[1] == "north") == (row[2] == "a")]
    labels_df = frame(
        [(row[0], int(row in positive_rows)) for row in rows], "doc_id int, quality int"
    )
    model = train_quality_model(
        documents_df, labels_df, metadata=["score"], max_examples=800
    )
    assert_rows_equal(drop_low_quality(documents_df, model), positive_rows)


def test_held_out_labels_do_not_leak_into_training(spark, odd_corpus, tmp_path):
    documents_df, labels_df = (
        read_corpus_table(spark, odd_corpus, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "quality", labels_df.quality.bitwiseXOR(in_fold(QUALITY_FOLD).cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    baseline_model, flipped_model = (
        train_corpus_quality_model(spark, documents_df, data_dir)
        for data_dir in (odd_corpus, str(tmp_path))
    )
    assert np.array_equal(baseline_model.factors, flipped_model.factors)


def test_every_row_gets_a_probability(spark, corpus_dir):
    scores_df = quality_scores(spark, corpus_dir)
    valid_df = scores_df.filter(
        "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.3) AND held_out IS NOT NULL"
    )
    assert_rows_equal(
        valid_df.select("doc_id"), read_rows(corpus_dir, "documents", "doc_id")
    )


def test_scores_default_to_one_half_without_labels(frame):
    documents_df = frame([(1, None), (2, "word")], "doc_id int, text string")
    model = train_quality_model(documents_df, frame([], "doc_id int, quality int"))
    assert_rows_equal(
        score_quality(documents_df, model), [(1, None, 0.5, 1), (2, "word", 0.5, 1)]
    )
