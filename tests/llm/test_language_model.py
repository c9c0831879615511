import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm.attention import AttentionNetwork
from landfall.llm.corpus import (
    WORD_LEVEL_TOKENIZER,
    in_fold,
    read_corpus_table,
    get_tokenizer_path,
)
from landfall.llm.language_model import (
    ContextWindows,
    score_texts,
    train_language_model,
)
from landfall.llm.queries import language_model_scores
from landfall.llm.rows import document_key, store
from landfall.llm.sql import UNIGRAM_BASELINE
from landfall.llm.subwords import Vocabulary, with_subwords
from landfall.llm.word_counts import compute_unigram_scores
from tests.llm.odd_corpus import run_sql
from tests.support import get_data_dir

NETWORK = AttentionNetwork(inputs=7, outputs=5, context=4, width=3)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark, get_tokenizer_path(WORD_LEVEL_TOKENIZER))


@pytest.fixture(scope="module")
def encoded(spark, vocabulary):
    documents_df = read_corpus_table(
        spark, get_data_dir("sf0.01"), "documents"
    ).repartition(2)
    return store(
        with_subwords(documents_df, vocabulary).select(
            "subwords", in_fold(1).alias("held_out")
        )
    ).rows


@pytest.fixture(scope="module")
def model(encoded, vocabulary):
    return train_language_model(encoded.filter("NOT held_out"), vocabulary)


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda row: (str(row[:-1]), row[-1]))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.7, len(NETWORK.initial_parameters(np.zeros(5))))
    inputs = rng.integers(7, size=(3, 4))
    targets = rng.integers(5, size=(3, 4))
    loss_mask = rng.random((3, 4)) < 0.7

    def compute_loss(weights):
        return -NETWORK.log_probabilities(weights, inputs, targets, loss_mask).mean()

    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in np.eye(len(parameters)) * 1e-6
    ]
    assert NETWORK.gradient(parameters, inputs, targets, loss_mask) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_attention_is_causal():
    parameters = np.random.default_rng(2).normal(
        0, 0.7, len(NETWORK.initial_parameters(np.zeros(5)))
    )
    inputs = np.array([[0, 1, 2, 3], [0, 6, 2, 3]])
    original, perturbed = NETWORK.log_probabilities(
        parameters, inputs, inputs * 0, inputs >= 0
    ).reshape(2, 4)
    assert np.isclose(original, perturbed).tolist() == [True, False, False, False]


@pytest.mark.parametrize("overlap", [0, 4, 15])
def test_overlapping_windows_score_each_token_and_eos_once(model, overlap):
    sequences = [list(range(length)) for length in [*range(60), 0]]
    ids, score_mask = model.windows(
        [np.array(sequence, model.id_type).tobytes() for sequence in sequences], overlap
    )
    assert ids[:, 1:][score_mask].tolist() == [
        token for sequence in sequences for token in [*sequence, model.boundary]
    ]


def test_score_is_independent_of_other_texts_in_batch(encoded, model):
    encoded_texts = [b"", *(row.subwords for row in encoded.take(20))]
    unbatched_scores = [model.log10_probabilities([text])[0] for text in encoded_texts]
    assert model.log10_probabilities(encoded_texts) == pytest.approx(
        unbatched_scores, rel=1e-6
    )


def test_next_subword_probabilities_sum_to_one(model):
    ids = np.tile(np.arange(300, 317), (len(model.classes), 1))
    ids[:, -1] = np.arange(len(model.classes))
    is_last = np.tile(np.arange(16) == 15, (len(ids), 1))
    batches = model.batches(ContextWindows(ids, is_last))
    class_log_probs = np.concatenate(
        [model.network.log_probabilities(model.parameters, *batch) for batch in batches]
    )
    assert np.exp(class_log_probs + model.log_share_of_class).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_held_out_likelihood_exceeds_unigram_and_shuffled_baselines(encoded, model):
    sequences = [
        (np.frombuffer(subwords, model.id_type).tolist(), held_out)
        for subwords, held_out in encoded.collect()
    ]
    token_counts = Counter(
        token for ids, held_out in sequences if not held_out for token in [*ids, None]
    )
    total_tokens = token_counts.total()
    held_out_sequences = [ids for ids, held_out in sequences if held_out]
    unigram_score = sum(
        math.log10((token_counts[token] + 0.5) / total_tokens)
        for ids in held_out_sequences
        for token in [*ids, None]
    )
    shuffled_texts = (
        np.array(random.Random(1).sample(ids, len(ids)), model.id_type).tobytes()
        for ids in held_out_sequences
    )

    score = (
        score_texts(encoded.filter("held_out"), model).agg(F.sum("score")).first()[0]
    )
    assert score > 0.96 * unigram_score
    assert score > 0.93 * model.log10_probabilities(list(shuffled_texts)).sum()


def test_scores_are_finite_and_baseline_matches_reference_sql(spark, corpus_dir):
    rows = language_model_scores(spark, corpus_dir).collect()
    assert all(-math.inf < row.score < 0 for row in rows)
    expected_rows = in_order(run_sql(UNIGRAM_BASELINE, corpus_dir))
    for actual, expected in zip(
        in_order(row[:6] for row in rows), expected_rows, strict=True
    ):
        assert actual[:-1] == expected[:-1]
        assert actual[-1] == pytest.approx(expected[-1], rel=1e-9)


def test_unigram_scores_match_between_broadcast_lookup_and_join(spark, odd_corpus):
    documents_df = read_corpus_table(spark, odd_corpus, "documents")
    key = document_key("doc_id", "text")
    training_df = documents_df.filter(~in_fold(1))
    results = (
        compute_unigram_scores(
            documents_df, training_df, key, frequent_words=limit
        ).collect()
        for limit in (10**6, 5)
    )
    broadcast_rows, joined_rows = map(in_order, results)
    assert [row[:-1] for row in joined_rows] == [row[:-1] for row in broadcast_rows]
    assert [row[-1] for row in joined_rows] == pytest.approx(
        [row[-1] for row in broadcast_rows], rel=1e-9
    )
