"""A factorisation machine that classifies documents as high or low quality.

The features are hashed words, binned text statistics, and metadata. Each feature has a weight and a latent vector, and
each pairwise interaction is the inner product of two latent vectors. The interactions add up to half of (square of the
sum - sum of the squares), so scoring takes linear time (Rendle, "Factorization Machines", 2010).
"""

import math
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    floor,
    lit,
    log2,
    pmod,
    signum,
    struct,
)
from pyspark.sql.types import NumericType

from landfall.functions.columns import quoted_cols, quoted_col
from landfall.llm.rows import bounded_sample, temp_column_name, store, utf8_of
from landfall.llm.tasks import with_computed_columns

THRESHOLD = 0.3
MAX_EXAMPLES = 16_000

_WORD_SLOTS = 1 << 12
_METADATA_SLOTS = 1 << 10
_NUM_STATISTICS = 12
_NUM_BINS = 16
# Small training sets get extra epochs to reach roughly this many gradient updates.
_MIN_UPDATES = 5000
_NUM_FEATURES = _WORD_SLOTS + _METADATA_SLOTS + _NUM_STATISTICS * (_NUM_BINS + 1)
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            string.ascii_uppercase,
            string.digits,
            ".,",
            set(string.punctuation) - set(".,"),
        )
    ],
    np.float64,
)


class Features(NamedTuple):
    """A sparse feature vector: indices (``slots``) and their values."""

    slots: np.ndarray
    values: np.ndarray


@dataclass
class QualityModel:
    """Factorisation machine parameters. Model size depends on the number of features, not on the training data."""

    metadata: tuple[str, ...]
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logit(self, features: Features) -> float:
        factors = self.factors[features.slots]
        factor_sum = features.values @ factors
        interactions = (
            factor_sum @ factor_sum
            - np.square(features.values) @ np.einsum("ij,ij->i", factors, factors)
        ) / 2
        return float(
            self.bias[0] + features.values @ self.weights[features.slots] + interactions
        )

    def probability(self, features: Features) -> float:
        return (1 + math.tanh(self.logit(features) / 2)) / 2


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    metadata: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    rank: int = 8,
    epochs: int = 4,
) -> QualityModel:
    """Train the model on at most ``max_examples`` labelled documents, sampled by id hash.

    Only features are collected to the driver, at most a few kilobytes per document. Labels other than 0 and 1, null
    ids and labels with no matching document are ignored. Multiple labels for one id are averaged. With no training
    examples, all scores are 0.5. Numeric ``metadata`` columns are binned by magnitude and the rest are treated as
    categorical; null is a separate category.
    """
    valid_labels = labels.select(
        quoted_col(id_column).alias("id"),
        quoted_col(label_column).cast("int").alias("label"),
    )
    valid_labels = (
        valid_labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    texts = documents.select(
        quoted_col(id_column).alias("id"),
        *_input_columns(documents, text_column, metadata),
    )
    matched_labels = valid_labels.join(texts.select("id").distinct(), "id", "left_semi")
    sampled_labels = store(bounded_sample(matched_labels, col("id"), max_examples)).rows

    def extract_packed_features(text: bytes, tags: list[int]) -> tuple[bytes, bytes]:
        indices, values = extract_features(text, tags)
        return indices.astype(np.uint16).tobytes(), values.astype(np.float16).tobytes()

    labelled = texts.join(broadcast(sampled_labels), "id")
    inputs = [col("text"), col("tags")]
    examples = with_computed_columns(
        labelled,
        inputs,
        lambda: extract_packed_features,
        "slots binary, `values` binary",
    )
    examples = examples.groupBy("id").agg(
        F.min(struct("slots", "values", "label")).alias("example")
    )
    sample = (
        examples.select("example.*")
        .toArrow()
        .sort_by([(name, "ascending") for name in ("slots", "label")])
    )
    features = [
        Features(
            np.frombuffer(indices.as_buffer(), np.uint16),
            np.frombuffer(values.as_buffer(), np.float16),
        )
        for indices, values in zip(sample["slots"], sample["values"], strict=True)
    ]
    return _fit(features, sample["label"].to_numpy(), tuple(metadata), rank, epochs)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Texts are never truncated. A null text is treated as empty and scored on its statistics and metadata.
    """

    def score(text: bytes, tags: list[int]) -> tuple[float]:
        return (model.probability(extract_features(text, tags)),)

    scored = with_computed_columns(
        documents,
        _input_columns(documents, text_column, model.metadata),
        lambda: score,
        "score double",
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the documents that ``score_quality`` scores at or above ``threshold``, with their columns unchanged."""
    struct_column = temp_column_name("document")
    packed = documents.select(
        struct("*").alias(struct_column),
        *quoted_cols(dict.fromkeys([text_column, *model.metadata])),
    )
    scored = score_quality(packed, model, text_column=text_column, threshold=threshold)
    return scored.filter(col("predicted") == 1).select(f"{struct_column}.*")


def extract_features(text: bytes, tags: Sequence[int] = ()) -> Features:
    """Build a sparse vector of hashed word counts (normalised to unit length), metadata tags and text statistics.

    Each statistic is linearly interpolated between its two nearest bins.
    """
    words = text.split()
    hashes, word_counts = np.unique(
        np.fromiter(map(zlib.crc32, words), np.uint32, len(words)), return_counts=True
    )
    slot_counts = np.bincount(hashes % _WORD_SLOTS, word_counts)
    word_indices = np.flatnonzero(slot_counts)

    scaled_stats = np.clip(_compute_text_statistics(text, word_counts), 0, 1) * (
        _NUM_BINS - 1
    )
    lower_bins = scaled_stats.astype(np.int64)
    bin_indices = (
        _WORD_SLOTS
        + _METADATA_SLOTS
        + np.arange(_NUM_STATISTICS) * (_NUM_BINS + 1)
        + lower_bins
    )
    indices = np.concatenate(
        [
            word_indices,
            _WORD_SLOTS + np.array(tags, np.int64),
            bin_indices,
            bin_indices + 1,
        ]
    )
    word_values = np.sqrt(slot_counts[word_indices] / max(len(words), 1))
    values = [
        word_values,
        np.ones(len(tags)),
        1 - scaled_stats + lower_bins,
        scaled_stats - lower_bins,
    ]
    return Features(indices, np.concatenate(values, dtype=np.float32))


def _compute_text_statistics(text: bytes, word_counts: np.ndarray) -> list[float]:
    """Compute text statistics, mostly in [0, 1]. ``word_counts`` holds the frequency of each distinct word."""
    num_bytes = max(len(text), 1)
    num_words = max(int(word_counts.sum()), 1)
    lines = text.splitlines() or [b""]
    byte_class_ratios = (
        _BYTE_CLASSES
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / num_bytes
    )
    return [
        *np.sqrt(byte_class_ratios),
        math.log2(num_words) / 15,
        math.log2(num_bytes / num_words) / 6,
        math.log2(1 + num_words / len(lines)) / 10,
        len(word_counts) / num_words,
        math.log(1 + len(word_counts)) / math.log(1 + num_words),
        np.count_nonzero(word_counts == 1) / max(len(word_counts), 1),
        math.sqrt(word_counts.max(initial=0) / num_words),
        len(set(lines)) / len(lines),
    ]


def _input_columns(
    documents: DataFrame, text_column: str, metadata: Sequence[str]
) -> list[Column]:
    def hash_metadata_column(name: str) -> Column:
        value = quoted_col(name)
        if isinstance(documents.select(value).schema[0].dataType, NumericType):
            value = signum(value) * floor(log2(F.abs(value.cast("double")) + 1))
        return pmod(F.hash(lit(name), value.cast("string")), lit(_METADATA_SLOTS))

    return [
        utf8_of(text_column).alias("text"),
        array(*map(hash_metadata_column, metadata)).cast("array<int>").alias("tags"),
    ]


def _fit(
    examples: list[Features],
    labels: np.ndarray,
    metadata: tuple[str, ...],
    rank: int,
    epochs: int,
) -> QualityModel:
    """Minimise logistic loss with AdaGrad. Updates and L2 regularisation apply only to an example's active features."""
    learning_rate, l2_penalty = 0.1, 1e-3
    rng = np.random.default_rng(0)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    factors = rng.normal(0, 0.02 if examples else 0, (_NUM_FEATURES, rank)).astype(
        np.float32
    )
    model = QualityModel(
        metadata,
        np.array([math.log(prior / (1 - prior))]),
        np.zeros(_NUM_FEATURES, np.float32),
        factors,
    )
    parameters = (model.bias, model.weights, model.factors)
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    num_epochs = max(epochs, _MIN_UPDATES // max(len(examples), 1))

    for i in np.concatenate(
        [rng.permutation(len(examples)) for _ in range(num_epochs)]
    ):
        indices = examples[i].slots.astype(np.intp)
        values = examples[i].values.astype(np.float32)
        error = np.float32(model.probability(Features(indices, values)) - labels[i])
        active_factors = model.factors[indices]
        scaled_factors = values[:, None] * active_factors
        gradients = (
            (0, error),
            (indices, error * values + l2_penalty * model.weights[indices]),
            (
                indices,
                error * values[:, None] * (values @ active_factors - scaled_factors)
                + l2_penalty * active_factors,
            ),
        )
        for parameter, accumulator, (index, gradient) in zip(
            parameters, accumulators, gradients, strict=True
        ):
            accumulator[index] = squared_grad_sum = (
                accumulator[index] + gradient * gradient
            )
            parameter[index] -= learning_rate * gradient / np.sqrt(squared_grad_sum)
    return model
