"""Text scoring with a small causal self-attention language model trained on the corpus itself.

The model uses a class-factored softmax. The network predicts the next subword's class from the preceding subwords, and
corpus counts give the subword's probability within that class. This yields a normalised distribution over the whole
vocabulary at a small fraction of the cost of a full softmax.

Training is data-parallel: in each phase, every task trains a replica on its own partition and the parameters are then
averaged. The phases add up to one epoch, so each training token is a target exactly once.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from landfall.llm.attention import Adam, AttentionNetwork
from landfall.llm.subwords import Vocabulary
from landfall.llm.tasks import map_rows, with_computed_columns_batched

CONTEXT_LENGTH = 16
WINDOW_OVERLAP = 4
EMBEDDING_DIM = 16
NUM_CLASSES = 64
EMBEDDED_SUBWORDS = 2048
# (share of documents in sixteenths, learning rate) per phase. The short early phases move the replicas into the same
# loss basin, where parameter averaging is effective.
TRAINING_PHASES = ((1, 0.02), (3, 0.01), (12, 0.004))

_TOKENS_PER_STEP = 4096
_SHUFFLE_BUFFER_TOKENS = 1 << 20
_PARTIAL_SUMS = 16


class ContextWindows(NamedTuple):
    """Windows of ``context + 1`` subword ids, with a mask of the targets (ids after the first) to score."""

    ids: np.ndarray
    scored: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A network with lookup arrays indexed by subword id. The extra ``boundary`` id starts and ends every text."""

    id_type: np.dtype
    input_rows: np.ndarray
    classes: np.ndarray
    log_share_of_class: np.ndarray
    network: AttentionNetwork
    parameters: np.ndarray

    @property
    def boundary(self) -> int:
        return len(self.classes) - 1

    def lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of subwords in each text, including the end-of-text token."""
        return np.array([len(text) // self.id_type.itemsize + 1 for text in texts])

    def windows(self, texts: Sequence[bytes], overlap: int) -> ContextWindows:
        """Build sliding windows that score each subword and end-of-text token once. The overlap is context only."""
        context_length = self.network.context
        stride = self.network.context - overlap
        lengths = self.lengths(texts)
        starts = np.cumsum(lengths) - lengths
        subwords = np.frombuffer(b"".join(texts), self.id_type).astype(np.int32)
        boundaries = np.append(
            starts - np.arange(len(texts)), [len(subwords)] * context_length
        )
        sequence = np.insert(subwords, boundaries, self.boundary)

        window_counts = np.maximum(1, -((overlap - lengths) // stride))
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        offsets = (
            np.arange(len(text_indices))
            - (np.cumsum(window_counts) - window_counts)[text_indices]
        ) * stride
        mask = np.arange(context_length) < (lengths[text_indices] - offsets)[:, None]
        mask[offsets > 0, :overlap] = False
        return ContextWindows(
            sliding_window_view(sequence, context_length + 1)[
                starts[text_indices] + offsets
            ],
            mask,
        )

    def batches(
        self, windows: ContextWindows
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield mini-batches of ``(inputs, targets, mask)`` for the network."""
        inputs = self.input_rows.take(windows.ids)[:, :-1]
        targets = self.classes.take(windows.ids)[:, 1:]
        batch_size = max(1, _TOKENS_PER_STEP // self.network.context)
        for i in range(0, len(inputs), batch_size):
            yield inputs[i : i + batch_size], targets[
                i : i + batch_size
            ], windows.scored[i : i + batch_size]

    def log10_probabilities(
        self, texts: Sequence[bytes], overlap: int = WINDOW_OVERLAP
    ) -> np.ndarray:
        """Return the log10 probability of each text, including the end-of-text token."""
        windows = self.windows(texts, overlap)
        lengths = self.lengths(texts)
        log_probs = self.log_share_of_class.take(windows.ids[:, 1:][windows.scored])
        class_log_probs = [
            self.network.log_probabilities(self.parameters, *batch)
            for batch in self.batches(windows)
        ]
        log_probs += np.concatenate(class_log_probs)
        return np.add.reduceat(log_probs, np.cumsum(lengths) - lengths) / math.log(10)


def train_language_model(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    context_length: int = CONTEXT_LENGTH,
    embedding_dim: int = EMBEDDING_DIM,
    num_classes: int = NUM_CLASSES,
    embedded_subwords: int = EMBEDDED_SUBWORDS,
) -> LanguageModel:
    """Train a model on every token in the ``subwords`` column. Empty input gives a near-uniform distribution.

    ``encoded_df`` is scanned several times, so it should be materialised first.
    The ``embedded_subwords`` most frequent subwords get their own input embeddings; the rest share one per class.
    """
    texts_df = encoded_df.select(coalesce("subwords", lit(b"")).alias("subwords"))
    model = _init_model(
        _count_subwords(texts_df, vocabulary),
        vocabulary,
        context_length,
        embedding_dim,
        num_classes,
        embedded_subwords,
    )
    bucket = pmod(xxhash64("subwords"), lit(16))
    start = 0
    for num_buckets, learning_rate in TRAINING_PHASES:
        model = _train_phase(
            model,
            texts_df.filter(bucket.between(start, start + num_buckets - 1)),
            learning_rate,
        )
        start += num_buckets
    return model


def score_texts(
    encoded_df: DataFrame, model: LanguageModel, overlap: int = WINDOW_OVERLAP
) -> DataFrame:
    """Add ``n_subwords``, ``score`` and ``perplexity``. The score is the log10 probability of the whole text.

    The end-of-text token counts as a subword, so an empty or null text has one subword and a finite score. Subwords
    not seen in training also get finite scores.
    """
    if not 0 <= overlap < model.network.context:
        raise ValueError("the overlap must be shorter than the context")
    model_bc = encoded_df.sparkSession.sparkContext.broadcast(model)

    def score_batch(subwords: pa.BinaryArray) -> list[pa.Array]:
        texts = subwords.to_pylist()
        blocks = _iter_blocks(zip(texts), model_bc.value.id_type)
        scores = np.concatenate(
            [model_bc.value.log10_probabilities(block, overlap) for block in blocks]
        )
        return [pa.array(model_bc.value.lengths(texts)), pa.array(scores)]

    inputs = [coalesce("subwords", lit(b""))]
    scored_df = with_computed_columns_batched(
        encoded_df, inputs, lambda: score_batch, "n_subwords long, score double"
    )
    return scored_df.withColumn(
        "perplexity", F.pow(lit(10), -col("score") / col("n_subwords"))
    )


def _init_model(
    counts: np.ndarray,
    vocabulary: Vocabulary,
    context_length: int,
    embedding_dim: int,
    num_classes: int,
    embedded_subwords: int,
) -> LanguageModel:
    """Build an untrained model.

    Subwords are sorted alphabetically, word-final ones last, and binned into classes of roughly equal frequency.
    """
    unigram_probs = counts + 1000 / len(counts)
    unigram_probs /= unigram_probs.sum()
    pieces = [*vocabulary.pieces(), ""]
    order = sorted(
        range(len(pieces)),
        key=lambda piece_id: (pieces[piece_id].endswith("</w>"), pieces[piece_id]),
    )
    # Cap each subword at one class's probability mass, so very frequent subwords do not leave classes empty.
    capped_probs = np.minimum(unigram_probs[order], 1 / num_classes)
    bins = (
        (np.cumsum(capped_probs) - capped_probs / 2) / capped_probs.sum() * num_classes
    ).astype(np.intp)
    class_ids = np.empty(len(pieces), np.intp)
    class_ids[order] = np.unique(bins, return_inverse=True)[1]
    class_probs = np.bincount(class_ids, unigram_probs)

    frequent_ids = np.argsort(-unigram_probs, kind="stable")[:embedded_subwords]
    input_rows = class_ids.copy()
    input_rows[frequent_ids] = len(class_probs) + np.arange(len(frequent_ids))
    network = AttentionNetwork(
        len(class_probs) + len(frequent_ids),
        len(class_probs),
        context_length,
        embedding_dim,
    )
    within_class_log_probs = np.log(unigram_probs / class_probs[class_ids])
    parameters = network.initial_parameters(np.log(class_probs))
    return LanguageModel(
        vocabulary.id_type,
        input_rows,
        class_ids,
        within_class_log_probs,
        network,
        parameters,
    )


def _count_subwords(texts_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    vocab_size = vocabulary.size
    id_type = vocabulary.id_type

    def count_partition(rows: Iterator[tuple]) -> np.ndarray:
        counts = np.zeros(vocab_size + 1)
        for block in _iter_blocks(rows, id_type):
            counts += np.append(
                np.bincount(
                    np.frombuffer(b"".join(block), id_type), minlength=vocab_size
                ),
                len(block),
            )
        return counts

    return _sum_over_tasks(texts_df, count_partition, vocab_size + 1)


def _train_phase(
    model: LanguageModel, texts_df: DataFrame, learning_rate: float
) -> LanguageModel:
    model_bc = texts_df.sparkSession.sparkContext.broadcast(model)

    def train_partition(rows: Iterator[tuple]) -> np.ndarray:
        """Return the trained parameters weighted by token count, with the count appended."""
        base_model = model_bc.value
        rng = np.random.default_rng(0)
        num_tokens = 0
        optimiser = Adam(base_model.parameters, learning_rate)
        for block in _iter_blocks(rows, base_model.id_type):
            windows = base_model.windows(block, overlap=0)
            order = rng.permutation(len(windows.ids))
            for batch in base_model.batches(
                ContextWindows(*(array.take(order, axis=0) for array in windows))
            ):
                optimiser.step(
                    base_model.network.gradient(optimiser.parameters, *batch)
                )
            num_tokens += int(windows.scored.sum())
        return np.append(optimiser.parameters.astype(np.float64), 1) * num_tokens

    totals = _sum_over_tasks(texts_df, train_partition, len(model.parameters) + 1)
    return (
        replace(model, parameters=(totals[:-1] / totals[-1]).astype(np.float32))
        if totals[-1]
        else model
    )


def _sum_over_tasks(
    df: DataFrame, partition_fn: Callable[[Iterator[tuple]], np.ndarray], size: int
) -> np.ndarray:
    """Sum one vector per partition. Tree aggregation bounds the collected data regardless of the partition count."""

    def sum_vectors(rows: Iterator[tuple]) -> np.ndarray:
        return sum((np.frombuffer(vector) for (vector,) in rows), np.zeros(size))

    vectors_df = map_rows(
        df, lambda rows: [(partition_fn(rows).tobytes(),)], "vector binary"
    )
    partial_sums_df = map_rows(
        vectors_df.repartition(_PARTIAL_SUMS),
        lambda rows: [(sum_vectors(rows).tobytes(),)],
        "vector binary",
    )
    return sum_vectors(partial_sums_df.collect())


def _iter_blocks(rows: Iterator[tuple], id_type: np.dtype) -> Iterator[list[bytes]]:
    block, num_tokens = [], 0
    for (subwords,) in rows:
        block.append(subwords)
        num_tokens += len(subwords) // id_type.itemsize + CONTEXT_LENGTH
        if num_tokens >= _SHUFFLE_BUFFER_TOKENS:
            yield block
            block, num_tokens = [], 0
    if block:
        yield block
