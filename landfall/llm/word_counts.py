"""A smoothed word-level unigram model, used as a baseline for language model scores."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log10, size

from landfall.llm.rows import get_most_frequent_words, store, utf8_of
from landfall.llm.tasks import Batches, map_batches, with_computed_columns_batched
from landfall.operators.joins import skew_join

FREQUENT_WORDS = 300_000
SMOOTHING = 0.5


def count_words(documents_df: DataFrame, text_column: str = "text") -> DataFrame:
    """Return each distinct ``word``, as bytes, with its ``count``.

    Splits on ASCII whitespace and lowercases A-Z. Every text, even a null one, ends with an empty end-of-text token.
    """

    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                pc.value_counts(_tokenize(batch["text"]).flatten()).flatten(),
                names=["word", "count"],
            )

    batch_counts_df = map_batches(
        documents_df.select(utf8_of(text_column).alias("text")),
        count_per_batch,
        "word binary, count long",
    )
    return batch_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def compute_unigram_scores(
    documents_df: DataFrame,
    training_df: DataFrame,
    key: Column,
    *,
    text_column: str = "text",
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each distinct ``key``.

    Rows with the same key must have the same text. The score sums ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over the
    text's tokens, where ``c`` is the token's count in ``training_df``, ``N`` is the total number of training tokens
    and ``V`` is the vocabulary size.

    Counts for up to ``frequent_words`` of the most frequent words are broadcast; the rest are looked up with a join.
    """
    counts_df, metrics = store(
        count_words(training_df, text_column),
        tokens=F.sum("count"),
        distinct=count("*"),
    )
    total_tokens = metrics["tokens"] or 0
    log_count = log10(col("count") + SMOOTHING)
    frequent_table = (
        get_most_frequent_words(counts_df, frequent_words)
        .select("word", log_count)
        .toArrow()
    )
    frequent_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        frequent_table.combine_chunks()
    )

    def score_batch(texts: pa.BinaryArray) -> list[pa.Array]:
        known_words, log_counts = (
            column.combine_chunks() for column in frequent_broadcast.value.columns
        )
        tokenized = _tokenize(texts)
        words = tokenized.flatten()
        offsets = tokenized.offsets.to_numpy()
        word_scores = log_counts.take(pc.index_in(words, known_words))
        unmatched_indices = np.flatnonzero(
            word_scores.is_null().to_numpy(zero_copy_only=False)
        )
        unmatched_words = pa.ListArray.from_arrays(
            np.searchsorted(unmatched_indices, offsets), words.take(unmatched_indices)
        )
        return [
            tokenized.value_lengths(),
            pa.array(
                np.add.reduceat(word_scores.fill_null(0).to_numpy(), offsets[:-1])
            ),
            unmatched_words,
        ]

    texts_df = documents_df.select(key.alias("key"), utf8_of(text_column).alias("text"))
    schema = "n_tokens long, frequent_sum double, others array<binary>"
    partial_scores_df = with_computed_columns_batched(
        texts_df, [col("text")], lambda: score_batch, schema
    )
    partial_scores_df = store(
        partial_scores_df.drop("text").dropDuplicates(["key"])
    ).rows
    rare_df = skew_join(
        partial_scores_df.select("key", explode("others").alias("word")),
        counts_df,
        ["word"],
    )
    rare_df = rare_df.groupBy("key").agg(
        count("*").alias("n_rare"), F.sum(log_count).alias("rare_sum")
    )
    joined_df = (
        partial_scores_df.withColumn("others", size("others"))
        .join(rare_df, "key", "left")
        .fillna(0, ["n_rare", "rare_sum"])
    )

    oov_count = col("others") - col("n_rare")
    log_numerator = (
        col("frequent_sum") + col("rare_sum") + oov_count * math.log10(SMOOTHING)
    )
    log_denominator = col("n_tokens") * math.log10(
        total_tokens + SMOOTHING * (metrics["distinct"] + 1)
    )
    return joined_df.select(
        "key",
        "n_tokens",
        (col("n_tokens") - oov_count).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (log_numerator - log_denominator).alias("base_score"),
    )


def _tokenize(texts: pa.BinaryArray) -> pa.ListArray:
    """Lowercase and split on ASCII whitespace. An appended space produces the empty end-of-text token."""
    padded = pc.binary_join_element_wise(texts, b"", b" ").view(pa.string())
    return pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.ascii_lower(padded))
    ).view(pa.list_(pa.binary()))
