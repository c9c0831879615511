"""Subword tokenization on executors, using a Hugging Face ``tokenizers`` file."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from landfall.llm.rows import utf8_of
from landfall.llm.tasks import concat_binary, pack_binary, with_computed_columns_batched

# Size limit of each Python worker's token id cache, measured in bytes of cached words.
_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 200
_PROBE_TEXT = "It's 12  words,\tor\nfewer:  naïve ( ones ) ".encode()


class Vocabulary:
    """A tokenizer config, broadcast to the executors. ``id_type`` is the narrowest dtype that fits its token ids."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        settings = Path(tokenizer_path).read_text(encoding="utf-8")
        self.settings = spark.sparkContext.broadcast(settings)
        self.size = _load(settings).get_vocab_size()
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def pieces(self) -> list[str]:
        """Return the token strings, indexed by id."""
        return list(map(_load(self.settings.value).id_to_token, range(self.size)))


def with_subwords(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``subwords``, the packed token ids of each text.

    No special tokens, truncation or padding are applied. A null text yields no tokens.
    """

    def make_encode_fn():
        encoder = _get_encoder(vocabulary.settings.value, vocabulary.id_type)
        return lambda texts: [encoder.encode(texts)]

    return with_computed_columns_batched(
        documents, [utf8_of(text_column)], make_encode_fn, "subwords binary"
    )


class _CachingEncoder:
    """An encoder that caches token ids per word when the tokenizer encodes words independently.

    This applies to tokenizers that use an end-of-word suffix and discard whitespace.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype):
        self._tokenizer = tokenizer
        self._id_type = id_type
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.binary())
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._piece_sizes = np.array(
            [len((token or "").removesuffix(word_suffix)) for token in tokens]
        )
        per_word_ids = np.concatenate([self._ids(word) for word in _PROBE_TEXT.split()])
        supports_word_cache = word_suffix and not tokenizer.model.unk_token
        self._goes_by_words = supports_word_cache and np.array_equal(
            per_word_ids, self._ids(_PROBE_TEXT)
        )

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        if not self._goes_by_words:
            return self._one_by_one(texts)
        # Dictionary-encode the batch's words, since the indices take less memory than the strings.
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        word_lists = pa.ListArray.from_arrays(
            word_lists.offsets, word_lists.values.view(pa.binary()).dictionary_encode()
        )
        return concat_binary(
            self._ids_of_distinct(word_lists.values.dictionary).take(
                word_lists.values.indices
            ),
            word_lists,
        )

    def _ids_of_distinct(self, words: pa.BinaryArray) -> pa.BinaryArray:
        # Build the hash table on the input words (the smaller side) and probe it with the cached words.
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )

        chunks = (
            uncached_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(uncached_words), _WORDS_PER_CALL)
        )
        self._word_ids, self._words = (
            pa.concat_arrays([self._word_ids, *map(self._in_one_call, chunks)]),
            pa.concat_arrays([self._words, uncached_words]),
        )
        ids = self._word_ids.take(cache_indices)
        if self._words.nbytes > _CACHE_BYTES:
            self._words, self._word_ids = words, ids
        return ids

    def _in_one_call(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode the words in a single tokenizer call, then use token lengths to split the ids by word.

        This amortises the per-call overhead, which is about the cost of encoding one word. It is only valid if
        normalisation preserves word lengths and the tokens cover every byte; otherwise words are encoded separately.
        """
        text = b" ".join(words.to_numpy(zero_copy_only=False))
        word_lengths = pc.binary_length(words).to_numpy()
        normalizer = self._tokenizer.normalizer
        normalised = (
            normalizer.normalize_str(text.decode(errors="replace")).encode()
            if normalizer
            else text
        )
        ids = self._ids(text)
        token_lengths = self._piece_sizes.take(ids)
        if (
            list(map(len, normalised.split(b" "))) != word_lengths.tolist()
            or token_lengths.sum() != word_lengths.sum()
        ):
            return self._one_by_one(words)
        return pack_binary(
            ids,
            np.bincount(
                np.searchsorted(word_lengths.cumsum(), token_lengths.cumsum()),
                minlength=len(words),
            ),
        )

    def _one_by_one(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        return pa.array(
            (self._ids(text.as_py()).tobytes() for text in texts), pa.binary()
        )

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, self._id_type)


@lru_cache(maxsize=1)
def _load(settings: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(settings)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _get_encoder(settings: str, id_type: np.dtype) -> _CachingEncoder:
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(_load(settings), id_type)
