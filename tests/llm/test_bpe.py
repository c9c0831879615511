import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from landfall.llm import bpe
from landfall.llm.corpus import (
    BYTE_LEVEL_TOKENIZER,
    WORD_LEVEL_TOKENIZER,
    get_tokenizer_path,
)
from landfall.llm.queries import bpe_round_trip
from tests.llm.odd_corpus import DOCUMENTS, generate_text, read_rows
from tests.support import assert_rows_equal, measure_shuffle_bytes

# Fragments that could make a word's token IDs depend on its neighbours, including letters added in recent Unicode versions.
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0᠎ 　.,'<|>_1²aZé中́📦\U00011f04",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_digests_match_tokenizers_library(spark, corpus_dir, library):
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows_equal(bpe_round_trip(spark, corpus_dir), expected)


@pytest.mark.parametrize("frequent_words", [0, 40])
def test_encode_matches_library_on_random_text_with_either_join_strategy(
    frame, path, library, frequent_words
):
    rng = random.Random(frequent_words)
    rows = [
        (index % 50 or None, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))))
        for index in range(3000)
    ]
    rows += [row[:2] for row in DOCUMENTS]
    documents_df = frame(rows, "row int, word string")
    encoded_df = bpe.encode(
        documents_df,
        path,
        id_column="row",
        text_column="word",
        frequent_words=frequent_words,
    )
    assert_rows_equal(
        encoded_df,
        [
            (*row, library.encode(row[1] or "", add_special_tokens=False).ids)
            for row in rows
        ],
    )


@pytest.mark.parametrize("frequent_words", [0, 40, 400_000])
def test_round_trip_without_text_column_preserves_null_empty_and_duplicate_rows(
    frame, path, library, frequent_words
):
    rows = [row[:3] for row in DOCUMENTS] * 2
    documents_df = frame(rows, "doc_id int, text string, ranks string")
    ids_by_text = {
        text: library.encode(text or "", add_special_tokens=False).ids
        for _, text, _ in rows
    }
    decoded_df = bpe.round_trip(
        documents_df, path, keep_text=False, frequent_words=frequent_words
    )
    assert_rows_equal(
        decoded_df,
        [
            (doc_id, passthrough, ids_by_text[text], text or "")
            for doc_id, text, passthrough in rows
        ],
    )


def test_encode_preserves_order_of_low_rank_high_rank_and_unranked_words(
    frame, path, library
):
    # 40,000 frequent words, enough to overflow a smallint, and 5,000 rare ones.
    words = [f" w{index}" for index in [*range(45_000), *range(40_000)]]
    random.Random(4).shuffle(words)
    rows = [
        (start, "".join(words[start : start + 500]))
        for start in range(0, len(words), 500)
    ]
    encoded_df = bpe.encode(
        frame(rows, "doc_id int, text string"),
        path,
        keep_text=False,
        frequent_words=40_000,
    )
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, library.encode(text, add_special_tokens=False).ids)
            for doc_id, text in rows
        ],
    )


def test_encoding_frequent_words_shuffles_fewer_bytes_than_repartitioning_text(
    spark, frame, path
):
    rng = random.Random(5)
    words = generate_text(5, 3000).split()
    rows = [
        (doc_id, " ".join(rng.choices(words, k=2000)) + f" {doc_id}")
        for doc_id in range(400)
    ]
    documents_df = frame(rows, "doc_id int, text string")
    baseline_bytes = measure_shuffle_bytes(
        spark, documents_df.repartition("doc_id").collect
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: bpe.encode(documents_df, path, keep_text=False).collect()
        )
        < 0.75 * baseline_bytes
    )


def test_decode_matches_library_on_arbitrary_ids(frame, path, library):
    rng = random.Random(3)
    id_sequences = [
        rng.choices([*range(90, 256), 50256, 99999], k=rng.randrange(8))
        for _ in range(2000)
    ]
    id_sequences.append(list(range(50257)))
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_sequences
    ]
    expected += [(None, ""), ([None, 64], "a")]
    assert_rows_equal(
        bpe.decode(frame([(ids,) for ids, _ in expected], "ids array<int>"), path),
        expected,
    )


def test_documents_spanning_multiple_batches_round_trip(frame, path):
    rows = [(doc_id, generate_text(doc_id, 1000) * 100) for doc_id in range(6)]
    decoded_df = bpe.decode(
        bpe.encode(frame(rows, "doc_id int, text string"), path).coalesce(1), path
    )
    assert decoded_df.columns == ["doc_id", "text", "ids", "decoded"]
    assert decoded_df.filter("text = decoded").count() == len(rows)


def test_rejects_non_byte_level_tokenizer(frame):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.build_word_table(
            frame([], "text string"), get_tokenizer_path(WORD_LEVEL_TOKENIZER)
        )
