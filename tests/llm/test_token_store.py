import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from landfall.errors import TableExistsError
from landfall.llm import perfect_hash
from landfall.llm.corpus import (
    BYTE_LEVEL_TOKENIZER,
    WORD_LEVEL_TOKENIZER,
    get_tokenizer_path,
)
from landfall.llm.queries import token_store_round_trip
from landfall.llm.subwords import Vocabulary, with_subwords
from landfall.llm.token_store import TokenReader, TokenStore
from landfall.session import session_settings
from tests.llm.odd_corpus import generate_text, read_rows
from tests.support import NO_COALESCE_CONF, assert_rows_equal


@pytest.mark.parametrize("count", [1, 2, 3, 17, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    high, low = np.random.default_rng(count).integers(
        2**64, size=(2, count), dtype=np.uint64
    )
    pilots, slots = perfect_hash.build(high, low)
    keys = zip(high.tolist(), low.tolist(), strict=True)
    computed_slots = [
        perfect_hash.compute_slot(*key, int(pilots[key[0] % len(pilots)]), count)
        for key in keys
    ]
    assert computed_slots == slots.tolist()
    assert sorted(computed_slots) == list(range(count))


def test_token_ids_match_reference_tokenizer_on_normalisation_edge_cases(spark, frame):
    tokenizer_path = get_tokenizer_path(WORD_LEVEL_TOKENIZER)
    rng = random.Random(1)
    edge_cases = [
        *"İẞK\xa0\u3000\u0301\u0338\x00\x85Σ中📦7'",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'S",
        "a",
        " ",
    ]
    texts = [
        f"{generate_text(i, 60)} {''.join(rng.choices(edge_cases, k=rng.randrange(5)))}"
        for i in range(2000)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (
            text,
            np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, "<u2"
            ).tobytes(),
        )
        for text in texts
    ]
    assert_rows_equal(
        with_subwords(
            frame(zip(texts), "text string"), Vocabulary(spark, tokenizer_path)
        ),
        expected,
    )


def test_round_trip_matches_reference_tokenizer_with_contiguous_offsets(
    spark, corpus_dir
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_LEVEL_TOKENIZER))
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, len(token_ids), zlib.crc32(np.array(token_ids, "<u4").tobytes()))
        )
    with session_settings(spark, NO_COALESCE_CONF):
        stored_df = token_store_round_trip(spark, corpus_dir)
    assert_rows_equal(stored_df.drop("start"), expected)

    rows = sorted(
        stored_df.collect(),
        key=lambda row: (row.doc_id is not None, row.doc_id, row.start),
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]


def test_key_lookup_across_many_shards_and_index_partitions(spark, frame, tmp_path):
    tokenizer_path = get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    rows = [(f"page/{i:03d}", generate_text(i, i)) for i in range(150)] + [
        ("twice", "same")
    ] * 2
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [[*tokenizer.encode(text).ids, 50256] for _, text in rows]
    documents_df = frame(rows, "name string, text string")
    token_store = TokenStore(spark, str(tmp_path))
    token_store.write(
        documents_df,
        tokenizer_path,
        50256,
        key_column="name",
        shard_bytes=300,
        keys_per_part=2,
    )

    shards = sorted((tmp_path / "shards").iterdir())
    assert len(shards) > 70
    assert np.frombuffer(
        b"".join(shard.read_bytes() for shard in shards), "<u2"
    ).tolist() == sum(expected, [])
    with TokenReader(token_store.path) as reader:
        assert [reader.get(key).ids.tolist() for key, _ in rows] == expected
        assert reader.get("twice", copy=1).start == reader.get("twice").start + 2
        assert not any(map(reader.get, [None, "", *range(1000)]))
    assert_rows_equal(
        token_store.fetch(frame([("absent",)], "doc_id string")),
        [("absent", 0, None, None)],
    )
    with pytest.raises(TableExistsError):
        token_store.write(documents_df, tokenizer_path, 50256, key_column="name")
