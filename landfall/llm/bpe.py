"""Byte-level BPE using joins: each distinct word is encoded once, and its token ids are joined back by position.

Text is split into words only where the tokenizer's own pattern always splits, so concatenating the words' ids gives the
ids of the whole text. Decoding joins each id to the bytes of its piece.

A bounded number of frequent words are joined by broadcast, which also keeps every hot key out of the shuffle. Rare
words go through a shuffle join and are aggregated per document. Each document is shuffled once to join with them. It is
shuffled as a list of word frequency ranks, which is smaller than its text, unless the text is kept and must be shuffled
anyway. Frequent words and ids stay in per-document arrays, since exploding them into rows would cost several times as
much as everything else.
"""

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, ShortType, StructType
from tokenizers import Tokenizer

from landfall.frames import small_frame
from landfall.functions.columns import quoted_cols
from landfall.llm.rows import (
    document_key,
    get_most_frequent_words,
    releasing_shuffles,
    temp_column_name,
    store,
    text_or_empty,
)
from landfall.llm.tasks import (
    Batches,
    concat_binary,
    map_batches,
    pack_binary,
    unpack_binary,
    with_computed_columns,
)
from landfall.workspace import staged

# Matches optional whitespace followed by either letters that end at ASCII punctuation or whitespace, or everything up
# to the next whitespace. Also matches trailing whitespace. Never splits a special token such as <|endoftext|>.
_WORD_PATTERN = r"(?U)\s*+(?:\p{L}++(?=[\s!-/:-@])|\S++)|\s++"
_PACKED_ID_DTYPE = np.dtype("<i4")
_ELEMENTS_PER_BATCH = 500_000
# Sentinel ranks for a rare word, which has no rank, and for a word whose rank overflows a smallint.
_RARE, _LARGE = -1, -2


class EncodingOptions(NamedTuple):
    """Options for ``encode`` and ``round_trip``.

    ``id_column`` is only used to distribute duplicate texts across tasks; it may contain duplicates or nulls. Token ids
    are returned as an array, or as packed little-endian 32-bit integers if ``as_bytes`` is set. ``frequent_words``
    limits the broadcast size and does not affect the result.
    """

    id_column: str = "doc_id"
    text_column: str = "text"
    keep_text: bool = True
    as_bytes: bool = False
    frequent_words: int = 400_000


def build_word_table(
    documents: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and token ``ids``, packed in the smallest dtype that fits."""
    config = _read_tokenizer_config(tokenizer_path)
    broadcast_config = documents.sparkSession.sparkContext.broadcast(json.dumps(config))
    id_type = _id_type(config)

    def make_word_encoder() -> Callable[[str], tuple[bytes]]:
        tokenizer = Tokenizer.from_str(broadcast_config.value)
        return lambda word: (
            np.array(
                tokenizer.encode(word, add_special_tokens=False).ids, id_type
            ).tobytes(),
        )

    word_counts = (
        documents.select(explode(_words(text_or_empty(text_column))).alias("word"))
        .groupBy("word")
        .count()
    )
    return with_computed_columns(
        word_counts, [col("word")], make_word_encoder, "ids binary"
    )


def encode(documents: DataFrame, tokenizer_path: str, **options) -> DataFrame:
    """Add token ``ids``, matching the tokenizers library with no added special tokens, truncation or padding.

    Null or empty text produces no ids. See ``EncodingOptions`` for the supported ``options``.
    """
    prepared, encode_batches, schema = _prepare_encoding(
        documents, tokenizer_path, EncodingOptions(**options), {"ids"}
    )
    return _unpack_passthrough_columns(map_batches(prepared, encode_batches, schema))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids``, in either output format of ``encode``, into a ``decoded`` column, keeping special tokens.

    Null and empty arrays decode to an empty string. As in the tokenizers library, out-of-vocabulary ids are skipped and
    invalid UTF-8 is replaced with U+FFFD. Null ids are also skipped.
    """
    packed = encoded.select(
        _pack_passthrough_columns(encoded, {"ids", "decoded"}), "ids"
    )
    return _decode_rows(packed, iter, packed.schema, tokenizer_path)


def round_trip(documents: DataFrame, tokenizer_path: str, **options) -> DataFrame:
    """Apply ``encode`` then ``decode``, using one fewer Python worker per task than calling them separately."""
    prepared, encode_batches, schema = _prepare_encoding(
        documents, tokenizer_path, EncodingOptions(**options), {"ids", "decoded"}
    )
    return _decode_rows(prepared, encode_batches, schema, tokenizer_path)


def build_piece_table(spark: SparkSession, tokenizer_path: str) -> DataFrame:
    """Build a lookup table from each vocabulary ``id`` to the bytes of its ``piece``."""
    config = _read_tokenizer_config(tokenizer_path)
    # A byte-level vocabulary maps visible Latin-1 bytes to themselves, and the rest to characters starting at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)).difference(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
    pieces = {
        token_id: bytes(map(char_to_byte.get, piece))
        for piece, token_id in config["model"]["vocab"].items()
    }
    pieces |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return small_frame(spark, pieces.items(), "id int, piece binary")


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _read_tokenizer_config(tokenizer_path: str) -> dict:
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if not is_byte_level or pre_tokenizer["add_prefix_space"] or config["normalizer"]:
        raise ValueError(
            f"{tokenizer_path} is no byte-level BPE without a normaliser and a prefix space"
        )
    return config | {"truncation": None, "padding": None}


def _id_type(config: dict) -> np.dtype:
    return np.min_scalar_type(
        max(
            *config["model"]["vocab"].values(),
            *(t["id"] for t in config["added_tokens"]),
        )
    )


def _prepare_encoding(
    documents: DataFrame,
    tokenizer_path: str,
    options: EncodingOptions,
    replaced_columns: set[str],
) -> tuple[DataFrame, Callable[[Batches], Batches], StructType]:
    """Return a DataFrame of each ``row`` with its words, a function that encodes its batches, and the output schema."""
    id_column, text_column, keep_text, as_bytes, max_frequent_words = options
    id_type = _id_type(_read_tokenizer_config(tokenizer_path))
    row = _pack_passthrough_columns(
        documents,
        replaced_columns if keep_text else {*replaced_columns, text_column.lower()},
    )
    keyed = documents.select(
        document_key(id_column, text_column).alias("key"),
        row,
        text_or_empty(text_column).alias("text"),
    )
    with releasing_shuffles(documents), staged(
        build_word_table(documents, tokenizer_path, text_column)
    ) as (word_table, _):
        frequent_words = get_most_frequent_words(word_table, max_frequent_words)
        rare_ids_by_doc = store(
            _lookup_rare_word_ids(keyed, word_table, frequent_words)
        ).rows.hint("merge")
        words_by_rank = (
            frequent_words.toArrow()
            .sort_by([("count", "descending")])
            .select(["word", "ids"])
        )
        broadcast_words = documents.sparkSession.sparkContext.broadcast(
            words_by_rank.combine_chunks()
        )

    def with_ranks(batches: Batches) -> Batches:
        known_words = broadcast_words.value["word"].combine_chunks()
        return (
            _words_to_ranks(batch, known_words)
            for batch in _split_batches(batches, lambda b: b["words"])
        )

    def encode_batches(batches: Batches) -> Batches:
        known_ids = broadcast_words.value["ids"].combine_chunks()
        for batch in (
            with_ranks(batches)
            if keep_text
            else _split_batches(batches, lambda b: b["ranks"])
        ):
            rare_ids = pack_binary(
                unpack_binary(batch["ids"], np.dtype("u1")).values.to_numpy(),
                batch["sizes"].flatten(),
            )
            indices = batch["ranks"].flatten().to_numpy().astype(np.int32)
            indices[indices == _LARGE] = batch["large_ranks"].flatten().to_numpy()
            # Fill the positions that match no frequent word with the rare words' ids, which are in the same order.
            indices[indices == _RARE] = len(known_ids) + np.arange(len(rare_ids))
            ids = unpack_binary(
                concat_binary(
                    pa.concat_arrays([known_ids, rare_ids]).take(indices),
                    batch["ranks"],
                ),
                id_type,
            )
            ids = ids.cast(pa.list_(pa.int32()))
            result = (
                pack_binary(ids.values.to_numpy(), ids.value_lengths())
                if as_bytes
                else ids
            )
            yield pa.record_batch([batch["row"], result], names=["row", "ids"])

    words = _words(col("text")).alias("words")
    if keep_text:
        prepared = keyed.join(rare_ids_by_doc, "key", "left").select(
            "row", words, "ids", "sizes"
        )
    else:
        ranked_schema = keyed.select("key", "row").schema.toNullable()
        ranked_schema = ranked_schema.add("ranks", ArrayType(ShortType())).add(
            "large_ranks", ArrayType(IntegerType())
        )
        ranked = map_batches(
            keyed.select("key", "row", words), with_ranks, ranked_schema
        )
        prepared = ranked.join(rare_ids_by_doc, "key", "left").drop("key")
    ids_type = BinaryType() if as_bytes else ArrayType(IntegerType())
    return (
        prepared,
        encode_batches,
        StructType([prepared.schema["row"]]).add("ids", ids_type).toNullable(),
    )


def _words_to_ranks(batch: pa.RecordBatch, known_words: pa.Array) -> pa.RecordBatch:
    """Replace ``words`` with their ``ranks``. The few that overflow a smallint go in ``large_ranks``, in order."""
    offsets = np.append(0, np.cumsum(batch["words"].value_lengths()))
    ranks = (
        pc.index_in(batch["words"].flatten(), known_words).fill_null(_RARE).to_numpy()
    )
    is_large = ranks > np.iinfo(np.int16).max
    small_ranks = pa.ListArray.from_arrays(
        offsets, np.where(is_large, _LARGE, ranks).astype(np.int16)
    )
    large_ranks = pa.ListArray.from_arrays(
        np.searchsorted(np.flatnonzero(is_large), offsets), ranks[is_large]
    )
    return (
        batch.drop_columns("words")
        .append_column("ranks", small_ranks)
        .append_column("large_ranks", large_ranks)
    )


def _lookup_rare_word_ids(
    keyed: DataFrame, word_table: DataFrame, frequent_words: DataFrame
) -> DataFrame:
    """For each document ``key``, return its rare words' ``ids``, concatenated in order, and their byte ``sizes``."""
    words = keyed.select(
        "key", posexplode_outer(_words(col("text"))).alias("position", "word")
    )
    rare_words = words.join(broadcast(frequent_words), "word", "left_anti").join(
        word_table.hint("merge"), "word"
    )
    # Deduplicate with collect_set, since duplicate rows emit the same rare words again.
    ordered_ids = array_sort(
        collect_set(struct("position", col("ids").cast("string").alias("ids")))
    )["ids"]
    aggregated = (
        rare_words.repartition("key").groupBy("key").agg(ordered_ids.alias("parts"))
    )
    sizes = transform("parts", octet_length)
    return aggregated.select(
        "key", array_join("parts", "").cast("binary").alias("ids"), sizes.alias("sizes")
    )


def _decode_rows(
    df: DataFrame,
    with_ids: Callable[[Batches], Batches],
    schema: StructType,
    tokenizer_path: str,
) -> DataFrame:
    """Decode ``df``, using ``with_ids`` to first convert its batches to ``schema``: a ``row`` and its ``ids``."""
    lookup_schema, decoded_schema = (
        StructType([*schema]).add(*field)
        for field in (("id", "integer"), ("decoded", "binary"))
    )
    with_lookups = map_batches(
        df,
        lambda batches: _prepend_id_lookup_rows(with_ids(batches)),
        lookup_schema.toNullable(),
    )
    joined = with_lookups.join(
        broadcast(build_piece_table(df.sparkSession, tokenizer_path)), "id", "left"
    )
    decoded = map_batches(joined, _decode_batches, decoded_schema.toNullable())
    return _unpack_passthrough_columns(
        decoded.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))
    )


def _pack_passthrough_columns(df: DataFrame, excluded_columns: set[str]) -> Column:
    """Pack the passthrough columns into the struct ``row``. A placeholder first field keeps the struct non-empty."""
    passthrough_columns = (
        name for name in df.columns if name.lower() not in excluded_columns
    )
    return struct(
        lit(True).alias(temp_column_name("filler")), *quoted_cols(passthrough_columns)
    ).alias("row")


def _unpack_passthrough_columns(df: DataFrame) -> DataFrame:
    return df.select("row.*", *df.columns[1:]).drop(df.schema["row"].dataType.names[0])


def _id_lists(batch: pa.RecordBatch) -> pa.ListArray:
    ids = batch["ids"]
    return (
        unpack_binary(ids, _PACKED_ID_DTYPE)
        if ids.type == pa.binary()
        else ids.cast(pa.list_(pa.int32()))
    )


def _prepend_id_lookup_rows(batches: Batches) -> Batches:
    """Before each batch of documents, emit a lookup row for every token id not yet seen in this task.

    A broadcast join preserves row order, so each piece reaches ``_decode_batches`` before the documents that need it.
    """
    seen_ids = pa.array([], pa.int32())
    for batch in _split_batches(batches, _id_lists):
        ids = pc.unique(_id_lists(batch).flatten())
        new_ids = ids.filter(pc.invert(pc.is_in(ids, seen_ids)))
        seen_ids = pa.concat_arrays([seen_ids, new_ids])
        yield batch.take(pa.nulls(len(new_ids), pa.int32())).append_column(
            "id", new_ids
        )
        yield batch.append_column("id", pa.nulls(len(batch), pa.int32()))


def _decode_batches(batches: Batches) -> Batches:
    ids = pa.array([], pa.int32())
    pieces = pa.array([], pa.binary())
    for batch in _split_batches(batches, _id_lists):
        lookups = batch.filter(batch["row"].is_null())
        documents = batch.filter(batch["row"].is_valid())
        ids = pa.concat_arrays([ids, lookups["id"]])
        pieces = pa.concat_arrays([pieces, lookups["piece"].fill_null(b"")])
        id_lists = _id_lists(documents)
        indices = pc.index_in(id_lists.flatten(), ids)
        if indices.null_count:
            raise RuntimeError("a document overtook the pieces of its ids")
        yield documents.select(["row", "ids"]).append_column(
            "decoded", concat_binary(pieces.take(indices), id_lists)
        )


def _split_batches(
    batches: Batches, get_lists: Callable[[pa.RecordBatch], pa.ListArray]
) -> Batches:
    """Split batches at document boundaries into slices with roughly equal numbers of list elements."""
    for batch in batches:
        slice_ids = (
            np.cumsum(get_lists(batch).value_lengths().fill_null(0).to_numpy())
            // _ELEMENTS_PER_BATCH
        )
        for start, size in zip(
            *np.unique(slice_ids, return_index=True, return_counts=True)[1:],
            strict=True,
        ):
            yield batch.slice(start, size)
