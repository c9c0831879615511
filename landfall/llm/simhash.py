"""Near-duplicate detection using SimHash and a meet-in-the-middle search for similar fingerprints.

Two fingerprints within Hamming distance ``d`` are both within ``ceil(d / 2)`` of some third value. Each distinct
fingerprint therefore emits all variants in that Hamming ball. The variants are shuffled, and collisions yield edges.

Variants are partitioned into buckets by their *fold*, the XOR of their 16-bit chunks. Flipping one bit of a value flips
one bit of its fold, so a fingerprint's 2,081 variants have only 137 folds, regardless of the bucket count. Variants
with the same fold are shuffled as a single copy of the fingerprint and expanded within their bucket.

No variant can become a hot key: fingerprints are deduplicated first, so the number sharing a variant is bounded by the
size of the Hamming ball. They are linked to a single hub rather than pairwise, which gives the same connected components.
"""

import math
from functools import cache, partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from landfall.functions.columns import quoted_col
from landfall.llm.rows import store, utf8_of
from landfall.llm.tasks import Batches, map_batches, with_computed_columns
from landfall.operators.graphs import connected_components
from landfall.operators.joins import skew_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Variants are shuffled in multiple passes so that only one pass's shuffle data is on disk at a time.
PASSES = 4

_BITS = 64
_SEED = 42
_VARIANTS_AT_ONCE = 2_000_000
_SHINGLES_AT_ONCE = 1 << 16
# With fewer bits, a large cluster of near-duplicates would skew its variants into a few buckets.
_LEAST_FOLD_BITS = 16
# Balanced buckets need many folds each, so above two million fingerprints the fold width grows one bit per doubling.
_FOLDS_PER_BUCKET = 32


def with_fingerprints(
    documents: DataFrame, text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``fingerprint``, a long in which each bit is set if it is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null, empty and blank texts have fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> tuple[int]:
        return (_compute_simhash(text.lower().split(), shingle_words),)

    return with_computed_columns(
        documents,
        [utf8_of(text_column)],
        lambda: compute_fingerprint,
        "fingerprint long",
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, passes: int = PASSES
) -> DataFrame:
    """Return verified edges (``src``, ``dst``) connecting ``fingerprint`` values within ``max_distance`` bits.

    Every such pair is connected either directly or transitively. Null and duplicate fingerprints are ignored.
    """
    distinct, metrics = store(
        fingerprints.select("fingerprint").dropna().distinct(), count=F.count("*")
    )
    variants_per_pass = (
        metrics["count"] * len(_hamming_ball_masks(max_distance)) / passes
    )
    num_buckets = max(1, math.ceil(variants_per_pass / _VARIANTS_AT_ONCE))
    fold_bits = max(
        _LEAST_FOLD_BITS, math.ceil(math.log2(passes * num_buckets * _FOLDS_PER_BUCKET))
    )
    variants = _emit_variants(distinct, max_distance, fold_bits, num_buckets)
    find_edges = partial(
        _find_bucket_edges, max_distance=max_distance, fold_bits=fold_bits
    )
    variant_fold = col("fold").bitwiseXOR(col("flip"))

    def find_edges_for_pass(pass_index: int) -> DataFrame:
        pass_variants = variants.filter(
            pmod(xxhash64(variant_fold), passes) == pass_index
        )
        edges = map_batches(
            pass_variants.repartition(num_buckets, variant_fold),
            find_edges,
            "src long, dst long",
        )
        return store(edges.distinct()).rows

    return reduce(DataFrame.union, map(find_edges_for_pass, range(passes))).distinct()


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    passes: int = PASSES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Texts with no words all have fingerprint 0 and form one group. Rows with duplicate ids are grouped independently by
    their text. ``component_id`` is null only if every id in the group is null.
    """
    texts = documents.select(
        quoted_col(id_column).alias("doc_id"), quoted_col(text_column).alias("text")
    )
    fingerprints = store(
        with_fingerprints(texts, "text", shingle_words).drop("text")
    ).rows
    groups = _cluster_fingerprints(fingerprints, max_distance, passes)
    return skew_join(fingerprints, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    passes: int = PASSES,
) -> DataFrame:
    """Keep exactly one unchanged row per group from ``find_near_duplicate_groups``: the one with the minimum id.

    Ties on id are broken by a hash of the text.
    """
    document_struct = struct("*").alias("document")
    packed = documents.select(
        document_struct,
        quoted_col(id_column).alias("doc_id"),
        quoted_col(text_column).alias("text"),
    )
    # Hashing the texts twice is cheaper than materializing them with their fingerprints.
    fingerprinted = (
        with_fingerprints(packed, "text", shingle_words)
        .withColumn("tie", xxhash64("text"))
        .drop("text")
    )
    groups = _cluster_fingerprints(
        store(fingerprinted.select("doc_id", "fingerprint")).rows, max_distance, passes
    )
    min_id_member = F.min(
        struct(col("first_id").isNull().alias("is_null"), "first_id", "fingerprint")
    )
    representatives = (
        groups.groupBy("component")
        .agg(min_id_member.alias("kept"))
        .select("kept.first_id", "kept.fingerprint")
    )

    # Include the id in the join key to spread large groups of duplicates across tasks.
    join_key = struct(
        col("doc_id").alias("id"), col("fingerprint").alias("bits")
    ).alias("key")
    candidates = fingerprinted.select(join_key, "tie", "document").join(
        representatives.toDF("doc_id", "fingerprint").select(join_key), "key", "semi"
    )
    return (
        candidates.groupBy("key")
        .agg(min_by("document", "tie").alias("document"))
        .select("document.*")
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, passes: int
) -> DataFrame:
    """Cluster fingerprints into connected components, returning one row per ``fingerprint``.

    ``first_id`` is the fingerprint's minimum document id, ``component`` is its component label, and ``component_id``
    is the minimum document id in that component.
    """
    components = connected_components(
        find_fingerprint_edges(fingerprints, max_distance, passes)
    ).toDF("fingerprint", "component")
    min_doc_ids = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    labelled = min_doc_ids.join(components, "fingerprint", "left")
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(labelled, component_ids, ["component"])


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_SEED),
    )
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_AT_ONCE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


@cache
def _hamming_ball_masks(max_distance: int) -> np.ndarray:
    """Return all bit masks with at most ``ceil(max_distance / 2)`` bits set, in ascending order of popcount."""
    bit_positions = (
        bits
        for count in range(math.ceil(max_distance / 2) + 1)
        for bits in combinations(range(_BITS), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    )


@cache
def _hamming_masks_by_fold(max_distance: int, fold_bits: int) -> dict[int, np.ndarray]:
    """Group the masks from ``_hamming_ball_masks`` by the bits they flip in the XOR fold."""
    masks = _hamming_ball_masks(max_distance)
    flips = np.bitwise_xor.reduce(
        [masks >> shift for shift in range(0, _BITS, fold_bits)]
    ) % (1 << fold_bits)
    return {flip: masks[flips == flip] for flip in np.unique(flips).tolist()}


def _emit_variants(
    distinct: DataFrame, max_distance: int, fold_bits: int, num_buckets: int
) -> DataFrame:
    """Group ``fingerprints`` by ``fold`` and emit one row per ``flip``, representing their variants with that flip."""
    flips = list(_hamming_masks_by_fold(max_distance, fold_bits))
    chunks = (
        shiftrightunsigned("fingerprint", shift) for shift in range(0, _BITS, fold_bits)
    )
    fold = pmod(
        reduce(lambda acc, chunk: acc.bitwiseXOR(chunk), chunks), 1 << fold_bits
    )
    # Each fingerprint is replicated once per flip, so size the partitions by the exploded output, not the input.
    num_partitions = math.ceil(
        num_buckets * len(flips) / len(_hamming_ball_masks(max_distance))
    )
    by_fold = (
        distinct.withColumn("fold", fold)
        .repartition(num_partitions, "fold")
        .groupBy("fold")
    )
    return by_fold.agg(collect_list("fingerprint").alias("fingerprints")).withColumn(
        "flip", explode(lit(flips))
    )


def _find_bucket_edges(batches: Batches, max_distance: int, fold_bits: int) -> Batches:
    """Expand one bucket's rows into variants and emit edges between fingerprints that share a variant."""
    if not (input_batches := list(batches)):
        return
    bucket = pa.Table.from_batches(input_batches).combine_chunks().to_batches()[0]
    fingerprints = bucket["fingerprints"].flatten().to_numpy().view(np.uint64)
    flips = (
        bucket["flip"].take(bucket["fingerprints"].value_parent_indices()).to_numpy()
    )
    by_flip = [
        (fingerprints[flips == flip], masks)
        for flip, masks in _hamming_masks_by_fold(max_distance, fold_bits).items()
    ]
    source_fingerprints = np.concatenate(
        [np.repeat(group, len(masks)) for group, masks in by_flip]
    )
    variants = np.concatenate(
        [(group[:, None] ^ masks).ravel() for group, masks in by_flip]
    )
    yield from _find_collision_edges(
        source_fingerprints, variants, max_distance
    ).to_batches()


def _find_collision_edges(
    fingerprints: np.ndarray, variants: np.ndarray, max_distance: int
) -> pa.Table:
    """Link fingerprints that share a variant to the one nearest that variant, keeping edges within ``max_distance``."""
    sort_order = np.argsort(variants)
    duplicate_positions = np.flatnonzero(np.diff(variants[sort_order]) == 0)
    collisions = sort_order[np.union1d(duplicate_positions, duplicate_positions + 1)]
    distances = np.bitwise_count(fingerprints[collisions] ^ variants[collisions])
    collisions = collisions[
        np.lexsort((fingerprints[collisions], distances, variants[collisions]))
    ]
    members = fingerprints[collisions]
    variants = variants[collisions]
    hubs = members[np.searchsorted(variants, variants)]
    is_edge = (hubs != members) & (np.bitwise_count(hubs ^ members) <= max_distance)
    edges = np.unique(
        np.sort(
            np.column_stack([hubs[is_edge], members[is_edge]]).view(np.int64), axis=1
        ),
        axis=0,
    )
    return pa.table({"src": edges[:, 0], "dst": edges[:, 1]})
