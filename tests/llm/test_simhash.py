import random
import re
from itertools import combinations

import pytest
import xxhash

from landfall.llm import simhash
from landfall.llm.corpus import read_corpus_table
from landfall.llm.queries import simhash_groups
from landfall.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.odd_corpus import read_rows
from tests.support import assert_rows_equal, measure_shuffle_bytes


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return components


def cluster_fingerprints(fingerprints, max_distance):
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(set(fingerprints), 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


def reference_duplicate_groups(data_dir):
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    ]
    groups = cluster_fingerprints([fingerprint for _, fingerprint in rows], 4)
    for doc_id, fingerprint in rows:
        member_ids = [
            other_id
            for other_id, other_fingerprint in rows
            if other_fingerprint in groups[fingerprint] and other_id is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None), groups[
            fingerprint
        ]


def test_groups_match_brute_force_reference(spark, corpus_dir):
    assert_rows_equal(
        simhash_groups(spark, corpus_dir),
        [row[:3] for row in reference_duplicate_groups(corpus_dir)],
    )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_edges_respect_max_distance_and_form_expected_components(frame, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [
        0,
        -1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(1800)),
    ]
    for _ in range(700):
        mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        flipped = rng.choice(fingerprints[:3] + fingerprints[-40:]) ^ mask
        fingerprints.append((flipped + 2**63) % 2**64 - 2**63)
    edges = find_fingerprint_edges(
        frame(zip([*fingerprints, None]), "fingerprint long"), max_distance, passes=2
    ).collect()
    assert all(0 < hamming_distance(*edge) <= max_distance for edge in edges)
    assert find_connected_components(fingerprints, edges) == cluster_fingerprints(
        fingerprints, max_distance
    )


def test_shuffle_writes_less_than_one_byte_per_variant(spark):
    fingerprints_df = spark.range(4000).selectExpr("xxhash64(id) AS fingerprint")
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: find_fingerprint_edges(fingerprints_df).collect()
        )
        < 4000 * 2081
    )


def test_wider_folds_produce_same_edges(frame, monkeypatch):
    rng = random.Random(5)
    # Bit flips at these positions can cancel out when a fingerprint is folded to 16 or 21 bits.
    bit_positions = [0, 1, 16, 21, 32, 42, 48, 62, 63]
    fingerprints = [
        sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(9))) - 2**63
        for _ in range(40)
    ]
    fingerprints_df = frame(zip(fingerprints), "fingerprint long")
    edges = find_fingerprint_edges(fingerprints_df, passes=1).collect()
    assert find_connected_components(fingerprints, edges) == cluster_fingerprints(
        fingerprints, 4
    )
    monkeypatch.setattr(simhash, "_FOLDS_PER_BUCKET", 1 << 21)
    assert_rows_equal(find_fingerprint_edges(fingerprints_df, passes=1), edges)


def test_grouping_preserves_null_and_duplicate_rows(frame):
    rows = [
        (None, None),
        (3, ""),
        (2, " "),
        (1, "one"),
        (1, "one"),
        (1, "two"),
        (None, "two"),
        (None, "three"),
    ]
    groups_df = find_near_duplicate_groups(
        frame(rows, "doc_id long, text string")
    ).drop("fingerprint")
    assert_rows_equal(
        groups_df,
        [(None, 2), (3, 2), (2, 2), (1, 1), (1, 1), (1, 1), (None, 1), (None, None)],
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark, odd_corpus):
    documents_df = read_corpus_table(spark, odd_corpus, "documents")
    deduplicated_df = drop_near_duplicates(documents_df)
    min_id_by_group = {
        group: min_id for _, _, min_id, group in reference_duplicate_groups(odd_corpus)
    }
    assert_rows_equal(deduplicated_df.select("doc_id"), zip(min_id_by_group.values()))
    assert deduplicated_df.exceptAll(documents_df).isEmpty()
