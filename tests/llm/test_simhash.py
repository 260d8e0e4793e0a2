"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from marquee.llm import queries, simhash
from marquee.llm.gray_index import (
    GrayIndex,
    choose_agreeing_blocks,
    find_spanning_edges,
)
from marquee.plans.components import MAX_TASK_EDGES_KEY
from marquee.plans.keyed import MAX_BROADCAST_ROWS_KEY
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    reference_connected_components,
)


def reference_fingerprint(text: str | None, shingle_words: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(1, len(words) - shingle_words + 1)) if words else []
    shingles = (" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_near_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    unsigned = fingerprints.view(np.uint64)
    return set(
        map(
            tuple,
            np.argwhere(
                np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
            ).tolist(),
        )
    )


def generate_clustered_fingerprints(n: int) -> np.ndarray:
    """Generate distinct fingerprints within a few bits of random centres, with about a third in one cluster."""
    rng = np.random.default_rng(1)
    centres = rng.integers(-(2**63), 2**63, 60)[rng.integers(-30, 60, n).clip(0)]
    flip_masks = np.where(
        rng.random((n, 5)) < 0.6, 1 << rng.integers(64, size=(n, 5)), 0
    )
    return np.unique(centres ^ np.bitwise_xor.reduce(flip_masks, axis=1))


@pytest.mark.parametrize("size", [1, 2, 5, 700])
def test_gray_index_search_matches_brute_force(size):
    fingerprints = generate_clustered_fingerprints(900)[:size].view(np.uint64)
    actual = [
        pair
        for batch in GrayIndex(fingerprints).search(fingerprints, 4)
        for pair in zip(*batch)
    ]
    assert Counter(actual) == Counter(brute_force_near_pairs(fingerprints, 4))


@pytest.mark.parametrize(
    ("max_distance", "page_size", "agreeing_blocks"),
    [
        (4, 2048, None),
        (4, 16, None),
        (4, 16, 3),
        (1, 7, None),
        (9, 100, None),
        (0, 16, None),
    ],
)
def test_spanning_edges_preserve_connected_components(
    spark, configure, max_distance, page_size, agreeing_blocks
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    fingerprints = generate_clustered_fingerprints(900)
    nodes = fingerprints.tolist()
    nodes_df = spark.createDataFrame(zip(nodes), "node long")
    edges = find_spanning_edges(
        nodes_df, max_distance, page_size, agreeing_blocks
    ).collect()
    expected = [
        (nodes[src], nodes[dst])
        for src, dst in brute_force_near_pairs(fingerprints, max_distance)
    ]
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, expected)


def test_finds_pairs_differing_in_four_of_five_blocks(spark):
    flip_masks = [
        sum(1 << 13 * block for block in range(5) if block != matching_block)
        for matching_block in range(5)
    ]
    centres = np.random.default_rng(2).integers(2**62, size=5).tolist()
    pairs = [(centre, centre ^ mask) for centre, mask in zip(centres, flip_masks)]
    edges = find_spanning_edges(
        spark.createDataFrame(
            [(node,) for pair in pairs for node in pair], "node long"
        ),
        4,
    )
    assert set(map(frozenset, edges.collect())) == set(map(frozenset, pairs))


def test_agreeing_block_count_grows_with_corpus_size():
    assert [
        choose_agreeing_blocks(n, 4) for n in (0, 10**6, 10**8, 3 * 10**10)
    ] == [1, 1, 2, 3]


def test_simhash_groups_matches_brute_force(spark, samples, configure):
    configure({MAX_TASK_EDGES_KEY: "5"})
    docs = spark.read.parquet(f"{samples}/sf0.01/documents.parquet").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 4
    ]
    assert any(fingerprints[src] != fingerprints[dst] for src, dst in edges)
    expected = Counter(
        (key, f"{fingerprints[key]:016x}", group)
        for key, group in reference_connected_components(fingerprints, edges).items()
    )
    assert to_multiset(queries.simhash_groups(spark, f"{samples}/sf0.01")) == expected


def test_assigns_groups_to_edge_case_rows(odd_docs):
    expected_groups = {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, None: None, -7: -7}
    actual = Counter(
        (key, fingerprint % 2**64, group)
        for key, fingerprint, group in simhash.near_duplicates(odd_docs).collect()
    )
    assert actual == Counter(
        (key, reference_fingerprint(text), expected_groups[key])
        for key, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_deduplication_keeps_one_complete_row_per_group(
    spark, odd_docs, configure, broadcast_rows
):
    configure({MAX_BROADCAST_ROWS_KEY: broadcast_rows})
    # Cover a key shared by two different texts, and a null-key duplicate of a text that has a key.
    extra_docs = documents(
        spark, [(6, generate_text(6, 50)), (None, "one"), (None, generate_text(8, 50))]
    )
    deduplicated = simhash.drop_near_duplicates(
        odd_docs.unionByName(extra_docs, allowMissingColumns=True)
    )
    assert deduplicated.columns == odd_docs.columns
    expected = {
        *(row for row in EDGE_CASE_ROWS if row[0] not in (2, 3, 6)),
        (6, generate_text(6, 50)),
        (None, generate_text(8, 50)),
    }
    assert to_multiset(deduplicated, "doc_id", "text") == Counter(expected)


def test_handles_empty_input(no_docs):
    assert simhash.near_duplicates(no_docs).collect() == []
    assert simhash.drop_near_duplicates(no_docs).collect() == []
