"""Tests that sequence packing preserves all token ids, leaves no gaps and balances attention cost."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marquee.llm import queries
from marquee.llm.packing import (
    AttentionCost,
    assign_to_sequences,
    pack,
    assemble_sequences,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text

QUADRATIC_COST = AttentionCost(linear=0, quadratic=1)


def sum_contiguous_spans(spans) -> dict:
    """Return the total length per key of ``(key, start, length)`` spans, asserting they are contiguous from 0."""
    end_offsets = defaultdict(int)
    for key, start, length in sorted(spans, key=lambda span: span[1]):
        assert start == end_offsets[key] and length > 0
        end_offsets[key] += length
    return dict(end_offsets)


def assert_valid_packing(pieces, rows, library_ids, capacity):
    packed_tokens = Counter(
        (piece.doc_id, piece.start + n, token, piece.doc_tokens)
        for piece in pieces
        for n, token in enumerate(np.frombuffer(piece.token_ids, "<u4").tolist())
    )
    docs_with_eos = [(key, [*library_ids(text), 1]) for key, text in rows]
    assert packed_tokens == Counter(
        (key, n, token, len(ids))
        for key, ids in docs_with_eos
        for n, token in enumerate(ids)
    )
    sequence_lengths = sum_contiguous_spans(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert (
        max(sequence_lengths.values()) <= capacity
        and sum(sequence_lengths.values()) == packed_tokens.total()
    )
    return sequence_lengths


def test_assigns_pieces_by_lowest_cost_rather_than_most_free_space():
    # With pieces [6] and [4, 3], the second sequence has more tokens but a lower cost (25 vs. 36).
    expected = [
        (0, 0, 6, 0, 0),
        (1, 0, 4, 1, 0),
        (2, 0, 3, 1, 4),
        (3, 0, 2, 1, 7),
        (4, 0, 2, 0, 6),
    ]
    assert assign_to_sequences([6, 4, 3, 2, 2], 10, QUADRATIC_COST) == expected


def test_splits_document_only_when_it_fits_in_no_sequence():
    assert assign_to_sequences([7, 7, 6], 10, QUADRATIC_COST) == [
        (0, 0, 7, 0, 0),
        (1, 0, 7, 1, 0),
        (2, 0, 3, 0, 7),
        (2, 3, 3, 1, 7),
    ]


@given(st.lists(st.integers(1, 100), max_size=40), st.integers(1, 32))
def test_uses_minimum_number_of_sequences(lengths, capacity):
    pieces = assign_to_sequences(lengths, capacity, AttentionCost())
    assert sum_contiguous_spans(piece[:3] for piece in pieces) == dict(
        enumerate(lengths)
    )
    sequence_lengths = sum_contiguous_spans(
        (sequence, offset, length) for _, _, length, sequence, offset in pieces
    )
    assert (
        len(sequence_lengths) == -(-sum(lengths) // capacity)
        and max(sequence_lengths.values(), default=0) <= capacity
    )


def test_cost_variance_is_lower_than_with_naive_concatenation():
    lengths = np.random.default_rng(0).lognormal(5, 0.8, 3000).astype(int).clip(1, 1000)
    _, _, piece_lengths, sequence_ids, _ = np.array(
        assign_to_sequences(lengths.tolist(), 2048, QUADRATIC_COST)
    ).T
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 2048))
    baseline_costs = np.bincount(
        boundaries[:-1] // 2048, QUADRATIC_COST(np.diff(boundaries))
    )
    assert (
        np.bincount(sequence_ids, QUADRATIC_COST(piece_lengths)).std()
        < 0.8 * baseline_costs.std()
    )


def test_handles_edge_case_rows_and_empty_input(
    odd_docs, no_docs, vocabulary, library_ids
):
    assert_valid_packing(
        pack(odd_docs, vocabulary, end_id=1).collect(),
        EDGE_CASE_ROWS,
        library_ids,
        2048,
    )
    assert pack(no_docs, vocabulary, end_id=1).collect() == []
    with pytest.raises(ValueError):
        pack(no_docs, vocabulary, end_id=1, capacity=0)


def test_sharded_packing_is_independent_of_input_partitioning(
    spark, vocabulary, library_ids
):
    # The duplicate rows skew one shard so that it exceeds a single packing pool.
    rows = [(n, generate_text(n, n % 90)) for n in range(300)] + [
        (300, generate_text(0, 700))
    ] * 400
    docs = documents(spark, rows)
    pieces = pack(docs, vocabulary, 1, capacity=64, shard_bytes=100_000)
    sequence_lengths = assert_valid_packing(pieces.collect(), rows, library_ids, 64)
    assert len({sequence_id >> 32 for sequence_id in sequence_lengths}) > 10
    assert to_multiset(
        pack(docs.repartition(5), vocabulary, 1, capacity=64, shard_bytes=100_000)
    ) == to_multiset(pieces)


def test_assemble_sequences_concatenates_pieces_in_order(
    spark, vocabulary, library_ids
):
    pieces = pack(
        documents(spark, [(1, "b"), (2, "a longer one")]),
        vocabulary,
        1,
        capacity=8,
        cost=QUADRATIC_COST,
    )
    (sequence,) = assemble_sequences(pieces).collect()
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == [
        *library_ids("a longer one"),
        1,
        *library_ids("b"),
        1,
    ]
    assert (sequence.piece_lengths, sequence.cost) == ([4, 2], 20)


def test_packed_pieces_has_correct_checksums_and_minimal_padding(
    spark, samples, library_ids
):
    docs = spark.read.parquet(f"{samples}/sf0.001/documents.parquet").collect()
    token_ids = {
        row.doc_id: np.array([*library_ids(row.text), 1], "<u4") for row in docs
    }
    pieces = queries.packed_pieces(spark, f"{samples}/sf0.001").collect()
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    assert len({row.sequence_id for row in pieces}) == -(
        -sum(map(len, token_ids.values())) // 2048
    )
