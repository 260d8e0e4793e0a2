"""Tests for the token-counting transducer against the tokenizers library."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import queries
from marquee.llm.token_counts import CountingTransducer, TokenCounter, count_tokens
from marquee.llm.vocabulary import load_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_text, edge_case_texts


@pytest.fixture(scope="module")
def counters(vocabulary):
    """Return a default counter and one that composes many short chunks and often evicts its cached transitions."""
    return [
        TokenCounter(vocabulary),
        TokenCounter(vocabulary, chunk_bytes=3, max_transitions=50),
    ]


def assert_token_counts(counters, library_ids, texts):
    for counter in counters:
        assert counter(pa.array(texts, pa.string())).to_pylist() == [
            len(library_ids(text)) for text in texts
        ]


@settings(deadline=None)
@given(texts=st.lists(edge_case_texts, max_size=6))
def test_counts_match_tokenizers_library(counters, library_ids, texts):
    assert_token_counts(counters, library_ids, texts)


def test_counts_multi_chunk_slices_even_when_state_never_converges(
    counters, library_ids
):
    repetitive_texts = [
        "a" * 20_001,
        "=" * 3_333,
        "-" * 1_000,
        "ab" * 999,
        " " * 777,
        "0" * 501,
    ]
    assert_token_counts(
        counters,
        library_ids,
        [*repetitive_texts, generate_text(1, 3000).replace(" ", "")],
    )


def test_counts_concatenated_vocabulary_tokens(counters, library_ids, vocabulary):
    tokens = [token.decode(errors="ignore") for token in vocabulary.tokens]
    assert_token_counts(
        counters[:1],
        library_ids,
        [left + right.strip() for left, right in zip(tokens, reversed(tokens))],
    )


def test_each_transition_emits_token_count_delta(vocabulary, library_ids):
    word = " unbelievably"
    lengths = np.arange(1, len(word) + 1)
    zeros = np.zeros_like(lengths)
    _, counts = CountingTransducer(vocabulary).run(
        zeros, np.frombuffer(word.encode(), np.uint8), zeros, lengths
    )
    assert counts.tolist() == [len(library_ids(word[:length])) for length in lengths]
    assert np.diff(counts).min() < 0


def test_rejects_tiktoken_rank_file():
    with pytest.raises(ValueError, match="list of merges"):
        TokenCounter(load_vocabulary("byte_bpe_50k.tiktoken"))


def test_handles_edge_case_rows_and_empty_input(
    odd_docs, no_docs, vocabulary, library_ids
):
    expected = Counter(
        (key, len(library_ids(text)), "clash") for key, text in EDGE_CASE_ROWS
    )
    assert (
        to_multiset(count_tokens(odd_docs, vocabulary), "doc_id", "n_tokens", "score")
        == expected
    )
    assert count_tokens(no_docs, vocabulary).collect() == []


def test_document_token_counts_flags_documents_over_token_limit(
    spark, samples, library_ids
):
    docs = spark.read.parquet(f"{samples}/sf0.001/documents.parquet").collect()
    counts = [
        (row.doc_id, len(row.text.encode()), len(library_ids(row.text))) for row in docs
    ]
    expected = Counter((*row, row[-1] > 1024) for row in counts)
    assert (
        to_multiset(queries.document_token_counts(spark, f"{samples}/sf0.001"))
        == expected
    )
