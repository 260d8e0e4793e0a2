"""Test pre-tokenisation against the reference regex, and BPE encoding against tiktoken and tokenizers."""

import base64
import hashlib
import os
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import bpe, queries
from marquee.llm.splitting import PreTokeniser
from marquee.llm.vocabulary import load_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_text, edge_case_texts

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def tiktoken_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoders(vocabulary, library_ids, tiktoken_ids):
    """Return (encoder, reference encoder) pairs, using a tiny cache to force frequent eviction."""
    return [
        (bpe.Encoder(vocabulary, 4), library_ids),
        (bpe.Encoder(load_vocabulary(RANKS_FILE), 4), tiktoken_ids),
    ]


@pytest.fixture(scope="module")
def splitter():
    return PreTokeniser()


def assert_matches_reference_encoders(encoders, texts):
    for encoder, reference_encode in encoders:
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == list(
            map(reference_encode, texts)
        )


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text("'stmdrvelx1. \né中", max_size=12), max_size=8))
def test_pretokeniser_matches_reference_regex(splitter, texts):
    pretokens, bounds = splitter.split(pa.array(texts, pa.string()))
    actual = [
        pretokens[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(bounds)
    ]
    assert actual == [regex.findall(PRETOKENIZER_PATTERN, text) for text in texts]


@settings(deadline=None)
@given(texts=st.lists(edge_case_texts, max_size=6))
def test_token_ids_match_reference_encoders(encoders, texts):
    assert_matches_reference_encoders(encoders, texts)


def test_code_point_classification_matches_reference_encoders(encoders):
    code_points = [cp for cp in range(0x32400) if not 0xD800 <= cp <= 0xDFFF]
    assert_matches_reference_encoders(
        encoders, ["".join(f"{chr(cp)}'s 1{chr(cp)}0" for cp in code_points)]
    )


def test_handles_long_pretokens_and_special_token_split_across_texts(encoders):
    texts = [
        "a" * 20_001,
        "=" * 129,
        " " * 777 + "x",
        generate_text(1, 2000).replace(" ", ""),
        "<|endof",
        "text|>",
    ]
    assert_matches_reference_encoders(encoders, texts)


def test_edge_case_rows_round_trip_with_correct_offsets(
    odd_docs, vocabulary, library_ids
):
    rows = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    for row in rows:
        ids, ends = (
            np.frombuffer(value, "<u4").tolist()
            for value in (row.token_ids, row.token_ends)
        )
        assert ids == library_ids(row.text)
        assert row.decoded == (row.text or "").encode()
        assert [row.decoded[start:end] for start, end in pairwise([0, *ends])] == [
            vocabulary.tokens[n] for n in ids
        ]
        assert row.score == "clash"


def test_handles_empty_input_and_null_token_ids(spark, no_docs, vocabulary):
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).collect() == []
    assert (
        bpe.decode(spark.createDataFrame([(None,)], "token_ids binary"), vocabulary)
        .first()
        .decoded
        == b""
    )


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT CAST(X'8061F0' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).first().decoded.decode()
        == "\ufffda\ufffd"
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_unsupported_tokeniser_types(name):
    with pytest.raises(ValueError):
        load_vocabulary(name)


def test_round_trip_query_hashes_token_ids_and_decoded_text(
    spark, samples, tiktoken_ids
):
    expected = Counter()
    for row in spark.read.parquet(f"{samples}/sf0.001/documents.parquet").collect():
        ids = np.array(tiktoken_ids(row.text), "<u4")
        expected[
            row.doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, row.text.encode())),
        ] += 1
    assert (
        to_multiset(queries.token_round_trip(spark, f"{samples}/sf0.001")) == expected
    )
