"""Test token alignment against a per-text reference built on tokenizers and SentencePiece."""

import hashlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marquee.llm import alignment, queries
from marquee.llm.tokenisers import load_tokeniser
from marquee.llm.vocabulary import vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, edge_case_texts

TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def tokenisers():
    return [load_tokeniser(name) for name in TOKENIZER_FILES]


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(*map(load_tokeniser, TOKENIZER_FILES))


@pytest.fixture(scope="module")
def brute_groups(tokenisers):
    """Return a reference aligner that maps text to (A token IDs, B token IDs, end offset) groups."""
    tokeniser_a = Tokenizer.from_file(str(vocabulary_path(TOKENIZER_FILES[0])))
    tokeniser_a.encode_special_tokens = True
    tokeniser_b = SentencePieceProcessor(
        model_file=str(vocabulary_path(TOKENIZER_FILES[1]))
    )

    def compute_groups(text: str | None) -> list[tuple]:
        if not text:
            return []
        encodings = tokeniser_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokeniser_b.encode(text)
        token_bytes = [
            [tokeniser.tokens[token_id] for token_id in ids]
            for tokeniser, ids in zip(tokenisers, encodings)
        ]
        if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
            return []
        offset_indexes = [
            {end: n for n, end in enumerate(accumulate(map(len, tokens), initial=0))}
            for tokens in token_bytes
        ]
        spans = pairwise(sorted(offset_indexes[0].keys() & offset_indexes[1].keys()))
        return [
            (
                *(
                    ids[index[start] : index[end]]
                    for ids, index in zip(encodings, offset_indexes)
                ),
                end,
            )
            for start, end in spans
        ]

    return compute_groups


def serialize_groups(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group[:2]) for group in groups
    )


def brute_force_report(rows, compute_groups) -> Counter:
    doc_groups = [(doc_id, compute_groups(text)) for doc_id, text in rows]
    link_counts = Counter(
        (a[-1], b[-1]) for _, groups in doc_groups for a, b, _ in groups
    )
    max_counts = {
        b_id: count for (_, b_id), count in reversed(link_counts.most_common())
    }
    return Counter(
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(groups),
            sum(link_counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b, _ in groups),
            sum(link_counts[a[-1], b[-1]] for a, b, _ in groups),
            (
                hashlib.sha256(serialize_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for doc_id, groups in doc_groups
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        edge_case_texts | st.sampled_from(["a▁b", "<s> <0x41></s>", "end ", " " * 40]),
        max_size=6,
    )
)
def test_batch_alignment_matches_reference_tokenisers(aligner, brute_groups, texts):
    for text, row in zip(
        texts, aligner(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        groups = brute_groups(text)
        assert row["groups"] == serialize_groups(groups)
        assert np.frombuffer(row["cuts"], "<u4").tolist() == [
            end for _, _, end in groups
        ]
        assert np.frombuffer(row["links"], "<u4").tolist() == [
            ids[-1] for group in groups for ids in group[:2]
        ]


def test_sample_report_matches_brute_force(spark, samples, brute_groups):
    rows = (
        spark.read.parquet(f"{samples}/sf0.01/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(
        queries.token_alignment(spark, f"{samples}/sf0.01")
    ) == brute_force_report(rows, brute_groups)


def test_handles_edge_case_rows(spark, odd_docs, tmp_path, brute_groups):
    extra_rows = [
        (8, "a sign ▁ that comes back as a space"),
        (9, "中文" * 3000),
        (10, "=" * 9001),
    ]
    docs_df = odd_docs.unionByName(
        documents(spark, extra_rows), allowMissingColumns=True
    )
    docs_df.withColumns({"links": F.lit(1), "n_a": F.lit("clash")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = to_multiset(queries.token_alignment(spark, str(tmp_path)))
    assert report == brute_force_report(EDGE_CASE_ROWS + extra_rows, brute_groups)
    assert {row[0] for row in report if row[1:] == (0, 0, 0, 0, 0, 0, "")} == {1, 2, 8}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_tables_without_tokens(spark, tmp_path, brute_groups, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(
        queries.token_alignment(spark, str(tmp_path))
    ) == brute_force_report(rows, brute_groups)


def test_tied_links_all_rank_best_and_unknown_links_have_zero_weight(spark):
    def create_links_df(*pairs):
        return spark.createDataFrame(
            [(np.array(pairs, "<u4").tobytes(),), (None,)], "links binary"
        )

    counts_df = alignment.count_links(
        create_links_df((1, 7), (1, 7), (2, 7), (2, 7), (3, 7), (3, 8))
    )
    assert sorted(counts_df.collect()) == [
        (1, 7, 2, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
        (3, 8, 1, True),
    ]
    weighted_df = alignment.with_link_weights(
        create_links_df((2, 7), (3, 7), (4, 7)), counts_df
    )
    assert to_multiset(weighted_df, "n_best", "count_sum") == Counter([(1, 3), (0, 0)])


def test_token_length_sums_per_group_match_across_tokenisers(
    spark, tokenisers, brute_groups
):
    rows, expected = [], []
    for doc_id, text in [*EDGE_CASE_ROWS, (8, "中文 😀" * 50), (9, "a ▁ b")]:
        groups = brute_groups(text)
        token_lengths = (
            [len(tokeniser.tokens[n]) for group in groups for n in group[side]]
            for side, tokeniser in enumerate(tokenisers)
        )
        rows.append((doc_id, text, *token_lengths))
        group_lengths = tuple(
            np.diff([end for _, _, end in groups], prepend=0).tolist()
        )
        expected.append((doc_id, group_lengths, group_lengths))
    rows += [(10, "two words", None, [1]), (11, "two words", [None, 6], [4, 6])]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, of_a array<int>, of_b array<int>"
    )
    aligned_df = alignment.align(docs_df, *map(load_tokeniser, TOKENIZER_FILES))
    summed_df = alignment.sum_by_group(
        alignment.sum_by_group(aligned_df, "of_a", "a"), "of_b", "b"
    )

    *valid_rows, invalid_row, null_element_row = summed_df.select(
        "doc_id", "of_a", "of_b"
    ).collect()
    assert [
        (doc_id, tuple(sums_a), tuple(sums_b)) for doc_id, sums_a, sums_b in valid_rows
    ] == expected
    assert invalid_row == (10, None, None) and np.array_equal(
        null_element_row.of_a, [np.nan, 6], equal_nan=True
    )
    assert alignment.sum_by_group(aligned_df.limit(0), "of_a", "a").isEmpty()
