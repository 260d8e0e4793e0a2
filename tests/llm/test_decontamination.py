"""Test the positional index and benchmark contamination search against a brute-force scan."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from marquee.llm import queries
from marquee.llm.decontamination import find_contamination, remove_passages
from marquee.llm.positional_index import PositionalIndex
from marquee.plans.keyed import MAX_BROADCAST_ROWS_KEY
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    with_conflicting_columns,
)


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode())
    )


def brute_force_matches(text: str | None, windows: dict, slop: int) -> list[tuple]:
    """Return (item ID, offset within the item, word positions) for each match in the text."""
    words, matches = split_words(text), []
    for start, first_word in enumerate(words):
        for item_id, offset, window in windows.get(first_word, ()):
            positions = []
            for position in range(start, len(words)):
                if (
                    len(positions) == len(window)
                    or position - start - len(positions) > slop
                ):
                    break
                if words[position] == window[len(positions)]:
                    positions.append(position)
            if len(positions) == len(window):
                matches.append((item_id, offset, tuple(positions)))
    return matches


def index_windows_by_first_word(items, window_size: int) -> dict:
    windows = defaultdict(list)
    for item_id, text in items:
        if words := split_words(text):
            for offset in range(max(len(words) - window_size, 0) + 1):
                windows[words[offset]].append(
                    (item_id, offset, words[offset : offset + window_size])
                )
    return windows


def brute_force_report(rows, items) -> Counter:
    windows = index_windows_by_first_word(items, 10)
    report = Counter()
    for doc_id, text in rows:
        matches = brute_force_matches(text, windows, slop=0)
        hit_positions = {
            position for _, _, positions in matches for position in positions
        }
        item_ids = sorted(
            {str(item_id) for item_id, _, _ in matches if item_id is not None}
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        report[
            doc_id,
            len(split_words(text)),
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        ] += 1
    return report


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def run_contamination_report(spark, folder, docs_df, items) -> Counter:
    docs_df.write.parquet(f"{folder}/documents.parquet")
    with_conflicting_columns(benchmark(spark, items)).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return to_multiset(queries.benchmark_contamination(spark, str(folder)))


def test_sample_report_matches_brute_force_without_python_udfs(
    spark, samples, monkeypatch
):
    plans, dataframe_cls = [], type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    write = DataFrameWriter.parquet

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: checkpoint(capture_plan(df))
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: capture_plan(writer._df) and write(writer, path),
    )
    rows, items = (
        [
            tuple(row.values())[:2]
            for row in pq.read_table(f"{samples}/sf0.01/{name}.parquet").to_pylist()
        ]
        for name in ("documents", "benchmark")
    )
    expected = brute_force_report(rows, items)
    assert 0 < sum(row[-1] for row in expected) < len(rows) / 5
    assert (
        to_multiset(
            capture_plan(queries.benchmark_contamination(spark, f"{samples}/sf0.01"))
        )
        == expected
    )
    assert "Exchange" not in plans[0]
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(plans))


@pytest.mark.parametrize(("slop", "broadcasts"), [(0, True), (2, False)])
def test_phrase_and_proximity_matching_with_small_vocabulary(
    spark, tmp_path, configure, slop, broadcasts
):
    if not broadcasts:
        configure(
            {MAX_BROADCAST_ROWS_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
    rng = random.Random(slop)
    rows = [
        (doc_id, " ".join(rng.choices("aaabbcD", k=rng.randrange(60))))
        for doc_id in range(40)
    ]
    items = [
        (item_id, "-".join(rng.choices("aabcde", k=1 + item_id % 7)))
        for item_id in range(21)
    ]
    PositionalIndex.build(documents(spark, rows), f"{tmp_path}/index")
    result = find_contamination(
        PositionalIndex(spark, f"{tmp_path}/index"), benchmark(spark, items), 4, slop
    )

    windows = index_windows_by_first_word(items, 4)
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in brute_force_matches(text, windows, slop)
    ]
    matches = result.matches.collect()
    assert sorted((*match[:3], tuple(match.positions)) for match in matches) == sorted(
        expected
    )
    assert {match.n_inserted for match in matches} == set(range(slop + 1))
    hit_counts = Counter(
        doc_id
        for doc_id, _ in {
            (match[0], position) for match in expected for position in match[-1]
        }
    )
    assert to_multiset(result.documents, "key", "n_hit") == Counter(
        (doc_id, hit_counts[doc_id]) for doc_id, _ in rows
    )


def test_extended_index_reports_leakage_per_item(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (i % 25, " ".join(rng.choices("abcdef", k=rng.randrange(30))))
        for i in range(30)
    ] + [(None, None)]
    items = [(i % 12, " ".join(rng.choices("abcdefg", k=2 + i))) for i in range(15)]
    items += [items[0], (None, "a b"), (20, None), (21, "?!")]
    index = PositionalIndex.build(documents(spark, []), f"{tmp_path}/0")
    for batch_id, batch in enumerate([rows[:15], [], rows[15:]], 1):
        index = index.extended(
            with_conflicting_columns(documents(spark, batch)), f"{tmp_path}/{batch_id}"
        )
    result = find_contamination(
        PositionalIndex(spark, *index.folders), benchmark(spark, items), window_words=4
    )

    texts = [f" {text or ''} " for _, text in rows]
    expected = Counter()
    windows = [
        window
        for entries in index_windows_by_first_word(items, 4).values()
        for window in entries
    ]
    for item_id in dict(items):
        item_windows = {
            f" {' '.join(words)} "
            for window_item_id, _, words in windows
            if window_item_id == item_id
        }
        n_found = sum(any(window in text for text in texts) for window in item_windows)
        expected[
            item_id,
            len(item_windows),
            n_found,
            sum(any(window in text for window in item_windows) for text in texts),
        ] += 1
    assert any(0 < n_found < n_windows for _, n_windows, n_found, _ in expected)
    assert to_multiset(result.items) == expected
    assert to_multiset(result.documents, "key", "n_words") == Counter(
        (doc_id, len(split_words(text))) for doc_id, text in rows
    )


def test_handles_edge_case_documents_and_items(spark, odd_docs, tmp_path):
    suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-12:])
    items = [
        (10, suffix),
        (9, suffix),
        (9, suffix),
        (2, None),
        (3, "?!"),
        (4, "SAID twice"),
        (None, "one"),
    ]
    items += [(5, "ΕΛΛΗΝΙΚΆ"), (6, "中文 ελληνικά"), (7, "isn t it one")]
    # A phrase match must not span two documents that share an ID.
    duplicate_id_rows = [(5, "said once"), (5, "sung twice")]
    docs_df = odd_docs.unionByName(
        documents(spark, duplicate_id_rows), allowMissingColumns=True
    )
    report = run_contamination_report(spark, tmp_path, docs_df, items)
    assert report == brute_force_report(EDGE_CASE_ROWS + duplicate_id_rows, items)
    assert report[-7, 250_000, 12, 2, hashlib.sha256(b"10,9").hexdigest(), True] == 1


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "some words")]), ([(1, "some words")], [])]
)
def test_handles_empty_tables(spark, tmp_path, rows, items):
    assert run_contamination_report(
        spark, tmp_path, documents(spark, rows), items
    ) == brute_force_report(rows, items)


def test_segment_stores_postings_contiguously_by_term(spark, tmp_path):
    PositionalIndex.build(
        documents(spark, [(1, "to be or not to be"), (2, "not to")]).coalesce(1),
        f"{tmp_path}/index",
    )
    postings = pq.read_table(f"{tmp_path}/index").to_pylist()
    posting_lists = [
        (term, sorted(row["position"] for row in group))
        for term, group in groupby(postings, lambda row: row["term"])
    ]
    assert sorted(posting_lists) == [
        ("", [2, 6]),
        ("be", [1, 5]),
        ("not", [0, 3]),
        ("or", [2]),
        ("to", [0, 1, 4]),
    ]


def brute_force_decontaminate(text: str | None, windows: dict) -> str | None:
    hit_positions = {
        position
        for _, _, positions in brute_force_matches(text, windows, slop=0)
        for position in positions
    }
    spans = [
        word.span() for word in re.finditer("[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    ]
    starts = [
        spans[position][0]
        for position in sorted(hit_positions)
        if position - 1 not in hit_positions
    ]
    ends = [
        spans[position][1]
        for position in sorted(hit_positions)
        if position + 1 not in hit_positions
    ]
    return text and "[removed]".join(
        text[end:start] for end, start in zip([0, *ends], [*starts, None])
    )


def test_removes_matched_passages_and_preserves_other_content(spark):
    items = [(1, "one two three four"), (2, "Été 🎬"), (3, None)]
    contaminated_texts = [
        "One, two; THREE",
        "(So: one two three four!) Été 🎬 or two three four.",
        "one two, Été " * 20_000 + "🎬",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((7, text) for text in contaminated_texts * 2),
        (None, contaminated_texts[1]),
        (7, "one two five"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_passages(docs_df, benchmark(spark, items), window_words=3)
    windows = index_windows_by_first_word(items, 3)
    assert (
        brute_force_decontaminate(contaminated_texts[1], windows)
        == "(So: [removed] or [removed]."
    )
    assert to_multiset(cleaned_df, "doc_id", "text") == Counter(
        (doc_id, brute_force_decontaminate(text, windows)) for doc_id, text in rows
    )
    assert cleaned_df.columns == docs_df.columns and to_multiset(
        cleaned_df.drop("text")
    ) == to_multiset(docs_df.drop("text"))
    assert remove_passages(docs_df.limit(0), benchmark(spark, items)).isEmpty()
