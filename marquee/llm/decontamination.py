"""Detect and remove benchmark contamination in a training corpus.

Each benchmark item is split into sliding *windows* (word n-grams). The windows are deduplicated and run as phrase
queries against the corpus's :class:`~marquee.llm.positional_index.PositionalIndex`, so a window shared by
many items is searched only once and the corpus text is not rescanned.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.positional_index import (
    PositionalIndex,
    split_on_word_boundaries,
    words,
)
from marquee.plans.keyed import with_pushdown_barrier, lookup_join
from marquee.plans.workspace import (
    materialize,
    materialize_with_count,
    new_scratch_path,
)


class ContaminationResult(NamedTuple):
    """The result of :func:`find_contamination`. Documents are identified by their ``key`` in the index."""

    matches: DataFrame
    """One row per window match: ``key``, ``item_id``, the window's ``item_offset`` in words, the
    ``positions`` of its words in the document, and the number of extra words between them (``n_inserted``)."""
    documents: DataFrame
    """One row per indexed document: ``key``, ``n_words``, the number of matched words (``n_hit``), the sorted
    ``item_ids`` with a matching window, and a ``contaminated`` flag."""
    items: DataFrame
    """One row per ``item_id``, with counts of distinct windows (``n_windows``), matched windows (``n_found``) and
    matching documents (``n_documents``). Shows which items remain valid for evaluating an already trained model."""


def find_contamination(
    index: PositionalIndex,
    items_df: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    key_col: str = "item_id",
    text_col: str = "text",
) -> ContaminationResult:
    """Find all matches of the windows of ``items_df`` in the indexed corpus, allowing up to ``slop`` inserted words.

    An item shorter than ``window_words`` forms a single window. Items and documents whose text is null or has
    no words never match, and long texts are never truncated. Duplicate documents are reported separately.
    Item rows with the same key count as one item; items with a null key still match but are omitted from
    ``item_ids``. With no items, every document is uncontaminated, and an empty corpus returns no match or
    document rows. Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items_df = items_df.select(
        F.col(key_col).alias("item_id"), F.col(text_col).alias("text")
    )
    windows_df = _build_word_windows(items_df, window_words)
    phrases_df = materialize(
        windows_df.select("words")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
    item_phrases_df = lookup_join(windows_df, phrases_df, ["words"]).drop("words")
    hits_df = materialize(index.search(phrases_df, slop))

    n_inserted = (
        F.array_max("positions") - F.array_min("positions") + 1 - F.size("positions")
    )
    matches_df = lookup_join(hits_df, item_phrases_df, ["phrase"]).join(
        index.documents(), "document"
    )
    matches_df = matches_df.select(
        "key", "item_id", "item_offset", "positions", n_inserted.alias("n_inserted")
    )
    return ContaminationResult(
        matches_df,
        _summarize_by_document(index.documents(), hits_df, item_phrases_df),
        _summarize_by_item(items_df, hits_df, item_phrases_df),
    )


def remove_passages(
    docs_df: DataFrame,
    items_df: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    marker: str = "[removed]",
    text_col: str = "text",
) -> DataFrame:
    """Replace each contiguous span of words in ``docs_df`` matched by :func:`find_contamination` with ``marker``.

    Both DataFrames must contain ``text_col``. Unmatched text is preserved, so one quotation does not discard a long
    document. Null, empty and uncontaminated texts, duplicate rows and other columns of any name pass through.
    An empty ``docs_df`` returns no rows. A hash of the text is used as the join key, so no key column is needed.
    """
    text_hash = F.unhex(F.sha2(text_col, 256)).alias("key")
    index = PositionalIndex.build(
        docs_df.select(text_hash, F.col(text_col).alias("text")),
        new_scratch_path(docs_df.sparkSession),
        "key",
    )
    item_texts_df = items_df.select(
        F.lit(0).alias("item_id"), F.col(text_col).alias("text")
    ).distinct()
    matches_df = find_contamination(index, item_texts_df, window_words, slop).matches
    matched_words_df = matches_df.select(
        "key", F.explode("positions").alias("position")
    )
    positions_df = matched_words_df.groupBy("key").agg(
        F.sort_array(F.collect_set("position")).alias("hit")
    )
    next_positions = F.transform("hit", lambda position: position + 1)
    span_bounds = F.array_except("hit", next_positions).alias("starts"), F.array_except(
        next_positions, "hit"
    ).alias("ends")
    spans_df, _ = materialize_with_count(positions_df.select("key", *span_bounds))

    def get_text_between(prev_end: Column, next_start: Column) -> Column:
        last_idx = F.coalesce(2 * next_start + 1, F.size("pieces"))
        return F.array_join(
            F.slice("pieces", 2 * prev_end + 1, last_idx - 2 * prev_end), ""
        )

    joined_df = lookup_join(
        docs_df.select(text_hash, F.struct("*").alias("row")), spans_df, ["key"], "left"
    )
    original_text = F.col("row")[text_col]
    joined_df = with_pushdown_barrier(
        joined_df,
        "pieces",
        split_on_word_boundaries(F.when(F.col("starts").isNotNull(), original_text)),
    )
    cleaned_text = F.coalesce(
        F.array_join(
            F.zip_with(F.array_prepend("ends", 0), "starts", get_text_between), marker
        ),
        original_text,
    )
    return joined_df.select(
        *(
            (cleaned_text if name == text_col else F.col("row")[name]).alias(name)
            for name in docs_df.columns
        )
    )


def _build_word_windows(items_df: DataFrame, window_words: int) -> DataFrame:
    tokenised_df = with_pushdown_barrier(items_df, "words", words("text")).filter(
        F.size("words") > 0
    )
    offsets = F.sequence(F.lit(0), F.greatest(F.size("words") - window_words, F.lit(0)))
    windows = F.transform(
        offsets, lambda offset: F.slice("words", offset + 1, window_words)
    )
    return tokenised_df.select(
        "item_id", F.posexplode(windows).alias("item_offset", "words")
    )


def _join_matches_to_items(hits_df: DataFrame, item_phrases_df: DataFrame) -> DataFrame:
    return lookup_join(
        hits_df.select("document", "phrase").distinct(),
        item_phrases_df.drop("item_offset").distinct(),
        ["phrase"],
    )


def _summarize_by_item(
    items_df: DataFrame, hits_df: DataFrame, item_phrases_df: DataFrame
) -> DataFrame:
    matched_phrases_df = hits_df.select(
        "phrase", F.lit(True).alias("occurs")
    ).distinct()
    windows_df = lookup_join(
        item_phrases_df.drop("item_offset").distinct(),
        matched_phrases_df,
        ["phrase"],
        "left",
    )
    window_counts_df = windows_df.groupBy("item_id").agg(
        F.count("*").alias("n_windows"), F.count("occurs").alias("n_found")
    )
    doc_counts_df = (
        _join_matches_to_items(hits_df, item_phrases_df)
        .groupBy("item_id")
        .agg(F.count_distinct("document").alias("n_documents"))
    )
    counts_df = lookup_join(window_counts_df, doc_counts_df, ["item_id"], "left")
    return lookup_join(
        items_df.select("item_id").distinct(), counts_df, ["item_id"], "left"
    ).fillna(0, counts_df.columns[1:])


def _summarize_by_document(
    docs_df: DataFrame, hits_df: DataFrame, item_phrases_df: DataFrame
) -> DataFrame:
    matched_words_df = hits_df.select(
        "document", F.explode("positions").alias("position")
    )
    hit_counts_df = matched_words_df.groupBy("document").agg(
        F.count_distinct("position").alias("n_hit")
    )
    item_ids_df = (
        _join_matches_to_items(hits_df, item_phrases_df)
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return docs_df.join(
        hit_counts_df.join(item_ids_df, "document"), "document", "left"
    ).select(
        "key",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
