"""Align the tokens that two tokenisers, A and B, produce for the same texts.

Distillation between models with different vocabularies requires knowing which tokens cover the same bytes.
A *cut* is a token boundary shared by both sides. Cuts split a text into *groups*, and the two tokens that end at
a cut form a *link*. Link counts over a corpus give the best-matching token of A for each token of B.

The two offset lists are matched by a two-pointer merge, vectorised across a batch: one array holds the pointers
for every text, each iteration advances them all, and finished texts are removed.
"""

from collections.abc import Iterator
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.arrays import (
    IntHashTable,
    lengths_to_bounds,
    from_ragged,
    concat_ranges,
    to_ragged,
)
from marquee.llm.bpe import ID_TYPE
from marquee.llm.tokenisers import Tokeniser
from marquee.llm.workers import (
    map_blocks,
    prepare_workers,
    to_utf8_bytes,
    with_struct_fields,
)

_ALIGNMENT_COLUMNS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "groups": "string",
    "cuts": "binary",
    "links": "binary",
}
# A link's two token ids packed into one int64, with B's id in the upper 32 bits.
_LINK_TYPE = np.dtype("<i8")
# Longer texts are split into segments, so that they do not become stragglers in the vectorised merge.
_SEGMENT_TOKENS = 256


def align(
    docs: DataFrame, a: Tokeniser, b: Tokeniser, text_col: str = "text"
) -> DataFrame:
    """Add token alignment columns to ``docs``. Each text is prefixed with a space before tokenisation.

    ``groups`` lists the decimal ids as ``a1,a2|b1;a3|b2,b3``. ``cuts`` holds the end byte offset of each group,
    and ``links`` holds the A and B ids of each link, both in the binary format of
    :mod:`~marquee.llm.bpe`. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are the token, group and link counts.

    A text has no tokens if it is null or empty, or does not round-trip through both tokenisers. Rows are
    aligned independently and without truncation, so duplicates are preserved, empty input gives empty output and
    there is no shuffle. Other columns pass through, nulls included, unless an output column has the same name.
    """
    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ALIGNMENT_COLUMNS.items()
    )
    return with_struct_fields(
        docs,
        map_blocks(docs, text_col, Aligner(a, b), result_schema),
        *_ALIGNMENT_COLUMNS,
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count links per ``a_id`` and ``b_id``. ``is_best`` flags the highest ``count`` per ``b_id``, including ties.

    When two tokens end at the same offset, one is a suffix of the other. This bounds the result at about one
    row per vocabulary byte, which also bounds each task's memory use and shuffle output.
    """
    prepare_workers(aligned.sparkSession)
    partial_counts = aligned.select(to_utf8_bytes(aligned, "links")).mapInArrow(
        _count_link_batches, "a_id long, b_id long, count long"
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def with_link_weights(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best``, the number of a row's links flagged ``is_best``, and ``count_sum`` over all its links.

    ``counts`` is the output of :func:`count_links`, whose bounded size makes it safe to broadcast. It may come
    from another corpus; links missing from it count as 0. Rows without links get zeros.
    """
    count_arrays = {
        name: values.to_numpy()
        for name, values in zip(counts.columns, counts.toArrow().columns)
    }
    weights = IntHashTable()
    weights.put(
        count_arrays["b_id"] << 32 | count_arrays["a_id"],
        count_arrays["count"] << 1 | count_arrays["is_best"],
    )
    weight_sums = map_blocks(
        aligned,
        "links",
        partial(_sum_link_weights, weights=weights),
        "n_best long, count_sum long",
    )
    return with_struct_fields(aligned, weight_sums, "n_best", "count_sum")


def sum_by_group(
    aligned: DataFrame, values_col: str, side: Literal["a", "b"]
) -> DataFrame:
    """Replace ``values_col``, an array with one number per token of ``side``, with its per-group sums.

    Applied to two models' token log-probabilities, this yields log-probabilities for the same byte spans, which
    are directly comparable. An array that is null or has the wrong length becomes null, and a null element makes
    its group's sum NaN. Rows are processed independently, so duplicates are preserved. Other columns pass through.
    """
    side_index = ("a", "b").index(side)
    prepare_workers(aligned.sparkSession)

    @F.arrow_udf("array<double>")
    def sum_groups(groups: pa.Array, values: pa.Array) -> pa.Array:
        group_bytes, bounds = to_ragged(groups)
        delimiter_offsets = np.flatnonzero(np.isin(group_bytes, list(b",|;")))
        lengths = np.diff(
            np.flatnonzero(group_bytes[delimiter_offsets] != ord(",")), prepend=-1
        )[side_index::2]
        sums = np.add.reduceat(
            values.flatten().to_numpy(zero_copy_only=False),
            lengths_to_bounds(lengths)[:-1],
        )
        group_bounds = np.searchsorted(np.flatnonzero(group_bytes == ord(";")), bounds)
        return pa.ListArray.from_arrays(group_bounds.astype(np.int32), sums)

    length_matches = F.array_size(values_col) == F.col(f"n_{side}")
    # Append a trailing delimiter, so that every token id is followed by one.
    terminated_groups = F.when(
        length_matches & (F.col("n_groups") > 0), F.concat("groups", F.lit(";"))
    ).otherwise("")
    sums = sum_groups(
        terminated_groups.cast("binary"),
        F.when(length_matches, F.col(values_col).cast("array<double>")),
    )
    return aligned.withColumn(values_col, F.when(length_matches, sums))


class TokenBatch(NamedTuple):
    """One tokeniser's output for a batch of texts."""

    ids: np.ndarray
    ends: np.ndarray
    """The end byte offset of each token in the concatenated texts."""
    bounds: np.ndarray
    """The boundaries of each text in the token arrays."""


class Aligner:
    """Aligns one batch of texts at a time."""

    def __init__(self, a: Tokeniser, b: Tokeniser) -> None:
        self._sides = [
            (side, pa.array(side.tokens, pa.large_binary())) for side in (a, b)
        ]
        # Precompute four strings per id: within a group's side, at the end of side A, of side B, and of the text.
        ids = range(max(len(a.tokens), len(b.tokens)))
        self._written = pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in ids
                for delimiter in (",", "|", ";", "")
            ]
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        a, b = self._tokenise(texts)
        a_link_indices, b_link_indices = merge_in_lockstep(a, b)
        link_bounds = np.searchsorted(a_link_indices, a.bounds)
        n_links = np.diff(link_bounds)
        cuts = a.ends[a_link_indices] - np.repeat(
            np.append(0, a.ends)[a.bounds[:-1]], n_links
        )
        links = np.column_stack([a.ids[a_link_indices], b.ids[b_link_indices]])
        fields = [
            *map(pa.array, (np.diff(a.bounds), np.diff(b.bounds), n_links, n_links)),
            self._groups(a, b, a_link_indices, b_link_indices),
            from_ragged(cuts.astype(ID_TYPE), link_bounds).cast(pa.binary()),
            from_ragged(links.ravel(), 2 * link_bounds).cast(pa.binary()),
        ]
        return pa.StructArray.from_arrays(fields, list(_ALIGNMENT_COLUMNS))

    def _tokenise(self, texts: pa.Array) -> Iterator[TokenBatch]:
        data, bounds = to_ragged(texts)
        prefixed = from_ragged(
            np.insert(data, bounds[:-1], ord(" ")), bounds + np.arange(len(bounds))
        )
        is_valid, encodings = np.diff(bounds) > 0, []
        for tokeniser, token_bytes in self._sides:
            ids, id_bounds = tokeniser.encode(prefixed)
            decoded, token_bounds = to_ragged(token_bytes.take(ids))
            is_valid &= pc.equal(
                from_ragged(decoded, token_bounds[id_bounds]), prefixed
            ).to_numpy(zero_copy_only=False)
            encodings.append((ids, np.diff(token_bounds), np.diff(id_bounds)))
        for ids, lengths, n_ids in encodings:
            token_mask = np.repeat(is_valid, n_ids)
            yield TokenBatch(
                ids[token_mask],
                np.cumsum(lengths[token_mask]),
                lengths_to_bounds(n_ids * is_valid),
            )

    def _groups(
        self,
        a: TokenBatch,
        b: TokenBatch,
        a_link_indices: np.ndarray,
        b_link_indices: np.ndarray,
    ) -> pa.Array:
        a_codes, b_codes = 4 * a.ids, 4 * b.ids
        a_codes[a_link_indices] += 1
        b_codes[b_link_indices] += 2
        b_codes[b.bounds[1:][np.diff(b.bounds) > 0] - 1] += 1
        side_lengths = np.column_stack(
            [np.diff(a_link_indices, prepend=-1), np.diff(b_link_indices, prepend=-1)]
        )
        is_a = np.repeat(
            np.tile([True, False], len(a_link_indices)), side_lengths.ravel()
        )
        codes = np.empty(len(is_a), ID_TYPE)
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a_codes, b_codes
        group_bytes, bounds = to_ragged(self._written.take(codes))
        return from_ragged(group_bytes, bounds[a.bounds + b.bounds]).cast(pa.string())


def merge_in_lockstep(a: TokenBatch, b: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the A and B tokens that end at the same offset. Each such link is followed by a cut."""
    a_bounds, b_bounds = _split_into_segments(a, b)
    # One column per unfinished text or segment: its A pointer, its B pointer and the stop index for A.
    state = np.stack([a_bounds[:-1], b_bounds[:-1], a_bounds[1:]])
    b_matches = np.full(len(a.ids), -1)
    while state.size:
        a_ptr, b_ptr, a_stop = state
        offset_diff = a.ends.take(a_ptr) - b.ends.take(b_ptr)
        matched = np.flatnonzero(offset_diff == 0)
        b_matches[a_ptr.take(matched)] = b_ptr.take(matched)
        a_ptr += offset_diff <= 0
        b_ptr += offset_diff >= 0
        if not (is_active := a_ptr < a_stop).all():
            state = state.compress(is_active, axis=1)
    a_link_indices = np.flatnonzero(b_matches >= 0)
    return a_link_indices, b_matches[a_link_indices]


def _split_into_segments(a: TokenBatch, b: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B segment bounds of texts that have tokens, splitting long texts at some of their cuts."""
    n_candidates = np.diff(a.bounds) // _SEGMENT_TOKENS
    a_candidates = (
        np.repeat(a.bounds[:-1], n_candidates)
        + concat_ranges(np.ones_like(n_candidates), n_candidates) * _SEGMENT_TOKENS
        - 1
    )
    b_candidates = np.searchsorted(b.ends, a.ends[a_candidates])
    is_cut = b.ends[b_candidates] == a.ends[a_candidates]
    return np.union1d(a.bounds, a_candidates[is_cut] + 1), np.union1d(
        b.bounds, b_candidates[is_cut] + 1
    )


def _count_link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair_index = IntHashTable()
    pairs = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        batch_pairs, batch_counts = np.unique(
            to_ragged(batch.column(0))[0].view(_LINK_TYPE), return_counts=True
        )
        new_pairs = batch_pairs[pair_index.get(batch_pairs) == IntHashTable.MISSING]
        pair_index.put(new_pairs, len(pairs) + np.arange(len(new_pairs)))
        pairs = np.append(pairs, new_pairs)
        counts = np.pad(counts, (0, len(new_pairs)))
        counts[pair_index.get(batch_pairs)] += batch_counts
    yield pa.record_batch(
        {"a_id": pairs & 0xFFFFFFFF, "b_id": pairs >> 32, "count": counts}
    )


def _sum_link_weights(link_lists: pa.Array, weights: IntHashTable) -> pa.StructArray:
    """Compute ``n_best`` and ``count_sum`` per row. ``weights`` maps each pair to ``count << 1 | is_best``."""
    data, bounds = to_ragged(link_lists)
    packed = weights.get(data.view(_LINK_TYPE))
    packed[packed == IntHashTable.MISSING] = 0
    sums = (
        np.diff(lengths_to_bounds(values)[bounds // _LINK_TYPE.itemsize])
        for values in (packed & 1, packed >> 1)
    )
    return pa.StructArray.from_arrays(
        list(map(pa.array, sums)), ["n_best", "count_sum"]
    )
