"""Byte-level BPE encoding and decoding, vectorised over blocks of texts.

:mod:`~marquee.llm.splitting` splits texts into slices (pre-tokens). Slices missing from the worker's
cache are merged in one batch, and the token IDs for each text are then gathered from the cache.

IDs and offsets are packed into binary values as little-endian unsigned 32-bit integers. Spark moves
these without per-element overhead, and ``numpy.frombuffer(value, "<u4")`` reads them without a copy.
"""

import heapq
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marquee.llm.arrays import (
    IntHashTable,
    blocks,
    lengths_to_bounds,
    from_ragged,
    parts,
    concat_ranges,
    to_ragged,
)
from marquee.llm.splitting import PreTokeniser
from marquee.llm.vocabulary import Vocabulary
from marquee.llm.workers import map_blocks, with_struct_fields

ID_TYPE = np.dtype("<u4")

# Vectorised merging takes one pass per merge, which is quadratic in slice length, so longer slices use a heap.
_LONG_SLICE_BYTES = 128
# Sentinel above every rank, yet small enough to pack a rank and a position within a slice into 32 bits.
_NO_MERGE = 2**23 - 1


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenise ``docs_df``, adding ``token_ids`` and ``token_ends`` (each token's end byte offset in the text).

    Null and empty texts have no tokens, and long texts are never truncated. Rows are encoded independently,
    so duplicates are kept and there is no shuffle. Other columns pass through, including nulls; existing
    columns with either output name are replaced. Empty input returns no rows.
    """
    encoded = map_blocks(
        docs_df, text_col, Encoder(vocabulary), "token_ids binary, token_ends binary"
    )
    return with_struct_fields(docs_df, encoded, "token_ids", "token_ends")


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs to bytes in a ``decoded`` column, replacing any existing column of that name.

    The result is binary because a partial token sequence may end mid-character. Null IDs decode
    to empty bytes. An out-of-vocabulary ID raises an error.
    """
    return df.withColumn(
        "decoded", map_blocks(df, token_ids_col, Decoder(vocabulary), "binary")
    )


class BpeMerger:
    """Applies a vocabulary's merges to slices, lowest rank first, breaking ties by leftmost position.

    Special tokens map directly to their IDs, as do all vocabulary tokens if ``whole_slices`` is set.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        left, right, merged, rank = vocabulary.merges.T
        self._byte_ids = vocabulary.byte_ids().astype(np.int32)
        self._pairs = left << 32 | right
        self._ranks = rank.copy()
        self._merged = np.zeros(rank.max(initial=0) + 1, np.int32)
        self._merged[rank] = merged
        token_to_id = (
            {token: i for i, token in enumerate(vocabulary.tokens) if token}
            if vocabulary.whole_slices
            else {}
        )
        token_to_id |= vocabulary.special
        self._whole = pa.array(list(token_to_id), pa.large_binary())
        self._whole_ids = np.array(list(token_to_id.values()), int)

    def merge(self, slices: pa.Array) -> pa.Array:
        """Return the token IDs of each slice, packed as a binary value."""
        data, bounds = to_ragged(slices)
        lengths = np.diff(bounds)
        # Merged token IDs overwrite each slice's byte IDs in place; -1 marks unused positions.
        ids = self._byte_ids[data]
        exact_matches = pc.index_in(slices, self._whole)
        matched_idx = np.flatnonzero(exact_matches.is_valid())
        ids[concat_ranges(bounds[matched_idx], lengths[matched_idx])] = -1
        ids[bounds[matched_idx]], lengths[matched_idx] = (
            self._whole_ids[exact_matches.drop_null().to_numpy()],
            0,
        )
        short_idx = np.flatnonzero(lengths <= _LONG_SLICE_BYTES)
        self._merge_side_by_side(ids, data, bounds[short_idx], lengths[short_idx])
        for long_idx in np.flatnonzero(lengths > _LONG_SLICE_BYTES):
            span = slice(bounds[long_idx], bounds[long_idx + 1])
            ids[span] = self._merge_by_heap(ids[span].tolist())
        token_positions = np.flatnonzero(ids >= 0)
        return from_ragged(
            ids[token_positions].astype(ID_TYPE),
            np.searchsorted(token_positions, bounds),
        )

    @cached_property
    def _table(self) -> IntHashTable:
        table = IntHashTable()
        table.put(self._pairs, self._ranks)
        return table

    @cached_property
    def _by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    @cached_property
    def _byte_pair_ranks(self) -> np.ndarray:
        return self._rank(np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.minimum(
            self._table.get(left.astype(np.int64) << 32 | right), _NO_MERGE
        ).astype(np.int32)

    def _merge_side_by_side(
        self, ids: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge a batch of slices using a matrix that has one column per slice and shrinks by one row per pass.

        A slice is added when the matrix height equals its length, and removed when it has no merges left.
        """
        max_length = lengths.max(initial=1)
        tokens, ranks = np.empty((max_length, 0), np.int32), np.empty(
            (max_length - 1, 0), np.int32
        )
        active_starts = starts[:0]
        for height in range(max_length, 0, -1):
            row_idx = np.arange(height, dtype=np.int32)[:, None]
            new_starts = starts[lengths == height]
            spans, active_starts = new_starts + row_idx, np.append(
                active_starts, new_starts
            )
            new_bytes = data[spans].astype(np.uint16)
            tokens = np.hstack([tokens, ids[spans]])
            ranks = np.hstack(
                [ranks, self._byte_pair_ranks.take(new_bytes[:-1] << 8 | new_bytes[1:])]
            )
            ids[spans] = -1

            best = (ranks << 8 | row_idx[:-1]).min(axis=0, initial=_NO_MERGE << 8)
            done_idx, active_idx = np.flatnonzero(
                best >> 8 == _NO_MERGE
            ), np.flatnonzero(best >> 8 != _NO_MERGE)
            ids[active_starts[done_idx] + row_idx] = tokens.take(done_idx, axis=1)
            tokens, ranks, active_starts, best = (
                arr.take(active_idx, axis=-1)
                for arr in (tokens, ranks, active_starts, best)
            )

            # Shift each column up one row below its merge. Only the two adjacent pairs need new ranks.
            merge_pos = best & 0xFF
            tokens = tokens[:-1] + np.diff(tokens, axis=0) * (row_idx[:-1] > merge_pos)
            tokens[merge_pos, np.arange(len(merge_pos))] = self._merged[best >> 8]
            ranks = ranks[:-1] + np.diff(ranks, axis=0) * (row_idx[:-2] > merge_pos)
            for pair_pos in (merge_pos - 1, merge_pos):
                col_idx = np.flatnonzero((pair_pos >= 0) & (pair_pos < height - 2))
                flat_idx = pair_pos[col_idx] * len(merge_pos) + col_idx
                ranks.put(
                    flat_idx,
                    self._rank(
                        tokens.take(flat_idx), tokens.take(flat_idx + len(merge_pos))
                    ),
                )

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Merge one slice in ``O(n log n)`` time using a min-heap and a doubly linked list of tokens."""
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_pair_rank(pos: int) -> int | None:
            has_pair = pos >= 0 and ids[pos] >= 0 and next_pos[pos] < len(ids)
            return (
                self._by_pair.get(ids[pos] << 32 | ids[next_pos[pos]])
                if has_pair
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(ids))
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for pair_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(pair_pos)) is not None:
                    heapq.heappush(heap, (rank, pair_pos))
        return ids


class SliceCache:
    """A direct-mapped cache of the token IDs that ``merge_fn`` returns for short slices, with vectorised lookups.

    Each slice hashes to one slot and evicts any existing entry. The key is the slice's bytes and length, so
    collisions never cause false hits. Token IDs are stored in a pool; when it fills up, the cache is cleared.
    """

    _KEY_BYTES = 24
    _IDS_PER_PLACE = 16
    _MIXERS = np.array(
        [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
    )

    def __init__(
        self, merge_fn: Callable[[pa.Array], pa.Array], slot_bits: int
    ) -> None:
        self._merge = merge_fn
        self._shift = np.uint64(64 - slot_bits)
        # Entry layout: three uint64s for the key, then the pool offset (high 32 bits) and ID count (low 32 bits).
        self._table = np.zeros((1 << slot_bits, 4), np.uint64)
        self._pool = np.empty(0, ID_TYPE)
        self._n_pooled = 0
        self._masks = (
            np.tri(self._KEY_BYTES + 1, self._KEY_BYTES, -1, np.uint8) * np.uint8(255)
        ).view("<u8")

    def ids(self, slices: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``slices`` and the number of IDs per slice."""
        if self._n_pooled > self._IDS_PER_PLACE * len(self._table):
            self._table[:], self._n_pooled = 0, 0
        keys, is_cacheable = self._keys(slices)
        slots = (keys @ self._MIXERS >> self._shift).view(np.int64)
        entries = self._table.take(slots, axis=0)
        is_hit = (
            is_cacheable
            & (entries[:, 0] == keys[:, 0])
            & (entries[:, 1] == keys[:, 1])
            & (entries[:, 2] == keys[:, 2])
        )

        miss_idx = np.flatnonzero(~is_hit)
        dict_encoded = slices.take(miss_idx).dictionary_encode()
        entries[miss_idx, :3] = keys[miss_idx]
        entries[miss_idx, 3] = self._pooled(self._merge(dict_encoded.dictionary))[
            dict_encoded.indices.to_numpy()
        ]
        miss_idx = miss_idx[is_cacheable[miss_idx]]
        target_slots, first_idx = np.unique(slots[miss_idx], return_index=True)
        self._table[target_slots] = entries[miss_idx[first_idx]]

        spans = entries[:, 3].astype(np.int64)
        n_ids = spans & 0xFFFFFFFF
        return self._pool.take(concat_ranges(spans >> 32, n_ids)), n_ids

    def _keys(self, slices: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each slice's cache key (zero-padded bytes plus a length byte) and whether the slice fits in it."""
        data, bounds = to_ragged(slices)
        lengths = np.minimum(np.diff(bounds), self._KEY_BYTES)
        windows = np.ndarray(
            len(data),
            f"V{self._KEY_BYTES}",
            np.pad(data, (0, self._KEY_BYTES)),
            strides=1,
        )
        keys = windows[bounds[:-1]].view("<u8").reshape(-1, 3) & self._masks.take(
            lengths, axis=0
        )
        keys.view(np.uint8)[:, -1] = lengths
        return keys, lengths < self._KEY_BYTES

    def _pooled(self, id_lists: pa.Array) -> np.ndarray:
        id_bytes, bounds = to_ragged(id_lists)
        bounds = self._n_pooled + bounds // ID_TYPE.itemsize
        self._n_pooled = bounds[-1]
        if self._n_pooled > len(self._pool):
            self._pool.resize(self._n_pooled + len(self._table), refcheck=False)
        self._pool[bounds[0] : bounds[-1]] = id_bytes.view(ID_TYPE)
        return bounds[:-1] << 32 | np.diff(bounds)


class Encoder:
    """Encodes texts, caching the token IDs of up to ``2 ** cache_bits`` recent slices."""

    def __init__(self, vocabulary: Vocabulary, cache_bits: int = 19) -> None:
        self._splitter = PreTokeniser(vocabulary.special)
        self._merger = BpeMerger(vocabulary)
        self._cache_bits = cache_bits
        self._token_lengths = np.array(
            [len(token) for token in vocabulary.tokens], ID_TYPE
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        ids, bounds = self.encode(texts)
        ends = np.cumsum(self._token_lengths[ids], dtype=ID_TYPE)
        ends -= np.repeat(to_ragged(texts)[1][:-1].astype(ID_TYPE), np.diff(bounds))
        fields = [
            from_ragged(values, bounds).cast(pa.binary()) for values in (ids, ends)
        ]
        return pa.StructArray.from_arrays(fields, ["token_ids", "token_ends"])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``texts`` and each text's bounds in that array."""
        chunks, text_bounds = parts(texts)
        encoded = [self._encode_block(block) for block in [*blocks(chunks)] or [chunks]]
        ids, lengths = map(np.concatenate, zip(*encoded))
        return ids, lengths_to_bounds(lengths)[text_bounds]

    @cached_property
    def _cache(self) -> SliceCache:
        return SliceCache(self._merger.merge, self._cache_bits)

    def _encode_block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        slices, text_bounds = self._splitter.split(texts)
        ids, n_ids = self._cache.ids(slices)
        return ids, np.diff(lengths_to_bounds(n_ids)[text_bounds])


class Decoder:
    """Decodes blocks of packed token ID lists to bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokens = pa.array(vocabulary.tokens, pa.large_binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        id_bytes, list_bounds = to_ragged(id_lists)
        data, token_bounds = to_ragged(self._tokens.take(id_bytes.view(ID_TYPE)))
        return from_ragged(data, token_bounds[list_bounds // ID_TYPE.itemsize]).cast(
            pa.binary()
        )
