"""Array utilities: ragged arrays, a prefix scan and a vectorised hash table.

A ragged array is a flat array plus *bounds* (offsets): item ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Limits memory use: vectorised code allocates tens of bytes of temporary arrays per byte of text.
BLOCK_BYTES = 2**20

# A printable ASCII character, or a two-byte character from U+00C0 upwards, followed by whitespace.
_END_OF_WORD = re.compile(
    rb"[!-~](?=[ \t\r\n])|(?<=[\xc3-\xdf])[\x80-\xbf](?=[ \t\r\n])"
)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive items with the given lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive positions with equal values in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def to_ragged(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and the bounds of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_ragged(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per item, without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def blocks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive blocks of about ``BLOCK_BYTES`` each, without splitting any value."""
    block_bounds = find_run_bounds(to_ragged(values)[1][:-1] // BLOCK_BYTES)
    return (
        values[start:end] for start, end in zip(block_bounds[:-1], block_bounds[1:])
    )


def parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split long texts into chunks of about ``BLOCK_BYTES``. Return all chunks and each text's bounds in them.

    Texts are split only between the end of a word and whitespace, so no word or token spans two chunks.
    """
    data, bounds = to_ragged(texts)
    split_offsets = []
    n_chunks = np.ones(len(texts), np.int64)
    for text_idx in np.flatnonzero(np.diff(bounds) > BLOCK_BYTES):
        offset = bounds[text_idx]
        while word_end := _END_OF_WORD.search(
            data, offset + BLOCK_BYTES, bounds[text_idx + 1]
        ):
            split_offsets.append(offset := word_end.end())
            n_chunks[text_idx] += 1
    return from_ragged(
        data, np.sort(np.append(bounds, split_offsets))
    ), lengths_to_bounds(n_chunks)


def prefix_scan(
    items: np.ndarray, combine_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the inclusive prefix scan of ``items`` with an associative, element-wise ``combine_fn``.

    Adjacent pairs are combined, scanned recursively and expanded back. This takes linear work in a
    logarithmic number of array operations (Ladner and Fischer, "Parallel prefix computation", 1980).
    """
    if len(items) < 2:
        return items
    pair_prefixes = prefix_scan(combine_fn(items[:-1:2], items[1::2]), combine_fn)
    prefixes = np.empty_like(items)
    prefixes[0] = items[0]
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = combine_fn(pair_prefixes[: (len(items) - 1) // 2], items[2::2])
    return prefixes


class IntHashTable:
    """A linear-probing hash table from non-negative integers to integers, with vectorised lookups and inserts."""

    MISSING = np.iinfo(np.int64).max
    _FREE = -1
    _GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self) -> None:
        self._allocate(bits=10)

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        slots = self._home(keys)
        stored_keys = self._keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys != self._FREE))
        while len(probing):
            slots[probing] = (slots[probing] + 1) & (len(self._keys) - 1)
            stored_keys = self._keys[slots[probing]]
            probing = probing[
                (stored_keys != keys[probing]) & (stored_keys != self._FREE)
            ]
        return self._values[slots]

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if 2 * (self._size + len(keys)) > len(self._keys):
            is_occupied = self._keys != self._FREE
            keys = np.append(self._keys[is_occupied], keys)
            values = np.append(self._values[is_occupied], values)
            self._allocate((2 * len(keys)).bit_length())
        self._size += len(keys)
        slots = self._home(keys)
        while len(keys):
            is_free = self._keys[slots] == self._FREE
            self._keys[slots[is_free]] = keys[is_free]
            is_stored = self._keys[slots] == keys
            self._values[slots[is_stored]] = values[is_stored]
            keys = keys[~is_stored]
            values = values[~is_stored]
            slots = (slots[~is_stored] + 1) & (len(self._keys) - 1)

    def _allocate(self, bits: int) -> None:
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(1 << bits, self._FREE, np.int64)
        self._values = np.full(1 << bits, self.MISSING, np.int64)
        self._size = 0

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * self._GOLDEN_RATIO >> self._shift).view(np.int64)
