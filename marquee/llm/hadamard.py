"""Exact nearest-neighbour search in the Walsh-Hadamard domain using integer arithmetic.

A transform of length ``n`` needs only additions and subtractions, and scales every squared distance by
exactly ``n``. In sequency order, the leading coefficients capture a vector's coarse shape. The partial distance
over those coefficients quickly exceeds the distance to a known candidate, which prunes most entries
(Lu, Pan and Sun, "Efficient codeword search algorithm based on Hadamard transform", 2000).
"""

from typing import NamedTuple

import numpy as np


class NeighbourSearchResult(NamedTuple):
    """Index and squared distance of the nearest entry for each query vector."""

    index: np.ndarray
    distance: np.ndarray
    n_differences: int
    """Number of squared differences computed during the search."""


def transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the Walsh-Hadamard transform to each row, zero-padded to a power of two.

    Row ``k`` of the result holds the coefficients with sequency ``k``.
    """
    n_vectors, dim = vectors.shape
    padded_dim = 1 << (dim - 1).bit_length()
    # Each butterfly pass merges adjacent pairs of coefficient blocks.
    blocks = np.zeros((padded_dim, 1, n_vectors), vectors.dtype)
    blocks[:dim, 0] = vectors.T
    while len(blocks) > 1:
        left, right = blocks[::2], blocks[1::2].copy()
        # Odd-sequency Walsh functions end at -1, so negate the right half to avoid an extra sign change.
        right[:, 1::2] *= -1
        merged = np.stack([left + right, left - right], axis=2)
        blocks = merged.reshape(len(left), 2 * left.shape[1], n_vectors)
    return blocks[0]


def nearest_entries(vectors: np.ndarray, entries: np.ndarray) -> NeighbourSearchResult:
    """Find the nearest entry to each vector by squared distance, breaking ties by lowest index.

    Falls back to Python's arbitrary-precision integers if squared distances could overflow int64.
    """
    max_abs = max(
        abs(int(value))
        for array in (vectors, entries)
        for value in (array.min(), array.max())
    )
    dtype = np.int64 if 8 * (max_abs * vectors.shape[1]) ** 2 < 2**63 else object
    vector_coeffs = transform(vectors.astype(dtype))
    entry_coeffs = transform(entries.astype(dtype))

    # Use the full distance to the entry closest in the first coefficient as the upper bound.
    partial_dist = (vector_coeffs[0][:, None] - entry_coeffs[0]) ** 2
    best_dist = (
        (vector_coeffs - entry_coeffs[:, partial_dist.argmin(axis=1)]) ** 2
    ).sum(axis=0)
    n_differences = partial_dist.size + vector_coeffs.size
    vector_idx, entry_idx = np.nonzero(partial_dist <= best_dist[:, None])
    partial_dist = partial_dist[vector_idx, entry_idx]
    for sequency in range(1, len(vector_coeffs)):
        partial_dist += (
            vector_coeffs[sequency][vector_idx] - entry_coeffs[sequency][entry_idx]
        ) ** 2
        n_differences += len(partial_dist)
        candidates = np.flatnonzero(partial_dist <= best_dist[vector_idx])
        vector_idx = vector_idx[candidates]
        entry_idx = entry_idx[candidates]
        partial_dist = partial_dist[candidates]

    np.minimum.at(best_dist, vector_idx, partial_dist)
    nearest = np.flatnonzero(partial_dist == best_dist[vector_idx])
    first_nearest = nearest[
        np.searchsorted(vector_idx[nearest], np.arange(len(vectors)))
    ]
    return NeighbourSearchResult(
        entry_idx[first_nearest], best_dist // len(vector_coeffs), n_differences
    )
