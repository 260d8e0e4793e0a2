"""Helpers for validating embeddings, converting them to matrices and normalising them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.llm.arrays import concat_ranges


def is_finite_nonzero(vector: str) -> Column:
    """Build a predicate that rejects null, empty or zero vectors and those with a null, NaN or infinite component."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert finite, non-zero vectors to a float64 matrix, zero-padded or truncated to ``width`` columns.

    Each row is scaled by a power of two. This preserves cosine similarity exactly and keeps the squares
    of extreme values from overflowing or underflowing.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    max_length = lengths.max(initial=1)
    width = width or max_length
    values = vectors.flatten().to_numpy().astype(np.float64)
    if (lengths == width).all():
        matrix = values.reshape(-1, width)
    else:
        matrix = np.zeros((len(lengths), max(width, max_length)))
        matrix.put(
            concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths), values
        )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix[:, :width], -exponents)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
