"""Binary vector codes from iterative quantisation (ITQ), split into substrings for multi-index hashing.

ITQ (Gong and Lazebnik, 2011) centres the data, projects it onto its principal components, and learns
the rotation that minimises the quantisation error of taking signs. This gives every bit the same variance,
so codes are evenly distributed across buckets even when embeddings are concentrated in a narrow cone.

Multi-index hashing (Norouzi, Punjani and Fleet, 2012) keeps one hash table per substring of the code.
Codes whose Hamming distance is less than the number of tables are guaranteed to collide in at least one,
and most codes at several times that distance also collide.
"""

import math
from dataclasses import dataclass

import numpy as np

from marquee.llm.vectors import normalise_rows

_MAX_COMPONENTS = 64
_ROWS_PER_ROTATION = 2048
_ITERATIONS = 25
_TRIAL_PAIRS = 4096


@dataclass(frozen=True)
class Quantiser:
    """Maps unit vectors to one bucket key per hash table."""

    centre: np.ndarray
    projection: np.ndarray
    """Projection matrix with one column per bit of the code."""
    n_tables: int

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the binary codes, one row per vector."""
        return (unit_vectors - self.centre) @ self.projection > 0

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each table's substring as an integer key, one row per vector."""
        key_bits = self.projection.shape[1] // self.n_tables
        substrings = self.codes(unit_vectors).reshape(
            len(unit_vectors), self.n_tables, key_bits
        )
        return substrings @ (1 << np.arange(key_bits))


def fit_itq_quantiser(
    sample: np.ndarray,
    n_vectors: int,
    threshold: float,
    recall: float,
    max_tables: int,
    seed: int = 0,
) -> Quantiser:
    """Fit a quantiser on a ``sample`` of unit vectors for an index of size ``n_vectors``.

    One rotation yields at most 64 bits, so codes concatenate several, fitted with different initialisations and rows.
    Substrings are long enough that unrelated vectors rarely collide. The number of tables is the smallest that
    achieves ``recall`` on calibration pairs with cosine similarity equal to ``threshold``. If that would exceed
    ``max_tables``, substrings are shortened instead, which adds comparisons but never reduces recall.
    """
    rng = np.random.default_rng(seed)
    centre = sample.mean(axis=0)
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_COMPONENTS:]
    reduced = centred @ components

    max_key_bits = n_vectors.bit_length() + 2
    rotations = [
        learn_itq_rotation(rng.permutation(reduced)[:_ROWS_PER_ROTATION], rng)
        for _ in range(math.ceil(max_tables * max_key_bits / reduced.shape[1]))
    ]
    full_quantiser = Quantiser(centre, components @ np.hstack(rotations), 1)
    anchors, neighbours = _make_calibration_pairs(sample, threshold, rng)
    matching_bits = full_quantiser.codes(anchors) == full_quantiser.codes(neighbours)
    for key_bits in range(max_key_bits, 0, -1):
        collisions = (
            matching_bits[:, : max_tables * key_bits]
            .reshape(-1, max_tables, key_bits)
            .all(axis=2)
        )
        meets_recall = (
            np.logical_or.accumulate(collisions, axis=1).mean(axis=0) >= recall
        )
        if meets_recall.any():
            n_tables = int(meets_recall.argmax()) + 1
            return Quantiser(
                centre,
                full_quantiser.projection[:, : n_tables * key_bits].copy(),
                n_tables,
            )
    return Quantiser(centre, full_quantiser.projection[:, :0], 1)


def learn_itq_rotation(
    centred: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn a rotation by alternating binary code assignment with an orthogonal Procrustes update."""
    rotation = np.linalg.qr(rng.standard_normal((centred.shape[1],) * 2)).Q
    for _ in range(iterations):
        binary_codes = np.copysign(1.0, centred @ rotation)
        u, _, vh = np.linalg.svd(centred.T @ binary_codes)
        rotation = u @ vh
    return rotation


def _make_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated towards other samples, so each pair has similarity ``cosine``."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
    targets = targets + 1e-3 * normalise_rows(rng.standard_normal(targets.shape))
    orthogonal = normalise_rows(
        targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
