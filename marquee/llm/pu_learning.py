"""Train a classifier from positive and unlabelled examples (PU learning).

Unlabelled data is a mixture whose fraction of positives is the class prior. The loss on the negatives,
which have no labelled examples, is therefore the loss on the unlabelled data minus the prior times the loss
on the positives. A flexible model can push this estimate below zero by overfitting the positives, which the
non-negative estimator prevents (Kiryo et al., "Positive-unlabeled learning with non-negative risk
estimator", 2017)::

    risk = prior * E_positive[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_positive[loss(-)])

Training uses the sigmoid loss: the probability that the model assigns to the opposite class.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Examples:
    """A sparse binary feature matrix in COO format: example ``rows[i]`` has feature ``features[i]``."""

    rows: np.ndarray
    features: np.ndarray
    size: int

    @classmethod
    def from_lists(cls, feature_lists: pa.ListArray) -> "Examples":
        """Build the matrix from one list of distinct feature indices per example."""
        rows = feature_lists.value_parent_indices()
        features = feature_lists.flatten()
        return cls(rows.to_numpy(), features.to_numpy(), len(feature_lists))

    def thinned(self, dropout: float, rng: np.random.Generator) -> "Examples":
        """Return a copy with each non-zero entry dropped with probability ``dropout``."""
        keep_idx = np.flatnonzero(rng.random(len(self.rows)) >= dropout)
        return Examples(self.rows[keep_idx], self.features[keep_idx], self.size)

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the logistic model's positive-class probability for each example."""
        return 1 / (
            1
            + np.exp(-bias - np.bincount(self.rows, weights[self.features], self.size))
        )

    def mean_score(self, weights: np.ndarray, bias: float) -> tuple[float, np.ndarray]:
        """Return the mean of :meth:`scores` and its gradient with respect to the weights."""
        scores = self.scores(weights, bias)
        logit_gradients = scores * (1 - scores) / self.size
        return scores.mean(), np.bincount(
            self.features, logit_gradients[self.rows], len(weights)
        )


def compute_risk(
    weights: np.ndarray,
    bias: float,
    positives: Examples,
    unlabelled: Examples,
    prior: float,
) -> tuple[float, np.ndarray]:
    """Return the non-negative risk estimate and its gradient with respect to the weights."""
    positive_mean, positive_gradient = positives.mean_score(weights, bias)
    unlabelled_mean, unlabelled_gradient = unlabelled.mean_score(weights, bias)
    positive_risk = prior * (1 - positive_mean)
    negative_risk = unlabelled_mean - prior * positive_mean
    if negative_risk <= 0:
        return positive_risk, -prior * positive_gradient
    return (
        positive_risk + negative_risk,
        unlabelled_gradient - 2 * prior * positive_gradient,
    )


def fit_weights(
    positives: Examples,
    unlabelled: Examples,
    n_features: int,
    prior: float,
    bias: float,
    penalty: float = 0.1,
    dropout: float = 0.5,
    steps: int = 400,
) -> np.ndarray:
    """Fit non-negative weights that minimise :func:`compute_risk` using projected RMSprop.

    The elastic-net ``penalty`` is in units of false negatives. When a few general features explain the
    positives, it shrinks the weights of incidentally correlated features to zero. Each step drops a
    ``dropout`` fraction of the features, so the model also learns those that are redundant in the training set.
    """
    rng = np.random.default_rng(0)
    weights = np.zeros(n_features)
    mean_square = np.zeros(n_features)
    for learning_rate in np.linspace(0.2, 0.01, steps):
        masked = (
            examples.thinned(dropout, rng) for examples in (positives, unlabelled)
        )
        gradient = (
            compute_risk(weights, bias, *masked, prior)[1]
            + penalty * (1 + weights) * prior / positives.size
        )
        mean_square = 0.9 * mean_square + 0.1 * gradient**2
        weights = np.maximum(
            weights - learning_rate * gradient / (np.sqrt(mean_square) + 1e-12), 0
        )
    return weights
