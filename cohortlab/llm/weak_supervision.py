"""Weak supervision: train a classifier from noisy labeler votes, without ground truth (Dawid and Skene, 1979).

Both fits operate on distinct patterns and their counts, so their input size does not grow with the data.
"""

import numpy as np

# The prior on labeler accuracy is a pseudo-count of 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8.0, 10.0
_LEAST_ACCURACY, _MOST_ACCURACY = 0.55, 0.99
_MAX_STEPS, _TOLERANCE = 100_000, 1e-8


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each pattern's positive-class probability by expectation-maximization.

    ``votes`` has shape (patterns, labelers), with 1 for positive, -1 for negative and 0 for abstain. Assumes
    conditionally independent, better-than-chance labelers and a uniform class prior.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    n_votes = counts @ np.abs(votes)
    for _ in range(_MAX_STEPS):
        posteriors = _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        n_correct = (n_votes + (counts * (2 * posteriors - 1)) @ votes) / 2
        new_accuracies = np.clip(
            (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_VOTES),
            _LEAST_ACCURACY,
            _MOST_ACCURACY,
        )
        if np.abs(new_accuracies - accuracies).max() < _TOLERANCE:
            return new_accuracies, posteriors
        accuracies = new_accuracies
    raise RuntimeError("The labelers' accuracies did not converge.")


def fit_soft_label_regression(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Fit a logistic regression to soft labels with damped Newton steps and return its weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - soft_labels * logits)
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - soft_labels)) + l2_penalty * weights
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step <= _TOLERANCE * (1 + loss(weights)):
            return weights - step
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise RuntimeError("The span classifier did not converge.")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
