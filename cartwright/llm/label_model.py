"""Weak supervision: training a classifier on the votes of noisy labelers, without ground truth.

Both models are fitted on distinct patterns and their counts, which Spark aggregates over the
corpus. The input size depends on the number of labelers and features, not on the data volume.
"""

import numpy as np

# The prior is equivalent to 80% accuracy over 20 votes. Estimates are clipped to stay above chance.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
_ACCURACY_RANGE = (0.7, 0.99)
# Probability assigned to a candidate when every labeler abstains.
_NO_VOTE_PROBABILITY = 0.05
_L2_PENALTY = 0.01
_MAX_STEPS, _TOLERANCE = 200, 1e-8


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy on the votes it casts, using expectation-maximisation.

    Uses the Dawid and Skene (1979) model with balanced classes. A vote is 1, -1 or 0 (abstain).
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    n_votes = counts @ np.abs(votes)
    for _ in range(_MAX_STEPS):
        posterior = soft_labels(votes, accuracies)[:, None]
        expected_correct = counts @ (
            posterior * (votes > 0) + (1 - posterior) * (votes < 0)
        )
        estimate = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            n_votes + _PRIOR_VOTES
        )
        previous = accuracies
        accuracies = estimate.clip(*_ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies


def soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability of the positive class for each vote pattern."""
    log_odds = votes @ np.log(accuracies / (1 - accuracies))
    return np.where(votes.any(axis=1), _sigmoid(log_odds), _NO_VOTE_PROBABILITY)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights to soft labels using bounded Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + _L2_PENALTY * weights
        hessian = (features.T * counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
