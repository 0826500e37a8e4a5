"""Weak supervision: learning from noisy labelers without ground truth (Dawid and Skene, 1979; Ratner et al., 2016).

Both estimators take counts of distinct vote patterns, so their input size does not grow with the corpus.
"""

import numpy as np

# Priors for the positive class and labeler reliability, and the reliability prior's pseudo-count in spans.
PRIOR_SHARE = 0.3
_PRIOR_RELIABILITY = 0.85
_PRIOR_SPANS = 20.0

# Assume every labeler is clearly better than chance, but never perfectly accurate.
_RELIABILITY_RANGE = (0.6, 0.995)

_TOLERANCE = 1e-9
_MAX_STEPS = 10_000


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    """Return the logit of a probability."""
    return np.log(probability) - np.log1p(-probability)


def posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability of a true span for each row of votes (1, 0 or -1), assuming independent errors."""
    return _sigmoid(log_odds(PRIOR_SHARE) + votes @ log_odds(reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Only spans with at least two votes are used, since a lone vote would just reinforce its labeler's estimate.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        posterior = posteriors(votes, reliabilities)
        correct_votes = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimates = (correct_votes + _PRIOR_SPANS * _PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + _PRIOR_SPANS
        )
        prev_reliabilities = reliabilities
        reliabilities = np.clip(estimates, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - prev_reliabilities).max() < _TOLERANCE:
            break
    return reliabilities


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels, with L2 regularisation towards ``prior``.

    Uses coordinate-wise Newton steps, clipped to limit overshooting.
    """
    weights = prior.astype(float)
    logits = features @ weights
    for _ in range(_MAX_STEPS // len(weights)):
        prev_weights = weights.copy()
        for index, column in enumerate(features.T):
            predicted = _sigmoid(logits)
            gradient = (counts * (targets - predicted)) @ column - (
                weights[index] - prior[index]
            )
            step = np.clip(
                gradient / ((counts * predicted * (1 - predicted)) @ column**2 + 1),
                -1,
                1,
            )
            weights[index] += step
            logits += step * column
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
