"""Train a span classifier with weak supervision, using labeler votes instead of labelled data.

Expectation-maximisation (Dawid and Skene, 1979) uses agreement between labelers to estimate each
labeler's accuracy and the probability that each span is personal data. A logistic regression is
then trained on these soft labels. It also uses span type and shape features, which the labelers
do not weight.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from tripledger.llm.labelers import NUM_FEATURES, LABELERS

# Priors and their strength as a pseudocount of spans. Candidate generation favours recall, so a
# span with no positive votes is assumed not to be personal data.
_PRIOR_POSITIVE_RATE = 0.2
_PRIOR_RELIABILITY = 0.85
_PRIOR_PSEUDOCOUNT = 20
_MAX_RELIABILITY = 0.97
_L2_PENALTY = 1.0
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic model: a span's log-odds are ``bias`` plus the ``weights`` of its active features."""

    reliabilities: dict[str, float]
    weights: list[float]
    bias: float


def train(pattern_counts: Mapping[int, int]) -> SpanClassifier:
    """Fit a classifier to span counts per feature bitmask, falling back to the priors if empty."""
    patterns = np.array(sorted(pattern_counts), np.int64)
    counts = np.array([pattern_counts[pattern] for pattern in patterns.tolist()], float)
    features = (patterns[:, None] >> np.arange(NUM_FEATURES) & 1).astype(float)
    num_labelers = len(LABELERS)
    reliabilities, labels = estimate_reliabilities(
        features[:, :num_labelers] - features[:, num_labelers : 2 * num_labelers],
        counts,
    )

    prior_weights = np.zeros(NUM_FEATURES + 1)
    prior_weights[: 2 * num_labelers] = np.concatenate(
        [_logit(reliabilities), -_logit(reliabilities)]
    )
    prior_weights[-1] = _logit(_PRIOR_POSITIVE_RATE)
    # Spans matched by a fixed rule are known positives, regardless of the other labelers' votes.
    labels = np.maximum(labels, features[:, 0])
    design_matrix = np.column_stack([features, np.ones(len(counts))])
    *weights, bias = _fit_logistic_regression(
        design_matrix, labels, counts, prior_weights
    )
    labeler_names = (labeler.__name__ for labeler in LABELERS)
    return SpanClassifier(
        dict(zip(labeler_names, reliabilities.tolist())), weights, bias
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy, excluding abstentions, and each row's posterior.

    ``votes`` has one column per labeler.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        posteriors = _sigmoid(
            _logit(_PRIOR_POSITIVE_RATE) + votes @ _logit(reliabilities)
        )
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        vote_counts = counts @ (votes != 0)
        accuracies = (expected_correct + _PRIOR_PSEUDOCOUNT * _PRIOR_RELIABILITY) / (
            vote_counts + _PRIOR_PSEUDOCOUNT
        )
        reliabilities = accuracies.clip(0.5, _MAX_RELIABILITY)
    return reliabilities, posteriors


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> list[float]:
    """Fit a weighted logistic regression by damped Newton steps, regularized toward ``prior``."""
    weights = prior.copy()
    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _L2_PENALTY * (
            weights - prior
        )
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights.tolist()


def _logit(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
