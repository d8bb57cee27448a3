"""Generative label model for toxic and clean text, fitted from labeling function (LF) agreement.

Within each class, an LF may depend on one other LF, forming a Chow-Liu forest, so correlated LFs
are not counted as independent evidence. Expectation-maximisation (EM) learns the forest structure
and the probabilities jointly. It needs only the count of each vote pattern, whatever the corpus
size.
"""

from dataclasses import dataclass

import numpy as np

from forecourt.llm.ordinal import sigmoid

# Assumed LF accuracy before any data is observed.
_PRIOR_ACCURACY = 0.9
_MAX_ITERATIONS = 100

# Minimum correlation for modelling a dependency in the clean and toxic classes. Without a threshold
# for the clean class, any agreement between LFs could be explained away as correlated errors.
_MIN_CORRELATIONS = (0.4, 0.0)

# LFs at least this correlated share the weight of a single vote during initialisation.
_REDUNDANT_CORRELATION = 0.9


@dataclass(frozen=True)
class LabelModel:
    """Parameters of a fitted label model.

    `chances[y, v, j]` is the probability that LF `j` votes, given class `y` and parent vote `v`.
    Its parent is `parents[y, j]`, or -1 if it has none. `accuracies` holds the estimated fraction
    of each LF's votes that are correct, and `correlations[y]` the LF correlations within class `y`.
    """

    toxic_share: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(toxic) for each row of `votes`, which has 0 (abstained) or 1 (voted) per LF."""

        def log_likelihood(parents: np.ndarray, cond_probs: np.ndarray) -> np.ndarray:
            vote_probs = np.where(votes[:, parents], cond_probs[1], cond_probs[0])
            return np.log(np.where(votes, vote_probs, 1 - vote_probs)).sum(axis=1)

        clean_ll, toxic_ll = map(log_likelihood, self.parents, self.chances)
        return sigmoid(
            toxic_ll - clean_ll + np.log(self.toxic_share / (1 - self.toxic_share))
        )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    known_labels: np.ndarray,
    is_toxic_lf: np.ndarray,
) -> LabelModel:
    """Fit the model to vote patterns and their `counts` using EM.

    `known_labels` holds each pattern's class, or NaN if unlabeled. Initialisation treats no votes
    as clean, one net toxic vote as uncertain, and a margin of two as toxic.
    """
    n_redundant = (
        _correlations(_joint_counts(votes, counts)) >= _REDUNDANT_CORRELATION
    ).sum(axis=0)
    vote_weights = np.where(is_toxic_lf, 1, -1) / np.maximum(n_redundant, 1)
    toxic_probs = sigmoid(5 * (votes @ vote_weights - 1))
    for _ in range(_MAX_ITERATIONS):
        soft_labels = np.where(np.isnan(known_labels), toxic_probs, known_labels)
        model = _m_step(
            votes, np.array([1 - soft_labels, soft_labels]) * counts, is_toxic_lf
        )
        toxic_probs, prev_probs = model.posterior(votes), toxic_probs
        if np.allclose(toxic_probs, prev_probs, atol=1e-4):
            break
    return model


def _m_step(
    votes: np.ndarray, expected_counts: np.ndarray, is_toxic_lf: np.ndarray
) -> LabelModel:
    """Estimate the model given that pattern `i` has count `expected_counts[y, i]` in class `y`."""
    class_totals = expected_counts.sum(axis=1)
    vote_counts = expected_counts @ votes
    is_correct = np.array([~is_toxic_lf, is_toxic_lf])
    smoothed = vote_counts + np.where(is_correct, _PRIOR_ACCURACY, 1 - _PRIOR_ACCURACY)
    rates = smoothed / (class_totals[:, None] + 2)
    joints = [_joint_counts(votes, class_counts) for class_counts in expected_counts]
    class_params = map(_fit_class, joints, rates, _MIN_CORRELATIONS)
    parents, cond_probs, correlations = map(np.array, zip(*class_params))
    accuracies = (smoothed * is_correct).sum(axis=0) / smoothed.sum(axis=0)
    toxic_prior = (class_totals[1] + 1) / (class_totals.sum() + 2)
    return LabelModel(toxic_prior, parents, cond_probs, accuracies, correlations)


def _fit_class(
    joint: np.ndarray, rates: np.ndarray, min_corr: float
) -> tuple[np.ndarray, ...]:
    """Estimate the LF parents, conditional probabilities and correlations for one class."""
    total = joint.sum(axis=(0, 1)) + 1e-9
    independent = (
        joint.sum(axis=1, keepdims=True) * joint.sum(axis=0, keepdims=True) / total
    )
    mutual_info = (joint * np.log((joint + 1e-9) / (independent + 1e-9))).sum(
        axis=(0, 1)
    )
    correlations = _correlations(joint)
    # Apply the Bayesian information criterion (BIC) penalty for the parameter a dependency adds.
    gains = mutual_info - np.log(total + 2) / 2
    parents = _maximum_spanning_forest(
        np.where(np.abs(correlations) >= min_corr, gains, 0)
    )
    parent_joint = joint[:, :, parents, np.arange(len(parents))]
    cond_probs = (parent_joint[:, 1] + rates) / (parent_joint.sum(axis=1) + 1)
    return parents, np.where(parents >= 0, cond_probs, rates), correlations


def _joint_counts(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return contingency tables: `[a, b, i, j]` counts LF `i` emitting `a` and LF `j` `b`."""
    indicators = (1.0 - votes, 1.0 * votes)
    return np.array([[(a.T * counts) @ b for b in indicators] for a in indicators])


def _correlations(joint: np.ndarray) -> np.ndarray:
    margins = joint.sum(axis=0).prod(axis=0) * joint.sum(axis=1).prod(axis=0)
    return (joint[0, 0] * joint[1, 1] - joint[0, 1] * joint[1, 0]) / np.sqrt(
        margins + 1e-9
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest, using Prim's algorithm."""
    parents = np.full(len(gains), -1)
    best_gain = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gain, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gain)
        parents[improved], best_gain[improved] = node, gains[node, improved]
    return parents
