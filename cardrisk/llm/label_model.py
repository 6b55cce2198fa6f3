"""A generative label model for weak supervision, and a linear classifier trained on its posterior labels.

Each voter (labelling function) votes toxic, votes clean or abstains. Given the true class, a vote depends on at most
one other voter, so the dependencies form a tree (tree-augmented naive Bayes; Friedman, Geiger and Goldszmidt, 1997).
This avoids double-counting correlated voters. Expectation maximisation learns the tree and the accuracies from vote
pattern counts. Strong correlations are admitted before weak ones, so that the tree does not absorb agreement that is
due to the true class. The few known labels only anchor the fit.
"""

from dataclasses import dataclass

import numpy as np

CLEAN, ABSTAIN, TOXIC = 0, 1, 2
UNLABELLED = -1

_NUM_VOTE_STATES = 3
_PSEUDO_COUNT = 1.0
# The class prior assumes that 1 in 20 documents is toxic.
_PRIOR_COUNTS = (19.0, 1.0)
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6
_MIN_CORRELATIONS = (0.5, 0.2, 0.05)
# Initial toxic probability given two or more toxic votes. Kept below 1, since EM cannot correct a certain start.
_INITIAL_ACCURACY = 0.99


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    `tables[voter, class, parent's vote, vote]` holds conditional probabilities. A voter that depends on no other is its
    own parent. `accuracies` is the probability that each voter is correct when it does not abstain. `correlations` is
    the pairwise dependence between voters, from 0 to 1: class-conditional mutual information over the smaller entropy.
    """

    prior: np.ndarray
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is toxic for each row of votes."""
        log_ratios = np.log(self.tables[:, 1] / self.tables[:, 0])
        log_likelihood_ratio = log_ratios[
            np.arange(len(self.parents)), votes[:, self.parents], votes
        ].sum(axis=1)
        return sigmoid(np.log(self.prior[1] / self.prior[0]) + log_likelihood_ratio)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model by EM to vote patterns, their counts and their labels (0, 1 or `UNLABELLED`)."""
    is_labelled = labels != UNLABELLED
    p_toxic = np.where(
        is_labelled, labels, _INITIAL_ACCURACY * ((votes == TOXIC).sum(axis=1) > 1)
    )
    for min_correlation in _MIN_CORRELATIONS:
        for _ in range(_MAX_ITERATIONS):
            model = _run_m_step(
                votes, counts * np.stack([1 - p_toxic, p_toxic]), min_correlation
            )
            prev_p_toxic = p_toxic
            p_toxic = np.where(is_labelled, labels, model.posterior(votes))
            if counts @ np.abs(p_toxic - prev_p_toxic) <= _TOLERANCE * counts.sum():
                break
    return model


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float = 0.1
) -> np.ndarray:
    """Fit L2-regularised logistic regression to soft targets with damped Newton steps and return the weights."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (targets - probabilities) - penalty * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _run_m_step(
    votes: np.ndarray, class_weights: np.ndarray, min_correlation: float
) -> LabelModel:
    """Estimate the model from the expected document counts per class and vote pattern."""
    voters = np.arange(votes.shape[1])
    one_hot = (
        (votes[:, :, None] == np.arange(_NUM_VOTE_STATES))
        .reshape(len(votes), len(voters) * _NUM_VOTE_STATES)
        .astype(float)
    )
    pair_counts = np.stack(
        [(one_hot.T * weights) @ one_hot for weights in class_weights]
    )
    pair_counts = pair_counts.reshape(
        2, len(voters), _NUM_VOTE_STATES, len(voters), _NUM_VOTE_STATES
    ).transpose(0, 1, 3, 2, 4)
    vote_counts = pair_counts[:, voters, voters].sum(axis=-1)

    # Smooth the estimates so that rarely observed votes are treated as independent of the class and of other votes.
    pooled = _normalise(vote_counts.sum(axis=0) + _PSEUDO_COUNT)
    marginals = _normalise(vote_counts + _PSEUDO_COUNT * pooled)
    conditionals = _normalise(
        pair_counts + _PSEUDO_COUNT * marginals[:, None, :, None, :]
    )
    mutual_info = (
        pair_counts * np.log(conditionals / marginals[:, None, :, None, :])
    ).sum(axis=(0, 3, 4))
    mutual_info = (mutual_info + mutual_info.T) / 2
    correlations = mutual_info / (
        np.minimum.outer(mutual_info.diagonal(), mutual_info.diagonal()) + _PSEUDO_COUNT
    )

    parents = _build_max_spanning_tree(mutual_info * (correlations >= min_correlation))
    parents = np.where(
        correlations[parents, voters] >= min_correlation, parents, voters
    )
    conditionals[:, voters, voters] = marginals[:, :, None, :]
    tables = conditionals[:, parents, voters].transpose(1, 0, 2, 3)
    correct = vote_counts[0, :, CLEAN] + vote_counts[1, :, TOXIC]
    incorrect = vote_counts[1, :, CLEAN] + vote_counts[0, :, TOXIC]
    accuracies = (correct + _PSEUDO_COUNT) / (correct + incorrect + 2 * _PSEUDO_COUNT)
    return LabelModel(
        _normalise(class_weights.sum(axis=1) + _PRIOR_COUNTS),
        parents,
        tables,
        accuracies,
        correlations,
    )


def _build_max_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), dtype=int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents


def _normalise(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
