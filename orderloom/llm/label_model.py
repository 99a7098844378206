"""A generative model of the votes cast by voters (labelling functions) given a latent binary label.

Conditioned on the label, dependencies form a tree: each voter may depend on one other. Expectation-maximization (EM)
fits the voters' accuracies, and each iteration selects the tree from their conditional mutual information (Chow and
Liu, 1968), so correlated voters are not double-counted. The input is a histogram of vote patterns, encoded as bitmasks
with one bit per voter, so its size does not depend on the number of documents.

Voters may be dependent under label 0 only if they are also positively correlated under label 1. Agreement is the only
signal for the label, so the model could otherwise explain away patterns in which several independent voters agree.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

_PSEUDO_COUNT = 0.5
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. `rates[label, voter, parent vote]` is the probability of a vote. Roots have parent -1.

    `accuracies` holds the probability of label 1 given each voter's vote. `correlations` holds the residual correlations
    between voters after conditioning on the label. `echoes` flags pairs that are positively correlated under label 1.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray
    echoes: np.ndarray

    def posterior(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        log_joint = self.log_joint(_unpack_votes(vote_patterns, len(self.parents)))
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and each row of `votes`."""
        rates = self.rates[
            :,
            np.arange(len(self.parents)),
            votes[:, self.parents] * (self.parents >= 0),
        ]
        return np.log(np.where(votes, rates, 1 - rates)).sum(axis=2) + np.log(
            [[1 - self.prior], [self.prior]]
        )


def fit_label_model(
    vote_patterns: np.ndarray, unlabelled: np.ndarray, labelled: np.ndarray, voters: int
) -> LabelModel:
    """Fit a model to distinct `vote_patterns`, given each pattern's `unlabelled` and `labelled[label]` counts.

    Labels are optional. Labelled examples are upweighted to count at least as much as the unlabelled ones; otherwise
    the latent label could drift to another feature that splits a large corpus, such as language. Without labels, EM
    relies on its initialization, which treats any vote as evidence for label 1.
    """
    votes = _unpack_votes(vote_patterns, voters)
    sample_size = unlabelled.sum() + labelled.sum()
    labelled = labelled * max(unlabelled.sum() / max(labelled.sum(), 1), 1)
    scale = sample_size / max(unlabelled.sum() + labelled.sum(), 1)
    labelled = labelled * scale
    unlabelled = unlabelled * scale
    posterior = 0.8 * (vote_patterns > 0)
    is_correlated = np.ones((voters, voters), bool)
    prev_objective = -np.inf
    while True:
        model = _maximize(
            votes,
            labelled + unlabelled * np.stack([1 - posterior, posterior]),
            is_correlated,
        )
        log_joint = model.log_joint(votes)
        log_marginal = np.logaddexp(*log_joint)
        objective = (
            np.sum(labelled * log_joint)
            + unlabelled @ log_marginal
            - _bic_edge_penalty(sample_size) * np.sum(model.parents >= 0)
        )
        # Dropping a correlated pair can lower the objective. Pairs are never added back, so the loop still terminates.
        if objective - prev_objective <= _TOLERANCE * sample_size and np.array_equal(
            model.echoes, is_correlated
        ):
            return model
        posterior = np.exp(log_joint[1] - log_marginal)
        is_correlated = model.echoes
        prev_objective = objective


def _unpack_votes(vote_patterns: np.ndarray, voters: int) -> np.ndarray:
    return (vote_patterns[:, None] >> np.arange(voters) & 1).astype(np.int8)


def _bic_edge_penalty(sample_size: float) -> float:
    """Return the Bayesian information criterion (BIC) penalty for the two parameters of a dependency edge."""
    return np.log(sample_size + 1)


def _maximize(
    votes: np.ndarray, weights: np.ndarray, may_correlate: np.ndarray
) -> LabelModel:
    """Run the M-step: fit the best model given each vote pattern's expected count per label, `weights[label]`."""
    voter_ids = np.arange(votes.shape[1])
    sample_size = weights.sum()
    # pair_counts[label, voter i, voter j, vote of i, vote of j]
    pair_counts = np.zeros((2, len(voter_ids), len(voter_ids), 2, 2))
    for label, vote_i, vote_j in product(range(2), repeat=3):
        pair_counts[label, :, :, vote_i, vote_j] = (
            (votes == vote_i).T * weights[label]
        ) @ (votes == vote_j)
    label_totals = np.maximum(weights.sum(axis=1), 1e-12).reshape(2, 1, 1, 1, 1)
    independent_counts = (
        pair_counts.sum(axis=4, keepdims=True)
        * pair_counts.sum(axis=3, keepdims=True)
        / label_totals
    )
    gains = np.sum(
        pair_counts * np.log((pair_counts + 1e-12) / (independent_counts + 1e-12)),
        axis=(3, 4),
    )
    residuals = (pair_counts - independent_counts)[..., 1, 1]
    is_correlated = (
        may_correlate
        & (residuals[1] > 0)
        & (gains[1] > _bic_edge_penalty(sample_size) / 2)
    )
    parents = _maximum_spanning_forest(
        gains[0] * is_correlated + gains[1] - _bic_edge_penalty(sample_size)
    )

    marginal_counts = pair_counts[:, voter_ids, voter_ids].sum(axis=3)
    is_dependent = np.stack(
        [(parents >= 0) & is_correlated[voter_ids, parents], parents >= 0]
    )
    conditional_counts = np.where(
        is_dependent[..., None, None],
        pair_counts[:, voter_ids, parents],
        marginal_counts[..., None],
    )
    rates = (conditional_counts[:, :, 1] + _PSEUDO_COUNT) / (
        conditional_counts.sum(axis=2) + 2 * _PSEUDO_COUNT
    )
    accuracies = (marginal_counts[1, :, 1] + _PSEUDO_COUNT) / (
        marginal_counts[:, :, 1].sum(axis=0) + 2 * _PSEUDO_COUNT
    )
    covariances = residuals.sum(axis=0)
    std_devs = np.sqrt(np.maximum(np.diag(covariances), 1e-12))
    prior = (weights[1].sum() + _PSEUDO_COUNT) / (sample_size + 2 * _PSEUDO_COUNT)
    return LabelModel(
        prior,
        parents,
        rates,
        accuracies,
        covariances / np.outer(std_devs, std_devs),
        is_correlated,
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest weighted by `gains`, using Prim's algorithm."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    visited = np.zeros(len(gains), bool)
    for _ in gains:
        node = np.where(visited, -1, best_gains).argmax()
        visited[node] = True
        improved = ~visited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
