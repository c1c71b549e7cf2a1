"""Generative label model for weak supervision, fitted by expectation-maximisation (EM).

Labelling functions (LFs) vote positive (1), negative (-1) or abstain (0). Given the latent true
class, each vote follows its LF's confusion matrix (Dawid and Skene 1979). With ``correlated``, a
vote also depends on its parent in the tree of maximum conditional mutual information (Chow and Liu
1968), so redundant LFs are not double-counted.

Spark counts each vote pattern across the corpus. These counts are sufficient statistics for the
fit, and the number of patterns is bounded by the set of LFs rather than by the corpus size.
"""

from dataclasses import dataclass

import numpy as np

# Upper limit on the number of distinct vote patterns that a set of LFs can produce.
MAX_PATTERNS = 2**21

# Pseudocounts by class (negative, positive) and vote (negative, abstain, positive).
# They encode the assumption that LFs are better than chance.
PRIOR_VOTES = np.array([[0.4, 1.0, 0.05], [0.05, 1.0, 0.4]])

# Document pseudocount that shrinks the class balance towards its expected value.
PRIOR_DOCUMENTS = 10

STRONG_CORRELATION = 0.6


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. ``weights[lf, parent vote + 1, vote + 1]`` are positive-class log odds."""

    bias: float
    parents: np.ndarray
    weights: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of votes."""
        logits = np.full(len(votes), self.bias)
        for lf, parent in enumerate(self.parents):
            logits += self.weights[lf, votes[:, parent] + 1, votes[:, lf] + 1]
        return sigmoid(logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    initial_probs: np.ndarray,
    expected_share: float,
    known: np.ndarray | bool = False,
    correlated: bool = False,
    steps: int = 50,
) -> LabelModel:
    """Fit a model to the distinct rows of ``votes``, weighted by ``counts``.

    ``initial_probs`` is each row's initial positive-class probability, which stays fixed where
    ``known`` is true. Empty input returns the prior model.
    """
    probs = initial_probs
    for step in range(steps):
        class_counts = np.stack([counts * (1 - probs), counts * probs])
        # Ignore weak dependencies until the classes stabilise, or they would absorb the class signal.
        min_correlation = (
            STRONG_CORRELATION * (2 * step < steps) if correlated else np.inf
        )
        model = _m_step(votes, class_counts, expected_share, min_correlation)
        probs = np.where(known, initial_probs, model.posterior(votes))
    return model


def _m_step(
    votes: np.ndarray,
    class_counts: np.ndarray,
    expected_share: float,
    min_correlation: float,
) -> LabelModel:
    lf_ids = np.arange(votes.shape[1])
    pair_counts = _pair_counts(votes, class_counts)
    marginal_counts = pair_counts[:, lf_ids, lf_ids].sum(axis=2)
    marginal_probs = _normalise(marginal_counts + PRIOR_VOTES[:, None])[:, :, None]
    tree = _maximum_spanning_tree(_mutual_information(pair_counts))
    correlations = _correlations(pair_counts)
    parents = np.where(abs(correlations[tree, lf_ids]) >= min_correlation, tree, lf_ids)
    # An LF falls back to its own confusion matrix if it has no parent or the parent's vote is rare.
    vote_probs = _normalise(
        pair_counts[:, parents, lf_ids] * (parents != lf_ids)[:, None, None]
        + marginal_probs
    )
    n_negative, n_positive = class_counts.sum(axis=1) + PRIOR_DOCUMENTS * np.array(
        [1 - expected_share, expected_share]
    )
    correct = marginal_counts[0, :, 0] + marginal_counts[1, :, 2]
    incorrect = marginal_counts[0, :, 2] + marginal_counts[1, :, 0]
    return LabelModel(
        bias=float(np.log(n_positive / n_negative)),
        parents=parents,
        weights=np.log(vote_probs[1] / vote_probs[0]),
        accuracies=(correct + PRIOR_VOTES[0, 0])
        / (correct + incorrect + PRIOR_VOTES[:, 0].sum()),
        correlations=correlations,
    )


def _pair_counts(
    votes: np.ndarray, class_counts: np.ndarray, batch_size: int = 65536
) -> np.ndarray:
    """Return expected document counts indexed by ``[class, lf_a, lf_b, vote_a + 1, vote_b + 1]``."""
    n_lfs = votes.shape[1]
    pair_counts = np.zeros((2, 3 * n_lfs, 3 * n_lfs))
    for start in range(0, len(votes), batch_size):
        rows = slice(start, start + batch_size)
        one_hot = np.eye(3)[votes[rows] + 1].reshape(-1, 3 * n_lfs)
        pair_counts += (class_counts[:, None, rows] * one_hot.T) @ one_hot
    return pair_counts.reshape(2, n_lfs, 3, n_lfs, 3).transpose(0, 1, 3, 2, 4)


def _expected_independent_counts(pair_counts: np.ndarray) -> np.ndarray:
    total = pair_counts.sum(axis=(3, 4), keepdims=True)
    return (
        pair_counts.sum(axis=3, keepdims=True)
        * pair_counts.sum(axis=4, keepdims=True)
        / (total + 1e-12)
    )


def _mutual_information(pair_counts: np.ndarray) -> np.ndarray:
    return (
        pair_counts
        * np.log(
            (pair_counts + 1e-12) / (_expected_independent_counts(pair_counts) + 1e-12)
        )
    ).sum(axis=(0, 3, 4))


def _correlations(pair_counts: np.ndarray) -> np.ndarray:
    """Compute the within-class Pearson correlations of the votes."""
    products = np.outer([-1, 0, 1], [-1, 0, 1])
    covariances = (
        (pair_counts - _expected_independent_counts(pair_counts)) * products
    ).sum(axis=(0, 3, 4))
    std_devs = np.sqrt(np.maximum(np.diag(covariances), 1e-6))
    return covariances / np.outer(std_devs, std_devs)


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree. The root is its own parent."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _normalise(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
