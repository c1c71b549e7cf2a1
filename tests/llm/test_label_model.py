"""Test that the label model recovers voter parameters from simulated votes."""

import numpy as np
import pytest

from photomill.llm.label_model import fit_label_model
from tests.llm import brute_force as brute

ACCURACIES = [0.65, 0.95, 0.85, 0.8, 0.75]


def simulate_votes(n_samples=40_000):
    rng = np.random.default_rng(0)
    y_true = np.where(rng.random((n_samples, 1)) < 0.3, 1, -1)
    correct = rng.random((n_samples, len(ACCURACIES))) < ACCURACIES
    return y_true[:, 0] > 0, np.where(correct, y_true, -y_true) * (
        rng.random(correct.shape) < 0.8
    )


def fit(votes, **options):
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    return fit_label_model(
        patterns, counts, 0.5 + patterns.mean(axis=1) / 2, 0.5, **options
    )


def test_recovers_accuracies_without_labels():
    y_true, votes = simulate_votes()
    model = fit(votes)
    assert model.accuracies == pytest.approx(ACCURACIES, abs=0.015)
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > np.mean(
        (votes.sum(1) > 0) == y_true
    )


def test_semi_supervised_fit_matches_reference_em():
    y_true, votes = simulate_votes(300)
    is_labelled = np.arange(300) < 50
    initial_labels = np.where(is_labelled, y_true, 0.5 + votes.mean(axis=1) / 2)
    model = fit_label_model(votes, np.ones(300), initial_labels, 0.1, is_labelled)
    expected = brute.vote_posteriors(
        votes.tolist(), initial_labels, 0.1, known=range(50)
    )
    assert model.posterior(votes) == pytest.approx(expected, abs=1e-9)


def test_correlated_voters_are_not_double_counted():
    y_true, votes = simulate_votes()
    votes = np.column_stack([votes, *[votes[:, 0]] * 3])
    naive_model = fit(votes)
    correlated_model = fit(votes, correlated=True)
    assert naive_model.accuracies[0] > 0.9
    assert correlated_model.accuracies[:5] == pytest.approx(ACCURACIES, abs=0.06)
    assert (
        correlated_model.correlations[0, -1] > 0.99
        and abs(correlated_model.correlations[2, 3]) < 0.1
    )
    accuracies = [
        np.mean((model.posterior(votes) > 0.5) == y_true)
        for model in (naive_model, correlated_model)
    ]
    assert accuracies[0] < 0.75 and accuracies[1] > 0.9
