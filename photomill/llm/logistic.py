"""Distributed ridge logistic regression on soft labels and sparse binary features.

Each pass over the examples aggregates the loss, its gradient, and the Hessian for a bounded *block*
of features. Tasks return only these sums. Each Newton step updates the block of features with the
largest projected gradients.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from photomill.llm.label_model import sigmoid
from photomill.training.sums import sum_rows

FEATURES_PER_BLOCK = 512
MAX_PASSES = 200

# The fit has converged once every component of the projected gradient is below this magnitude.
TOLERANCE = 1e-6

# Relative tolerance for floating-point error when comparing losses.
ROUNDING_TOLERANCE = 1e-12


def fit_logistic(
    examples: DataFrame, prior: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights that minimise cross-entropy on ``target``, L2-regularised towards ``prior``.

    ``features`` lists each example's distinct feature indices. Feature 0 is the intercept; the
    others can only be evidence for the label, so their weights are constrained to be non-negative.
    """
    lower_bounds = np.where(np.arange(len(prior)) > 0, 0, -np.inf)
    weights = prior
    block = np.arange(min(len(prior), FEATURES_PER_BLOCK))
    best_weights, best_loss = prior, np.inf
    for _ in range(MAX_PASSES):
        stats = _aggregate_statistics(examples, weights, block)
        delta = weights - prior
        loss = stats["loss"] + l2_penalty * delta @ delta / 2
        gradient = stats["slope"] + l2_penalty * delta
        if loss > best_loss * (1 + ROUNDING_TOLERANCE):
            weights = best_weights + (weights - best_weights) / 4
            continue
        best_weights, best_loss = weights, loss
        kkt_violation = np.where(
            (weights > lower_bounds) | (gradient < 0), abs(gradient), 0
        )
        if kkt_violation.max() < TOLERANCE:
            break
        hessian = stats["curvature"] + l2_penalty * np.eye(len(block))
        weights = weights.copy()
        weights[block] += _bounded_newton_step(
            hessian, gradient[block], (lower_bounds - weights)[block]
        )
        kkt_violation[0] = np.inf
        block = np.sort(np.argsort(-kkt_violation, kind="stable")[:FEATURES_PER_BLOCK])
    return best_weights


def _aggregate_statistics(
    examples: DataFrame, weights: np.ndarray, block: np.ndarray
) -> np.ndarray:
    block_positions = np.full(len(weights), -1)
    block_positions[block] = np.arange(len(block))

    def accumulate_batch(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        feature_lists = batch["features"]
        targets = batch["target"].to_numpy()
        rows = feature_lists.value_parent_indices().to_numpy()
        features = feature_lists.flatten().to_numpy()
        logits = np.bincount(rows, weights[features], len(batch))
        probs = sigmoid(logits)
        in_block = block_positions[features] >= 0
        scaled = np.zeros((len(batch), len(block)))
        scaled[rows[in_block], block_positions[features[in_block]]] = np.sqrt(
            probs - probs**2
        )[rows[in_block]]
        totals["loss"] += (np.logaddexp(0, logits) - targets * logits).sum()
        totals["slope"] += np.bincount(features, (probs - targets)[rows], len(weights))
        totals["curvature"] += scaled.T @ scaled

    shapes = {"loss": (), "slope": weights.shape, "curvature": (len(block), len(block))}
    return sum_rows(
        examples,
        np.dtype([(name, float, shape) for name, shape in shapes.items()]),
        accumulate_batch,
    )


def _bounded_newton_step(
    hessian: np.ndarray, gradient: np.ndarray, min_step: np.ndarray
) -> np.ndarray:
    """Compute a Newton step bounded below by ``min_step``, using an active-set method."""
    active = (min_step == 0) & (gradient > 0)
    for _ in range(len(gradient) + 1):
        step = np.where(active, min_step, 0)
        free = ~active
        residual = gradient + hessian @ step
        step[free] = -np.linalg.solve(hessian[np.ix_(free, free)], residual[free])
        prev_active = active
        active = np.where(active, gradient + hessian @ step > 0, step < min_step)
        if (active == prev_active).all():
            break
    return np.maximum(step, min_step)
