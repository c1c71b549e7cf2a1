"""Per-batch training losses, each returned with its gradient with respect to the logits."""

from collections.abc import Callable, Sequence

import numpy as np

# Avoids division by zero in the soft F1 loss and clamps per-class F1 away from 0 and 1.
F1_EPSILON = 1e-7

Objective = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute numerically stable log-probabilities from logits."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def cross_entropy(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Compute the mean cross-entropy against one-hot targets or soft targets that sum to 1."""
    log_probs = log_softmax(logits)
    return -(targets * log_probs).sum() / len(logits), (
        np.exp(log_probs) - targets
    ) / len(logits)


def weighted_targets(targets: np.ndarray, class_weights: Sequence[float]) -> np.ndarray:
    """Reweight targets so that plain cross-entropy equals class-weighted cross-entropy.

    Each sample's loss is normalised by the weight of its own target, so one-hot targets are
    unchanged and soft targets shift towards the class with the higher weight.
    """
    weighted = targets * (class_weights or 1)
    return weighted / weighted.sum(axis=1, keepdims=True)


def squared_error(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Compute the mean squared error between raw logits and one-hot targets."""
    error = logits - targets
    return (error**2).mean(), 2 * error / error.size


def soft_f1(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Compute one minus the macro F1, using probabilities instead of hard predictions."""
    probs = np.exp(log_softmax(logits))
    loss, grad_tp, grad_prob_sums = soft_f1_from_sums(
        (probs * targets).sum(0), probs.sum(0), targets.sum(0)
    )
    weighted_grad = probs * (targets * grad_tp + grad_prob_sums)
    return loss, weighted_grad - probs * weighted_grad.sum(axis=1, keepdims=True)


def soft_f1_from_sums(
    true_positives: np.ndarray, prob_sums: np.ndarray, support: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return soft F1 loss and its gradients for per-class ``true_positives`` and ``prob_sums``."""
    predicted = prob_sums + F1_EPSILON
    actual = support + F1_EPSILON
    precision = true_positives / predicted
    recall = true_positives / actual
    denominator = precision + recall + F1_EPSILON
    f1 = 2 * precision * recall / denominator
    clamped = f1.clip(F1_EPSILON, 1 - F1_EPSILON)
    scale = np.where(f1 == clamped, -2 / (len(f1) * denominator**2), 0)
    grad_precision = scale * recall * (recall + F1_EPSILON)
    grad_recall = scale * precision * (precision + F1_EPSILON)
    grad_tp = grad_precision / predicted + grad_recall / actual
    return 1 - clamped.mean(), grad_tp, -grad_precision * precision / predicted


# Keyed by the loss names used in settings and in the runs table.
OBJECTIVES: dict[str, Objective] = {
    "CE_loss": cross_entropy,
    "F1_loss": soft_f1,
    "MSE": squared_error,
}
