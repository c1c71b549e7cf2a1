"""Fit linear heads on stored features using exact, full-batch gradient descent.

One pass over the cached features computes train and validation metrics and gradients for any
number of heads, so an epoch costs a single Spark job, even for a whole hyperparameter sweep.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photomill.functions.labels import N_CLASSES, is_valid_label
from photomill.functions.scores import is_finite_vector
from photomill.kernels.arrow import to_numpy
from photomill.kernels.network import zero_head
from photomill.kernels.objectives import OBJECTIVES, log_softmax
from photomill.training.metrics import custom_metrics
from photomill.training.settings import Settings
from photomill.training.state import EpochLog, FitState, run_epochs
from photomill.training.sums import CachedRows
from photomill.training.tallies import add_to_tally, measures, soft_f1_of, tally_layout

N_FEATURES = 32
HEAD_SETTINGS = Settings(frozen_layers=0, early_stop=0)


class HeadEvaluation(NamedTuple):
    """A head's train and validation metrics, and the gradient of its training loss."""

    train: EpochLog
    valid: EpochLog
    gradient: np.ndarray


def filter_valid_samples(
    samples_df: DataFrame, n_features: int = N_FEATURES, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return the samples with a complete, finite ``features`` vector and a valid class label."""
    has_valid_features = is_finite_vector(F.col("features"), n_features)
    return samples_df.where(
        has_valid_features & is_valid_label(F.col("class_label"), n_classes)
    )


def init_fit_state(
    settings: Settings = HEAD_SETTINGS,
    n_features: int = N_FEATURES,
    n_classes: int = N_CLASSES,
) -> FitState:
    """Create a fit state with zero-initialized weights."""
    return FitState.start(zero_head(n_classes, n_features), settings)


class FeatureSet(CachedRows):
    """The usable train and validation samples of a feature table, cached until closed."""

    def __init__(
        self,
        samples_df: DataFrame,
        n_features: int = N_FEATURES,
        n_classes: int = N_CLASSES,
    ):
        filtered_df = filter_valid_samples(samples_df, n_features, n_classes).where(
            "phase IN ('train', 'valid')"
        )
        super().__init__(
            filtered_df.selectExpr(
                "phase = 'train' AS train", "class_label", "features"
            )
        )
        self.n_features = n_features
        self.n_classes = n_classes
        self.n_train = self.rows.where("train").count()

    def measure(self, states: Sequence[FitState]) -> list[HeadEvaluation]:
        """Evaluate each state's head with its own loss function in a single pass."""
        heads = {
            f"head_{index}": (state.tuned.layers[0].matrix, state.settings.loss)
            for index, state in enumerate(states)
        }

        def accumulate_batch(totals: np.ndarray, batch: pa.RecordBatch) -> None:
            for phase, (inputs, labels) in split_batch_by_phase(batch).items():
                for name, (weights, loss) in heads.items():
                    logits = inputs @ weights.T
                    add_to_tally(totals[name][phase], logits, labels)
                    if phase == "train":
                        totals[name]["slopes"] += _compute_loss_gradients(
                            loss, logits, labels, inputs
                        )

        totals = self.sum(
            np.dtype(
                [
                    (name, _build_accumulator_dtype(*head))
                    for name, head in heads.items()
                ]
            ),
            accumulate_batch,
        )
        return [
            _finalize_measurement(totals[name], state.settings)
            for name, state in zip(heads, states)
        ]


def split_batch_by_phase(
    batch: pa.RecordBatch,
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Split a :class:`FeatureSet` batch by phase into features (plus a bias column) and labels."""
    inputs = np.column_stack([to_numpy(batch["features"]), np.ones(batch.num_rows)])
    is_train = to_numpy(batch["train"])
    labels = to_numpy(batch["class_label"])
    phase_masks = {"train": is_train, "valid": ~is_train}
    return {
        phase: (inputs[mask], labels[mask])
        for phase, mask in phase_masks.items()
        if mask.any()
    }


def run_gradient_descent(
    features: FeatureSet, state: FitState
) -> Iterator[tuple[FitState, EpochLog]]:
    """Take one step per epoch, reporting train metrics before it and validation metrics after."""
    if unsupported_metrics := custom_metrics(state.settings.metrics):
        raise ValueError(
            f"the metrics {list(unsupported_metrics)} are taken by batch, so fit in mini-batches"
        )
    (latest_eval,) = features.measure([state])

    def train_epoch(state: FitState) -> tuple[FitState, EpochLog]:
        nonlocal latest_eval
        previous_eval = latest_eval
        state = state.stepped(previous_eval.gradient)
        (latest_eval,) = features.measure([state])
        return state, {**previous_eval.train, **latest_eval.valid}

    return run_epochs(state, train_epoch)


def run_hyperparameter_sweep(
    features: FeatureSet, candidates: Sequence[Settings]
) -> list[EpochLog]:
    """Fit all candidates together, each for its own epochs, and return their validation metrics."""
    states = [
        init_fit_state(settings, features.n_features, features.n_classes)
        for settings in candidates
    ]
    for epoch in range(1, max(settings.epochs for settings in candidates) + 1):
        for index, evaluation in enumerate(features.measure(states)):
            if not states[index].finished:
                states[index] = replace(states[index], epoch=epoch).stepped(
                    evaluation.gradient
                )
    return [evaluation.valid for evaluation in features.measure(states)]


def _build_accumulator_dtype(weights: np.ndarray, loss: str) -> np.dtype:
    metrics_dtype = tally_layout(len(weights))
    n_sums = 2 * len(weights) if loss == "F1_loss" else 1
    gradients_field = ("slopes", float, (n_sums, *weights.shape))
    return np.dtype(
        [("train", metrics_dtype), ("valid", metrics_dtype), gradients_field]
    )


def _compute_loss_gradients(
    loss: str, logits: np.ndarray, labels: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Compute the gradients of the loss's component sums with respect to the head's weights.

    Soft F1 loss is not additive over rows. Accumulating the gradients of each class's ``p_right``
    and ``p_total`` defers the chain rule until their totals are known, which avoids a second pass.
    """
    one_hot = np.eye(logits.shape[1])
    if loss != "F1_loss":
        return len(labels) * OBJECTIVES[loss](logits, one_hot[labels])[1].T @ inputs
    probs = np.exp(log_softmax(logits))

    def compute_prob_gradient(c: int, rows: np.ndarray | slice) -> np.ndarray:
        return (probs[rows, c][:, None] * (one_hot[c] - probs[rows])).T @ inputs[rows]

    true_positive_grads = [
        compute_prob_gradient(c, labels == c) for c in range(len(one_hot))
    ]
    return np.array(
        true_positive_grads
        + [compute_prob_gradient(c, slice(None)) for c in range(len(one_hot))]
    )


def _finalize_measurement(totals: np.ndarray, settings: Settings) -> HeadEvaluation:
    train_totals = totals["train"]
    if settings.loss == "F1_loss":
        coefficients = np.concatenate(soft_f1_of(train_totals)[1:])
    else:
        coefficients = [1 / max(train_totals["n_labelled"].sum(), 1)]
    return HeadEvaluation(
        train=measures(train_totals, settings, "Train"),
        valid=measures(totals["valid"], settings, "Val"),
        gradient=np.tensordot(coefficients, totals["slopes"], axes=1).ravel(),
    )
