"""Fit linear heads to convergence under each supported loss and use them to score samples."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photomill.functions.labels import ATTRIBUTES, encode_label
from photomill.functions.scores import argmax
from photomill.kernels.arrow import to_list_array, to_numpy
from photomill.kernels.network import Network, linear_head
from photomill.training.descent import HEAD_SETTINGS, FeatureSet, split_batch_by_phase
from photomill.training.settings import Settings
from photomill.training.state import FitState
from photomill.training.sums import sum_rows

logger = logging.getLogger(__name__)

# Classes absent from the training data get a logit this far below the mean of the others.
ABSENT_CLASS_MARGIN = 30.0

# Directions of the standardised features with variance below this are treated as constant.
MIN_VARIANCE = 1e-12

# Nearly separable classes need far more than MLlib's default of 100 iterations.
LOGISTIC_OPTIONS = {"family": "multinomial", "maxIter": 1000, "tol": 1e-4}

# The soft F1 loss rewards confident probabilities, so optimisation starts from scaled-up logits.
# It stops once the loss varies by less than the tolerance over the convergence window.
SOFT_F1_SETTINGS = HEAD_SETTINGS.updated(lr=0.3, lr_gamma=1.0, epochs=200)
SOFT_F1_SHARPNESS = 4.0
SOFT_F1_CONVERGENCE_WINDOW = 5
SOFT_F1_TOLERANCE = 0.002

# Added to the within-class variances so that whitening also works with few or collinear features.
SHRINKAGE = 1e-3


class FeatureMoments(NamedTuple):
    """Training set mean, covariance, class proportions and per-class offsets from the mean."""

    mean: np.ndarray
    covariance: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        """Inverse standard deviation of each feature, or 0 for a constant feature."""
        variance = np.diag(self.covariance)
        return np.divide(
            1, np.sqrt(variance), where=variance > 0, out=np.zeros(len(variance))
        )


def compute_feature_moments(features: FeatureSet) -> FeatureMoments:
    """Compute training set moments in one pass, shifting by one sample for numerical stability."""
    origin = np.array([*features.rows.where("train").first().features, 0.0])
    one_hot = np.eye(features.n_classes)
    layout = [
        ("gram", float, (len(origin),) * 2),
        ("by_class", float, (len(one_hot), len(origin))),
    ]

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        if train := split_batch_by_phase(batch).get("train"):
            inputs, labels = train
            shifted = inputs - origin
            totals["gram"] += shifted.T @ shifted
            totals["by_class"] += one_hot[labels].T @ shifted

    totals = features.sum(np.dtype(layout), accumulate)
    second_moments = totals["gram"] / features.n_train
    counts = totals["by_class"][:, -1:]
    shifted_mean = second_moments[-1, :-1]
    offsets = (totals["by_class"][:, :-1] - counts * shifted_mean) / np.maximum(
        counts, 1
    )
    covariance = second_moments[:-1, :-1] - np.outer(shifted_mean, shifted_mean)
    return FeatureMoments(
        origin[:-1] + shifted_mean, covariance, counts[:, 0] / counts.sum(), offsets
    )


def fit_least_squares(features: FeatureSet) -> Network:
    """Minimise squared error against one-hot labels by solving the normal equations."""
    moments = compute_feature_moments(features)
    scales = np.outer(moments.scale, moments.scale)
    inverse = (
        np.linalg.pinv(moments.covariance * scales, MIN_VARIANCE, hermitian=True)
        * scales
    )
    weight = (moments.shares[:, None] * moments.offsets) @ inverse
    return linear_head(weight, moments.shares - weight @ moments.mean)


def fit_regression(samples: DataFrame, target: str, n_features: int) -> Network | None:
    """Fit a least-squares regression of ``target`` on ``features``; return None for empty input."""

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        columns = [
            to_numpy(batch["features"]),
            to_numpy(batch[target]),
            np.ones(len(batch)),
        ]
        values = np.column_stack(columns)
        totals["gram"] += values.T @ values

    layout = np.dtype([("gram", float, (n_features + 2,) * 2)])
    gram = sum_rows(samples.select("features", target), layout, accumulate)["gram"]
    if not gram[-1, -1]:
        return None
    means = gram[-1, :-1] / gram[-1, -1]
    covariance = gram[:-1, :-1] / gram[-1, -1] - np.outer(means, means)
    # A ridge penalty on the order of rounding error handles constant and collinear features.
    ridge = MIN_VARIANCE * np.diag(np.diag(gram)[:-2] / gram[-1, -1])
    weight = np.linalg.lstsq(covariance[:-1, :-1] + ridge, covariance[:-1, -1])[0]
    return linear_head(weight[None], means[-1:] - weight @ means[:-1])


def fit_cross_entropy(
    features: FeatureSet, target: Column | None = None, n_values: int | None = None
) -> Network:
    """Fit MLlib logistic regression on the class label or on a ``target`` derived from it."""
    target = F.col("class_label") if target is None else target
    n_values = n_values or features.n_classes
    train_df = features.rows.where("train").select(target.alias("value"), "features")
    present_classes = train_df.agg(F.sort_array(F.collect_set("value"))).first()[0]
    matrix = np.zeros((1, features.n_features + 1))
    if len(present_classes) > 1:
        label = F.array_position(F.lit(present_classes), F.col("value")) - 1
        labelled_df = train_df.select(
            label.alias("label"), array_to_vector("features").alias("features")
        )
        model = LogisticRegression(**LOGISTIC_OPTIONS).fit(labelled_df)
        if model.summary.totalIterations >= LOGISTIC_OPTIONS["maxIter"]:
            logger.warning(
                "the cross-entropy fit reached its iteration limit before converging"
            )
        matrix = np.column_stack(
            [model.coefficientMatrix.toArray(), model.interceptVector]
        )
    return _matrix_to_head(_pad_absent_classes(matrix, present_classes, n_values))


def fit_attributes(features: FeatureSet) -> dict[str, Network]:
    """Fit one cross-entropy head per attribute: mask state, gender and age band."""
    return {
        attr.name: fit_cross_entropy(
            features, attr.of(F.col("class_label")), attr.n_values
        )
        for attr in ATTRIBUTES
    }


def fit_soft_f1(features: FeatureSet, settings: Settings = SOFT_F1_SETTINGS) -> Network:
    """Minimise the soft F1 loss with full-batch gradient steps.

    The loss is non-convex, so the head is initialised from linear discriminant analysis. Updates
    are made in whitened coordinates so that one learning rate suits features of any scale.
    """
    lda_weights, basis = _fit_linear_discriminant(compute_feature_moments(features))
    state = FitState.start(_matrix_to_head(SOFT_F1_SHARPNESS * lda_weights), settings)
    history: list[tuple[float, Network]] = []
    while not state.finished:
        head = _matrix_to_head(state.tuned.layers[0].matrix @ basis)
        (evaluation,) = features.measure([replace(state, tuned=head)])
        history.append((evaluation.train["Train_loss"], head))
        recent_losses = [loss for loss, _ in history[-SOFT_F1_CONVERGENCE_WINDOW - 1 :]]
        if (
            len(recent_losses) > SOFT_F1_CONVERGENCE_WINDOW
            and np.ptp(recent_losses) < SOFT_F1_TOLERANCE
        ):
            break
        gradient = evaluation.gradient.reshape(lda_weights.shape) @ basis.T
        state = replace(state, epoch=state.epoch + 1).stepped(gradient.ravel())
    else:
        logger.warning(
            "the soft F1 fit was still moving after its %d steps", settings.epochs
        )
    return min(history, key=lambda entry: entry[0])[1]


def head_logits(head: Network) -> Column:
    """Compute the head's logits for the ``features`` column, which must hold valid vectors."""

    @F.arrow_udf("array<double>")
    def logits(features: pa.Array) -> pa.Array:
        return to_list_array(head(to_numpy(features).astype(float)), float)

    return logits("features")


def score_samples(samples: DataFrame, head: Network) -> DataFrame:
    """Replace ``features`` with the head's ``logits`` and the predicted class ``ans``."""
    scored_df = samples.withColumn("logits", head_logits(head)).drop("features")
    return scored_df.withColumn("ans", argmax(F.col("logits")))


def score_attributes(samples: DataFrame, heads: Mapping[str, Network]) -> DataFrame:
    """Replace ``features`` with per-attribute predictions and the combined class ``ans``."""
    logits = {f"{attr.name}_ans": head_logits(heads[attr.name]) for attr in ATTRIBUTES}
    scored_df = samples.withColumns(logits).withColumns(
        {name: argmax(F.col(name)) for name in logits}
    )
    return scored_df.drop("features").withColumn(
        "ans", encode_label(*map(F.col, logits))
    )


def _fit_linear_discriminant(moments: FeatureMoments) -> tuple[np.ndarray, np.ndarray]:
    """Return LDA weights in whitened coordinates and the whitening matrix for ``[features, 1]``."""
    mean, covariance, priors, offsets = moments
    within_cov = (covariance - (priors * offsets.T) @ offsets) * np.outer(
        moments.scale, moments.scale
    )
    eigvals, eigvecs = np.linalg.eigh(within_cov)
    whitening = (
        (eigvecs / np.sqrt(eigvals.clip(0) + SHRINKAGE)) @ eigvecs.T * moments.scale
    )
    basis = np.block(
        [[whitening, -(whitening @ mean)[:, None]], [np.zeros(len(mean)), 1]]
    )
    present_classes = np.flatnonzero(priors)
    centroids = offsets[present_classes] @ whitening.T
    weights = np.column_stack(
        [centroids, np.log(priors[present_classes]) - (centroids**2).sum(axis=1) / 2]
    )
    return _pad_absent_classes(weights, present_classes, len(priors)), basis


def _pad_absent_classes(
    matrix: np.ndarray, present_classes: list[int] | np.ndarray, n_values: int
) -> np.ndarray:
    """Add weight rows for absent classes, biased so that they are never predicted."""
    padded = np.tile(matrix.mean(axis=0), (n_values, 1))
    padded[:, -1] -= ABSENT_CLASS_MARGIN
    padded[present_classes] = matrix
    return padded


def _matrix_to_head(matrix: np.ndarray) -> Network:
    return linear_head(matrix[:, :-1], matrix[:, -1])
