"""Queries that fit linear classifiers on the stored features of a frozen network.

Each query returns an empty DataFrame if there are no valid training samples.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice, product

from pyspark.sql import DataFrame, SparkSession

from photomill.functions.labels import ATTRIBUTES
from photomill.kernels.network import Network
from photomill.session import new_scratch_path
from photomill.sources.models import CLASS_HEAD, write_heads
from photomill.sources.tables import from_records, read_table
from photomill.training import descent, heads
from photomill.training.descent import HEAD_SETTINGS, FeatureSet
from photomill.training.runs import RunFolder
from photomill.training.settings import LOSSES

LEARNING_RATE_FACTORS = (1, 10, 100)

# Training is interrupted after this epoch, then resumed once with each set of overrides.
INTERRUPT_AFTER_EPOCH = 9
RESUME_OVERRIDES = {"same": {}, "changed": {"optimizer": "Adam"}}


def fit_head_epochs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the log of 20 full-batch epochs with the default loss, optimizer and LR schedule."""

    def run_epochs(features: FeatureSet) -> Iterator[tuple]:
        for state, metrics in descent.run_gradient_descent(
            features, descent.init_fit_state()
        ):
            yield state.epoch, state.settings.rate(state.epoch), metrics[
                "Train_loss"
            ], metrics["Val_loss"]
        write_heads(
            spark, {CLASS_HEAD: state.network}, new_scratch_path(spark, "heads")
        )

    schema = "epoch int, lr double, train_loss double, val_loss double"
    return _fit_and_get_log(spark, tables, run_epochs, schema)


def resume_training(spark: SparkSession, tables: str) -> DataFrame:
    """Return the logs of resuming from a checkpoint, both unchanged and with another optimizer."""
    run_folder = RunFolder(spark, new_scratch_path(spark, "run"))

    def run_resume_scenarios(features: FeatureSet) -> Iterator[tuple]:
        for state, _ in islice(
            descent.run_gradient_descent(features, descent.init_fit_state()),
            INTERRUPT_AFTER_EPOCH,
        ):
            run_folder.save_if_due(state)
        for scenario, overrides in RESUME_OVERRIDES.items():
            for state, metrics in descent.run_gradient_descent(
                features, run_folder.load().overridden(**overrides)
            ):
                yield scenario, state.epoch, metrics["Train_loss"], metrics[
                    "Val_loss"
                ], state.best_value

    schema = "scenario string, epoch int, train_loss double, val_loss double, best_val_loss double"
    return _fit_and_get_log(spark, tables, run_resume_scenarios, schema)


def sweep_head_settings(spark: SparkSession, tables: str) -> DataFrame:
    """Return validation metrics for a grid search over three losses and three learning rates."""
    candidates = {
        (loss, factor): HEAD_SETTINGS.updated(loss=loss, lr=HEAD_SETTINGS.lr * factor)
        for loss, factor in product(LOSSES, LEARNING_RATE_FACTORS)
    }

    def run_sweep(features: FeatureSet) -> Iterator[tuple]:
        for params, metrics in zip(
            candidates,
            descent.run_hyperparameter_sweep(features, list(candidates.values())),
        ):
            yield *params, metrics["Val_loss"], metrics["Val_accuracy"], metrics[
                "Val_f1_score"
            ]

    metrics_schema = "val_loss double, val_accuracy double, val_f1_score double"
    return _fit_and_get_log(
        spark, tables, run_sweep, f"loss_name string, rate_factor int, {metrics_schema}"
    )


def fit_head_cross_entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a head with cross-entropy loss and score every sample."""
    return _fit_and_score(spark, tables, heads.fit_cross_entropy)


def fit_head_soft_f1(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a head with soft F1 loss, which favours rare classes, and score every sample."""
    return _fit_and_score(spark, tables, heads.fit_soft_f1)


def fit_head_mse(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a head with squared error loss against one-hot labels and score every sample."""
    return _fit_and_score(spark, tables, heads.fit_least_squares)


def fit_attribute_heads(spark: SparkSession, tables: str) -> DataFrame:
    """Fit separate mask state, gender and age band heads; predict these and the class per sample."""
    head_names = [attribute.name for attribute in ATTRIBUTES]
    samples, fitted_heads = _fit_and_save(
        spark, tables, head_names, heads.fit_attributes
    )
    return heads.score_attributes(samples, fitted_heads)


def _fit_and_get_log(
    spark: SparkSession,
    tables: str,
    fit_fn: Callable[[FeatureSet], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Run ``fit_fn`` and return the log rows it yields as a DataFrame."""
    with FeatureSet(read_table(spark, tables, "sample_features")) as features:
        return from_records(
            spark, list(fit_fn(features)) if features.n_train else [], schema
        )


def _fit_and_score(
    spark: SparkSession, tables: str, fit_fn: Callable[[FeatureSet], Network]
) -> DataFrame:
    samples, fitted_heads = _fit_and_save(
        spark, tables, [CLASS_HEAD], lambda features: {CLASS_HEAD: fit_fn(features)}
    )
    return heads.score_samples(samples, fitted_heads[CLASS_HEAD])


def _fit_and_save(
    spark: SparkSession,
    tables: str,
    head_names: Sequence[str],
    fit_fn: Callable[[FeatureSet], dict[str, Network]],
) -> tuple[DataFrame, dict[str, Network]]:
    """Fit and save the heads, then return the samples to score and the heads keyed by name."""
    samples = descent.filter_valid_samples(read_table(spark, tables, "sample_features"))
    with FeatureSet(samples) as features:
        if not features.n_train:
            return samples.limit(0), dict.fromkeys(
                head_names, descent.init_fit_state().network
            )
        fitted_heads = fit_fn(features)
    write_heads(spark, fitted_heads, new_scratch_path(spark, "heads"))
    return samples, fitted_heads
