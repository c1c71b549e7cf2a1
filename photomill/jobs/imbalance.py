"""Class imbalance experiment: compare oversampling rates for the oldest age group."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photomill.functions.scores import argmax
from photomill.jobs.datasets import split_originals, unlabelled_files
from photomill.jobs.intake import report_rejects
from photomill.kernels.network import Network, zero_head
from photomill.operators.images import IMAGE_COLUMNS
from photomill.operators.inference import pooled_features
from photomill.operators.oversampling import (
    ALL_VARIANTS,
    TRAINING_VARIANTS,
    Variant,
    render_variants,
)
from photomill.session import stored
from photomill.sources.image_stores import ImageStore
from photomill.sources.models import read_heads, write_heads
from photomill.sources.tables import from_records, write_table
from photomill.training.descent import HEAD_SETTINGS, FeatureSet
from photomill.training.heads import fit_soft_f1, head_logits
from photomill.training.state import FitState

TRIALS = ((), TRAINING_VARIANTS, ALL_VARIANTS)

COMPARISON_SCHEMA = """
    n_copies int, split string, n_samples bigint, loss double, accuracy double, f1_score double"""


def compare_oversampling(
    profiles: DataFrame,
    store: ImageStore,
    network: Network,
    output: str,
    trials: Sequence[Sequence[Variant]] = TRIALS,
) -> DataFrame:
    """Fit a new head for each trial's set of augmentations, and score all of the trial's samples.

    Trials share the original photos and their per-person split, and are identified by ``n_copies``.
    Only training photos are augmented or used for fitting. Each row includes its split's macro F1.

    Writes ``comparison`` (loss, accuracy and F1 per trial and split), ``heads`` (read by
    :func:`load_trial_model`), and the excluded files to ``unlabelled_files`` and
    ``rejected_images``. Returns no rows without training photos.
    """
    if len(set(map(len, trials))) != len(trials) or not any(trials):
        raise ValueError(
            "each trial needs its own number of copies, and one must have some"
        )
    spark = profiles.sparkSession
    write_table(unlabelled_files(profiles, store.catalog), output, "unlabelled_files")
    original_files = split_originals(profiles, store.catalog).drop("profile_path")
    decoded = stored(pooled_features(store.decode(original_files), network))
    report_rejects(decoded, output)
    originals = decoded.where("status = 'ok'")
    augmented = _extract_augmented_features(originals, store, network, trials)
    originals = originals.selectExpr(
        "file_path AS sample_path", "split", "class_label", "features"
    )

    def run_trial(n_copies: int) -> tuple[Network, list[tuple], DataFrame]:
        trial_copies = augmented.where(F.col("n_copies") == n_copies).drop("n_copies")
        return _fit_trial(
            n_copies,
            originals.unionByName(trial_copies, allowMissingColumns=True),
            network,
        )

    # Each fit is a long sequence of short Spark jobs, so run trials concurrently to share cores.
    with ThreadPoolExecutor(len(trials)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_trial), len(x))
            for x in trials
        ]
        heads, metrics, scores = zip(*(future.result() for future in futures))
    if any(metrics):
        write_heads(
            spark, {_head_name(len(x)): head for x, head in zip(trials, heads)}, output
        )
    comparison = from_records(
        spark, [row for rows in metrics for row in rows], COMPARISON_SCHEMA
    )
    write_table(comparison.coalesce(1), output, "comparison")
    return reduce(DataFrame.union, scores)


def load_trial_model(
    spark: SparkSession, network: Network, output: str, n_copies: int
) -> Network:
    """Return the network with its last layer replaced by the given trial's head."""
    return network[:-1] + read_heads(spark, output, [_head_name(n_copies)])[0]


def _extract_augmented_features(
    originals: DataFrame,
    store: ImageStore,
    network: Network,
    trials: Sequence[Sequence[Variant]],
) -> DataFrame:
    """Extract features for all trials' augmented copies, re-decoding only their sources, once each.

    ``TRAINING_VARIANTS`` gets the same random angles as in training; other trials use other seeds.
    """
    source_files = originals.where("oversampled AND split = 'train'")
    sources = store.decode(source_files.select("file_path", "split", "class_label"))
    sources = sources.selectExpr(
        "file_path AS source_path", "split", "class_label", *IMAGE_COLUMNS
    )
    sources = stored(sources)

    def augment(variants: Sequence[Variant]) -> DataFrame:
        seed = 0 if tuple(variants) == TRAINING_VARIANTS else len(variants)
        return render_variants(sources, variants, seed).withColumn(
            "n_copies", F.lit(len(variants))
        )

    features = pooled_features(
        reduce(DataFrame.union, map(augment, filter(None, trials))), network
    )
    metadata_columns = "variant_path AS sample_path", "split", "class_label", "angle"
    return stored(features.selectExpr("n_copies", *metadata_columns, "features"))


def _fit_trial(
    n_copies: int, samples: DataFrame, network: Network
) -> tuple[Network, list[tuple], DataFrame]:
    """Fit one trial and return its head, comparison rows and scored samples."""
    n_classes, n_features = network.layers[-1].weight.shape
    head, rows = zero_head(n_classes, n_features), []
    with FeatureSet(
        samples.withColumn("phase", F.col("split")), n_features, n_classes
    ) as features:
        if features.n_train:
            head = fit_soft_f1(features)
            (metrics,) = features.measure([FitState.start(head, HEAD_SETTINGS)])
            n_valid = features.rows.count() - features.n_train
            rows = [
                (n_copies, "train", features.n_train, *metrics.train.values()),
                (n_copies, "valid", n_valid, *metrics.valid.values()),
            ]
    split_metrics = from_records(samples.sparkSession, rows, COMPARISON_SCHEMA)
    scored = samples.withColumn("logits", head_logits(head)).join(
        split_metrics, "split"
    )
    return (
        head,
        rows,
        scored.select(
            *("n_copies", "sample_path", "split", "class_label", "angle", "logits"),
            argmax(F.col("logits")).alias("ans"),
            F.col("f1_score").alias("split_f1"),
        ),
    )


def _head_name(n_copies: int) -> str:
    return f"copies_{n_copies}"
