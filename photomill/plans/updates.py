"""Queries that trace each step of a training run. They return no rows without training samples."""

import math
from contextlib import closing
from fractions import Fraction
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photomill.jobs import train
from photomill.operators.images import filter_labelled_photos
from photomill.operators.losses import with_soft_cross_entropy
from photomill.plans.metrics import median_margin
from photomill.session import new_scratch_path
from photomill.sources.tables import read_table
from photomill.training.descent import (
    HEAD_SETTINGS,
    init_fit_state,
    filter_valid_samples,
)
from photomill.training.metrics import register_metric
from photomill.training.runs import RunFolder
from photomill.training.settings import Settings
from photomill.training.trainer import fit_batches, starting_state, train_network

# The fraction of the data in a fixed-length epoch, and the epoch in which the run is interrupted.
EPOCH_FRACTION = Fraction(2, 3)
INTERRUPTED_EPOCH = 11


def train_minibatches(spark: SparkSession, tables: str) -> DataFrame:
    """Fine-tune all but the first layer and return each batch's photos, learning rate and loss."""
    run = _train_on_photos(spark, tables, train.MINIBATCH_SETTINGS, audit=True)
    return run.steps_with(val_loss="Val_loss").select(
        *("epoch", "batch_no", F.size("samples").alias("n_photos")),
        *(F.col("samples.photo_id").alias("photo_ids"), "lr", "loss", "val_loss"),
    )


def train_on_soft_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Train on mixed photos and return each one's mix partner, box and weighted loss per epoch."""
    settings = train.SOFT_LABEL_SETTINGS
    steps = _train_on_photos(spark, tables, settings).steps_with(val_loss="Val_loss")
    photos = steps.select("epoch", "batch_no", "val_loss", F.inline("samples"))
    return with_soft_cross_entropy(photos, settings.class_weights).select(
        *("epoch", "photo_id", "class_label", "batch_no"),
        *("partner_id", "box", "lam", "loss", "val_loss"),
    )


def train_fixed_steps(spark: SparkSession, tables: str) -> DataFrame:
    """Train a head in short fixed-length epochs, monitoring median margin, and return each step.

    Training is interrupted before an epoch is logged and resumes from the latest checkpoint,
    which usually falls partway through a pass over the data.
    """
    register_metric("median_margin", median_margin)
    samples = filter_valid_samples(read_table(spark, tables, "sample_features"))
    n_batches = math.ceil(
        samples.where("phase = 'train'").count() / HEAD_SETTINGS.batch_size
    )
    settings = HEAD_SETTINGS.updated(
        steps_per_epoch=math.ceil(EPOCH_FRACTION * n_batches),
        metrics=("accuracy", "f1_score", "median_margin"),
        monitor="max Val_median_margin",
        early_stop=10,
        epochs_per_scan=INTERRUPTED_EPOCH,
    )
    run = RunFolder(spark, new_scratch_path(spark, "run"))
    initial_state = init_fit_state(settings)
    with closing(
        fit_batches(train.feature_feed(samples, initial_state), initial_state, run)
    ) as epochs:
        run.record(
            initial_state,
            takewhile(lambda result: result[0].epoch < INTERRUPTED_EPOCH, epochs),
        )
    if n_batches:
        train.train_head_in_batches(samples, run.load(), run)
    return run.steps_with(val_metric="Val_median_margin").select(
        *(
            "step_no",
            "epoch",
            "pass_no",
            F.col("samples.sample_id").alias("sample_ids"),
        ),
        *("loss", "val_metric"),
    )


def _train_on_photos(
    spark: SparkSession, tables: str, settings: Settings, audit: bool = False
) -> RunFolder:
    photos = filter_labelled_photos(read_table(spark, tables, "photo_arrays"))
    initial_state = starting_state(
        read_table(spark, tables, "model_checkpoints"), settings
    )
    run = RunFolder(spark, new_scratch_path(spark, "run"))
    train_network(photos, "photo_id", initial_state, run, audit)
    return run
