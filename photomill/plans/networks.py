"""Inference and training queries for the convolutional network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photomill.functions.scores import argmax
from photomill.jobs import backbones, predict, train
from photomill.kernels.network import Network
from photomill.operators import images, inference
from photomill.plans.images import read_valid_photos
from photomill.session import new_scratch_path
from photomill.sources.models import read_network
from photomill.sources.tables import read_table
from photomill.training.runs import RunFolder
from photomill.training.settings import Settings
from photomill.training.trainer import starting_state, train_network


def score_images(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each photo's scores, predicted class and confidence with the best checkpoint."""
    photos = read_table(spark, tables, "photo_arrays").drop("phase", "class_label")
    output_path = new_scratch_path(spark, "scores")
    return predict.write_scores(photos, _read_best_network(spark, tables), output_path)


def extract_features(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each photo's pooled feature vector into a table for training classifier heads."""
    photos = read_table(spark, tables, "photo_arrays")
    output_path = new_scratch_path(spark, "features")
    samples = predict.write_features(
        photos, _read_best_network(spark, tables), output_path
    )
    return samples.withColumnRenamed("sample_id", "photo_id")


def extract_endpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each photo's feature map at every resolution of the network."""
    return inference.feature_maps(
        read_valid_photos(spark, tables), _read_best_network(spark, tables)
    )


def evaluate_checkpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each checkpoint's loss, accuracy and macro F1 on the validation photos."""
    photos = images.filter_labelled_photos(
        read_table(spark, tables, "photo_arrays"), ["valid"]
    )
    metrics = predict.evaluate_checkpoints(
        photos, read_table(spark, tables, "model_checkpoints")
    )
    return metrics.toDF(
        "checkpoint_name", "n_photos", "val_loss", "val_accuracy", "val_f1_score"
    )


def evaluate_model(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the best checkpoint on five shuffles, reporting batch means as a trainer would.

    The network is fixed, so any variation in the batch means is noise from batching alone.
    Metrics over the full validation set are included for comparison.
    """
    photos = images.filter_labelled_photos(
        read_table(spark, tables, "photo_arrays"), ["valid"]
    )
    return predict.validate_in_batches(
        photos, _read_best_network(spark, tables), epochs=range(1, 6)
    )


def select_backbone(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each exported backbone's F1 with a new classifier head and flag the selected one."""
    photos = images.filter_labelled_photos(read_table(spark, tables, "photo_arrays"))
    return backbones.select_backbone(
        photos, tables, new_scratch_path(spark, "backbones")
    )


def train_with_cutmix(spark: SparkSession, tables: str) -> DataFrame:
    """Train a new classifier head with CutMix and predict each labelled photo's class."""
    scored = _train_and_score(spark, tables, train.CUTMIX_SETTINGS)
    return scored.select("photo_id", "phase", "class_label", "ans")


def finetune_network(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each labelled photo before and after fine-tuning all but the first layer."""
    return _train_and_score(spark, tables, train.FINETUNE_SETTINGS)


def _train_and_score(spark: SparkSession, tables: str, settings: Settings) -> DataFrame:
    photos = images.filter_labelled_photos(read_table(spark, tables, "photo_arrays"))
    initial_state = starting_state(
        read_table(spark, tables, "model_checkpoints"), settings
    )
    final_state = train_network(
        photos,
        "photo_id",
        initial_state,
        RunFolder(spark, new_scratch_path(spark, "run")),
    )
    scored = inference.logits_of(
        photos, {"start": initial_state.network, "logits": final_state.network}
    )
    return scored.select(
        "photo_id",
        "phase",
        "class_label",
        argmax(F.col("start")).alias("start_ans"),
        "logits",
        argmax(F.col("logits")).alias("ans"),
    )


def _read_best_network(spark: SparkSession, tables: str) -> Network:
    return read_network(read_table(spark, tables, "model_checkpoints"))
