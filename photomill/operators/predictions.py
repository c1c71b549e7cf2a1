"""Derive one prediction per image from stored evaluation scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photomill.functions.scores import argmax, per_class_array
from photomill.operators.joins import join_lookup_table
from photomill.operators.scores import PROBABILITY_TEMPLATE, ScoreLog, with_normalizer

# Sort key for selecting the latest score. Timestamp ties go to the highest record ID.
RECENCY_COLUMNS = ("scored_at", "eval_score_id")

# Mean probabilities within this tolerance of the maximum are treated as ties.
ENSEMBLE_TOLERANCE = 1e-9


def get_latest_predictions(log: ScoreLog) -> DataFrame:
    """Return the prediction from the latest valid score for each ``image_id``.

    Each row has the score's timestamp, record ID, ``run_id`` and predicted class ``ans``.
    """
    return _get_latest_by_key(
        log, ["image_id"], "run_id", argmax(F.col("logits")).alias("ans")
    )


def attach_predictions(manifest_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Left join predictions to the manifest on ``image_id``, discarding any existing ``ans``."""
    return join_lookup_table(
        manifest_df.drop("ans"),
        predictions_df.dropna(subset="image_id"),
        ["image_id"],
        "left",
    )


def ensemble(log: ScoreLog) -> DataFrame:
    """Predict each image's class by the highest mean probability over each run's latest score."""
    scores_df = with_normalizer(
        _get_latest_by_key(log, ["image_id", "run_id"], "logits"), log.n_classes
    )
    mean_probs_df = scores_df.groupBy("image_id").agg(
        F.count("*").alias("n_runs"),
        per_class_array(f"avg({PROBABILITY_TEMPLATE})", log.n_classes).alias("means"),
    )
    is_max = F.transform(
        "means", lambda mean: F.col("confidence") - mean <= ENSEMBLE_TOLERANCE
    )
    return mean_probs_df.withColumn("confidence", F.array_max("means")).select(
        "image_id", "n_runs", argmax(is_max).alias("ans"), "confidence"
    )


def _get_latest_by_key(
    log: ScoreLog, key_cols: Sequence[str], *columns: Column | str
) -> DataFrame:
    valid_df = log.sound.where(F.isnotnull("image_id"))
    latest_df = valid_df.groupBy(*key_cols).agg(
        F.max(F.struct(*RECENCY_COLUMNS, *columns)).alias("latest")
    )
    return latest_df.select(*key_cols, "latest.*")
