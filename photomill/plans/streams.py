"""Queries that run a streaming job over all available data in a table and return its result."""

from pyspark.sql import DataFrame, SparkSession

from photomill.plans.catalog import CATALOG_CTES
from photomill.plans.metrics import EPOCH_METRICS_SUBQUERY, SCORE_CTES
from photomill.plans.runs import HISTORY_CTES, BEST_TRACKING_CTES
from photomill.session import new_scratch_path
from photomill.sources.models import read_network
from photomill.sources.tables import read_table, read_table_stream
from photomill.streaming import logs, uploads


def stream_class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count uploaded training photos per day and class to monitor class balance over time."""
    files = read_table_stream(spark, tables, "image_files")
    return uploads.daily_class_counts(
        files, new_scratch_path(spark, "class-counts")
    ).catch_up()


DAILY_CLASS_COUNTS_SQL = f"""
WITH {CATALOG_CTES}
SELECT make_timestamp(epoch_us(modified_at))::DATE AS upload_day, class_label, count(*) AS n_photos,
       sum(file_size)::BIGINT AS total_bytes, count(*) FILTER (age >= 60) AS n_minority
FROM labelled GROUP BY ALL"""


def stream_score_images(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each incoming evaluation photo's class and mask state for entrance monitoring."""
    model = read_network(read_table(spark, tables, "model_checkpoints"))
    files = read_table_stream(spark, tables, "image_files")
    return uploads.score_uploads(
        files, model, new_scratch_path(spark, "arrivals")
    ).catch_up()


def stream_submission_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the latest prediction for each evaluation photo as new scores arrive."""
    scores = read_table_stream(spark, tables, "eval_scores")
    predictions = logs.current_answers(
        scores, new_scratch_path(spark, "answers")
    ).catch_up()
    return predictions.drop("scored_at")


def stream_epoch_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute loss, accuracy and macro F1 per run, epoch and phase as sample scores arrive."""
    scores = read_table_stream(spark, tables, "sample_scores")
    return logs.epoch_quality(
        scores, new_scratch_path(spark, "epoch-metrics")
    ).catch_up()


EPOCH_QUALITY_SQL = f"""
WITH {SCORE_CTES}
SELECT run_id, epoch, phase, n_rows, loss, accuracy, f1_score FROM {EPOCH_METRICS_SUBQUERY}"""


def stream_early_stop(spark: SparkSession, tables: str) -> DataFrame:
    """Track each active run's best validation loss and early stopping epoch."""
    updates = read_table_stream(spark, tables, "metric_updates")
    return logs.watch_patience(
        updates, new_scratch_path(spark, "run-status")
    ).catch_up()


RUN_STATUS_SQL = f"""
WITH {HISTORY_CTES},
watched AS (
    SELECT run_id, epoch, average AS metric_value, 1 AS sign, 10 AS patience
    FROM averages WHERE metric = 'Val_loss'
),{BEST_TRACKING_CTES}
SELECT run_id, count(*)::INT AS n_epochs, stop_epoch, max(epoch) FILTER (counts) AS best_epoch,
       arg_max(metric_value, epoch) FILTER (counts) AS best_loss
FROM (SELECT *, improved AND coalesce(epoch < stop_epoch, true) AS counts
      FROM tracked JOIN stops USING (run_id))
GROUP BY ALL"""
