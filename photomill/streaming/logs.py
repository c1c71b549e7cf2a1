"""Streaming jobs over the scores and metric updates logged by active training runs.

Records may be arbitrarily late or duplicated, so these jobs set no watermark and keep every record
id in state. The library's own session stores that state on disk, in RocksDB.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photomill.functions.scores import is_finite_vector
from photomill.operators.history import epoch_averages
from photomill.operators.metrics import EPOCH_KEY, quality
from photomill.operators.monitoring import compute_run_status
from photomill.operators.predictions import RECENCY_COLUMNS, get_latest_predictions
from photomill.operators.scores import ScoreLog
from photomill.sources.outputs import write_numbered_output
from photomill.sources.upserts import UpsertTable
from photomill.streaming.live import StreamingTable, materialize_aggregate

LATEST_PREDICTION_SCHEMA = """
    image_id string, scored_at timestamp, eval_score_id bigint, run_id bigint, ans int"""
RUN_STATUS_SCHEMA = (
    "run_id bigint, n_epochs int, stop_epoch int, best_epoch int, best_loss double"
)


def current_answers(scores: DataFrame, folder: str) -> StreamingTable:
    """Maintain the latest valid prediction per evaluation photo and quarantine invalid rows.

    The table resolves conflicts by score recency before write order, so the stream is stateless.
    """
    spark = scores.sparkSession
    table = UpsertTable(
        spark,
        f"{folder}/answers",
        LATEST_PREDICTION_SCHEMA,
        ["image_id"],
        RECENCY_COLUMNS,
    )
    has_invalid_logits = ~is_finite_vector(F.col("logits"))
    reject_reason = F.when(F.isnull("image_id"), "no_id").when(
        has_invalid_logits, "bad_logits"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = batch_df.withColumn("reason", reject_reason).where(
            F.isnotnull("reason")
        )
        write_numbered_output(
            rejected_df, f"{folder}/rejected_scores/delivery=", batch_id
        )
        table.upsert(get_latest_predictions(ScoreLog(batch_df)), batch_id)

    return StreamingTable(
        spark, folder, scores.writeStream.foreachBatch(process_batch), table.read
    )


def epoch_quality(scores: DataFrame, folder: str) -> StreamingTable:
    """Maintain soft F1 loss, accuracy and macro F1 per run, epoch and phase."""
    measurable_df = ScoreLog(scores).measurable.select(
        "score_id", *EPOCH_KEY, "class_label", "logits"
    )
    metrics_df = quality(measurable_df.dropDuplicates(["score_id"]), EPOCH_KEY)
    return materialize_aggregate(metrics_df, EPOCH_KEY, folder, "epoch_metrics")


def watch_patience(
    updates: DataFrame, folder: str, metric: str = "Val_loss", patience: int = 10
) -> StreamingTable:
    """Maintain each run's best epoch and its early-stopping epoch for the given ``patience``.

    The stream maintains the epoch averages. A late update can change any epoch, so each
    micro-batch recomputes the status of the affected runs, which may move or retract an early stop.
    """
    spark = updates.sparkSession
    averages_df = epoch_averages(updates.where(F.col("metric") == metric))
    averages_df = averages_df.select(
        "run_id", "epoch", F.col("average").alias("metric_value")
    )
    epochs_table = UpsertTable(
        spark, f"{folder}/epoch_averages", averages_df.schema, ["run_id", "epoch"]
    )
    status_table = UpsertTable(
        spark, f"{folder}/run_status", RUN_STATUS_SCHEMA, ["run_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_runs_df = (
            epochs_table.upsert(batch_df, batch_id).select("run_id").distinct()
        )
        status_table.upsert(
            compute_run_status(epochs_table.read(affected_runs_df), patience), batch_id
        )

    writer = averages_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamingTable(spark, folder, writer, status_table.read)
