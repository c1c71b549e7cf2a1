"""Persist training run logs: metric history, prediction audit and monitor report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photomill.functions.scores import argmax, is_finite_vector
from photomill.operators import monitoring
from photomill.operators.history import epoch_averages
from photomill.operators.scores import ScoreLog
from photomill.session import checkpoint_to_shared_folder
from photomill.sources.csv_files import read_audit, write_audit
from photomill.sources.tables import write_table
from photomill.sources.upserts import UpsertTable

HISTORY_SCHEMA = """
    run_id bigint, epoch int, metric string,
    n_updates bigint, total_n bigint, total double, average double"""


def get_history_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of epoch averages, keyed by run because per-run partitions would be tiny."""
    return UpsertTable(spark, f"{folder}/run_history", HISTORY_SCHEMA, ["run_id"])


def upsert_history(updates: DataFrame, output: str) -> DataFrame:
    """Replace the history of the runs in ``updates``, keep other runs, and return the table."""
    history = get_history_table(updates.sparkSession, output)
    history.upsert(epoch_averages(updates))
    return history.read()


def audit_predictions(score_log: ScoreLog, output: str) -> DataFrame:
    """Write each training sample's predicted class and label per epoch, and read the audit back."""
    logits = F.col("logits")
    prediction = F.when(
        is_finite_vector(logits, score_log.n_classes), argmax(logits)
    ).alias("ans")
    train_df = score_log.rows.where(F.col("phase") == "train")
    audit = score_log.once(
        train_df, "score_id", "run_id", "epoch", "sample_id", prediction, "class_label"
    )
    write_audit(audit, output)
    return read_audit(audit.sparkSession, output, audit.schema).select(audit.columns)


def track_runs(updates: DataFrame, runs: DataFrame, output: str) -> DataFrame:
    """Track each run's monitored metric, and write failed monitors to ``monitor_problems``."""
    epochs = checkpoint_to_shared_folder(
        monitoring.replay_epochs(epoch_averages(updates), runs)
    )
    write_table(
        monitoring.find_monitor_problems(epochs, runs), output, "monitor_problems"
    )
    return monitoring.get_running_best(epochs)
