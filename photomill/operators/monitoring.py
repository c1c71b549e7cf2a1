"""Replay the trainer's best-metric tracking, early stopping and checkpointing for all runs at once.

The input is the table of epoch averages, so a window partitioned by run holds one row per epoch,
regardless of how many updates the run logged.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Valid monitor settings are 'min <metric>', 'max <metric>' and 'off'.
MONITOR_PATTERN = r"\A *(min|max) +([^ ]+) *\z"
MONITOR_OFF = "off"

# An epoch counts as improved unless an earlier one is better by more than this, so ties count too.
TIE_TOLERANCE = 1e-12


def with_monitor(runs_df: DataFrame) -> DataFrame:
    """Parse ``monitor`` into ``watched_metric`` and ``sign`` (1 for min, -1 for max).

    Both are null if the monitor is missing, off or malformed.
    """
    mode, metric = (
        F.regexp_extract("monitor", MONITOR_PATTERN, group) for group in (1, 2)
    )
    sign = F.when(mode == "min", 1).when(mode == "max", -1)
    return runs_df.withColumns(
        {"watched_metric": F.nullif(metric, F.lit("")), "sign": sign}
    )


def track_best(epochs_df: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Add ``improved``, ``best_value`` and ``stale_epochs`` based on each epoch's ``metric_value``.

    A null value never counts as an improvement.
    """
    window = _cumulative_epoch_window()
    signed_value = F.col("metric_value") * sign
    row_num = F.col("_place")
    previous_best = F.min(signed_value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_worse = F.coalesce(signed_value - previous_best > TIE_TOLERANCE, F.lit(False))
    last_improved_row = F.zeroifnull(
        F.max(F.when(F.col("improved"), row_num)).over(window)
    )
    tracking_cols = {
        "improved": signed_value.isNotNull() & ~is_worse,
        "best_value": F.min(signed_value).over(window) * sign,
        "_place": F.row_number().over(window),
    }
    return (
        epochs_df.withColumns(tracking_cols)
        .withColumn("stale_epochs", row_num - last_improved_row)
        .drop(row_num)
    )


def with_early_stopping(tracked_df: DataFrame, patience: Column | int) -> DataFrame:
    """Add the run's ``stop_epoch`` and a ``before_stop`` flag to each epoch.

    A run stops once ``stale_epochs`` exceeds ``patience``, provided ``patience`` is positive.
    """
    should_stop = (F.lit(patience) > 0) & (F.col("stale_epochs") > patience)
    stop_epoch = F.min(F.when(should_stop, F.col("epoch"))).over(
        Window.partitionBy("run_id")
    )
    is_before_stop = F.coalesce(F.col("epoch") < F.col("stop_epoch"), F.lit(True))
    return tracked_df.withColumn("stop_epoch", stop_epoch).withColumn(
        "before_stop", is_before_stop
    )


def replay_epochs(averages_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Evaluate every logged epoch of the runs in ``runs_df`` against that run's monitor.

    ``monitored`` is false from the first epoch that lacks the metric onward, even if it reappears.
    The report functions below take this result as ``epochs_df``.
    """
    config_cols = ["sign", "early_stop", "save_period"]
    is_monitored_metric = F.col("metric").eqNullSafe(F.col("watched_metric"))
    # The join, the aggregation and all downstream windows share one partitioning by run.
    epochs_df = (
        averages_df.join(
            with_monitor(runs_df).select("run_id", "watched_metric", *config_cols),
            "run_id",
        )
        .repartition("run_id")
        .groupBy("run_id", "epoch", *config_cols)
        .agg(
            F.bool_or(is_monitored_metric).alias("has_metric"),
            F.max(F.when(is_monitored_metric, F.col("average"))).alias("metric_value"),
        )
        .withColumn(
            "monitored", F.bool_and("has_metric").over(_cumulative_epoch_window())
        )
    )
    patience = F.when(F.col("monitored"), F.col("early_stop"))
    return with_early_stopping(track_best(epochs_df, F.col("sign")), patience)


def get_running_best(epochs_df: DataFrame) -> DataFrame:
    """Return each monitored epoch's value, running best and epochs since the last improvement."""
    return epochs_df.where("monitored").select(
        "run_id", "epoch", "metric_value", "improved", "best_value", "stale_epochs"
    )


def summarize_early_stops(epochs_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each run's early stopping epoch and the number of epochs logged after it."""
    per_run_df = epochs_df.groupBy("run_id").agg(
        F.bool_or("monitored").alias("monitored"),
        F.min("stop_epoch").alias("stop_epoch"),
        F.max("epoch").alias("last_epoch"),
        F.count_if(F.col("epoch") > F.col("stop_epoch"))
        .cast("int")
        .alias("spared_epochs"),
    )
    all_runs_df = runs_df.select("run_id").join(per_run_df, "run_id", "left")
    return all_runs_df.fillna({"monitored": False, "spared_epochs": 0})


def summarize_saved_checkpoints(epochs_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each run's checkpoint epochs, the last that improved, and the actual best epoch."""
    epoch = F.col("epoch")
    is_checkpoint = epoch % F.when(F.col("save_period") >= 1, F.col("save_period")) == 0
    is_improved = F.col("monitored") & F.col("improved")
    before_stop_df = epochs_df.where("before_stop")
    per_run_df = before_stop_df.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.when(is_checkpoint, epoch))).alias(
            "saved_epochs"
        ),
        F.max(F.when(is_checkpoint & is_improved, epoch)).alias("best_saved_epoch"),
        F.max(F.when(is_improved, epoch)).alias("true_best_epoch"),
    )
    all_runs_df = runs_df.select("run_id").join(per_run_df, "run_id", "left")
    return all_runs_df.withColumn("saved_epochs", F.coalesce("saved_epochs", F.array()))


def find_monitor_problems(epochs_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Find runs whose monitoring fails silently, which disables early stopping.

    ``problem`` is 'malformed' for an invalid monitor setting, or 'not_logged' for a missing metric.
    ``from_epoch`` is the first epoch that lacks the metric.
    """
    unmonitored_df = epochs_df.where(F.isnotnull("sign") & ~F.col("monitored"))
    first_missing_df = unmonitored_df.groupBy("run_id").agg(
        F.min("epoch").alias("from_epoch")
    )
    is_malformed = F.isnull("sign") & (F.trim("monitor") != MONITOR_OFF)
    problem = F.when(is_malformed, "malformed").when(
        F.isnotnull("from_epoch"), "not_logged"
    )
    return (
        with_monitor(runs_df)
        .join(first_missing_df, "run_id", "left")
        .select("run_id", "monitor", problem.alias("problem"), "from_epoch")
        .where(F.isnotnull("problem"))
    )


def compute_run_status(epochs_df: DataFrame, patience: int) -> DataFrame:
    """Return each run's stop epoch and best epoch, given per-epoch loss in ``metric_value``."""
    tracked_df = with_early_stopping(track_best(epochs_df), patience)
    improved_epoch = F.when(F.col("improved") & F.col("before_stop"), F.col("epoch"))
    return tracked_df.groupBy("run_id").agg(
        F.count("*").cast("int").alias("n_epochs"),
        F.min("stop_epoch").alias("stop_epoch"),
        F.max(improved_epoch).alias("best_epoch"),
        F.max_by("metric_value", improved_epoch).alias("best_loss"),
    )


def _cumulative_epoch_window() -> WindowSpec:
    window = Window.partitionBy("run_id").orderBy("epoch")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
