"""Aggregate batch-level metric updates into epoch averages, and compare runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photomill.functions.scores import is_finite
from photomill.operators.joins import join_lookup_table
from photomill.operators.ranking import (
    assign_range_block,
    rank_descending,
    with_running_sums,
)
from photomill.session import checkpoint_to_shared_folder, stored

SERIES_KEY = ("run_id", "epoch", "metric")
EPOCH_LOG_METRICS = (
    "Train_loss",
    "Train_accuracy",
    "Train_f1_score",
    "Val_loss",
    "Val_accuracy",
    "Val_f1_score",
)

# Compare averages to this many decimals to ignore floating-point error from summation order.
COMPARISON_DECIMALS = 12

# Running averages are computed in buckets of this many batches. A skewed bucket with more than
# CROWDED_UPDATES rows, e.g. from a logger stuck on one batch number, is split further.
BATCHES_PER_STRETCH = 4096
CROWDED_UPDATES = 1_000_000


def get_valid_updates(updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated updates with a non-null value and a positive weight ``n`` (1 if null).

    Selects ``update_id``, the series key, the value, the weight and any ``extra_columns``.
    """
    weighted = updates.fillna({"n": 1}).where(
        F.isnotnull("metric_value") & (F.col("n") > 0)
    )
    valid_updates = weighted.select(
        "update_id", *SERIES_KEY, *extra_columns, "metric_value", "n"
    )
    # Streaming deduplication keeps every compared column in state, so compare only the ID there.
    return (
        valid_updates.dropDuplicates(["update_id"])
        if valid_updates.isStreaming
        else valid_updates.distinct()
    )


def epoch_averages(updates: DataFrame) -> DataFrame:
    """Compute the weighted ``average`` per run, epoch and metric; null if a value is non-finite."""
    value = F.col("metric_value")
    totals = (
        get_valid_updates(updates)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_updates"),
            F.sum("n").alias("total_n"),
            F.when(F.bool_and(is_finite(value)), F.sum(value * F.col("n"))).alias(
                "total"
            ),
        )
    )
    return totals.withColumn("average", F.col("total") / F.col("total_n"))


def compute_running_averages(updates: DataFrame) -> DataFrame:
    """Compute running weighted averages per epoch, null from the first NaN or infinity onward."""
    is_finite_value = is_finite(F.col("metric_value"))
    sum_exprs = {
        "running_n": F.col("n"),
        "weighted": F.when(
            is_finite_value, F.col("metric_value") * F.col("n")
        ).otherwise(0),
        "diverged": (~is_finite_value).cast("int"),
    }
    valid_updates = _with_blocks(get_valid_updates(updates, "batch_no"), updates)
    average = F.when(F.col("diverged") == 0, F.col("weighted") / F.col("running_n"))
    return with_running_sums(
        valid_updates, SERIES_KEY, F.col("block"), ["batch_no", "update_id"], sum_exprs
    ).select(
        "update_id",
        *SERIES_KEY,
        "batch_no",
        "running_n",
        average.alias("running_average"),
    )


def build_epoch_log(
    averages: DataFrame, metrics: Sequence[str] = EPOCH_LOG_METRICS
) -> DataFrame:
    """Pivot averages to one row per run and epoch, with lowercase metric names as columns."""
    metric_columns = [
        F.max(F.when(F.col("metric") == metric, F.col("average"))).alias(metric.lower())
        for metric in metrics
    ]
    return averages.groupBy("run_id", "epoch").agg(*metric_columns)


def rank_runs(
    averages: DataFrame,
    runs: DataFrame,
    metric: str = "Val_f1_score",
    setting_columns: Sequence[str] = ("arch", "loss_name", "cutmix"),
) -> DataFrame:
    """Rank runs by their ``best`` metric average, overall and among runs with the same settings."""
    metric_averages = averages.where(
        (F.col("metric") == metric) & F.isnotnull("average")
    )
    rounded_average = F.round("average", COMPARISON_DECIMALS).alias("level")
    peak = F.max(
        F.struct(rounded_average, (-F.col("epoch")).alias("earliness"), "average")
    ).alias("peak")
    best_per_run = checkpoint_to_shared_folder(
        metric_averages.groupBy("run_id")
        .agg(peak)
        .join(
            runs.select("run_id", F.struct(*setting_columns).alias("setting")), "run_id"
        )
        .select("run_id", "setting", "peak.*")
    )
    block = assign_range_block(best_per_run, "level")
    overall_ranks = rank_descending(best_per_run, [], "level", block, "overall_rank")
    setting_ranks = rank_descending(
        best_per_run, ["setting"], "level", block, "setting_rank"
    )
    setting_means = best_per_run.groupBy("setting").agg(
        F.avg("average").alias("setting_mean")
    )
    ranked = join_lookup_table(
        join_lookup_table(best_per_run, overall_ranks, ["level"]),
        setting_ranks,
        ["setting", "level"],
    )
    return join_lookup_table(ranked, setting_means, ["setting"]).select(
        "run_id",
        "setting.*",
        F.col("average").alias("best"),
        (-F.col("earliness")).alias("best_epoch"),
        "overall_rank",
        "setting_rank",
        "setting_mean",
    )


def _with_blocks(valid_updates: DataFrame, updates: DataFrame) -> DataFrame:
    """Assign each row to a moderately sized ``block``, ordered by ``batch_no``, ``update_id``."""
    bucket = F.floor(F.col("batch_no") / BATCHES_PER_STRETCH)
    bucket_sizes = updates.groupBy(*SERIES_KEY, bucket.alias("stretch")).count()
    skewed_buckets = bucket_sizes.where(F.col("count") > CROWDED_UPDATES)
    if skewed_buckets.isEmpty():
        return valid_updates.withColumn("block", bucket)
    bucketed = valid_updates.withColumn("stretch", bucket)
    with_skew_counts = join_lookup_table(
        bucketed, stored(skewed_buckets), [*SERIES_KEY, "stretch"], "left"
    )
    sub_bucket = F.when(
        F.isnotnull("count"),
        F.struct("batch_no", assign_range_block(updates, "update_id")),
    )
    return with_skew_counts.withColumn("block", F.struct("stretch", sub_bucket))
