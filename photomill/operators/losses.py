"""Training losses computed from a score log as native aggregations, grouped by any ``by`` keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photomill.functions import scores as vectors
from photomill.kernels.objectives import OBJECTIVES
from photomill.operators.joins import join_lookup_table
from photomill.operators.metrics import (
    EPOCH_KEY,
    SOFT_TOTALS,
    build_class_aggregates,
    soft_f1_loss_from_totals,
)
from photomill.operators.scores import ScoreLog, with_normalizer

TRAINING_BATCH_KEY = ("run_id", "epoch", "batch_no")

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def cross_entropy(log: ScoreLog, by: Sequence[str] = EPOCH_KEY) -> DataFrame:
    """Return ``n_rows`` and the mean cross-entropy ``loss`` for each group."""
    return _aggregate_mean_loss(_compute_row_cross_entropy(log, by), by)


def mean_squared_error(log: ScoreLog, by: Sequence[str] = EPOCH_KEY) -> DataFrame:
    """Return ``n_rows`` and the MSE ``loss`` between raw logits and one-hot labels per group."""
    error = _squared_error(log.n_classes).alias("loss")
    return _aggregate_mean_loss(log.once(log.measurable, *by, error), by)


def soft_f1_loss(log: ScoreLog, by: Sequence[str] = EPOCH_KEY) -> DataFrame:
    """Return ``n_rows`` and the soft F1 ``loss`` per group, weighting all classes equally."""
    df = with_normalizer(log.labelled_logits(*by), log.n_classes)
    totals_df = df.groupBy(*by).agg(*build_class_aggregates(SOFT_TOTALS, log.n_classes))
    return totals_df.select(*by, "n_rows", soft_f1_loss_from_totals().alias("loss"))


def soft_cross_entropy(
    log: ScoreLog, class_weights: Sequence[float], by: Sequence[str] = EPOCH_KEY
) -> DataFrame:
    """Return the unweighted mean and the class-weighted mean and sum of soft-target cross-entropy.

    The target is the ``soft_label`` vector if that column exists, otherwise ``class_label`` and
    ``mix_label`` interpolated by ``lam``. Each row's loss is normalized by its total target weight,
    so class weights only affect mixed rows.
    """
    losses_df = log.once(
        with_normalizer(log.measurable, log.n_classes),
        *by,
        _mean_nll(_get_target_probabilities(log)).alias("plain"),
        _weighted_nll(log, class_weights).alias("weighted"),
    )
    return losses_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.avg("plain").alias("mean_loss"),
        F.avg("weighted").alias("weighted_mean"),
        F.sum("weighted").alias("weighted_sum"),
    )


def with_soft_cross_entropy(df: DataFrame, class_weights: Sequence[float]) -> DataFrame:
    """Add the per-row weighted ``loss`` of :func:`soft_cross_entropy`. Requires valid logits."""
    log = ScoreLog(df, n_classes=len(class_weights))
    loss = _weighted_nll(log, class_weights).alias("loss")
    return with_normalizer(df, log.n_classes).select(*df.columns, loss)


def mixed_loss(
    log: ScoreLog, runs_df: DataFrame, batch_keys: Sequence[str] = TRAINING_BATCH_KEY
) -> DataFrame:
    """Compute batch loss using the run's ``loss_name``, weighted across both labels if ``mixed``.

    If a batch has mixed rows, only those rows are used, with their minimum ``lam``. Runs that are
    missing from ``runs_df`` or have an unknown loss are dropped. Runs are joined after aggregation.
    """
    loss_names_df = runs_df.select("run_id", "loss_name").where(
        F.col("loss_name").isin(*OBJECTIVES)
    )
    selected_loss = F.coalesce(
        *(F.when(F.col("loss_name") == name, F.col(name)) for name in OBJECTIVES)
    )
    weighted_loss = F.expr("if(side = 0, lam, 1 - lam)") * selected_loss
    return (
        join_lookup_table(
            _compute_losses_per_target(log, batch_keys), loss_names_df, ["run_id"]
        )
        .groupBy(*batch_keys, "loss_name")
        .agg(
            F.max("mixed").alias("mixed"),
            F.max_by("lam", "mixed").alias("lam"),
            F.max_by("n_rows", "mixed").alias("n_rows"),
            F.coalesce(
                F.sum(F.when(F.col("mixed"), weighted_loss)), F.sum(weighted_loss)
            ).alias("loss"),
        )
    )


def estimate_loss_quantiles(
    log: ScoreLog, by: Sequence[str], percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of per-row cross-entropy using a bounded-size sketch per group."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary_df = (
        _compute_row_cross_entropy(log, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("loss", probabilities, QUANTILE_ACCURACY).alias(
                "found"
            ),
        )
    )
    percentile_cols = [
        F.col("found")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    return summary_df.select(*by, "n_rows", *percentile_cols)


def _compute_losses_per_target(log: ScoreLog, batch_keys: Sequence[str]) -> DataFrame:
    """Compute every loss per batch, separately for unmixed rows and for each label of mixed rows.

    ``side`` is 0 for the sample's ``class_label`` and 1 for its ``mix_label``.
    """
    labels_sql = "if(isnull(lam), array(class_label), array(class_label, mix_label))"
    exploded_df = log.labelled_logits(*batch_keys, "mix_label", log.lam).selectExpr(
        *batch_keys, "lam", "logits", f"posexplode({labels_sql}) AS (side, class_label)"
    )
    return (
        with_normalizer(exploded_df, log.n_classes)
        .groupBy(*batch_keys, F.isnotnull("lam").alias("mixed"), "side")
        .agg(
            F.coalesce(F.min("lam"), F.lit(1.0)).alias("lam"),
            F.avg(_negative_log_likelihood(F.col("class_label"))).alias("CE_loss"),
            F.avg(_squared_error(log.n_classes)).alias("MSE"),
            *build_class_aggregates(SOFT_TOTALS, log.n_classes),
        )
        .withColumn("F1_loss", soft_f1_loss_from_totals())
    )


def _get_target_probabilities(log: ScoreLog) -> list[tuple[Column, Column]]:
    """Return a row's target distribution as (class, probability) pairs."""
    if "soft_label" in log.rows.columns:
        return [(F.lit(c), F.get("soft_label", c)) for c in range(log.n_classes)]
    class_label = F.col("class_label")
    lam = F.coalesce(log.lam, F.lit(1.0))
    mix_label = F.when(lam < 1, F.col("mix_label")).otherwise(class_label)
    return [(class_label, lam), (mix_label, 1 - lam)]


def _weighted_nll(log: ScoreLog, class_weights: Sequence[float]) -> Column:
    if len(class_weights) != log.n_classes or min(class_weights) <= 0:
        raise ValueError(
            f"expected {log.n_classes} positive class weights, got {class_weights}"
        )
    weights = F.lit([float(weight) for weight in class_weights])
    target_probs = _get_target_probabilities(log)
    return _mean_nll(
        [(label, prob * F.get(weights, label)) for label, prob in target_probs]
    )


def _mean_nll(label_weights: Sequence[tuple[Column, Column]]) -> Column:
    total = sum(
        weight * _negative_log_likelihood(label) for label, weight in label_weights
    )
    return F.try_divide(total, sum(weight for _, weight in label_weights))


def _negative_log_likelihood(label: Column) -> Column:
    """Return the negative log-probability of a class (the cross-entropy, for the true label)."""
    return F.col("top_logit") - F.get("logits", label) + F.col("log_sum")


def _compute_row_cross_entropy(log: ScoreLog, by: Sequence[str]) -> DataFrame:
    df = with_normalizer(log.measurable, log.n_classes)
    return log.once(
        df, *by, _negative_log_likelihood(F.col("class_label")).alias("loss")
    )


def _squared_error(n_classes: int) -> Column:
    sum_of_squares = vectors.sum_over_classes(
        "double(get(logits, {c})) * get(logits, {c})", n_classes
    )
    return (
        sum_of_squares - F.expr("2 * double(get(logits, class_label))") + 1
    ) / n_classes


def _aggregate_mean_loss(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), F.avg("loss").alias("loss")
    )
