"""Losses and evaluation metrics for a score log, grouped ``by`` batch, epoch, run or no key.

Macro F1 and soft F1 loss are not row-level means, but can be derived from a few per-class sums.
These sums (see :func:`build_class_aggregates`) are additive, so every metric here supports partial
aggregation and scales to groups of any size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from photomill.functions import scores as vectors
from photomill.functions.labels import ATTRIBUTES, N_CLASSES
from photomill.kernels.objectives import F1_EPSILON
from photomill.operators.scores import PROBABILITY_TEMPLATE, ScoreLog, with_normalizer

EPOCH_KEY = ("run_id", "epoch", "phase")

# SQL templates for per-class aggregates.
CLASS_TOTALS = {
    "n_labelled": "count_if(class_label = {c})",
    "n_predicted": "count_if(ans = {c})",
    "n_right": "count_if(class_label = {c} AND ans = {c})",
    "p_total": f"sum({PROBABILITY_TEMPLATE})",
    "p_right": f"sum(if(class_label = {{c}}, {PROBABILITY_TEMPLATE.format(c='class_label')}, 0))",
}
HARD_TOTALS = ("n_labelled", "n_predicted", "n_right")
SOFT_TOTALS = ("n_labelled", "p_total", "p_right")

# HyperLogLog sketches with 2^16 buckets estimate distinct counts with about 0.4% error.
SKETCH_BITS = 16


def build_class_aggregates(
    names: Sequence[str] = tuple(CLASS_TOTALS), n_classes: int = N_CLASSES
) -> list[Column]:
    """Build aggregate expressions for ``n_rows`` and the named per-class totals."""
    class_totals = [
        vectors.per_class_array(CLASS_TOTALS[name], n_classes).alias(name)
        for name in names
    ]
    return [F.count("*").alias("n_rows"), *class_totals]


def accuracy_from_totals() -> Column:
    """Return the fraction of rows predicted correctly."""
    return F.try_divide(
        _sum_over_classes(F.col("n_right"), lambda count: count), "n_rows"
    )


def macro_f1_from_totals(count_absent: bool = False) -> Column:
    """Return the mean F1 over classes present in the labels or predictions.

    If ``count_absent`` is set, average over all classes and score absent ones as 0.
    """
    f1_sum = _sum_over_classes(
        F.arrays_zip(*HARD_TOTALS), lambda totals: F.zeroifnull(_class_f1(totals))
    )
    return F.try_divide(
        f1_sum, F.size("n_right") if count_absent else _count_present_classes()
    )


def soft_f1_loss_from_totals() -> Column:
    """Return 1 minus the mean F1 over all classes, using probabilities as soft predictions."""

    def soft_f1(totals: Column) -> Column:
        precision = totals.p_right / (totals.p_total + F1_EPSILON)
        recall = totals.p_right / (totals.n_labelled + F1_EPSILON)
        f1 = 2 * precision * recall / (precision + recall + F1_EPSILON)
        return F.least(F.greatest(f1, F.lit(F1_EPSILON)), F.lit(1 - F1_EPSILON))

    class_totals = F.arrays_zip("n_labelled", "p_total", "p_right")
    return 1 - _sum_over_classes(class_totals, soft_f1) / F.size("p_total")


def quality(
    scores_df: DataFrame, by: Sequence[str], n_classes: int = N_CLASSES
) -> DataFrame:
    """Return ``n_rows``, soft F1 ``loss``, ``accuracy`` and ``f1_score`` for each group.

    Expects deduplicated rows with valid logits and labels.
    """
    totals_df = (
        with_normalizer(scores_df, n_classes)
        .groupBy(*by)
        .agg(*build_class_aggregates(n_classes=n_classes))
    )
    return totals_df.select(
        *by,
        "n_rows",
        *(expr.alias(name) for name, expr in _build_metric_columns().items()),
    )


def compute_batch_means(
    log: ScoreLog, by: Sequence[str] = EPOCH_KEY, batch_col: str = "batch_no"
) -> DataFrame:
    """Compute the :func:`quality` metrics both as unweighted batch means and over all rows.

    Trainers log the batch means, which overweight small batches and make F1 depend on batching.
    """
    df = with_normalizer(log.labelled_logits(*by, batch_col), log.n_classes)
    batch_totals_df = df.groupBy(*by, batch_col).agg(
        *build_class_aggregates(n_classes=log.n_classes)
    )
    metric_cols = {
        name.removesuffix("_score"): expr
        for name, expr in _build_metric_columns().items()
    }
    summary_df = batch_totals_df.groupBy(*by).agg(
        F.count("*").alias("n_batches"),
        *(F.avg(expr).alias(f"batch_{name}") for name, expr in metric_cols.items()),
        F.sum("n_rows").alias("n_rows"),
        *(
            vectors.per_class_array(f"sum({n}[{{c}}])", log.n_classes).alias(n)
            for n in CLASS_TOTALS
        ),
    )
    overall_cols = {f"whole_{name}": expr for name, expr in metric_cols.items()}
    return summary_df.withColumns(overall_cols).drop("n_rows", *CLASS_TOTALS)


def top_k_accuracy(
    log: ScoreLog, by: Sequence[str] = EPOCH_KEY, ks: Sequence[int] = (1, 3)
) -> DataFrame:
    """Return top-k accuracy and error percentage for each group and each ``k`` in ``ks``."""
    label_rank = vectors.label_rank("logits", "class_label", log.n_classes)
    hit_counts = [
        F.struct(F.lit(k).alias("k"), F.count_if(F.col("ahead") < k).alias("n_hits"))
        for k in ks
    ]
    n_rows, n_hits = F.col("n_rows"), F.col("n_hits")
    return (
        log.once(log.measurable, *by, label_rank.alias("ahead"))
        .groupBy(*by)
        .agg(F.count("*").alias("n_rows"), F.array(*hit_counts).alias("hits"))
        .select(*by, n_rows, F.inline("hits"))
        .select(*by, "k", n_rows, n_hits)
        .withColumn("accuracy", F.try_divide(n_hits, n_rows))
        .withColumn("error_pct", F.try_divide(100 * (n_rows - n_hits), n_rows))
    )


def macro_f1(log: ScoreLog, by: Sequence[str] = EPOCH_KEY) -> DataFrame:
    """Return macro F1 over the ``n_classes`` present, and over all classes as ``macro_f1_all``."""
    totals_df = (
        log.predictions(*by)
        .groupBy(*by)
        .agg(*build_class_aggregates(HARD_TOTALS, log.n_classes))
    )
    return totals_df.select(
        *by,
        "n_rows",
        _count_present_classes().alias("n_classes"),
        macro_f1_from_totals().alias("macro_f1"),
        macro_f1_from_totals(count_absent=True).alias("macro_f1_all"),
    )


def attribute_accuracy(log: ScoreLog, by: Sequence[str] = EPOCH_KEY) -> DataFrame:
    """Return accuracy for mask state, gender and age band, individually and combined."""
    prediction = F.col("ans")
    label = F.col("class_label")
    matches = {
        f"{attr.name}_accuracy": attr.of(prediction) == attr.of(label)
        for attr in ATTRIBUTES
    }
    matches["accuracy"] = prediction == label
    accuracy_cols = [
        F.avg(is_match.cast("double")).alias(name) for name, is_match in matches.items()
    ]
    return (
        log.predictions(*by)
        .groupBy(*by)
        .agg(F.count("*").alias("n_rows"), *accuracy_cols)
    )


def mixed_accuracy(log: ScoreLog, by: Sequence[str] = EPOCH_KEY) -> DataFrame:
    """Return accuracy, scoring each mixed row by the weight of the label its prediction matches."""
    predictions_df = log.predictions(*by, "mix_label", log.lam)
    row_accuracy_sql = "if(ans = class_label, nvl(lam, 1), 0) + if(ans = mix_label, nvl(1 - lam, 0), 0)"
    return predictions_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count("lam").alias("n_mixed"),
        F.avg(F.expr(row_accuracy_sql)).alias("accuracy"),
    )


def get_latest_confusion_matrix(log: ScoreLog, by: Sequence[str]) -> DataFrame:
    """Return the non-zero confusion matrix cells for each group's latest ``epoch``."""
    grouped = log.predictions(*by, "epoch").groupBy(*by, "class_label", "ans", "epoch")
    epoch_rank = F.rank().over(Window.partitionBy(*by).orderBy(F.desc("epoch")))
    label_total = F.sum("n_rows").over(Window.partitionBy(*by, "class_label"))
    return (
        grouped.agg(F.count("*").alias("n_rows"))
        .withColumn("age", epoch_rank)
        .where("age = 1")
        .drop("age")
        .withColumn("label_share", F.col("n_rows") / label_total)
    )


def get_latest_class_report(log: ScoreLog, by: Sequence[str]) -> DataFrame:
    """Return per-class precision, recall and F1 for each group's latest ``epoch``."""
    predictions_df = log.predictions(*by, "epoch")
    totals_df = predictions_df.groupBy(*by, "epoch").agg(
        *build_class_aggregates(HARD_TOTALS, log.n_classes)
    )
    latest_df = totals_df.groupBy(*by).agg(
        F.max("epoch").alias("epoch"),
        F.max_by(F.arrays_zip(*HARD_TOTALS), "epoch").alias("classes"),
    )
    totals = F.col("sums")
    return latest_df.select(
        "*", F.posexplode("classes").alias("class_label", "sums")
    ).select(
        *by,
        "class_label",
        "epoch",
        "sums.*",
        F.try_divide(totals.n_right, totals.n_predicted).alias("class_precision"),
        F.try_divide(totals.n_right, totals.n_labelled).alias("class_recall"),
        _class_f1(totals).alias("class_f1"),
    )


def estimate_misclassified_samples(log: ScoreLog, by: Sequence[str]) -> DataFrame:
    """Estimate distinct counts of scored samples and of samples misclassified at least once.

    HyperLogLog sketches ignore duplicates, so this takes one scan and shuffles only the sketches.
    """
    is_misclassified = vectors.argmax(F.col("logits")) != F.col("class_label")
    id_cols = {
        "n_samples": F.col("sample_id"),
        "n_missed": F.when(is_misclassified, F.col("sample_id")),
    }
    return log.measurable.groupBy(*by).agg(
        *(
            F.hll_sketch_estimate(F.hll_sketch_agg(sample_id, SKETCH_BITS)).alias(name)
            for name, sample_id in id_cols.items()
        )
    )


def _build_metric_columns() -> dict[str, Column]:
    return {
        "loss": soft_f1_loss_from_totals(),
        "accuracy": accuracy_from_totals(),
        "f1_score": macro_f1_from_totals(),
    }


def _class_f1(totals: Column) -> Column:
    return F.try_divide(2 * totals.n_right, totals.n_labelled + totals.n_predicted)


def _count_present_classes() -> Column:
    occurrences = F.zip_with(
        "n_labelled", "n_predicted", lambda labelled, predicted: labelled + predicted
    )
    return F.size(F.array_remove(occurrences, 0))


def _sum_over_classes(
    class_totals: Column, value_fn: Callable[[Column], Column]
) -> Column:
    return F.aggregate(class_totals, F.lit(0.0), lambda acc, x: acc + value_fn(x))
