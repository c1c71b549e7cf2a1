"""Built-in and user-defined batch-level metrics, looked up by name."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photomill.kernels.arrow import to_numpy
from photomill.operators import metrics
from photomill.operators.scores import ScoreLog

# Either a function mapping one batch's logits, shaped (sample, class), and labels to a scalar, or
# an aggregate expression over the ``logits`` and ``class_label`` columns.
BatchMetric = Callable[[np.ndarray, np.ndarray], float] | Column

# Metric name -> (per-group aggregation function, output column).
BUILTIN_METRICS = {
    "accuracy": (lambda log, by: metrics.top_k_accuracy(log, by, [1]), "accuracy"),
    "top_k_acc": (lambda log, by: metrics.top_k_accuracy(log, by, [3]), "accuracy"),
    "f1_score": (metrics.macro_f1, "macro_f1"),
}


def mean_over_batches(
    log: ScoreLog,
    metric_name: str,
    custom_metrics: Mapping[str, BatchMetric] | None = None,
    by: Sequence[str] = metrics.EPOCH_KEY,
    batch_col: str = "batch_no",
) -> DataFrame:
    """Return ``n_batches`` and the metric's unweighted mean across batches as ``metric_value``.

    Built-in and custom aggregate expressions scale to any batch size. A Python function receives
    one full mini-batch at a time, which fit on the training device regardless of the run's size.
    """
    custom_metrics = custom_metrics or {}
    if metric_name in custom_metrics:
        grouped = log.labelled_logits(*by, batch_col).groupBy(*by, batch_col)
        per_batch_df = grouped.agg(
            _as_aggregate(custom_metrics[metric_name]).alias("value")
        )
    elif metric_name in BUILTIN_METRICS:
        metric_fn, output_col = BUILTIN_METRICS[metric_name]
        per_batch_df = metric_fn(log, [*by, batch_col]).withColumnRenamed(
            output_col, "value"
        )
    else:
        raise ValueError(
            f"unknown metric {metric_name!r}; choose from {[*BUILTIN_METRICS, *custom_metrics]}"
        )
    agg_exprs = F.count("*").alias("n_batches"), F.avg("value").alias("metric_value")
    return per_batch_df.groupBy(*by).agg(*agg_exprs)


def _as_aggregate(metric: BatchMetric) -> Column:
    if isinstance(metric, Column):
        return metric

    @F.arrow_udf("double")
    def compute_metric(logits: pa.Array, labels: pa.Array) -> float:
        return float(metric(to_numpy(logits).astype(float), to_numpy(labels)))

    return compute_metric("logits", "class_label")
