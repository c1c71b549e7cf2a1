"""Queries that compute evaluation metrics from logged predictions."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from photomill.operators import metrics
from photomill.operators.named_metrics import mean_over_batches
from photomill.plans.scores import (
    IS_MIXED,
    VALID_SCORES_TEMPLATE,
    read_sample_score_log,
)

# "scored" holds rows with valid logits and labels. "cells" explodes them to one row per class c,
# with its probability p.
SCORE_CTES = f"""
scored AS (
    SELECT *, {IS_MIXED} AS mixed FROM {VALID_SCORES_TEMPLATE.format(table="sample_scores")}
    WHERE class_label BETWEEN 0 AND 17
),
cells AS (SELECT *, unnest(range(18))::INT AS c, exp(unnest(log_p)) AS p FROM scored)"""

# Computes all metrics for the rows in {cells} against {label}, grouped by the columns in {by}.
METRICS_SUBQUERY_TEMPLATE = """(
    SELECT {by}, max(n) AS n_rows, count(f1)::INT AS n_classes, sum(n_right) / max(n) AS accuracy,
           avg(f1) AS f1_score, 1 - avg(least(greatest(soft_f1, 1e-7), 1 - 1e-7)) AS loss
    FROM (
        SELECT {by}, count(*) AS n, count_if(c = {label}) AS n_labelled,
               count_if(c = {label} AND c = ans) AS n_right,
               2 * n_right / nullif(n_labelled + count_if(c = ans), 0) AS f1,
               sum(if(c = {label}, p, 0)) AS tp,
               tp / (sum(p) + 1e-7) AS soft_p, tp / (n_labelled + 1e-7) AS soft_r,
               2 * soft_p * soft_r / (soft_p + soft_r + 1e-7) AS soft_f1
        FROM {cells} GROUP BY {by}, c
    ) GROUP BY {by}
)"""
EPOCH_METRICS_SUBQUERY = METRICS_SUBQUERY_TEMPLATE.format(
    by="run_id, epoch, phase", cells="cells", label="class_label"
)
BATCH_METRICS_SUBQUERY = METRICS_SUBQUERY_TEMPLATE.format(
    by="run_id, epoch, phase, batch_no", cells="cells", label="class_label"
)


def top_k_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute top-1 and top-3 accuracy and error rate per run, epoch and phase."""
    return metrics.top_k_accuracy(read_sample_score_log(spark, tables))


TOP_K_ACCURACY_SQL = f"""
WITH {SCORE_CTES},
places AS (
    SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY z[c + 1] DESC, c) AS place
    FROM cells QUALIFY c = class_label
)
SELECT run_id, epoch, phase, k, count(*) AS n_rows, count(*) FILTER (place <= k) AS n_hits,
       n_hits / n_rows AS accuracy, 100 * (n_rows - n_hits) / n_rows AS error_pct
FROM (SELECT *, unnest([1, 3]) AS k FROM places) GROUP BY run_id, epoch, phase, k"""


def macro_f1(spark: SparkSession, tables: str) -> DataFrame:
    """Compute macro F1, the primary evaluation metric, per run, epoch and phase."""
    return metrics.macro_f1(read_sample_score_log(spark, tables))


MACRO_F1_SQL = f"""
WITH {SCORE_CTES}
SELECT run_id, epoch, phase, n_rows, n_classes, f1_score AS macro_f1,
       f1_score * n_classes / 18 AS macro_f1_all
FROM {EPOCH_METRICS_SUBQUERY}"""


def class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each run's latest validation epoch."""
    return metrics.get_latest_class_report(
        read_sample_score_log(spark, tables, "valid"), ["run_id"]
    )


CLASS_REPORT_SQL = f"""
WITH {SCORE_CTES}
SELECT run_id, c AS class_label, epoch, count(*) FILTER (c = label) AS n_labelled,
       count(*) FILTER (c = ans) AS n_predicted, count(*) FILTER (c = ans AND c = label) AS n_right,
       n_right / nullif(n_predicted, 0) AS class_precision,
       n_right / nullif(n_labelled, 0) AS class_recall,
       2 * n_right / nullif(n_labelled + n_predicted, 0) AS class_f1
FROM (
    SELECT run_id, epoch, c, ans, class_label AS label FROM cells
    WHERE phase = 'valid' QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
) GROUP BY run_id, epoch, c"""


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the confusion matrix for the latest scored epoch of each run and phase."""
    return metrics.get_latest_confusion_matrix(
        read_sample_score_log(spark, tables), ["run_id", "phase"]
    )


CONFUSION_SQL = f"""
WITH {SCORE_CTES}
SELECT run_id, phase, class_label, ans, epoch, count(*) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY run_id, phase, class_label) AS label_share
FROM (FROM scored QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id, phase))
GROUP BY run_id, phase, class_label, ans, epoch"""


def attribute_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mask state, gender and age band accuracy separately to show which causes errors."""
    return metrics.attribute_accuracy(read_sample_score_log(spark, tables))


ATTRIBUTE_ACCURACY_SQL = f"""
WITH {SCORE_CTES}
SELECT run_id, epoch, phase, count(*) AS n_rows,
       avg((ans // 6 = class_label // 6)::INT) AS mask_accuracy,
       avg((ans // 3 % 2 = class_label // 3 % 2)::INT) AS gender_accuracy,
       avg((ans % 3 = class_label % 3)::INT) AS age_accuracy,
       avg((ans = class_label)::INT) AS accuracy
FROM scored GROUP BY ALL"""


def mixed_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute CutMix training accuracy, weighting each match by its label's mixing weight."""
    return metrics.mixed_accuracy(
        read_sample_score_log(spark, tables, "train"), ["run_id", "epoch"]
    )


MIXED_ACCURACY_SQL = f"""
WITH {SCORE_CTES}
SELECT run_id, epoch, count(*) AS n_rows, count(*) FILTER (mixed) AS n_mixed,
       avg(if(mixed, lam * (ans = class_label)::INT + (1 - lam) * (ans = mix_label)::INT,
              (ans = class_label)::INT)) AS accuracy
FROM scored WHERE phase = 'train' GROUP BY ALL"""


def batch_mean_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compare batch-averaged epoch metrics, as a trainer reports them, with the exact values."""
    return metrics.compute_batch_means(read_sample_score_log(spark, tables))


BATCH_MEANS_SQL = f"""
WITH {SCORE_CTES}
SELECT run_id, epoch, phase, count(*) AS n_batches, avg(batch.loss) AS batch_loss,
       avg(batch.accuracy) AS batch_accuracy, avg(batch.f1_score) AS batch_f1,
       whole.loss AS whole_loss, whole.accuracy AS whole_accuracy, whole.f1_score AS whole_f1
FROM {BATCH_METRICS_SUBQUERY} batch
JOIN {EPOCH_METRICS_SUBQUERY} whole USING (run_id, epoch, phase) GROUP BY ALL"""


def median_margin(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the median signed margin: the true-class logit minus the highest other logit."""
    is_label = labels[:, None] == np.arange(logits.shape[1])
    return np.median(logits[is_label] - np.where(is_label, -np.inf, logits).max(axis=1))


def custom_metric(spark: SparkSession, tables: str) -> DataFrame:
    """Average a user-defined batch metric, here the median margin, per run, epoch and phase."""
    score_log = read_sample_score_log(spark, tables)
    return mean_over_batches(
        score_log, "median_margin", {"median_margin": median_margin}
    )


MEDIAN_MARGIN_SQL = f"""
WITH {SCORE_CTES},
margins AS (
    SELECT run_id, epoch, phase, batch_no, score_id, min(z[class_label + 1] - z[c + 1]) AS margin
    FROM cells WHERE c <> class_label GROUP BY ALL
)
SELECT run_id, epoch, phase, count(*) AS n_batches, avg(middle) AS metric_value
FROM (SELECT run_id, epoch, phase, batch_no, median(margin) AS middle FROM margins GROUP BY ALL)
GROUP BY ALL"""


def approx_missed_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct samples scored, and those misclassified by any run, per phase and class."""
    return metrics.estimate_misclassified_samples(
        read_sample_score_log(spark, tables), ["phase", "class_label"]
    )
