"""Queries that compute the training losses from logged scores."""

from pyspark.sql import DataFrame, SparkSession

from photomill.functions.labels import CLASS_WEIGHTS
from photomill.operators import losses
from photomill.plans.metrics import (
    EPOCH_METRICS_SUBQUERY,
    METRICS_SUBQUERY_TEMPLATE,
    SCORE_CTES,
)
from photomill.plans.scores import read_sample_score_log
from photomill.sources.tables import read_table


def cross_entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mean cross-entropy per run, epoch and phase."""
    return losses.cross_entropy(read_sample_score_log(spark, tables))


CROSS_ENTROPY_SQL = f"""
WITH {SCORE_CTES}
SELECT run_id, epoch, phase, count(*) AS n_rows, avg(-log_p[class_label + 1]) AS loss
FROM scored GROUP BY ALL"""


def soft_cross_entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute soft-label cross-entropy, both unweighted and with rare classes upweighted."""
    return losses.soft_cross_entropy(
        read_sample_score_log(spark, tables), CLASS_WEIGHTS
    )


SOFT_CROSS_ENTROPY_SQL = f"""
WITH {SCORE_CTES},
targets AS (
    SELECT *, if(mixed, lam, 1) AS own, if(c < 6, 1, 5) AS w,
           if(c = class_label, own, 0) + if(c = mix_label, 1 - own, 0) AS t
    FROM cells
),
per_row AS (
    SELECT run_id, epoch, phase, score_id, -sum(t * log_p[c + 1]) / sum(t) AS plain,
           -sum(t * w * log_p[c + 1]) / sum(t * w) AS weighted
    FROM targets GROUP BY ALL
)
SELECT run_id, epoch, phase, count(*) AS n_rows, avg(plain) AS mean_loss,
       avg(weighted) AS weighted_mean, sum(weighted) AS weighted_sum
FROM per_row GROUP BY ALL"""


def soft_f1_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the default training loss (1 - soft macro F1) per run, epoch and phase."""
    return losses.soft_f1_loss(read_sample_score_log(spark, tables))


SOFT_F1_LOSS_SQL = f"""
WITH {SCORE_CTES} SELECT run_id, epoch, phase, n_rows, loss FROM {EPOCH_METRICS_SUBQUERY}"""


def mean_squared_error(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the MSE between logits and one-hot labels per run, epoch and phase."""
    return losses.mean_squared_error(read_sample_score_log(spark, tables))


SQUARED_ERROR_SQL = f"""
WITH {SCORE_CTES}
SELECT run_id, epoch, phase, count(*) // 18 AS n_rows,
       avg((z[c + 1] - (c = class_label)::INT) ** 2) AS loss
FROM cells GROUP BY ALL"""


def mixed_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's configured loss per training batch, weighting both labels if mixed."""
    runs = read_table(spark, tables, "training_runs")
    return losses.mixed_loss(read_sample_score_log(spark, tables, "train"), runs)


MIXED_LOSS_SQL = f"""
WITH {SCORE_CTES},
counted AS (
    SELECT * REPLACE (if(mixed, min(lam) FILTER (mixed) OVER batch, 1) AS lam) FROM cells
    WHERE phase = 'train' WINDOW batch AS (PARTITION BY run_id, epoch, batch_no)
    QUALIFY mixed = bool_or(mixed) OVER batch
),
sides AS (
    SELECT *, 'own' AS side, class_label AS label, lam AS weight FROM counted
    UNION ALL SELECT *, 'partner', mix_label, 1 - lam FROM counted WHERE mixed
),
per_side AS (
    SELECT run_id, epoch, batch_no, side, mixed, lam, weight, avg(-log_p[label + 1]) AS ce,
           avg((z[c + 1] - (c = label)::INT) ** 2) AS mse
    FROM sides GROUP BY ALL
)
SELECT run_id, epoch, batch_no, loss_name, mixed, lam, n_rows,
       sum(weight * CASE loss_name WHEN 'CE_loss' THEN ce WHEN 'MSE' THEN mse ELSE f1.loss END)
           AS loss
FROM per_side JOIN training_runs USING (run_id)
JOIN {METRICS_SUBQUERY_TEMPLATE.format(by="run_id, epoch, batch_no, side", cells="sides", label="label")} f1
    USING (run_id, epoch, batch_no, side)
WHERE loss_name IN ('CE_loss', 'F1_loss', 'MSE') GROUP BY ALL"""


def approx_loss_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate median and tail per-sample loss to show whether hard samples dominate the mean."""
    return losses.estimate_loss_quantiles(
        read_sample_score_log(spark, tables), ["run_id", "phase"]
    )
