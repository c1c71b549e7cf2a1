"""Queries that turn logged scores into probabilities, targets, predictions and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photomill.functions.labels import is_valid_label
from photomill.jobs.logs import audit_predictions
from photomill.jobs.predict import submit_stored_scores
from photomill.operators import predictions, scores
from photomill.operators.scores import ScoreLog
from photomill.session import new_scratch_path
from photomill.sources.tables import read_table

# Deduplicated score rows with valid logits z, plus their log-softmax and predicted class.
VALID_SCORES_TEMPLATE = """(
    SELECT *, logits::DOUBLE[] AS z, list_max(z) AS top, list_position(z, top) - 1 AS ans,
           ln(list_sum(list_transform(z, lambda v: exp(v - top)))) AS log_sum,
           list_transform(z, lambda v: v - top - log_sum) AS log_p
    FROM (SELECT DISTINCT * FROM {table})
    WHERE len(logits) = 18 AND len(list_filter(logits, lambda v: isfinite(v))) = 18
)"""
IS_MIXED = "coalesce(mix_label BETWEEN 0 AND 17 AND lam BETWEEN 0 AND 1, false)"


def read_sample_score_log(
    spark: SparkSession, tables: str, phase: str | None = None
) -> ScoreLog:
    """Read training and validation sample scores, optionally filtered by ``phase``."""
    df = read_table(spark, tables, "sample_scores")
    return ScoreLog(df.where(F.col("phase") == phase) if phase else df, "score_id")


def softmax_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Convert evaluation logits to probabilities, log-probabilities, a class and its confidence."""
    score_log = ScoreLog(read_table(spark, tables, "eval_scores"), "eval_score_id")
    return scores.with_softmax(
        score_log.once(score_log.sound, "eval_score_id", "logits")
    ).drop("logits")


SOFTMAX_SQL = f"""
SELECT eval_score_id, ans, exp(-log_sum) AS confidence,
       list_transform(log_p, lambda v: exp(v)) AS probabilities, log_p AS log_probabilities
FROM {VALID_SCORES_TEMPLATE.format(table="eval_scores")}"""


def top_k_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three classes for each scored sample."""
    return scores.get_top_k_classes(read_sample_score_log(spark, tables), "score_id")


TOP_CLASSES_SQL = f"""
SELECT score_id,
       row_number() OVER (PARTITION BY score_id ORDER BY logit DESC, top_class)::INT AS place,
       top_class, logit
FROM (
    SELECT score_id, unnest(range(18))::INT AS top_class, unnest(logits) AS logit
    FROM {VALID_SCORES_TEMPLATE.format(table="sample_scores")}
) QUALIFY place <= 3"""


def blend_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Build each sample's target vector: one-hot, or a weighted blend of both labels if mixed."""
    score_log = read_sample_score_log(spark, tables)
    labelled = score_log.rows.where(is_valid_label(F.col("class_label")))
    deduplicated = score_log.once(
        labelled, "score_id", "class_label", "mix_label", "lam"
    )
    return scores.with_targets(deduplicated).select("score_id", "mixed", "soft_label")


SOFT_LABELS_SQL = f"""
SELECT score_id, mixed, list_transform(range(18), lambda c:
           if(c = class_label, own, 0) + if(c = mix_label, 1 - own, 0)) AS soft_label
FROM (SELECT DISTINCT *, {IS_MIXED} AS mixed, if(mixed, lam, 1) AS own FROM sample_scores)
WHERE class_label BETWEEN 0 AND 17"""


def write_prediction_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Write each training sample's prediction and label to the audit CSV and read it back."""
    return audit_predictions(
        read_sample_score_log(spark, tables), new_scratch_path(spark, "audit")
    )


PREDICTION_AUDIT_SQL = f"""
SELECT DISTINCT score_id, run_id, epoch, sample_id, ans, class_label
FROM sample_scores
LEFT JOIN (SELECT score_id, ans FROM {VALID_SCORES_TEMPLATE.format(table="sample_scores")}) USING (score_id)
WHERE phase = 'train'"""


def attach_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Join each photo's latest stored prediction to the manifest and write a submission."""
    manifest = read_table(spark, tables, "eval_manifest")
    eval_scores = read_table(spark, tables, "eval_scores")
    return submit_stored_scores(
        manifest, eval_scores, new_scratch_path(spark, "submission")
    )


LATEST_PREDICTIONS_SQL = f"""
SELECT image_id, eval_score_id, run_id, ans FROM {VALID_SCORES_TEMPLATE.format(table="eval_scores")}
WHERE image_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY scored_at DESC, eval_score_id DESC) = 1"""

MANIFEST_PREDICTIONS_SQL = f"""
SELECT line_no, image_id, latest.ans, run_id
FROM eval_manifest LEFT JOIN ({LATEST_PREDICTIONS_SQL}) latest USING (image_id)"""


def ensemble_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each evaluation photo by averaging probabilities across the runs that scored it."""
    return predictions.ensemble(ScoreLog(read_table(spark, tables, "eval_scores")))


ENSEMBLE_SQL = f"""
WITH latest AS (
    FROM {VALID_SCORES_TEMPLATE.format(table="eval_scores")} WHERE image_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY image_id, run_id ORDER BY scored_at DESC, eval_score_id DESC) = 1
),
means AS (
    SELECT image_id, c, count(*) AS n_runs, avg(exp(v)) AS mean,
           max(mean) OVER (PARTITION BY image_id) AS confidence
    FROM (SELECT image_id, unnest(range(18))::INT AS c, unnest(log_p) AS v FROM latest)
    GROUP BY image_id, c
)
SELECT image_id, n_runs, min(c) AS ans, confidence
FROM means WHERE confidence - mean <= 1e-9 GROUP BY ALL"""
