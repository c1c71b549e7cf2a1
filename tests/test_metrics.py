"""Tests for losses and metrics on a hand-computed three-class case, and approximate aggregates."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from photomill.operators import history, losses, metrics
from photomill.operators.named_metrics import mean_over_batches
from photomill.operators.scores import ScoreLog, with_softmax, with_targets
from photomill.plans import losses as loss_plans
from photomill.plans import metrics as metric_plans
from photomill.plans import runs
from photomill.plans.scores import read_sample_score_log
from tests.support.tables import assert_matches_sql, collect_by_key, run_sql


@pytest.fixture(scope="module")
def log(spark):
    scores_df = spark.sql("""
        SELECT 1 AS run_id, batch_no, cast(z AS array<float>) AS logits, class_label, mix_label,
               0.75D AS lam
        FROM VALUES (0, array(2, 1, 0), 0, 1), (0, array(0, 2, 1), 1, 2), (1, array(1, 0, 2), 2, 0),
                    (1, array(2, 0, 1), 2, 0), (2, array(1, 2, 0), 0, 2)
             AS scores (batch_no, z, class_label, mix_label)
        """)
    return ScoreLog(scores_df, n_classes=3)


def approx(*values):
    return pytest.approx(values, abs=1e-6)


def test_batch_mean_and_overall_metrics(log):
    expected = approx(3, 0.725197, 0.5, 0.444444, 0.501968, 0.6, 0.611111)
    assert metrics.compute_batch_means(log, by=()).first() == expected


def test_top_k_accuracy(log):
    result_df = metrics.top_k_accuracy(log, by=(), ks=(1, 2)).select(
        "k", "accuracy", "error_pct"
    )
    assert sorted(result_df.collect()) == [(1, 0.6, 40), (2, 1, 0)]


def test_hard_label_losses(log):
    assert losses.cross_entropy(log, by=()).first() == approx(5, 0.807606)
    assert losses.mean_squared_error(log, by=()).first() == approx(5, 0.933333)
    assert losses.soft_f1_loss(log, by=()).first() == approx(5, 0.501968)


def test_mixed_loss_and_accuracy(spark, log):
    settings_df = spark.sql("SELECT 1 AS run_id, 'CE_loss' AS loss_name")
    assert losses.mixed_loss(log, settings_df, ["run_id"]).first()[-3:] == approx(
        0.75, 5, 0.957606
    )
    assert metrics.mixed_accuracy(log, by=()).first() == approx(5, 5, 0.5)


def test_class_weights_with_label_pairs_target_vectors_and_hard_labels(log):
    def compute_weighted_loss(df):
        return losses.soft_cross_entropy(
            ScoreLog(df, n_classes=3), (1, 2, 3), by=()
        ).first()

    assert compute_weighted_loss(log.rows) == approx(5, 0.957606, 1.054273, 5.271363)
    targets_df = with_targets(log.rows, 3).drop("mix_label", "lam")
    assert compute_weighted_loss(targets_df) == approx(5, 0.957606, 1.054273, 5.271363)
    assert compute_weighted_loss(log.rows.withColumn("lam", F.lit(1.0)))[1:3] == approx(
        0.807606, 0.807606
    )
    with pytest.raises(ValueError, match="3 positive class weights"):
        losses.soft_cross_entropy(log, (1, 2))


def test_metrics_are_resolved_by_name(log):
    custom_metrics = {
        "size": lambda logits, labels: logits.size + len(labels),
        "top": F.max("class_label"),
    }
    expected = {
        "accuracy": 0.5,
        "f1_score": 0.444444,
        "top_k_acc": 1,
        "size": 20 / 3,
        "top": 1,
    }
    for name, value in expected.items():
        assert mean_over_batches(log, name, custom_metrics, by=()).first() == approx(
            3, value
        )
    with pytest.raises(ValueError, match="unknown metric 'recall'"):
        mean_over_batches(log, "recall", custom_metrics)


def test_filter_on_probabilities_does_not_fail_on_short_vectors(spark, odd):
    scored_df = with_softmax(read_sample_score_log(spark, odd).sound)
    assert (
        scored_df.where("exists(probabilities, p -> p = confidence)").count()
        == scored_df.count()
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, large):
    sql = f"""
        WITH {metric_plans.SCORE_CTES} SELECT run_id, phase, -log_p[class_label + 1] FROM scored"""
    exact = defaultdict(list)
    for *key, loss in sorted(run_sql(sql, large)[1]):
        exact[tuple(key)].append(loss)
    rows = collect_by_key(
        loss_plans.approx_loss_quantiles(spark, large), "run_id", "phase"
    )
    assert {key: row.n_rows for key, row in rows.items()} == {
        k: len(v) for k, v in exact.items()
    }
    for key, row in rows.items():
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(1, math.floor((quantile - 0.005) * row.n_rows))
            max_rank = min(row.n_rows, math.ceil((quantile + 0.005) * row.n_rows))
            assert (
                exact[key][min_rank - 1] - 1e-9
                <= estimate
                <= exact[key][max_rank - 1] + 1e-9
            )


@pytest.mark.parametrize("data", ["large", "odd"])
def test_approx_distinct_sample_counts_are_within_two_percent(spark, request, data):
    sql = f"""
        WITH {metric_plans.SCORE_CTES}
        SELECT phase, class_label, count(DISTINCT sample_id),
               count(DISTINCT sample_id) FILTER (ans <> class_label)
        FROM scored GROUP BY ALL ORDER BY ALL"""
    folder = request.getfixturevalue(data)
    rows = sorted(metric_plans.approx_missed_samples(spark, folder).collect())
    for row, exact in zip(rows, run_sql(sql, folder)[1], strict=True):
        assert row[:2] == exact[:2] and row[2:] == pytest.approx(exact[2:], rel=0.02)


def test_misclassified_estimate_is_exactly_zero_for_class_without_errors(log):
    log_with_ids = ScoreLog(
        log.rows.withColumn("sample_id", F.col("batch_no")), n_classes=3
    )
    result_df = metrics.estimate_misclassified_samples(log_with_ids, ["class_label"])
    assert sorted(result_df.collect()) == [(0, 2, 1), (1, 1, 0), (2, 1, 1)]


def test_running_averages_match_sql_when_skewed_batches_are_split(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(history, "BATCHES_PER_STRETCH", 3)
    monkeypatch.setattr(history, "CROWDED_UPDATES", 2)
    assert_matches_sql(
        runs.running_metric_mean(spark, tables), runs.RUNNING_AVERAGES_SQL, tables
    )


def test_best_epoch_between_checkpoints_is_not_saved(spark, odd):
    """Run 1 logs 0.9, 0.8, 0.8, 0.85, 0.7, 0.75, 0.76, 0.77, 0.6 with patience 2, save period 2."""
    assert runs.early_stop_epoch(spark, odd).where("run_id = 1").first() == (
        1,
        True,
        8,
        9,
        1,
    )
    assert runs.select_checkpoints(spark, odd).where("run_id = 1").first() == (
        1,
        [2, 4, 6],
        2,
        5,
    )
