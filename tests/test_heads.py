"""Test linear heads against NumPy gradient descent, least squares and Newton's method."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from photomill.plans import heads as plans
from photomill.sources.models import read_heads, write_heads
from photomill.sources.tables import read_table
from photomill.training import heads, sums
from photomill.training.descent import (
    HEAD_SETTINGS,
    FeatureSet,
    init_fit_state,
    filter_valid_samples,
)
from tests.support import brute_force as brute
from tests.support import odd_rows
from tests.support.tables import collect_by_key, write_tables

CONVERGING_FITS = [
    plans.fit_head_cross_entropy,
    plans.fit_head_soft_f1,
    plans.fit_head_mse,
]


def load_features_with_bias(folder, phase):
    _, features, labels = brute.load_feature_samples(folder, phase)
    return np.column_stack([features, np.ones(len(features))]), labels


def run_gradient_descent(folder, loss="F1_loss", lr=0.0003, reset_after=None):
    """Return a per-epoch log of (lr, pre-step train loss, post-step val loss) and the head."""
    (x, y), (valid_x, valid_y) = load_features_with_bias(
        folder, "train"
    ), load_features_with_bias(folder, "valid")
    head, log = np.zeros((18, 33)), {}
    m = v = v_max = t = 0
    for epoch in range(1, 21):
        epoch_lr = lr * 0.3 ** ((epoch - 1) // 7)
        train_loss = brute.loss(loss, x @ head.T, y)
        grad = brute.slopes(lambda weights: brute.loss(loss, x @ weights.T, y), head)
        m = 0.9 * m + 0.1 * grad
        v = 0.999 * v + 0.001 * grad**2
        t = t + 1
        v_max = np.maximum(v_max, v)
        head = head - epoch_lr * (m / (1 - 0.9**t)) / (
            np.sqrt(v_max / (1 - 0.999**t)) + 1e-8
        )
        log[epoch] = (epoch_lr, train_loss, brute.loss(loss, valid_x @ head.T, valid_y))
        if epoch == reset_after:
            m = v = v_max = t = 0
    return log, head


@pytest.fixture(scope="module")
def few(tmp_path_factory):
    """Write a small subset of the edge-case samples to keep numerical gradients fast."""
    rows = odd_rows.sample_features()[-40:]
    return write_tables(tmp_path_factory.mktemp("few"), sample_features=rows)


def collect_train_logits(query, spark, folder):
    """Assert that all logits are one affine function of the features; return the train logits."""
    rows = collect_by_key(query(spark, folder), "sample_id")
    ids, _, _ = brute.load_feature_samples(folder)
    logits, (inputs, _) = np.array(
        [rows[n].logits for n in ids]
    ), load_features_with_bias(folder, None)
    assert (
        len(rows) == len(ids)
        and [rows[n].ans for n in ids] == logits.argmax(axis=1).tolist()
    )
    assert_allclose(inputs @ np.linalg.lstsq(inputs, logits)[0], logits, atol=1e-6)
    return np.array(
        [rows[n].logits for n in brute.load_feature_samples(folder, "train")[0]]
    )


def test_epoch_log_matches_reference(spark, few):
    log, _ = run_gradient_descent(few)
    rows = sorted(plans.fit_head_epochs(spark, few).collect())
    assert_allclose(
        rows, [(epoch, *values) for epoch, values in log.items()], rtol=1e-10
    )


def test_resume_restores_or_resets_optimizer_state(spark, few, caplog):
    rows = collect_by_key(plans.resume_training(spark, few), "scenario", "epoch")
    assert (
        len(rows) == 24 and caplog.text.count("optimizer state of epoch 8 dropped") == 1
    )
    for scenario, reset_after in (("same", None), ("changed", 8)):
        log, _ = run_gradient_descent(few, reset_after=reset_after)
        for epoch in range(9, 21):
            row = rows[scenario, epoch]
            best_loss = min(log[n][2] for n in range(1, epoch + 1))
            actual = row.train_loss, row.val_loss, row.best_val_loss
            assert_allclose(actual, (*log[epoch][1:], best_loss), rtol=1e-10)


def test_hyperparameter_sweep_matches_reference(spark, few):
    rows = collect_by_key(
        plans.sweep_head_settings(spark, few), "loss_name", "rate_factor"
    )
    inputs, labels = load_features_with_bias(few, "valid")
    assert len(rows) == 9
    for loss, factor in (("CE_loss", 1), ("MSE", 10), ("F1_loss", 100)):
        (log, head), row = (
            run_gradient_descent(few, loss, 0.0003 * factor),
            rows[loss, factor],
        )
        predictions = (inputs @ head.T).argmax(axis=1)
        expected = (
            log[20][2],
            np.mean(predictions == labels),
            brute.macro_f1(predictions, labels),
        )
        assert_allclose(
            (row.val_loss, row.val_accuracy, row.val_f1_score), expected, rtol=1e-8
        )


def test_sums_match_with_repartitioning_and_distributed_aggregation(
    spark, odd, monkeypatch
):
    samples = read_table(spark, odd, "sample_features")
    states = [
        init_fit_state(HEAD_SETTINGS.updated(loss=loss)) for loss in ("F1_loss", "MSE")
    ]
    with FeatureSet(samples) as features:
        baseline = features.measure(states)
    monkeypatch.setattr(sums, "FETCH_LIMIT_BYTES", 0)
    with FeatureSet(samples.repartition(5, "phase", "class_label")) as features:
        for actual, expected in zip(features.measure(states), baseline):
            assert_allclose(actual.gradient, expected.gradient, atol=1e-14)
            assert actual.valid == pytest.approx(expected.valid)


def test_mse_head_reaches_least_squares_minimum(spark, tables):
    inputs, labels = load_features_with_bias(tables, "train")
    min_loss = brute.loss(
        "MSE", inputs @ np.linalg.lstsq(inputs, np.eye(18)[labels])[0], labels
    )
    actual = brute.loss(
        "MSE", collect_train_logits(plans.fit_head_mse, spark, tables), labels
    )
    assert actual == pytest.approx(min_loss, rel=1e-6)


def test_cross_entropy_is_close_to_newton_optimum(spark, tables):
    inputs, labels = load_features_with_bias(tables, "train")

    def cross_entropy(logits):
        return np.mean(
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
        )

    head = np.zeros((18, 33))
    for _ in range(40):
        p = brute.softmax(inputs @ head.T)
        weighted_inputs = (p[:, :, None] * inputs[:, None]).reshape(len(p), -1)
        block_diag = np.tile(weighted_inputs.T @ inputs, 18) * np.kron(
            np.eye(18), np.ones((33, 33))
        )
        hessian = (
            block_diag - weighted_inputs.T @ weighted_inputs + 1e-8 * np.eye(head.size)
        )
        step = np.linalg.solve(hessian, ((p - np.eye(18)[labels]).T @ inputs).ravel())
        candidates = [
            head - size * step.reshape(head.shape)
            for size in (0, *0.5 ** np.arange(12))
        ]
        head = min(
            candidates, key=lambda candidate: cross_entropy(inputs @ candidate.T)
        )
    actual = cross_entropy(
        collect_train_logits(plans.fit_head_cross_entropy, spark, tables)
    )
    assert actual <= cross_entropy(inputs @ head.T) + 0.03


def test_soft_f1_head_beats_nearest_centroid_baseline(spark, given):
    _, features, labels = brute.load_feature_samples(given, "train")
    means = np.array([features[labels == c].mean(axis=0) for c in range(18)])
    baseline = brute.loss(
        "F1_loss", features @ means.T - (means**2).sum(axis=1) / 2, labels
    )
    actual = brute.loss(
        "F1_loss", collect_train_logits(plans.fit_head_soft_f1, spark, given), labels
    )
    assert actual < 0.5 * baseline


def test_attribute_heads_match_or_beat_nearest_centroid_on_validation_set(spark, large):
    rows = collect_by_key(plans.fit_attribute_heads(spark, large), "sample_id")
    _, features, labels = brute.load_feature_samples(large, "train")
    ids, valid_features, valid_labels = brute.load_feature_samples(large, "valid")
    assert all(
        r.ans == 6 * r.mask_ans + 3 * r.gender_ans + r.age_ans for r in rows.values()
    )
    for column, stride, n_classes in (
        ("mask_ans", 6, 3),
        ("gender_ans", 3, 2),
        ("age_ans", 1, 3),
    ):
        means = np.array(
            [
                features[labels // stride % n_classes == v].mean(0)
                for v in range(n_classes)
            ]
        )
        baseline = ((valid_features[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
        predictions = np.array([getattr(rows[n], column) for n in ids])
        targets = valid_labels // stride % n_classes
        assert np.mean(predictions == targets) >= np.mean(baseline == targets)


@pytest.mark.parametrize("query", [*CONVERGING_FITS, plans.fit_attribute_heads])
@pytest.mark.parametrize("n_train", [1, 3])
def test_heads_overfit_tiny_training_set(spark, tmp_path, query, n_train):
    rows = [{**row, "phase": "valid"} for row in odd_rows.sample_features()[:20]]
    for row, label in zip(rows, [17, 4, 16][:n_train]):
        row.update(phase="train", class_label=label)
    scored = query(spark, write_tables(tmp_path, sample_features=rows)).collect()
    assert len(scored) == 20 and all(
        r.ans == r.class_label for r in scored if r.phase == "train"
    )


@pytest.mark.parametrize("query", CONVERGING_FITS)
def test_fit_ignores_non_training_samples(spark, odd, tmp_path, query):
    train_only = [row for row in odd_rows.sample_features() if row["phase"] == "train"]
    expected = collect_train_logits(
        query, spark, write_tables(tmp_path, sample_features=train_only)
    )
    assert_allclose(collect_train_logits(query, spark, odd), expected, atol=1e-6)


def test_fit_without_validation_samples_has_no_validation_loss(spark, tmp_path):
    train_only = [row for row in odd_rows.sample_features() if row["phase"] == "train"]
    folder = write_tables(tmp_path, sample_features=train_only)
    rows = plans.resume_training(spark, folder).collect()
    assert len(rows) == 24 and {(row.val_loss, row.best_val_loss) for row in rows} == {
        (None, None)
    }


def test_saved_heads_score_new_samples(spark, odd, given, tmp_path):
    with FeatureSet(read_table(spark, odd, "sample_features")) as features:
        fitted = heads.fit_least_squares(features)
    write_heads(spark, {"class": fitted}, str(tmp_path))
    (loaded,) = read_heads(spark, str(tmp_path), ["class"])
    new_samples = read_table(spark, given, "sample_features")
    scored = [
        heads.score_samples(filter_valid_samples(new_samples), head).collect()
        for head in (fitted, loaded)
    ]
    assert scored[0] == scored[1]
