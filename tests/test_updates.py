"""Tests comparing mini-batch training with a single-machine replay of its reported batches."""

import math
import os
from collections import Counter
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from photomill.kernels.objectives import cross_entropy, weighted_targets
from photomill.plans import updates
from photomill.sources.tables import read_table
from photomill.training.descent import init_fit_state
from tests.support import brute_force as brute
from tests.support.tables import collect_by_key

CLASS_WEIGHTS = np.array([1.0] * 6 + [5.0] * 12)


class AMSGradOptimizer:
    """AMSGrad with the default learning rate schedule, updating a list of arrays in place."""

    def __init__(self, weights):
        self.weights, self.t = weights, 0
        self.moments = [np.zeros((3, *weight.shape)) for weight in weights]

    def step(self, gradients, epoch):
        self.t += 1
        for weight, grad, (m, v, v_max) in zip(self.weights, gradients, self.moments):
            m[:], v[:] = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
            v_max[:] = np.maximum(v_max, v)
            denom = np.sqrt(v_max / (1 - 0.999**self.t)) + 1e-8
            weight -= rate(epoch) * m / (1 - 0.9**self.t) / denom


class UpperLayers(AMSGradOptimizer):
    """Trains the conv2 and fc layers of the epoch 2 checkpoint with manual backpropagation."""

    def __init__(self, folder):
        self.saved = checkpoint = brute.checkpoint(folder, "checkpoint-epoch2")
        matrices = np.reshape(checkpoint.conv2_weight, (32, 72)), np.reshape(
            checkpoint.fc_weight, (18, 32)
        )
        super().__init__(
            [*matrices, np.array(checkpoint.conv2_bias), np.array(checkpoint.fc_bias)]
        )

    def forward(self, tensors):
        kernel = np.reshape(self.saved.conv1_weight, (8, 3, 2, 2))
        z = np.einsum(
            "ocij,ncyixj->noyx", kernel, np.reshape(tensors, (-1, 3, 7, 2, 7, 2))
        )
        z += np.reshape(self.saved.conv1_bias, (8, 1, 1))
        feature_maps, (conv_weight, fc_weight, conv_bias, fc_bias) = (
            z / (1 + np.exp(-z)),
            self.weights,
        )
        windows = [
            feature_maps[:, :, y : y + 3, x : x + 3]
            for y in (0, 2, 4)
            for x in (0, 2, 4)
        ]
        self.patches = np.stack(windows, axis=1).reshape(-1, 9, 72)
        self.z = self.patches @ conv_weight.T + conv_bias
        self.gate = 1 / (1 + np.exp(-self.z))
        return (self.z * self.gate).mean(axis=1) @ fc_weight.T + fc_bias

    def learn(self, grad_logits, epoch):
        features = (self.z * self.gate).mean(axis=1)
        grad_z = (
            (grad_logits @ self.weights[1])[:, None]
            / 9
            * self.gate
            * (1 + self.z * (1 - self.gate))
        )
        grad_conv = np.einsum("npo,npk->ok", grad_z, self.patches)
        self.step(
            [
                grad_conv,
                grad_logits.T @ features,
                grad_z.sum(axis=(0, 1)),
                grad_logits.sum(axis=0),
            ],
            epoch,
        )


def rate(epoch):
    return 0.0003 * 0.3 ** ((epoch - 1) // 7)


def soft_f1_gradients(logits, labels):
    """Return the gradient of the soft F1 loss with respect to the logits.

    The loss depends on 36 sums, two per class. Their gradients are computed numerically and
    then backpropagated through the softmax Jacobian.
    """
    probs = brute.softmax(logits)
    one_hot = np.eye(18)[labels]
    eps = 1e-7

    def loss_from_sums(sums):
        precision = sums[0] / (sums[1] + eps)
        recall = sums[0] / (one_hot.sum(axis=0) + eps)
        f1 = 2 * precision * recall / (precision + recall + eps)
        return 1 - np.where((f1.real < eps) | (f1.real > 1 - eps), f1.real, f1).mean()

    grad_tp, grad_total = brute.slopes(
        loss_from_sums, np.array([(probs * one_hot).sum(axis=0), probs.sum(axis=0)])
    )
    jacobians = probs[:, :, None] * (np.eye(18) - probs[:, None, :])
    return np.einsum("nc,nck->nk", one_hot * grad_tp + grad_total, jacobians)


def weighted_losses(logits, targets):
    weighted = targets * CLASS_WEIGHTS
    return -(weighted * np.log(brute.softmax(logits))).sum(axis=1) / weighted.sum(
        axis=1
    )


@cache
def labelled(folder, phase):
    """Return (model input, label) by photo ID for the phase's photos that have a valid label."""
    photos = (
        photo
        for photo in brute.load_valid_photos(folder).values()
        if photo.phase == phase
    )
    labelled_photos = (photo for photo in photos if photo.class_label in range(18))
    return {
        photo.photo_id: (brute.model_input(photo.image), photo.class_label)
        for photo in labelled_photos
    }


def stack_photos(photos, ids=None):
    return map(np.array, zip(*(photos[photo_id] for photo_id in ids or photos)))


def assert_complete_epochs(passes, ids):
    for batches in passes:
        assert sorted(sample_id for batch in batches for sample_id in batch) == sorted(
            ids
        )
        assert {len(batch) for batch in batches[:-1]} <= {256}
        assert all(batch == sorted(batch) for batch in batches)


@pytest.fixture(scope="module")
def samples(spark, given):
    return read_table(spark, given, "sample_features")


def test_minibatch_weight_updates_are_applied_sequentially(spark, large):
    rows = collect_by_key(updates.train_minibatches(spark, large), "epoch", "batch_no")
    photos = labelled(large, "train")
    network = UpperLayers(large)
    n_batches = math.ceil(len(photos) / 256)
    epochs = [
        [rows[epoch, batch_no] for batch_no in range(n_batches)]
        for epoch in range(1, 21)
    ]
    assert len(rows) == 20 * n_batches > 100
    assert_complete_epochs(
        [[row.photo_ids for row in epoch] for epoch in epochs], photos
    )
    assert len({tuple(row.photo_ids) for row in rows.values()}) == len(rows)
    val_inputs, val_labels = stack_photos(labelled(large, "valid"))
    for epoch, batches in enumerate(epochs, 1):
        for row in batches:
            inputs, labels = stack_photos(photos, row.photo_ids)
            logits = network.forward(inputs)
            assert row.loss == pytest.approx(
                brute.loss("F1_loss", logits, labels), abs=1e-6
            )
            assert (row.n_photos, row.lr) == (len(labels), pytest.approx(rate(epoch)))
            network.learn(soft_f1_gradients(logits, labels), epoch)
        expected = brute.loss("F1_loss", network.forward(val_inputs), val_labels)
        assert_allclose([row.val_loss for row in batches], expected, atol=1e-6)


def test_soft_label_losses_match_reported_cutmix_partners_and_boxes(spark, given):
    rows = collect_by_key(
        updates.train_on_soft_labels(spark, given), "epoch", "photo_id"
    )
    photos = labelled(given, "train")
    network = UpperLayers(given)
    assert len(rows) == 20 * len(photos) and {
        row.batch_no for row in rows.values()
    } == {0}
    partner_counts = Counter(row.partner_id for row in rows.values())
    assert (
        partner_counts.keys() == photos.keys()
        and 10 < np.var(list(partner_counts.values())) < 40
    )
    val_inputs, val_labels = stack_photos(labelled(given, "valid"))
    for epoch in range(1, 21):
        batch = [rows[epoch, photo_id] for photo_id in photos]
        (inputs, _), targets = stack_photos(photos), np.zeros((len(batch), 18))
        for row, tensor, target in zip(batch, inputs, targets):
            (x1, y1, x2, y2), (partner_tensor, partner_label) = (
                row.box,
                photos[row.partner_id],
            )
            tensor[:, y1:y2, x1:x2] = partner_tensor[:, y1:y2, x1:x2]
            assert row.lam == pytest.approx(1 - (x2 - x1) * (y2 - y1) / 196)
            np.add.at(target, [row.class_label, partner_label], [row.lam, 1 - row.lam])
        logits = network.forward(inputs)
        assert_allclose(
            [row.loss for row in batch], weighted_losses(logits, targets), atol=1e-5
        )
        imag_parts = [
            weighted_losses(logits + 1e-30j * step, targets).imag for step in np.eye(18)
        ]
        network.learn(np.transpose(imag_parts) * 1e30 / len(batch), epoch)
        expected = brute.loss("CE_loss", network.forward(val_inputs), val_labels)
        assert_allclose([row.val_loss for row in batch], expected, atol=1e-6)


def test_training_resumed_mid_pass_matches_uninterrupted_training(spark, given):
    rows = collect_by_key(updates.train_fixed_steps(spark, given), "step_no")
    ids, features, labels = brute.load_feature_samples(given, "train")
    val_ids, *val_data = brute.load_feature_samples(given, "valid")
    split_indices = range(256, len(val_ids), 256)
    val_data = list(
        zip(
            *(
                np.split(column[np.argsort(val_ids)], split_indices)
                for column in val_data
            )
        )
    )
    steps_per_pass = math.ceil(len(ids) / 256)
    steps_per_epoch = math.ceil(2 * steps_per_pass / 3)
    assert 10 * steps_per_epoch % steps_per_pass
    head = AMSGradOptimizer([np.zeros((18, 32)), np.zeros(18)])
    best = -math.inf
    n_bad_epochs = 0
    step = 0

    def compute_logits(inputs):
        return inputs @ head.weights[0].T + head.weights[1]

    def median_margin(inputs, labels):
        pairs = zip(compute_logits(inputs), labels)
        return np.median(
            [row[label] - np.delete(row, label).max() for row, label in pairs]
        )

    for epoch in range(1, 21):
        for step in range((epoch - 1) * steps_per_epoch, epoch * steps_per_epoch):
            row, batch_mask = rows[step], np.isin(ids, rows[step].sample_ids)
            logits = compute_logits(features[batch_mask])
            assert (row.epoch, row.pass_no) == (epoch, step // steps_per_pass)
            assert row.loss == pytest.approx(
                brute.loss("F1_loss", logits, labels[batch_mask]), abs=1e-9
            )
            grad_logits = soft_f1_gradients(logits, labels[batch_mask])
            head.step(
                [grad_logits.T @ features[batch_mask], grad_logits.sum(axis=0)], epoch
            )
        metric = np.mean([median_margin(*batch) for batch in val_data])
        assert rows[step].val_metric == pytest.approx(metric, abs=1e-9)
        best, n_bad_epochs = (metric, 0) if metric >= best else (best, n_bad_epochs + 1)
        if n_bad_epochs == 11:
            break
    assert len(rows) == step + 1
    pass_starts = range(0, len(rows) - steps_per_pass + 1, steps_per_pass)
    assert_complete_epochs(
        [
            [rows[start + offset].sample_ids for offset in range(steps_per_pass)]
            for start in pass_starts
        ],
        ids,
    )


def test_class_weighted_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4, 18))
    targets = rng.dirichlet(np.full(18, 0.2), 4)
    loss, grad_logits = cross_entropy(
        logits, weighted_targets(targets, tuple(CLASS_WEIGHTS))
    )
    assert loss == pytest.approx(weighted_losses(logits, targets).mean())
    for step in 1e-6 * np.eye(logits.size).reshape(-1, *logits.shape):
        loss_diff = weighted_losses(logits + step, targets) - weighted_losses(
            logits - step, targets
        )
        assert 2 * (grad_logits * step).sum() == pytest.approx(
            loss_diff.mean(), abs=1e-13
        )
