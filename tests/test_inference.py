"""Test scoring, feature extraction and checkpoint evaluation against a reference forward pass."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from photomill.jobs import predict
from photomill.operators.images import filter_labelled_photos
from photomill.plans import networks
from photomill.plans.images import read_valid_photos
from photomill.sources.tables import read_table
from tests.support import brute_force as brute
from tests.support.tables import collect_by_key, read_records


def run_forward_passes(folder, checkpoint_name="model_best"):
    weights = brute.checkpoint(folder, checkpoint_name)
    photos = brute.load_valid_photos(folder)
    return {
        n: brute.run_network(weights, brute.model_input(p.image))
        for n, p in photos.items()
    }


@pytest.fixture(scope="module")
def expected(odd):
    return run_forward_passes(odd)


def test_scores_match_reference(spark, odd, expected):
    rows = collect_by_key(networks.score_images(spark, odd), "photo_id")
    assert rows.keys() == expected.keys()
    for photo_id, (_, _, logits) in expected.items():
        assert_allclose(rows[photo_id].logits, logits, atol=1e-10)
        assert rows[photo_id].ans == logits.argmax()
        assert rows[photo_id].confidence == pytest.approx(
            brute.softmax(logits[None]).max()
        )


def test_features_and_endpoints_match_reference(spark, odd, expected):
    features = collect_by_key(networks.extract_features(spark, odd), "photo_id")
    endpoints = collect_by_key(
        networks.extract_endpoints(spark, odd), "photo_id", "endpoint"
    )
    assert len(endpoints) == 2 * len(features) == 2 * len(expected)
    for photo_id, (*feature_maps, _) in expected.items():
        assert_allclose(
            features[photo_id].features, feature_maps[1].mean(axis=(1, 2)), atol=1e-5
        )
        for level, feature_map in enumerate(feature_maps, start=1):
            row = endpoints[photo_id, f"reduction_{level}"]
            assert_allclose(
                np.reshape(row.feature_map, row.shape), feature_map, atol=1e-5
            )


def test_evaluates_all_checkpoints_across_multiple_passes(spark, odd, monkeypatch):
    monkeypatch.setattr(predict, "CHECKPOINTS_PER_PASS", 2)
    photos = brute.load_valid_photos(odd).values()
    val_photos = [
        photo
        for photo in photos
        if photo.phase == "valid" and photo.class_label in range(18)
    ]
    labels = np.array([photo.class_label for photo in val_photos])
    rows = networks.evaluate_checkpoints(spark, odd).collect()
    assert len(rows) == len(read_records(odd, "model_checkpoints"))
    for name, *metrics in rows:
        outputs = run_forward_passes(odd, name)
        logits = np.array([outputs[photo.photo_id][2] for photo in val_photos])
        predictions = logits.argmax(axis=1)
        loss = brute.loss("F1_loss", logits, labels)
        expected_metrics = [
            len(val_photos),
            loss,
            np.mean(predictions == labels),
            brute.macro_f1(predictions, labels),
        ]
        assert metrics == pytest.approx(expected_metrics)


def test_duplicate_checkpoints_have_identical_metrics(spark, odd):
    rows = {
        name: metrics
        for name, *metrics in networks.evaluate_checkpoints(spark, odd).collect()
    }
    assert rows["model_best"] == rows["checkpoint-epoch4"] != rows["checkpoint-epoch2"]


def test_batching_changes_batch_f1_but_not_overall_f1(spark, large):
    logs = networks.evaluate_model(spark, large).collect()
    best = networks.evaluate_checkpoints(spark, large).where(
        "checkpoint_name = 'model_best'"
    )
    assert len({log.batch_f1 for log in logs}) == 5
    assert [log.whole_f1 for log in logs] == pytest.approx(
        [best.first().val_f1_score] * 5
    )


def test_checkpoint_metrics_are_null_without_photos(spark, empty):
    rows = networks.evaluate_checkpoints(spark, empty).drop("checkpoint_name").collect()
    assert rows == [(0, None, None, None)] * 3
