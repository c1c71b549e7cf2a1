"""Test that queries without reference SQL return columns but no rows for empty input."""

import pytest

from photomill.plans import (
    batches,
    datasets,
    heads,
    images,
    losses,
    metrics,
    networks,
    streams,
    updates,
)

QUERIES = [
    batches.collate_batches,
    batches.cutmix_batches,
    batches.cutmix_samples,
    datasets.preview_augmentations,
    datasets.write_augmented,
    heads.fit_attribute_heads,
    heads.fit_head_cross_entropy,
    heads.fit_head_epochs,
    heads.fit_head_mse,
    heads.fit_head_soft_f1,
    heads.resume_training,
    heads.sweep_head_settings,
    images.augment_with_presets,
    images.crop_images,
    losses.approx_loss_quantiles,
    metrics.approx_missed_samples,
    networks.evaluate_model,
    networks.extract_features,
    networks.finetune_network,
    networks.score_images,
    networks.select_backbone,
    networks.train_with_cutmix,
    streams.stream_score_images,
    updates.train_fixed_steps,
    updates.train_minibatches,
    updates.train_on_soft_labels,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(spark, empty, query):
    result = query(spark, empty)
    assert result.columns and result.collect() == []
