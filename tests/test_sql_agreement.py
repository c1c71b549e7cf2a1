"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from photomill.plans import (
    batches,
    catalog,
    datasets,
    files,
    losses,
    metrics,
    runs,
    scores,
    streams,
)
from tests.support.tables import assert_matches_sql

SQL_BY_QUERY = {
    catalog.label_image_files: catalog.IMAGE_LABELS_SQL,
    catalog.parse_profile_keys: catalog.PROFILE_KEYS_SQL,
    catalog.profile_demographics: catalog.DEMOGRAPHICS_SQL,
    catalog.files_of_profiles: catalog.PROFILE_FILES_SQL,
    catalog.expected_files: catalog.EXPECTED_FILES_SQL,
    catalog.resolve_stem_files: catalog.STEM_FILES_SQL,
    files.checksum_listed_files: files.FILE_CHECKSUMS_SQL,
    datasets.stratified_group_split: datasets.PERSON_SPLIT_SQL,
    datasets.holdout_split: datasets.HOLDOUT_SQL,
    datasets.plan_five_variants: datasets.VARIANT_PLAN_SQL,
    datasets.class_distribution: datasets.CLASS_DISTRIBUTION_SQL,
    datasets.assemble_training_set: datasets.TRAINING_SAMPLES_SQL,
    datasets.split_class_balance: datasets.CLASS_BALANCE_SQL,
    batches.epoch_shuffle: batches.EPOCH_ORDER_SQL,
    batches.cycle_batches: batches.CYCLED_STEPS_SQL,
    batches.dataset_sizes: batches.DATASET_SIZES_SQL,
    batches.assign_batches: batches.MANIFEST_BATCHES_SQL,
    batches.cutmix_plan: batches.CUTMIX_PLAN_SQL,
    batches.pair_across_dataset: batches.DATASET_PARTNERS_SQL,
    scores.softmax_scores: scores.SOFTMAX_SQL,
    scores.top_k_classes: scores.TOP_CLASSES_SQL,
    scores.blend_labels: scores.SOFT_LABELS_SQL,
    scores.write_prediction_audit: scores.PREDICTION_AUDIT_SQL,
    scores.attach_predictions: scores.MANIFEST_PREDICTIONS_SQL,
    scores.ensemble_predictions: scores.ENSEMBLE_SQL,
    metrics.top_k_accuracy: metrics.TOP_K_ACCURACY_SQL,
    metrics.macro_f1: metrics.MACRO_F1_SQL,
    metrics.class_report: metrics.CLASS_REPORT_SQL,
    metrics.confusion_matrix: metrics.CONFUSION_SQL,
    metrics.attribute_accuracy: metrics.ATTRIBUTE_ACCURACY_SQL,
    metrics.mixed_accuracy: metrics.MIXED_ACCURACY_SQL,
    metrics.batch_mean_metrics: metrics.BATCH_MEANS_SQL,
    metrics.custom_metric: metrics.MEDIAN_MARGIN_SQL,
    losses.cross_entropy: losses.CROSS_ENTROPY_SQL,
    losses.soft_cross_entropy: losses.SOFT_CROSS_ENTROPY_SQL,
    losses.soft_f1_loss: losses.SOFT_F1_LOSS_SQL,
    losses.mean_squared_error: losses.SQUARED_ERROR_SQL,
    losses.mixed_loss: losses.MIXED_LOSS_SQL,
    runs.write_history: runs.EPOCH_AVERAGES_SQL,
    runs.running_metric_mean: runs.RUNNING_AVERAGES_SQL,
    runs.merge_epoch_logs: runs.EPOCH_LOG_SQL,
    runs.running_best: runs.RUNNING_BEST_SQL,
    runs.monitor_problems: runs.MONITOR_PROBLEMS_SQL,
    runs.early_stop_epoch: runs.EARLY_STOPS_SQL,
    runs.select_checkpoints: runs.SAVED_CHECKPOINTS_SQL,
    runs.compare_runs: runs.RUN_RANKS_SQL,
    runs.resume_lineage: runs.LINEAGE_SQL,
    streams.stream_class_counts: streams.DAILY_CLASS_COUNTS_SQL,
    streams.stream_submission_upsert: scores.LATEST_PREDICTIONS_SQL,
    streams.stream_epoch_metrics: streams.EPOCH_QUALITY_SQL,
    streams.stream_early_stop: streams.RUN_STATUS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("data", ["given", "odd", "empty"])
def test_query_matches_reference_sql(spark, request, query, data):
    folder = request.getfixturevalue(data)
    assert_matches_sql(query(spark, folder), SQL_BY_QUERY[query], folder)
