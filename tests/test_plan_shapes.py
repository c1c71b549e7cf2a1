"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest

from photomill.operators.images import model_inputs
from photomill.operators.joins import join_lookup_table
from photomill.plans import (
    batches,
    catalog,
    datasets,
    images,
    losses,
    metrics,
    networks,
    runs,
    scores,
)
from photomill.session import configured
from tests.support.session import get_explain_output

# The JVM does not JIT-compile methods over this many bytes, so they run about five times slower.
COMPILED_METHOD_LIMIT = 8000

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_python_stages(plan):
    return len(re.findall("InArrow|InPandas|Python", plan))


def shuffled_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_explain_output(df, "formatted")
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.mark.parametrize(
    "query",
    [
        images.custom_transform,
        images.flip_images,
        images.augment_any_orientation,
        networks.extract_endpoints,
        lambda spark, tables: model_inputs(images.read_valid_photos(spark, tables)),
    ],
)
def test_image_processing_uses_one_scan_and_one_python_stage(spark, odd, query):
    plan = get_explain_output(query(spark, odd))
    assert (
        plan.count("FileScan"),
        count_python_stages(plan),
        plan.count("Exchange"),
    ) == (1, 1, 0)


@pytest.mark.parametrize("query", [batches.collate_batches, batches.cutmix_batches])
def test_batching_shuffles_tensors_not_pixels_with_broadcast_disabled(
    spark, odd, query
):
    with configured(spark, NO_BROADCAST_CONF):
        batches_df = query(spark, odd)
        assert set.union(*shuffled_columns(batches_df)) & {"pixels", "tensor"} == {
            "tensor"
        }
        assert "collect_list" not in get_explain_output(batches_df)


def test_cutmix_sample_and_partner_inputs_are_computed_once(spark, odd):
    with configured(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_explain_output(batches.cutmix_samples(spark, odd)).count("MapInArrow")
            == 1
        )


@pytest.mark.parametrize(
    "query",
    [
        catalog.resolve_stem_files,
        datasets.class_distribution,
        datasets.split_class_balance,
    ],
)
def test_path_queries_read_no_content_and_use_only_equi_joins(spark, odd, query):
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_explain_output(query(spark, odd), "formatted")
    assert not re.search(
        "file_bytes|Cartesian|Broadcast", plan
    ) and not count_python_stages(plan)


@pytest.mark.parametrize(
    "query",
    [
        metrics.macro_f1,
        metrics.top_k_accuracy,
        losses.cross_entropy,
        scores.top_k_classes,
    ],
)
def test_logits_are_not_shuffled_when_only_scalars_are_needed(spark, odd, query):
    assert not any(
        "logits" in columns for columns in shuffled_columns(query(spark, odd))
    )


@pytest.mark.parametrize(
    "query",
    [
        losses.mixed_loss,
        losses.soft_cross_entropy,
        losses.soft_f1_loss,
        metrics.batch_mean_metrics,
        metrics.top_k_accuracy,
        scores.blend_labels,
        scores.ensemble_predictions,
        scores.softmax_scores,
        scores.top_k_classes,
    ],
)
def test_per_class_codegen_stays_under_jit_method_size_limit(spark, odd, query):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = query(spark, odd)
        sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_explain_output(result_df, "codegen")
        )
    assert 0 < max(map(int, sizes)) < COMPILED_METHOD_LIMIT and not count_python_stages(
        get_explain_output(result_df)
    )


@pytest.mark.parametrize(
    ("query", "row_key"),
    [
        (batches.epoch_shuffle, "sample_id"),
        (datasets.holdout_split, "file_path"),
        (datasets.stratified_group_split, "profile_path"),
        (runs.running_metric_mean, "update_id"),
        (runs.compare_runs, "level"),
    ],
)
def test_row_level_windows_are_partitioned_by_block(spark, odd, query, row_key):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specified", get_explain_output(query(spark, odd))
    )
    row_windows = [window for window in windows if f"{row_key}#" in window]
    assert row_windows and all("_block#" in window for window in row_windows)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    ids_df = spark.range(50_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    lookup_df = spark.range(100_000).selectExpr("id div 2 AS key").distinct()
    with configured(spark, NO_BROADCAST_CONF | skew_conf):
        result_df = (
            join_lookup_table(skewed_df, lookup_df, ["key"])
            .groupBy("key")
            .agg({"load": "max"})
        )
        assert len(result_df.collect()) == 16_667
        assert "skew=true" in get_explain_output(result_df)
