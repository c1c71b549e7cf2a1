"""Tests for intermediate result storage and repartitioning of small scans."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from photomill.session import (
    checkpoint_to_shared_folder,
    new_scratch_path,
    get_shared_folder,
    repartition_small_scan,
    stored,
)


def make_fake_session(master, configured_dir=None, current_dir=None):
    """Build a mock SparkSession, since these tests cannot connect to a real cluster."""
    context = Mock(master=master, **{"getCheckpointDir.return_value": current_dir})
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))


def test_configured_checkpoint_dir_is_set_unless_already_in_use():
    mismatched_session = make_fake_session(
        "yarn", "hdfs:///shared/", "hdfs://nn/other/1234"
    )
    matching_session = make_fake_session(
        "yarn", "hdfs:///shared/", "hdfs://nn/shared/1234"
    )
    get_shared_folder(mismatched_session)
    get_shared_folder(matching_session)
    mismatched_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared/"
    )
    matching_session.sparkContext.setCheckpointDir.assert_not_called()


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    session = make_fake_session("local[2]")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_intermediate_results_are_written_to_shared_folder(spark):
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")
    stored_df = stored(spark.range(5))
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in stored_df.inputFiles())
    assert stored_df.count() == checkpoint_to_shared_folder(stored_df).count() == 5


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=parallelism)
    assert repartition_small_scan(df) is df
    assert repartition_small_scan(df.coalesce(1)).rdd.getNumPartitions() == parallelism
