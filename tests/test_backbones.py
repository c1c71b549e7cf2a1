"""Tests for models whose inputs are much larger than the stored photos."""

import numpy as np
from pyspark.sql import functions as F

from photomill.operators.images import InputFormat
from photomill.session import repartition_by_row_count


def test_repartition_by_row_count_rebalances_skewed_partitions(spark):
    balanced_df = spark.range(0, 6400, 1, 64)
    skewed_df = balanced_df.where("id < 100")
    sizes = (
        repartition_by_row_count(skewed_df, 10)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        max(size for _, size in sizes) <= 10 and sum(size for _, size in sizes) == 100
    )
    assert repartition_by_row_count(balanced_df, 100) is balanced_df
    assert repartition_by_row_count(balanced_df.where("id < 0"), 10).count() == 0
