"""Tests comparing block-wise ranking, splits and batching with sort-based references."""

from itertools import batched

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import Window
from pyspark.sql import functions as F

from photomill.operators import ranking
from photomill.plans import batches
from tests.support import brute_force as brute
from tests.support.tables import collect_by_key


def test_search_sorted_counts_bounds_at_or_below_value(spark):
    bounds_expr = "slice(sequence(0, 60, 2), 1, id div 20) AS bounds"
    cases_df = spark.range(400).selectExpr(bounds_expr, "id % 40 - 1 AS v")
    position = ranking.search_sorted(F.col("bounds"), F.col("v"))
    assert cases_df.where(
        position != F.expr("size(filter(bounds, b -> b <= v))")
    ).isEmpty()


def test_rank_descending_matches_window_rank_on_skewed_data(spark):
    value_expr = "if(id % 3 = 0, 0.5D, sin(id % 700)) AS v"
    df = spark.range(3000).selectExpr("id % 2 AS part", value_expr)
    ranks_df = ranking.rank_descending(
        df, ["part"], "v", ranking.assign_range_block(df, "v"), "rank"
    )
    rank_window = Window.partitionBy("part").orderBy(F.desc("v"))
    expected_df = df.withColumn("rank", F.rank().over(rank_window))
    assert sorted(ranks_df.collect()) == sorted(set(expected_df.collect()))


def test_collated_batches_contain_every_photo_in_order(spark, odd):
    photos = [photo for _, photo in sorted(brute.load_valid_photos(odd).items())]
    rows = collect_by_key(batches.collate_batches(spark, odd), "phase")
    assert rows.keys() == {photo.phase for photo in photos}
    for phase, row in rows.items():
        phase_photos = [photo for photo in photos if photo.phase == phase]
        assert (row.batch_no, row.n_photos) == (0, len(phase_photos))
        assert row.photo_ids == [photo.photo_id for photo in phase_photos]
        labels = [photo.class_label for photo in phase_photos]
        assert row.class_labels == [
            label if label in range(18) else -1 for label in labels
        ]
        inputs = [brute.model_input(photo.image) for photo in phase_photos]
        assert_allclose(row.tensor, np.ravel(inputs), atol=1e-4)


def test_collation_builds_full_batches_and_keeps_last_partial_batch(spark, large):
    photos = sorted(brute.load_valid_photos(large).items())
    rows = collect_by_key(
        batches.collate_batches(spark, large).drop("tensor"), "phase", "batch_no"
    )
    expected = {}
    for phase in ("train", "valid"):
        ids = [photo_id for photo_id, photo in photos if photo.phase == phase]
        expected |= {
            (phase, batch_no): list(batch_ids)
            for batch_no, batch_ids in enumerate(batched(ids, 256))
        }
    assert {key: row.photo_ids for key, row in rows.items()} == expected
