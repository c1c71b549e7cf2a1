"""Test CutMix against a reference that pastes the returned bounding box directly."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from photomill.functions.draws import KeyedRandom
from photomill.operators import cutmix
from photomill.operators.cutmix import CutMixConfig
from photomill.operators.images import InputFormat
from photomill.plans import batches
from tests.support import brute_force as brute
from tests.support.tables import collect_by_key

WIDE_FORMAT = InputFormat(height=6, width=20)


def load_train_photos(folder):
    photos = brute.load_valid_photos(folder).items()
    return {
        n: p for n, p in photos if p.phase == "train" and p.class_label in range(18)
    }


def assert_cutmix_tensor(row, photos):
    half_side, (x, y) = int(14 * np.sqrt(1 - row.drawn_lam)) // 2, row.centre
    x1, y1, x2, y2 = row.box
    assert (
        row.box
        == np.clip(
            [x - half_side, y - half_side, x + half_side, y + half_side], 0, 14
        ).tolist()
    )
    assert row.lam == pytest.approx(1 - (x2 - x1) * (y2 - y1) / 196)
    expected, partner = (
        brute.model_input(photos[n].image) for n in (row.photo_id, row.partner_id)
    )
    expected[:, y1:y2, x1:x2] = partner[:, y1:y2, x1:x2]
    assert_allclose(row.tensor, expected.ravel(), atol=1e-4)


def make_solid_colour_photos(spark, count):
    """Create 1x1 photos whose channel values equal their class label."""
    return spark.range(count).selectExpr(
        "id AS photo_id",
        "int(id % 18) AS class_label",
        "1 AS height",
        "1 AS width",
        "unhex(repeat(lpad(hex(id % 18), 2, '0'), 3)) AS pixels",
    )


def test_batch_cutmix_copies_patch_from_unmixed_partner(spark, odd):
    rows = collect_by_key(batches.cutmix_batches(spark, odd), "photo_id")
    photos = load_train_photos(odd)
    assert rows.keys() == photos.keys()
    for row in rows.values():
        assert (
            row.mix_label == photos[row.partner_id].class_label
            and 0.3 <= row.drawn_lam <= 0.4
        )
        assert_cutmix_tensor(row, photos)


def test_each_batch_permutes_partners_and_shares_one_box(spark, large):
    rows = collect_by_key(
        batches.cutmix_batches(spark, large).drop("tensor"), "photo_id"
    )
    ids = sorted(load_train_photos(large))
    centres = set()
    for start in range(0, len(ids), 256):
        batch = [rows[photo_id] for photo_id in ids[start : start + 256]]
        assert sorted(row.partner_id for row in batch) == ids[start : start + 256]
        assert sum(row.partner_id == row.photo_id for row in batch) < 8
        assert {(row.batch_no, *row.box) for row in batch} == {
            (start // 256, *batch[0].box)
        }
        centres.add(tuple(batch[0].centre))
    assert len(centres) > 5


def test_mix_batches_matches_plan_for_non_square_input(spark):
    samples = spark.range(200).selectExpr(
        "id", "id div 5 AS batch", "int(id % 18) AS class_label"
    )
    inputs = samples.withColumn("tensor", F.expr("array_repeat(float(id), 3 * 6 * 20)"))
    config = CutMixConfig(0.5, alpha=2, lam_range=(0, 1))
    mixed = collect_by_key(
        cutmix.mix_batches(inputs, ["batch"], "id", WIDE_FORMAT, config), "id"
    )
    planned = collect_by_key(
        cutmix.plan_batch_mixes(samples, ["batch"], "id", WIDE_FORMAT, config), "id"
    )
    assert 50 < sum(row.lam is None for row in mixed.values()) < 150
    for key, row in mixed.items():
        unmixed_fraction = np.mean(np.array(vars(row).pop("tensor")) == key)
        assert row == planned[key]
        assert unmixed_fraction == pytest.approx(
            1 if row.partner_id in (None, key) else row.lam
        )


def test_sample_cutmix_mixes_partner_patch_and_label(spark, odd):
    rows = collect_by_key(batches.cutmix_samples(spark, odd), "photo_id")
    photos = load_train_photos(odd)
    assert rows.keys() == photos.keys()
    for row in rows.values():
        one_hot, partner_one_hot = np.eye(18)[
            [row.class_label, photos[row.partner_id].class_label]
        ]
        assert_allclose(
            row.soft_label, row.lam * one_hot + (1 - row.lam) * partner_one_hot
        )
        assert_cutmix_tensor(row, photos)


def test_partners_are_sampled_with_replacement_from_all_keys(spark):
    pairs = cutmix.sample_partners(
        spark.range(0, 50_000, 10), "id", KeyedRandom("test", "id")
    ).toArrow()
    ids = pairs["id"].to_numpy()
    partners = pairs["partner_id"].to_numpy()
    assert len(ids) == 5000 and set(partners) <= set(ids)
    assert len(set(partners)) / 5000 == pytest.approx(1 - 1 / np.e, abs=0.02)
    assert abs(np.corrcoef(ids, partners)[0, 1]) < 0.05


def test_multiple_mixes_each_apply_with_configured_probability(spark):
    config = CutMixConfig(0.5, lam_range=(0, 0.5))
    photos = make_solid_colour_photos(spark, 900)
    rows = cutmix.mix_samples(
        photos, n_mixes=3, mixing=config, frame=WIDE_FORMAT
    ).collect()
    unmixed = [
        row for row in rows if row.soft_label[row.class_label] == pytest.approx(1)
    ]
    assert len(rows) == 900
    assert len(unmixed) / 900 == pytest.approx((0.5 + 0.5 / 18) ** 3, abs=0.04)
    assert max(np.count_nonzero(row.soft_label) for row in rows) == 4
    for row in rows:
        assert sum(row.soft_label) == pytest.approx(1)
        assert set(np.rint(row.tensor)) <= set(np.flatnonzero(row.soft_label))


def test_alpha_zero_disables_mixing(spark):
    for row in cutmix.mix_samples(
        make_solid_colour_photos(spark, 20), mixing=CutMixConfig(1, alpha=0)
    ).collect():
        assert (row.partner_id, row.lam, row.soft_label[row.class_label]) == (
            None,
            None,
            1,
        )
        assert_allclose(row.tensor, row.class_label)
