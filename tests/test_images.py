"""Test image transforms against pixel-by-pixel reference implementations."""

from fractions import Fraction

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.errors import PySparkException

from photomill.functions.draws import KeyedRandom
from photomill.kernels import pixels
from photomill.operators import augmentation, images, steps
from photomill.plans import images as plans
from photomill.sources.tables import read_table
from tests.support import brute_force as brute
from tests.support.brute_force import row_to_image, load_valid_photos
from tests.support.odd_rows import random_image
from tests.support.tables import collect_by_key, read_records

# Pixels are rounded to bytes, so they can differ from the exact value by up to 0.5.
ROUNDING_TOLERANCE = 0.5 + 1e-6


def pair_with_source_images(query, spark, folder):
    """Pair each result row with its source image, asserting exactly one row per valid photo."""
    rows = collect_by_key(query(spark, folder), "photo_id")
    photos = load_valid_photos(folder)
    assert rows.keys() == photos.keys()
    return [(rows[photo_id], photo.image) for photo_id, photo in photos.items()]


def scaled_window_size(image, height, width):
    return max(1, len(image) * height // 512), max(1, len(image[0]) * width // 384)


def test_invalid_photos_are_complement_of_valid_photos(spark, tables):
    invalid = collect_by_key(plans.unusable_photos(spark, tables), "photo_id")
    all_ids = {row.photo_id for row in read_records(tables, "photo_arrays")}
    assert invalid.keys() == all_ids - load_valid_photos(tables).keys()
    assert {row.reason for row in invalid.values()} <= {
        "bad_channels",
        "bad_size",
        "bad_pixels",
    }


def test_decoded_images_are_converted_to_rgb(spark, tables):
    rows = collect_by_key(plans.images_to_rgb(spark, tables), "photo_id")
    photos = load_valid_photos(tables, channels=(1, 3, 4))
    assert rows.keys() == photos.keys()
    for photo_id, photo in photos.items():
        is_greyscale = photo.channels == 1
        expected = (
            np.dstack([photo.image] * 3)
            if is_greyscale
            else photo.image[..., :3][..., ::-1]
        )
        assert_array_equal(row_to_image(rows[photo_id]), expected)


def test_crop_drops_the_top_strip(spark, tables):
    for row, source in pair_with_source_images(plans.crop_images, spark, tables):
        assert_array_equal(row_to_image(row), brute.crop_top(source))


def test_crop_box_is_configurable_and_must_be_in_bounds(spark, odd):
    photos = plans.read_valid_photos(spark, odd)
    crop_step = steps.crop(2, Fraction(1, 4), 20, 30)
    cropped = collect_by_key(
        images.transform_images(photos.where("height = 32"), [crop_step]), "photo_id"
    )
    for photo_id, row in cropped.items():
        assert_array_equal(
            row_to_image(row), load_valid_photos(odd)[photo_id].image[8:30, 2:20]
        )
    with pytest.raises(PySparkException, match="does not fit"):
        images.transform_images(photos, [crop_step]).collect()


def test_center_crop(spark, tables):
    for row, source in pair_with_source_images(plans.center_crop_images, spark, tables):
        height, width = scaled_window_size(source, 300, 160)
        top = (source.shape[0] - height) // 2
        left = (source.shape[1] - width) // 2
        assert (row.window_height, row.window_width) == (height, width)
        window = source[top : top + height, left : left + width]
        assert_array_equal(row_to_image(row), window if row.applied else source)


def test_random_crop(spark, tables):
    for row, source in pair_with_source_images(plans.random_crop_images, spark, tables):
        height, width = scaled_window_size(source, 350, 200)
        assert (row.window_height, row.window_width) == (height, width)
        if row.applied:
            assert (row.height, row.width) == (height, width)
            source = source[
                row.y_min : row.y_min + height, row.x_min : row.x_min + width
            ]
        else:
            assert (row.x_min, row.y_min) == (None, None)
        assert_array_equal(row_to_image(row), source)


def test_resize(spark, odd):
    rows = collect_by_key(plans.resize_images(spark, odd), "photo_id", "height")
    photos = load_valid_photos(odd)
    assert len(rows) == 2 * len(photos)
    for photo_id, photo in photos.items():
        for size in ((14, 14), (8, 6)):
            expected = brute.resize(photo.image, *size)
            assert_allclose(
                row_to_image(rows[photo_id, size[0]]), expected, atol=ROUNDING_TOLERANCE
            )


def test_flips(spark, tables):
    rows = collect_by_key(plans.flip_images(spark, tables), "photo_id", "direction")
    assert len(rows) == 2 * len(load_valid_photos(tables))
    for photo_id, photo in load_valid_photos(tables).items():
        assert_array_equal(
            row_to_image(rows[photo_id, "horizontal"]), np.fliplr(photo.image)
        )
        assert_array_equal(
            row_to_image(rows[photo_id, "vertical"]), np.flipud(photo.image)
        )


def test_median_blur(spark, odd):
    pairs = pair_with_source_images(plans.median_blur_images, spark, odd)
    assert {row.window_side for row, _ in pairs} == {3, 5}
    for row, source in pairs:
        assert_array_equal(
            row_to_image(row), brute.median_blur(source, row.window_side)
        )


def test_cutout(spark, tables):
    for row, source in pair_with_source_images(plans.cutout_images, spark, tables):
        assert len(row.hole_x) == len(row.hole_y) == 8 * row.applied
        assert all(0 <= x <= max(0, row.width - 8) for x in row.hole_x)
        assert all(0 <= y <= max(0, row.height - 8) for y in row.hole_y)
        assert_array_equal(
            row_to_image(row), brute.cutout(source, row.hole_x, row.hole_y)
        )


@pytest.mark.parametrize(
    ("query", "warp", "drawn"),
    [
        (plans.rotate_images, brute.rotate, ["angle"]),
        (plans.lens_distort_images, brute.lens_distort, ["strength"]),
        (plans.grid_distort_images, brute.grid_distort, ["x_steps", "y_steps"]),
        (plans.perspective_images, brute.perspective, ["corners"]),
    ],
)
def test_warps_match_reference_for_sampled_params(spark, odd, query, warp, drawn):
    for row, source in pair_with_source_images(query, spark, odd):
        params = [getattr(row, name) for name in drawn]
        if getattr(row, "applied", True):
            assert_allclose(
                row_to_image(row), warp(source, *params), atol=ROUNDING_TOLERANCE
            )
        else:
            assert all(value in (None, []) for value in params)
            assert_array_equal(row_to_image(row), source)


@pytest.mark.parametrize(
    ("query", "share", "value", "low", "high"),
    [
        (plans.rotate_images, 1.0, "angle", -30, 30),
        (plans.equalize_images, 0.3, "clip_limit", 5, 15),
        (plans.lens_distort_images, 0.3, "strength", -0.65, 0.65),
        (plans.grid_distort_images, 0.5, "get(y_steps, 4)", 0.7, 1.3),
        (plans.random_crop_images, 0.5, "if(applied, x_min % 13, NULL)", 0, 12),
        (plans.median_blur_images, 1.0, "window_side", 3, 5),
    ],
)
def test_params_are_sampled_with_expected_probability_and_range(
    spark, large, query, share, value, low, high
):
    values = np.array(
        query(spark, large).selectExpr(value).toArrow()[0].to_pylist(), float
    )
    sampled = values[~np.isnan(values)]
    span = high - low
    assert len(sampled) / len(values) == pytest.approx(share, abs=0.03)
    assert (
        low <= sampled.min() < low + span / 50
        and high - span / 50 < sampled.max() <= high
    )
    assert sampled.mean() == pytest.approx((low + high) / 2, abs=span / 25)


def test_perspective_shifts_corners_inwards_by_half_normal_offsets(spark, large):
    rows = (
        plans.perspective_images(spark, large)
        .where("applied")
        .select("corners")
        .collect()
    )
    inward_signs = [1, 1, -1, 1, -1, -1, 1, -1]
    shifts = (
        np.array([row.corners for row in rows]) - steps.UNIT_SQUARE
    ) * inward_signs
    assert 0 <= shifts.min() and shifts.max() <= 0.32 + 1e-12
    assert_allclose(shifts.mean(axis=0), 0.075 * np.sqrt(2 / np.pi), atol=0.005)


def test_equalize_changes_photos_only_when_applied(spark, tables):
    pairs = pair_with_source_images(plans.equalize_images, spark, tables)
    assert any(
        row.applied and (row_to_image(row) != source).any() for row, source in pairs
    )
    for row, source in pairs:
        assert row_to_image(row).shape == source.shape
        assert row.applied or (row_to_image(row) == source).all()


def test_equalize_increases_contrast_with_clip_limit_and_preserves_greyscale():
    low_contrast = (110 + random_image(0, 96, 64, 1) // 16).repeat(3, axis=2)
    mild, strong = pixels.equalize(
        np.stack([low_contrast, low_contrast]), np.array([2.0, 10.0]), tiles=8
    )
    assert 2 * low_contrast.std() < mild.std() < strong.std() / 2
    assert np.ptp(strong, axis=2).max() <= 1


def test_equalize_with_one_tile_and_no_clipping_flattens_lightness_histogram():
    grey = (60 + random_image(1, 64, 64, 1) // 4).repeat(3, axis=2)
    intensity = pixels.equalize(grey[None], np.array([256.0]), tiles=1)[0, ..., 0] / 255
    lightness = 116 * np.cbrt(((intensity + 0.055) / 1.055) ** 2.4) - 16
    assert_allclose(np.quantile(lightness, [0.25, 0.5, 0.75]), [25, 50, 75], atol=3)


def test_custom_function_runs_between_built_in_steps(spark, tables):
    for row, source in pair_with_source_images(plans.custom_transform, spark, tables):
        assert_array_equal(
            row_to_image(row), np.fliplr(255 - brute.crop_top(source)[::2, ::2])
        )


def test_steps_after_custom_function_use_updated_image_size(spark, odd):
    def stretch(image):
        return image.repeat(2 + image[0, 0, 0] % 2, axis=0)

    pipeline = [steps.custom(stretch), steps.crop()]
    rows = collect_by_key(
        images.transform_images(plans.read_valid_photos(spark, odd), pipeline),
        "photo_id",
    )
    for photo_id, photo in load_valid_photos(odd).items():
        assert_array_equal(
            row_to_image(rows[photo_id]), brute.crop_top(stretch(photo.image))
        )


def test_custom_function_can_modify_image_in_place(spark, odd):
    def clear(image):
        image[:] = 0
        return image

    rows = images.transform_images(
        plans.read_valid_photos(spark, odd), [steps.custom(clear)]
    ).collect()
    assert rows and not any(any(row.pixels) for row in rows)


def test_custom_function_must_return_rgb_image(spark, odd):
    with pytest.raises(PySparkException, match="not an RGB image"):
        images.transform_images(
            plans.read_valid_photos(spark, odd), [steps.custom(np.ravel)]
        ).collect()


def test_invalid_photos_pass_through_with_null_tensors(spark, odd):
    photos = read_table(spark, odd, "photo_arrays")
    rows = collect_by_key(images.model_inputs(photos), "photo_id")
    assert len(rows) == photos.count()
    assert {key for key, row in rows.items() if row.tensor} == load_valid_photos(
        odd
    ).keys()


def test_tensors_are_channel_first_and_unscaled(spark, tables):
    for row, source in pair_with_source_images(plans.images_to_tensors, spark, tables):
        assert_array_equal(np.reshape(row.tensor, row.shape), source.transpose(2, 0, 1))


def test_model_inputs(spark, odd):
    for row, source in pair_with_source_images(plans.prepare_model_inputs, spark, odd):
        label = load_valid_photos(odd)[row.photo_id].class_label
        assert row.class_label == (label if label in range(18) else -1)
        assert_allclose(row.tensor, brute.model_input(source).ravel(), atol=1e-4)


def replay_augmentations(source, applied_steps, params):
    """Compute the expected model input from the applied steps and their sampled parameters."""
    image, params = brute.crop_top(source), list(params)

    def pop_params(count):
        return [params.pop(0) for _ in range(count)]

    for step in applied_steps:
        if step.endswith("crop"):
            full_size = (350, 200) if step == "random_crop" else (300, 160)
            height, width = scaled_window_size(source, *full_size)
            centre_offset = (image.shape[1] - width) // 2, (
                image.shape[0] - height
            ) // 2
            left, top = (
                map(int, pop_params(2)) if step == "random_crop" else centre_offset
            )
            image = image[top : top + height, left : left + width]
        elif step == "equalize":
            image = pixels.equalize(image[None], np.array(pop_params(1)), tiles=8)[0]
        elif step == "lens_distort":
            image = brute.lens_distort(image, *pop_params(1))
        else:
            lengths = {"cutout": (8, 8), "grid_distort": (5, 5), "perspective": (8,)}[
                step
            ]
            image = getattr(brute, step)(image, *map(pop_params, lengths))
    assert not params
    return brute.resize(image, 14, 14).transpose(2, 0, 1).ravel()


def test_presets_match_replay_of_recorded_steps_and_params(spark, odd):
    rows = collect_by_key(plans.augment_with_presets(spark, odd), "photo_id", "preset")
    photos = load_valid_photos(odd)
    assert len(rows) == 6 * len(photos)
    for (photo_id, preset), row in rows.items():
        names = [step.name for step in augmentation.PRESETS[preset]]
        assert row.applied == [name for name in names if name in row.applied]
        expected = replay_augmentations(photos[photo_id].image, row.applied, row.draws)
        assert_allclose(
            row.tensor, expected, atol=1e-4 + ROUNDING_TOLERANCE * len(row.applied)
        )


def test_preset_steps_are_applied_independently(spark, large):
    df = plans.augment_with_presets(spark, large).select(
        "photo_id", "preset", "applied"
    )
    rows = collect_by_key(df, "photo_id", "preset")
    preset_steps = [
        (name, step)
        for name, pipeline in augmentation.PRESETS.items()
        for step in pipeline
    ]
    ids = sorted({photo_id for photo_id, _ in rows})
    applied = np.array(
        [
            [step.name in rows[n, name].applied for n in ids]
            for name, step in preset_steps
        ]
    )
    assert_allclose(
        applied.mean(axis=1), [step.probability for _, step in preset_steps], atol=0.03
    )
    assert_allclose(np.corrcoef(applied), np.eye(len(preset_steps)), atol=0.07)


def test_augmentation_varies_by_epoch_but_not_by_partitioning(spark, odd):
    photos = plans.read_valid_photos(spark, odd)

    def collect_augmented(df, epoch):
        return collect_by_key(
            augmentation.augment(df, ["gd_perspect"], epoch=epoch), "photo_id"
        )

    assert (
        collect_augmented(photos, 1)
        == collect_augmented(photos.repartition(5), 1)
        != collect_augmented(photos, 2)
    )


def test_normal_preset_returns_unaugmented_model_input(spark, odd):
    for row, source in pair_with_source_images(
        lambda *args: augmentation.augment(plans.read_valid_photos(*args), ["normal"]),
        spark,
        odd,
    ):
        assert row.applied == row.draws == []
        assert_allclose(row.tensor, brute.model_input(source).ravel(), atol=1e-4)


def test_custom_augmentation_pipeline(spark, odd):
    for row, source in pair_with_source_images(
        plans.augment_any_orientation, spark, odd
    ):
        left, top, angle, *corners = row.draws
        image = brute.resize(source, 16, 16)
        image = image[int(top) : int(top) + 15, int(left) : int(left) + 15]
        image = np.fliplr(image) if "flip_horizontal" in row.applied else image
        image = np.flipud(image) if "flip_vertical" in row.applied else image
        image = brute.rotate(image, angle)
        image = brute.perspective(image, corners) if corners else image
        assert_allclose(
            row.tensor,
            image.transpose(2, 0, 1).ravel() / 255,
            atol=3 * ROUNDING_TOLERANCE / 255,
        )


def test_rejects_unknown_preset_and_missing_rng(spark, odd):
    photos = plans.read_valid_photos(spark, odd)
    with pytest.raises(ValueError, match="unknown preset"):
        augmentation.augment(photos, ["sepia"])
    with pytest.raises(ValueError, match="needs a draw"):
        images.transform_images(photos, [steps.rotate()])


def test_zero_strength_warps_leave_images_unchanged(spark, odd):
    pipeline = [
        steps.rotate(0, 0),
        steps.lens_distort(0, probability=1),
        steps.grid_distort(limit=0, probability=1),
        steps.perspective((0, 0), probability=1),
    ]
    result = images.transform_images(
        plans.read_valid_photos(spark, odd), pipeline, KeyedRandom("test", "photo_id")
    )
    for photo_id, row in collect_by_key(result, "photo_id").items():
        assert row.pixels == load_valid_photos(odd)[photo_id].pixels
