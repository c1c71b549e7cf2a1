"""Queries that transform the table of decoded photos. Each runs as a scan plus one Python stage."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from photomill.functions.draws import KeyedRandom
from photomill.functions.labels import label_or_unlabelled
from photomill.jobs.intake import process_photos
from photomill.operators import augmentation, images, steps
from photomill.operators.images import IMAGE_COLUMNS
from photomill.operators.steps import Length, Step
from photomill.session import new_scratch_path, repartition_small_scan
from photomill.sources.tables import read_table

# Input (height, width) of the two scoring models, scaled by 1/16 to match the photos.
SCORER_SIZES = ((14, 14), (8, 6))


def unusable_photos(spark: SparkSession, tables: str) -> DataFrame:
    """Return the invalid photos excluded by the other queries here, with the reason for each."""
    return images.filter_invalid_photos(read_table(spark, tables, "photo_arrays"))


def images_to_rgb(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the stored bytes, interpreted as greyscale or BGR decoder output, to RGB."""
    return images.to_rgb(
        read_table(spark, tables, "photo_arrays").drop("phase", "class_label")
    )


def crop_images(spark: SparkSession, tables: str) -> DataFrame:
    """Crop the area above the head from every photo."""
    photos = read_table(spark, tables, "photo_arrays").drop("phase", "class_label")
    crop = partial(images.transform_images, steps=[steps.crop()])
    return process_photos(photos, crop, new_scratch_path(spark, "crops"), "cropped")


def center_crop_images(spark: SparkSession, tables: str) -> DataFrame:
    """Crop each photo to a centred window around the face with probability 0.5."""
    photos = _with_window_size(read_valid_photos(spark, tables), steps.CENTER_WINDOW)
    return _apply_random_step(photos, steps.center_crop())


def random_crop_images(spark: SparkSession, tables: str) -> DataFrame:
    """Crop each photo to a window at a random offset with probability 0.5."""
    photos = _with_window_size(read_valid_photos(spark, tables), steps.RANDOM_WINDOW)
    return _apply_random_step(photos, steps.random_crop(), "x_min", "y_min")


def resize_images(spark: SparkSession, tables: str) -> DataFrame:
    """Resize every photo to the input size of each scoring model."""
    recipes = {
        f"{height}x{width}": [steps.resize(height, width)]
        for height, width in SCORER_SIZES
    }
    return _apply_recipes(read_valid_photos(spark, tables), recipes, "size").drop(
        "size"
    )


def flip_images(spark: SparkSession, tables: str) -> DataFrame:
    """Return a horizontally flipped and a vertically flipped copy of every photo."""
    recipes = {
        "horizontal": [steps.flip_horizontal()],
        "vertical": [steps.flip_vertical()],
    }
    return _apply_recipes(read_valid_photos(spark, tables), recipes, "direction")


def median_blur_images(spark: SparkSession, tables: str) -> DataFrame:
    """Blur every photo with a 3x3 or 5x5 median filter."""
    blurred = _apply_random_step(
        read_valid_photos(spark, tables), steps.median_blur(), "window_side"
    )
    return blurred.drop("applied")


def rotate_images(spark: SparkSession, tables: str) -> DataFrame:
    """Rotate every photo about its centre by up to 30 degrees in either direction."""
    rotated = _apply_random_step(
        read_valid_photos(spark, tables), steps.rotate(), "angle"
    )
    return rotated.drop("applied")


def cutout_images(spark: SparkSession, tables: str) -> DataFrame:
    """Black out eight small squares in each photo with probability 0.5."""
    return _apply_random_step(
        read_valid_photos(spark, tables), steps.cutout(), "hole_x", "hole_y"
    )


def equalize_images(spark: SparkSession, tables: str) -> DataFrame:
    """Apply adaptive histogram equalization to each photo with probability 0.3."""
    return _apply_random_step(
        read_valid_photos(spark, tables), steps.equalize(), "clip_limit"
    )


def lens_distort_images(spark: SparkSession, tables: str) -> DataFrame:
    """Apply barrel or pincushion distortion to each photo with probability 0.3."""
    return _apply_random_step(
        read_valid_photos(spark, tables), steps.lens_distort(), "strength"
    )


def grid_distort_images(spark: SparkSession, tables: str) -> DataFrame:
    """Apply a 5x5 grid distortion to each photo with probability 0.5."""
    return _apply_random_step(
        read_valid_photos(spark, tables), steps.grid_distort(), "x_steps", "y_steps"
    )


def perspective_images(spark: SparkSession, tables: str) -> DataFrame:
    """Apply a four-point perspective warp to each photo with probability 0.5."""
    return _apply_random_step(
        read_valid_photos(spark, tables), steps.perspective(), "corners"
    )


def halved_negative(image: np.ndarray) -> np.ndarray:
    """Downsample to every second row and column and invert the pixel values."""
    return 255 - image[::2, ::2]


def custom_transform(spark: SparkSession, tables: str) -> DataFrame:
    """Crop every photo, apply a user-defined transform and flip it horizontally."""
    photos = read_valid_photos(spark, tables)
    pipeline = [steps.crop(), steps.custom(halved_negative), steps.flip_horizontal()]
    return images.transform_images(photos, pipeline).select(photos.columns)


def images_to_tensors(spark: SparkSession, tables: str) -> DataFrame:
    """Convert every photo to a channel-first float tensor without resizing."""
    return images.to_tensors(read_valid_photos(spark, tables))


def prepare_model_inputs(spark: SparkSession, tables: str) -> DataFrame:
    """Preprocess every photo into a validation model input, with its label or -1 if unlabelled."""
    photos = read_table(spark, tables, "photo_arrays").drop("phase")
    photos = photos.withColumn("class_label", label_or_unlabelled(F.col("class_label")))
    return process_photos(
        photos, images.model_inputs, new_scratch_path(spark, "inputs"), "inputs"
    )


def augment_with_presets(spark: SparkSession, tables: str) -> DataFrame:
    """Build training inputs by applying each of the six augmentation presets to every photo."""
    return augmentation.augment(
        repartition_small_scan(read_valid_photos(spark, tables)),
        list(augmentation.PRESETS),
    )


def augment_any_orientation(spark: SparkSession, tables: str) -> DataFrame:
    """Build inputs scaled to [0, 1] for a model that must be invariant to face orientation.

    Uses a custom recipe: resize, slight random crop, horizontal and vertical flips, rotation by
    any angle and a perspective warp.
    """
    recipe = [
        steps.resize(16, 16),
        steps.random_crop((15, 15), probability=1.0),
        steps.flip_horizontal(probability=0.5),
        steps.flip_vertical(probability=0.5),
        steps.rotate(0, 360),
        steps.perspective(),
    ]
    input_format = images.InputFormat(15, 15, scale=1 / 255, crop_top=False)
    photos = read_valid_photos(spark, tables)
    return augmentation.augment(
        photos, {"any_orientation": recipe}, input_format=input_format
    )


def read_valid_photos(spark: SparkSession, tables: str) -> DataFrame:
    """Read the valid photos, selecting only ``photo_id`` and the image columns."""
    photos = images.filter_valid_photos(read_table(spark, tables, "photo_arrays"))
    return photos.select("photo_id", *IMAGE_COLUMNS)


def _apply_random_step(photos: DataFrame, step: Step, *param_names: str) -> DataFrame:
    """Apply one random step, adding an ``applied`` flag and the sampled values of ``param_names``."""
    transformed = images.transform_images(
        photos, [step], KeyedRandom("transform", "photo_id")
    )

    def get_param_column(name: str) -> Column:
        value = F.col(step.name)[name]
        data_type = transformed.schema[step.name].dataType[name].dataType
        return (
            F.coalesce(value, F.array()) if isinstance(data_type, ArrayType) else value
        ).alias(name)

    applied = F.isnotnull(step.name).alias("applied")
    passthrough_columns = photos.drop(*IMAGE_COLUMNS).columns
    return transformed.select(
        *passthrough_columns,
        applied,
        *map(get_param_column, param_names),
        *IMAGE_COLUMNS,
    )


def _apply_recipes(
    photos: DataFrame, recipes: dict[str, list[Step]], recipe_column: str
) -> DataFrame:
    copies, pipeline = augmentation.combine_recipes(recipes, recipe_column)
    transformed = images.transform_images(photos, pipeline, copies=copies)
    return transformed.select("photo_id", recipe_column, *IMAGE_COLUMNS)


def _with_window_size(photos: DataFrame, window: tuple[Length, Length]) -> DataFrame:
    height, width = steps.compute_window_size(window, F.col("height"), F.col("width"))
    return photos.withColumns({"window_height": height, "window_width": width})
