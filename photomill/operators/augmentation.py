"""Named augmentation presets and previews of individual augmentations."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from photomill.functions.draws import KeyedRandom
from photomill.operators import images, steps
from photomill.operators.images import MODEL_INPUT, ReplicationSpec, InputFormat
from photomill.operators.steps import Step

# Random steps for each preset. They run after any top crop and before the final resize.
PRESETS: dict[str, tuple[Step, ...]] = {
    "cutout": (steps.cutout(probability=0.5),),
    "clahe_od": (steps.equalize(probability=0.3), steps.lens_distort(probability=0.3)),
    "rc": (steps.random_crop(probability=0.5),),
    "clahe_cc": (steps.equalize(probability=0.5), steps.center_crop(probability=0.5)),
    "gd_perspect": (
        steps.grid_distort(probability=0.5),
        steps.perspective(probability=0.5),
    ),
    "normal": (),
}

PREVIEW_EFFECTS = {
    "flip": (steps.flip_horizontal(),),
    "blur": (steps.median_blur(),),
    "rotate": (steps.rotate(),),
}


def get_preset(name: str) -> tuple[Step, ...]:
    """Return the steps of the named preset."""
    if name not in PRESETS:
        raise ValueError(f"unknown preset {name!r}; choose from {list(PRESETS)}")
    return PRESETS[name]


def combine_recipes(
    recipes: Mapping[str, Sequence[Step]], column: str
) -> tuple[ReplicationSpec, list[Step]]:
    """Return a spec that replicates each photo per recipe, and the combined list of steps.

    ``column`` holds the recipe name. Each step applies only to its own recipe's rows, so any
    number of recipes can share a single scan.
    """
    conditional_steps = [
        step.where(F.col(column) == name) for name in recipes for step in recipes[name]
    ]
    return ReplicationSpec(column, list(recipes)), conditional_steps


def augment(
    photos: DataFrame,
    recipes: Sequence[str] | Mapping[str, Sequence[Step]],
    key: str = "photo_id",
    epoch: int = 1,
    seed: int = 0,
    input_format: InputFormat = MODEL_INPUT,
) -> DataFrame:
    """Build a model input for each photo and recipe, given preset names or custom steps.

    Returns the recipe name as ``preset``, the random steps that were ``applied``, their sampled
    parameters in order as ``draws``, and the ``tensor``. Random values differ for each ``epoch``.
    """
    if not isinstance(recipes, Mapping):
        recipes = {name: get_preset(name) for name in recipes}
    copies, conditional_steps = combine_recipes(recipes, "preset")
    pipeline = [*input_format.steps, *conditional_steps]
    rng = KeyedRandom(f"augment:{epoch}", "preset", key, seed=seed)
    inputs = images.model_inputs(photos, pipeline, rng, input_format, copies=copies)
    step_columns = [
        column
        for column, step in zip(images.get_step_column_names(pipeline), pipeline)
        if step.is_random
    ]
    applied_steps = F.array(*(f"{column}.step" for column in step_columns)).cast(
        "array<string>"
    )
    random_params = [
        param
        for column in step_columns
        for param in _extract_random_params(inputs, column)
    ]
    return inputs.select(
        *(column for column in photos.columns if column not in images.IMAGE_COLUMNS),
        "preset",
        F.array_compact(applied_steps).alias("applied"),
        F.flatten(
            F.array_compact(F.array(*random_params).cast("array<array<double>>"))
        ).alias("draws"),
        "tensor",
    )


def preview_augmentations(
    photos: DataFrame, key: str = "photo_id", seed: int = 0
) -> DataFrame:
    """Return flipped, blurred and rotated copies, with the window size or angle as ``amount``."""
    copies, pipeline = combine_recipes(PREVIEW_EFFECTS, "effect")
    previews = images.transform_images(
        photos, pipeline, KeyedRandom("preview", key, seed=seed), copies
    )
    amount = F.coalesce("rotate.angle", "median_blur.window_side")
    return previews.select(key, "effect", amount.alias("amount"), *images.IMAGE_COLUMNS)


def _extract_random_params(df: DataFrame, column: str) -> Iterator[Column]:
    """Yield each sampled parameter as an array of doubles, null where the step was skipped."""
    for field in df.schema[column].dataType:
        if field.name not in ("step", "geometry"):
            value = F.col(f"{column}.{field.name}")
            array_value = (
                value if isinstance(field.dataType, ArrayType) else F.array(value)
            )
            yield F.when(value.isNotNull(), array_value.cast("array<double>"))
