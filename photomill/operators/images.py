"""Operators on tables of decoded photos: ``height``, ``width`` and row-major RGB ``pixels``.

Catalyst cannot fuse Python stages or push operations through them, so :func:`map_images` takes a
list of steps, computes their conditions and arguments as columns, and runs one Python stage.
Filter and project before calling it. None of these operators trigger a shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from photomill.functions.draws import KeyedRandom
from photomill.functions.labels import is_valid_label
from photomill.kernels.arrow import to_binary_array, to_list_array, to_shape_array
from photomill.kernels.pixels import resize
from photomill.kernels.stacks import (
    MAX_STACK_PIXELS,
    KernelCall,
    forward_fill_pixels,
    iter_transformed_stacks,
)
from photomill.operators.steps import StepInputSize, Step, crop

IMAGE_COLUMNS = ("height", "width", "pixels")
IMAGE_SCHEMA = "height int, width int, pixels binary"

_COPY_INDEX_COLUMN = "_copy_no"

# Preprocessing applied to every photo during validation and scoring.
DEFAULT_STEPS = (crop(),)

# Converts a stack of images to result columns, yielding one set for each output row per image.
OutputFn = Callable[[np.ndarray], Iterable[Sequence[pa.Array]]]


@dataclass(frozen=True)
class InputFormat:
    """Model input format: a channel-first tensor of this size, with values 0..255 times ``scale``.

    If ``crop_top`` is set, the strip above the head is cropped first.
    """

    height: int = 14
    width: int = 14
    scale: float = 1.0
    crop_top: bool = True

    def __call__(self, images: np.ndarray) -> np.ndarray:
        inputs = resize(images, self.height, self.width).transpose(0, 3, 1, 2)
        return inputs if self.scale == 1 else inputs * self.scale

    def portions(self, images: np.ndarray) -> Iterator[np.ndarray]:
        """Yield model inputs in chunks that fit in the CPU cache even if images are upscaled."""
        chunk_size = max(MAX_STACK_PIXELS // (self.height * self.width), 1)
        return (
            self(images[start : start + chunk_size])
            for start in range(0, len(images), chunk_size)
        )

    @property
    def shape(self) -> tuple[int, int, int]:
        """The tensor shape as (channels, height, width)."""
        return 3, self.height, self.width

    @property
    def steps(self) -> tuple[Step, ...]:
        """The preprocessing steps applied before resizing."""
        return DEFAULT_STEPS if self.crop_top else ()


MODEL_INPUT = InputFormat()


class ReplicationSpec(NamedTuple):
    """Replicate each photo per entry in ``values``, exposed to steps and RNG keys as ``column``."""

    column: str
    values: Sequence


def get_invalid_photo_reason(
    channels: Column, allowed_channels: Sequence[int] = (3,)
) -> Column:
    """Return the name of the first failed validation check, or null if the photo is valid."""
    height, width = F.col("height"), F.col("width")
    checks = {
        "bad_channels": channels.isin(*allowed_channels),
        "bad_size": (height > 0) & (width > 0),
        "bad_pixels": F.length("pixels") == height.cast("double") * width * channels,
    }
    return F.coalesce(
        *(
            F.when(~is_valid.eqNullSafe(True), reason)
            for reason, is_valid in checks.items()
        )
    )


def filter_valid_photos(photos: DataFrame) -> DataFrame:
    """Return photos with three ``channels``, positive dimensions and the expected byte count."""
    channels = F.col("channels")
    # The first predicate is implied by the second, but it can be pushed down to a Parquet scan.
    return photos.where(
        (channels == 3) & get_invalid_photo_reason(channels).isNull()
    ).drop("channels")


def filter_invalid_photos(photos: DataFrame) -> DataFrame:
    """Return invalid photos with the failure ``reason``, and ``n_bytes`` in place of the pixels."""
    diagnostics = {
        "n_bytes": F.length("pixels"),
        "reason": get_invalid_photo_reason(F.col("channels")),
    }
    return photos.withColumns(diagnostics).where(F.isnotnull("reason")).drop("pixels")


def filter_labelled_photos(
    photos: DataFrame, phases: Sequence[str] = ("train", "valid")
) -> DataFrame:
    """Return the valid photos in the given phases that have a valid class label."""
    predicate = is_valid_label(F.col("class_label")) & F.col("phase").isin(*phases)
    return filter_valid_photos(photos.where(predicate))


def to_rgb(photos: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """Convert decoded greyscale, BGR or BGRA photos to RGB.

    Invalid rows are dropped, or kept with null dimensions and pixels if ``keep_invalid`` is set.
    """

    def reorder_channels(images: np.ndarray) -> Iterable[Sequence[pa.Array]]:
        return _to_image_arrays(
            images[..., [2, 1, 0] if images.shape[3] > 1 else [0, 0, 0]]
        )

    is_valid = get_invalid_photo_reason(F.col("channels"), (1, 3, 4)).isNull()
    df = photos.where(is_valid | keep_invalid).withColumn(
        "pixels", F.when(is_valid, F.col("pixels"))
    )
    return _run_kernels(df.drop("channels"), [], reorder_channels, IMAGE_SCHEMA)


def transform_images(
    photos: DataFrame,
    steps: Sequence[Step],
    draw: KeyedRandom | None = None,
    copies: ReplicationSpec | None = None,
) -> DataFrame:
    """Apply the steps to each photo. See :func:`map_images` for the added columns."""
    return map_images(photos, steps, draw, _to_image_arrays, IMAGE_SCHEMA, copies)


def to_tensors(photos: DataFrame) -> DataFrame:
    """Replace each photo with its ``shape`` and its channel-first ``tensor`` of unscaled floats."""

    def to_channels_first(images: np.ndarray) -> Iterator[Sequence[pa.Array]]:
        tensors = images.transpose(0, 3, 1, 2)
        yield to_shape_array(tensors), to_list_array(tensors, np.float32)

    return map_images(
        photos, (), None, to_channels_first, "shape array<int>, tensor array<float>"
    )


def model_inputs(
    photos: DataFrame,
    steps: Sequence[Step] = DEFAULT_STEPS,
    draw: KeyedRandom | None = None,
    input_format: InputFormat = MODEL_INPUT,
    then: Callable[[np.ndarray], np.ndarray] = np.asarray,
    copies: ReplicationSpec | None = None,
) -> DataFrame:
    """Apply the steps to each photo and replace it with a flattened model input ``tensor``.

    ``then`` runs on the tensors in the same task, e.g. to apply the first layers of a network.
    """

    def build_tensors(images: np.ndarray) -> Iterator[Sequence[pa.Array]]:
        yield [to_list_array(then(input_format(images)), np.float32)]

    return map_images(photos, steps, draw, build_tensors, "tensor array<float>", copies)


def map_images(
    photos: DataFrame,
    steps: Sequence[Step],
    draw: KeyedRandom | None,
    output_fn: OutputFn,
    schema: str,
    copies: ReplicationSpec | None = None,
) -> DataFrame:
    """Apply the steps to each photo and replace it with the columns produced by ``output_fn``.

    Random steps need a ``draw`` generator keyed on the photo; also key it on the epoch to resample
    every epoch. Each random step adds a struct column, named by :func:`get_step_column_names`,
    with its name as ``step``, its sampled parameters and its ``geometry``, or null where it was
    skipped. Rows without a valid RGB photo get null results. A photo's pixels are transferred to
    Python once for all of its ``copies``.
    """
    invalid_reason = get_invalid_photo_reason(
        F.col("channels") if "channels" in photos.columns else F.lit(3)
    )
    df = photos.withColumn("pixels", F.when(invalid_reason.isNull(), F.col("pixels")))
    if copies:
        values = F.lit(list(copies.values))
        df = df.select(
            "*", F.posexplode(values).alias(_COPY_INDEX_COLUMN, copies.column)
        )
    initial_size = StepInputSize(*map(F.col, ("height", "width", "height", "width")))
    input_size = initial_size
    calls = []
    size_is_known = True
    for step, column in zip(steps, get_step_column_names(steps)):
        if step.geometry and not size_is_known:
            # A custom function's output size is unknown until it runs, so an extra stage is needed.
            df = _run_kernels(df, calls, _to_image_arrays, IMAGE_SCHEMA)
            input_size = initial_size
            calls = []
            size_is_known = True
        arguments, call = _plan_step(step, column, input_size, draw)
        df = df.withColumn(column, arguments)
        calls.append(call)
        size_is_known &= not step.hides_size
        if "height" in call.geometry:
            input_size = input_size._replace(
                height=F.coalesce(f"{column}.geometry.height", input_size.height),
                width=F.coalesce(f"{column}.geometry.width", input_size.width),
            )
    return _run_kernels(df, calls, output_fn, schema)


def get_step_column_names(steps: Sequence[Step]) -> list[str]:
    """Return each step's column name, adding a numeric suffix from a name's second occurrence."""
    names = [step.name for step in steps]
    occurrences = [names[: index + 1].count(name) for index, name in enumerate(names)]
    return [
        name if count == 1 else f"{name}_{count}"
        for name, count in zip(names, occurrences)
    ]


def _plan_step(
    step: Step, column: str, input_size: StepInputSize, draw: KeyedRandom | None
) -> tuple[Column, KernelCall]:
    if draw is None and step.is_random:
        raise ValueError(f"step {step.name!r} is random and needs a draw")
    should_apply = F.isnotnull("pixels") & step.condition
    if step.probability < 1:
        should_apply &= draw.of(f"{column}:gate").chance(step.probability)
    geometry = step.geometry(input_size) if step.geometry else {}
    random_params = step.draws(draw.of(column), input_size) if step.draws else {}
    fields = {"step": F.lit(step.name), **random_params}
    if geometry:
        fields["geometry"] = _struct(geometry)
    call = KernelCall(
        step.kernel, column, list(geometry), list(random_params), step.is_random
    )
    return F.when(should_apply, _struct(fields)), call


def _struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _run_kernels(
    df: DataFrame, calls: Sequence[KernelCall], output_fn: OutputFn, schema: str
) -> DataFrame:
    added_fields = StructType.fromDDL(schema).fields
    dropped_columns = [
        *IMAGE_COLUMNS,
        *(call.column for call in calls if not call.kept),
    ]
    if is_replicated := _COPY_INDEX_COLUMN in df.columns:
        df = df.withColumn(
            "pixels", F.when(F.col(_COPY_INDEX_COLUMN) == 0, F.col("pixels"))
        )
        dropped_columns.append(_COPY_INDEX_COLUMN)
    output_schema = StructType(
        [field for field in df.schema if field.name not in dropped_columns]
        + added_fields
    )
    output_names = output_schema.names
    added_types = [to_arrow_type(field.dataType) for field in added_fields]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            forward_fill_pixels(batches, _COPY_INDEX_COLUMN)
            if is_replicated
            else batches
        ):
            if batch["pixels"].null_count:
                null_rows = batch.filter(batch["pixels"].is_null())
                null_columns = [
                    pa.nulls(null_rows.num_rows, dtype) for dtype in added_types
                ]
                yield pa.record_batch(
                    null_rows.drop_columns(dropped_columns).columns + null_columns,
                    output_names,
                )
                batch = batch.filter(batch["pixels"].is_valid())
            passthrough_columns = batch.drop_columns(dropped_columns).columns
            for row_indices, images in iter_transformed_stacks(batch, calls):
                stack_columns = [
                    column.take(row_indices) for column in passthrough_columns
                ]
                for added_columns in output_fn(images):
                    yield pa.record_batch(
                        [*stack_columns, *added_columns], output_names
                    )

    return df.mapInArrow(process_batches, output_schema)


def _to_image_arrays(images: np.ndarray) -> Iterator[Sequence[pa.Array]]:
    dimensions = [
        pa.array(np.full(len(images), size, np.int32)) for size in images.shape[1:3]
    ]
    yield *dimensions, to_binary_array(images)
