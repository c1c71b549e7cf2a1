"""Image transformation steps.

Each step uses Spark expressions to decide whether it applies to a row and to compute its
parameters, so its kernel only performs the pixel operation. An int length is in pixels and a
Fraction is relative to the image dimension; the defaults are fractions, so they suit any photo size.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from photomill.functions.draws import KeyedRandom
from photomill.kernels import pixels

Length = int | Fraction
Number = float | Column

# Crop sizes as fractions of the camera frame (height 512, width 384).
TOP_CROP_FRACTION = Fraction(50, 512)
CENTER_WINDOW = (Fraction(300, 512), Fraction(160, 384))
RANDOM_WINDOW = (Fraction(350, 512), Fraction(200, 384))
FULL_EXTENT = Fraction(1)

# Flattened (x, y) corners of the unit square, clockwise from top left, and their max inward shift.
UNIT_SQUARE = [0, 0, 1, 0, 1, 1, 0, 1]
MAX_CORNER_SHIFT = 0.32


class StepInputSize(NamedTuple):
    """The size of a step's input image, and its original size before the first step."""

    height: Column
    width: Column
    full_height: Column
    full_width: Column


@dataclass(frozen=True)
class Step:
    """A single image transformation.

    ``geometry`` returns integer kernel arguments derived from the image size; its ``height`` and
    ``width`` entries are the output size. ``draws`` returns the random kernel arguments.
    ``hides_size`` marks a kernel whose output size is not known in advance. A step is applied
    with the given ``probability`` to rows that satisfy ``condition``.
    """

    name: str
    kernel: Callable
    probability: float = 1.0
    geometry: Callable[[StepInputSize], dict[str, Column]] | None = None
    draws: Callable[[KeyedRandom, StepInputSize], dict[str, Column]] | None = None
    hides_size: bool = False
    condition: Column | bool = True

    @property
    def is_random(self) -> bool:
        """Whether the step needs random numbers."""
        return self.draws is not None or self.probability < 1

    def where(self, condition: Column) -> "Step":
        """Return a copy of this step restricted to rows that also satisfy ``condition``."""
        return replace(self, condition=condition & self.condition)


def crop(
    x_min: Length = 0,
    y_min: Length = TOP_CROP_FRACTION,
    x_max: Length = FULL_EXTENT,
    y_max: Length = FULL_EXTENT,
) -> Step:
    """Crop to a half-open box that must fit the image. By default, trim the area above the head."""

    def compute_geometry(frame: StepInputSize) -> dict[str, Column]:
        left = _resolve_length(x_min, frame.width)
        right = _resolve_length(x_max, frame.width)
        top = _resolve_length(y_min, frame.height)
        bottom = _resolve_length(y_max, frame.height)
        fits = left.between(0, right - 1) & top.between(0, bottom - 1)
        fits &= (right <= frame.width) & (bottom <= frame.height)
        height = _raise_unless_fits(fits, bottom - top, frame)
        return {"x_min": left, "y_min": top, "height": height, "width": right - left}

    return Step("crop", pixels.crop, geometry=compute_geometry)


def center_crop(
    window: tuple[Length, Length] = CENTER_WINDOW, probability: float = 0.5
) -> Step:
    """Crop to a centred window of the given height and width."""

    def compute_geometry(frame: StepInputSize) -> dict[str, Column]:
        size = _resolve_crop_window(window, frame)
        left = (frame.width - size["width"]) / 2
        top = (frame.height - size["height"]) / 2
        return {"x_min": F.floor(left), "y_min": F.floor(top), **size}

    return Step("center_crop", pixels.crop, probability, compute_geometry)


def random_crop(
    window: tuple[Length, Length] = RANDOM_WINDOW, probability: float = 0.5
) -> Step:
    """Crop to a window of the given height and width at a uniformly sampled offset."""

    def sample_params(rng: KeyedRandom, frame: StepInputSize) -> dict[str, Column]:
        height, width = compute_window_size(window, frame.full_height, frame.full_width)
        return {
            "x_min": _random_offset(rng.of("x"), frame.width, width),
            "y_min": _random_offset(rng.of("y"), frame.height, height),
        }

    return Step(
        "random_crop",
        pixels.crop,
        probability,
        partial(_resolve_crop_window, window),
        sample_params,
    )


def resize(height: int | Column, width: int | Column) -> Step:
    """Resize with bilinear interpolation, without preserving the aspect ratio."""

    def compute_geometry(_: StepInputSize) -> dict[str, Column]:
        return {"height": F.lit(height), "width": F.lit(width)}

    return Step("resize", pixels.resize_to_bytes, geometry=compute_geometry)


def flip_horizontal(probability: float = 1.0) -> Step:
    """Flip the image left to right."""
    return Step("flip_horizontal", lambda images: images[:, :, ::-1], probability)


def flip_vertical(probability: float = 1.0) -> Step:
    """Flip the image top to bottom."""
    return Step("flip_vertical", lambda images: images[:, ::-1], probability)


def rotate(
    min_angle: Number = -30, max_angle: Number = 30, probability: float = 1.0
) -> Step:
    """Rotate about the centre by a uniform random angle in degrees; positive is counter-clockwise."""

    def sample_params(rng: KeyedRandom, _: StepInputSize) -> dict[str, Column]:
        return {"angle": rng.uniform(min_angle, max_angle)}

    return Step("rotate", pixels.rotate, probability, draws=sample_params)


def median_blur(max_side: int = 5, probability: float = 1.0) -> Step:
    """Apply a median filter with a random odd window size from 3 to ``max_side``."""

    def sample_params(rng: KeyedRandom, _: StepInputSize) -> dict[str, Column]:
        return {"window_side": (3 + 2 * rng.integer((max_side - 1) // 2)).cast("int")}

    return Step("median_blur", pixels.median_blur, probability, draws=sample_params)


def cutout(n_holes: int = 8, hole_size: int = 8, probability: float = 0.5) -> Step:
    """Black out random squares that lie entirely inside the image and may overlap."""

    def sample_params(rng: KeyedRandom, frame: StepInputSize) -> dict[str, Column]:
        return {
            "hole_x": rng.of("x").several(
                n_holes,
                lambda hole_rng: _random_offset(hole_rng, frame.width, hole_size),
            ),
            "hole_y": rng.of("y").several(
                n_holes,
                lambda hole_rng: _random_offset(hole_rng, frame.height, hole_size),
            ),
        }

    return Step(
        "cutout",
        pixels.cutout,
        probability,
        lambda _: {"side": F.lit(hole_size)},
        sample_params,
    )


def equalize(
    clip_limits: tuple[float, float] = (5.0, 15.0),
    tiles: int = 8,
    probability: float = 0.3,
) -> Step:
    """Apply adaptive histogram equalization on a ``tiles`` x ``tiles`` grid, preserving colours."""

    def sample_params(rng: KeyedRandom, _: StepInputSize) -> dict[str, Column]:
        return {"clip_limit": rng.uniform(*clip_limits)}

    return Step(
        "equalize",
        partial(pixels.equalize, tiles=tiles),
        probability,
        draws=sample_params,
    )


def lens_distort(limit: float = 0.65, probability: float = 0.3) -> Step:
    """Apply barrel or pincushion distortion with a strength between ``-limit`` and ``limit``."""

    def sample_params(rng: KeyedRandom, _: StepInputSize) -> dict[str, Column]:
        return {"strength": rng.uniform(-limit, limit)}

    return Step("lens_distort", pixels.lens_distort, probability, draws=sample_params)


def grid_distort(
    n_cells: int = 5, limit: float = 0.3, probability: float = 0.5
) -> Step:
    """Scale each of ``n_cells`` grid cells per axis by a random factor within ``1 +/- limit``."""

    def sample_params(rng: KeyedRandom, _: StepInputSize) -> dict[str, Column]:
        return {
            name: rng.of(name).several(
                n_cells, lambda cell_rng: cell_rng.uniform(1 - limit, 1 + limit)
            )
            for name in ("x_steps", "y_steps")
        }

    return Step("grid_distort", pixels.grid_distort, probability, draws=sample_params)


def perspective(
    std_range: tuple[float, float] = (0.05, 0.1), probability: float = 0.5
) -> Step:
    """Apply a perspective warp by shifting the corners inwards.

    Shifts are capped absolute values of normal samples with a standard deviation in ``std_range``.
    """

    def sample_params(rng: KeyedRandom, _: StepInputSize) -> dict[str, Column]:
        def shift_inwards(coordinate: Column, index: Column) -> Column:
            shift = F.abs(rng.uniform(*std_range) * rng.of(index).normal())
            return F.abs(coordinate - F.least(shift, F.lit(MAX_CORNER_SHIFT)))

        return {"corners": F.transform(F.lit(UNIT_SQUARE), shift_inwards)}

    return Step("perspective", pixels.perspective, probability, draws=sample_params)


def custom(
    transform_fn: Callable[[np.ndarray], np.ndarray],
    name: str = "custom",
    probability: float = 1.0,
) -> Step:
    """Apply a user-defined function that maps an RGB image to an RGB image of any size."""

    def apply_and_validate(image: np.ndarray) -> np.ndarray:
        result = np.asarray(transform_fn(image.copy()))
        if result.dtype != np.uint8 or result.shape[2:] != (3,) or not result.size:
            raise ValueError(
                f"step {name!r} gave {result.dtype} {result.shape}, not an RGB image"
            )
        return result

    return Step(
        name,
        lambda images: list(map(apply_and_validate, images)),
        probability,
        hides_size=True,
    )


def compute_window_size(
    window: tuple[Length, Length], height: Column, width: Column
) -> list[Column]:
    """Return the crop window's height and width in pixels for a photo of the given size."""
    return [
        F.greatest(_resolve_length(*pair), F.lit(1))
        for pair in zip(window, (height, width))
    ]


def _resolve_crop_window(
    window: tuple[Length, Length], frame: StepInputSize
) -> dict[str, Column]:
    """Size the window relative to the original photo and check that it fits the current image."""
    height, width = compute_window_size(window, frame.full_height, frame.full_width)
    fits = (height <= frame.height) & (width <= frame.width)
    return {"height": _raise_unless_fits(fits, height, frame), "width": width}


def _raise_unless_fits(fits: Column, value: Column, frame: StepInputSize) -> Column:
    message = F.format_string("the crop does not fit an image of %d x %d", *frame[:2])
    return F.when(fits, value).otherwise(F.raise_error(message))


def _resolve_length(length: Length, axis_size: Column) -> Column:
    if isinstance(length, Fraction):
        return F.floor(
            axis_size.cast("long") * length.numerator / length.denominator
        ).cast("int")
    return F.lit(length)


def _random_offset(rng: KeyedRandom, axis_size: Column, length: Column | int) -> Column:
    """Sample a uniform start offset for a span of ``length``, or 0 if it exceeds ``axis_size``."""
    return rng.integer(F.greatest(axis_size - length + 1, F.lit(1))).cast("int")
