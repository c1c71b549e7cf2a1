"""Pixel operations on stacks of equally sized images, shaped (image, row, column, channel).

All kernels are deterministic. Spark samples the random parameters as columns, which are passed in
as arrays with one entry per image.
"""

import numpy as np

# Linear sRGB to CIE XYZ, with each row scaled so that D65 white is (1, 1, 1).
RGB_TO_XYZ = np.array(
    [
        [0.433953, 0.376219, 0.189828],
        [0.212671, 0.715160, 0.072169],
        [0.017758, 0.109477, 0.872765],
    ]
)
LAB_DELTA = 6 / 29


def to_bytes(values: np.ndarray) -> np.ndarray:
    """Round values, clip them to 0..255 and cast to uint8."""
    return np.rint(values).clip(0, 255).astype(np.uint8)


def crop(images: np.ndarray, x_min, y_min, height: int, width: int) -> np.ndarray:
    """Crop each image, using either a shared offset or one offset per image."""
    windows = np.lib.stride_tricks.sliding_window_view(
        images, (height, width), axis=(1, 2)
    )
    return windows[np.arange(len(images)), y_min, x_min].transpose(0, 2, 3, 1)


def cutout(
    images: np.ndarray, hole_x: np.ndarray, hole_y: np.ndarray, side: int
) -> np.ndarray:
    """Zero out square holes, specified by their top-left corners."""

    def axis_mask(starts: np.ndarray, length: int) -> np.ndarray:
        offsets = np.arange(length) - starts[..., None]
        return (offsets >= 0) & (offsets < side)

    in_hole = axis_mask(hole_y, images.shape[1]).swapaxes(1, 2) @ axis_mask(
        hole_x, images.shape[2]
    )
    return images * ~in_hole[..., None]


def paste_box(target: np.ndarray, source: np.ndarray, box: np.ndarray) -> np.ndarray:
    """Paste each half-open box (x1, y1, x2, y2) from ``source``. Both stacks are channel-first."""
    x1, y1, x2, y2 = box.T[..., None, None, None]
    y, x = np.ogrid[: target.shape[2], : target.shape[3]]
    return np.where((x >= x1) & (x < x2) & (y >= y1) & (y < y2), source, target)


def median_blur(images: np.ndarray, window_side: np.ndarray) -> np.ndarray:
    """Apply a median filter with edge padding. The median is found bit by bit to avoid sorting."""
    _, height, width, _ = images.shape
    blurred = np.empty_like(images)
    for side in np.unique(window_side).tolist():
        selected = window_side == side
        padding = (side // 2, side // 2)
        padded = np.pad(
            images[selected], ((0, 0), padding, padding, (0, 0)), mode="edge"
        )
        shifts = [
            padded[:, y : y + height, x : x + width] for y, x in np.ndindex(side, side)
        ]
        window = np.stack(shifts)
        median = np.zeros_like(window[0])
        for bit in reversed(range(8)):
            n_at_or_above = (window >= (median | 1 << bit)).sum(axis=0, dtype=np.uint16)
            median |= (n_at_or_above > len(window) // 2).astype(np.uint8) << bit
        blurred[selected] = median
    return blurred


def resize(images: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize bilinearly with half-pixel centres and no antialiasing. Return unrounded floats."""
    top, bottom, y_weight = _interpolation_neighbours(
        _bin_centres(height, images.shape[1]), images.shape[1]
    )
    left, right, x_weight = _interpolation_neighbours(
        _bin_centres(width, images.shape[2]), images.shape[2]
    )
    # Move the column axis first so each column is copied and interpolated as a contiguous block.
    upper, lower = (
        images[:, indices].transpose(2, 0, 3, 1).copy() for indices in (top, bottom)
    )
    columns = _lerp(upper, lower, y_weight)
    left_columns = columns[left]
    resized = columns[right]
    resized -= left_columns
    resized *= x_weight[:, None, None, None]
    resized += left_columns
    return resized.transpose(1, 3, 0, 2)


def resize_to_bytes(images: np.ndarray, height: int, width: int) -> np.ndarray:
    """Apply :func:`resize` and convert the result to uint8."""
    return to_bytes(resize(images, height, width))


def rotate(images: np.ndarray, angle: np.ndarray) -> np.ndarray:
    """Rotate counter-clockwise about the centre by ``angle`` degrees."""
    dx, dy, centre_x, centre_y = _centred_grid(images)
    radians = np.radians(angle)[:, None, None]
    cos, sin = np.cos(radians), np.sin(radians)
    return _sample_bilinear(
        images, centre_x + dx * cos - dy * sin, centre_y + dx * sin + dy * cos
    )


def lens_distort(images: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """Apply radial distortion: barrel for a positive strength, pincushion for a negative one."""
    dx, dy, centre_x, centre_y = _centred_grid(images)
    radius_squared = (dx / images.shape[2]) ** 2 + (dy / images.shape[1]) ** 2
    factor = 1 + strength[:, None, None] * (radius_squared + radius_squared**2)
    return _sample_bilinear(images, centre_x + dx * factor, centre_y + dy * factor)


def grid_distort(
    images: np.ndarray, x_steps: np.ndarray, y_steps: np.ndarray
) -> np.ndarray:
    """Stretch each column and each row of grid cells by its own factor."""

    def distort_axis(steps: np.ndarray, side: int) -> np.ndarray:
        cell_size = side / steps.shape[1]
        cell_offsets = np.clip(
            np.arange(side) - cell_size * np.arange(steps.shape[1])[:, None],
            0,
            cell_size,
        )
        return (steps[:, :, None] * cell_offsets).sum(axis=1)

    x = distort_axis(x_steps, images.shape[2])
    y = distort_axis(y_steps, images.shape[1])
    return _sample_bilinear(images, x[:, None, :], y[:, :, None])


def perspective(images: np.ndarray, corners: np.ndarray) -> np.ndarray:
    """Warp a quadrilateral to fill the frame. Corners are normalised, clockwise from top left."""
    n_images, height, width, _ = images.shape
    points = np.concatenate(
        [corners.reshape(n_images, 4, 2), np.ones((n_images, 4, 1))], axis=2
    )
    # The transform is linear in homogeneous coordinates once three corners are scaled so that
    # top right + bottom left - top left equals bottom right.
    basis = points[:, [0, 1, 3]].swapaxes(1, 2)
    scales = np.linalg.solve(basis * [-1, 1, 1], points[:, 2, :, None])
    top_left, top_right, bottom_left = (basis * scales.swapaxes(1, 2)).T[
        ..., None, None
    ]
    u = np.linspace(0, 1, width)
    v = np.linspace(0, 1, height)[:, None]
    x, y, w = top_left + (top_right - top_left) * u + (bottom_left - top_left) * v
    return _sample_bilinear(images, x / w * (width - 1), y / w * (height - 1))


def equalize(images: np.ndarray, clip_limit: np.ndarray, tiles: int) -> np.ndarray:
    """Contrast-limited adaptive histogram equalisation of Lab lightness (Zuiderveld, 1994)."""
    f_xyz = _srgb_to_lab_nonlinear(images)
    lightness = (116 * f_xyz[..., 1] - 16) * 2.55
    lightness_delta = (
        _equalize_tiles(to_bytes(lightness), clip_limit, tiles) - lightness
    )
    # Lab's a and b are differences of f(X), f(Y) and f(Z), so an equal shift preserves colour.
    return _lab_nonlinear_to_srgb(f_xyz + lightness_delta[..., None] / (116 * 2.55))


def _srgb_to_lab_nonlinear(images: np.ndarray) -> np.ndarray:
    """Convert uint8 sRGB to CIE XYZ and apply Lab's cube-root nonlinearity f to each component."""
    levels = np.arange(256) / 255
    linear = np.where(
        levels > 0.04045, ((levels + 0.055) / 1.055) ** 2.4, levels / 12.92
    )
    xyz = linear.take(images) @ RGB_TO_XYZ.T
    return np.where(xyz > LAB_DELTA**3, np.cbrt(xyz), xyz / (3 * LAB_DELTA**2) + 4 / 29)


def _lab_nonlinear_to_srgb(f_xyz: np.ndarray) -> np.ndarray:
    xyz = np.where(
        f_xyz > LAB_DELTA, f_xyz * f_xyz**2, 3 * LAB_DELTA**2 * (f_xyz - 4 / 29)
    )
    rgb = (xyz @ np.linalg.inv(RGB_TO_XYZ).T).clip(0, 1)
    gamma_encoded = 1.055 * rgb.clip(0.0031308) ** (1 / 2.4) - 0.055
    return to_bytes(255 * np.where(rgb > 0.0031308, gamma_encoded, 12.92 * rgb))


def _equalize_tiles(
    levels: np.ndarray, clip_limit: np.ndarray, tiles: int
) -> np.ndarray:
    """Equalise each pixel by interpolating the clipped histogram CDFs of the four nearest tiles."""
    n_images, height, width = levels.shape
    padded = np.pad(
        levels, ((0, 0), (0, -height % tiles), (0, -width % tiles)), mode="reflect"
    )
    _, padded_height, padded_width = padded.shape
    tile_pixels = padded.reshape(
        n_images, tiles, padded_height // tiles, tiles, -1
    ).swapaxes(2, 3)
    tile_pixels = tile_pixels.reshape(n_images * tiles * tiles, -1).astype(np.intp)
    total_tiles, area = tile_pixels.shape

    # Clipped cumulative histograms, with one row per level and one column per tile.
    cdf = np.zeros((256, total_tiles), np.float32)
    np.add.at(
        cdf.ravel(),
        (tile_pixels * total_tiles + np.arange(total_tiles)[:, None]).ravel(),
        np.float32(1),
    )
    np.minimum(
        cdf, (clip_limit * area / 256).astype(np.float32).repeat(tiles * tiles), out=cdf
    )
    for level in range(1, 256):
        cdf[level] += cdf[level - 1]
    first_tile = np.arange(n_images)[:, None, None] * tiles * tiles
    level_offset = levels.astype(np.intp) * total_tiles
    uniform_cdf = (levels + 1.0) / 256

    def lookup_cdf(row: np.ndarray, column: np.ndarray) -> np.ndarray:
        tile = first_tile + (row[:, None] * tiles + column)
        return (
            cdf.take(level_offset + tile) + (area - cdf[255]).take(tile) * uniform_cdf
        )

    top, bottom, y_weight = _interpolation_neighbours(
        _bin_centres(padded_height, tiles)[:height], tiles
    )
    left, right, x_weight = _interpolation_neighbours(
        _bin_centres(padded_width, tiles)[:width], tiles
    )
    upper = _lerp(lookup_cdf(top, left), lookup_cdf(top, right), x_weight)
    lower = _lerp(lookup_cdf(bottom, left), lookup_cdf(bottom, right), x_weight)
    return _lerp(upper, lower, y_weight[:, None]) * (255 / area)


def _sample_bilinear(images: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Sample each image bilinearly, reflecting out-of-bounds coordinates about the edge pixels."""
    n_images, height, width, channels = images.shape
    top, _, y_weight = _interpolation_neighbours(
        _reflect_coordinates(y, height), height
    )
    left, _, x_weight = _interpolation_neighbours(_reflect_coordinates(x, width), width)
    indices = (np.arange(n_images)[:, None, None] * height + top) * width + left
    sampled = np.empty(images.shape, np.uint8)
    for channel in range(channels):
        # A neighbour beyond the last row or column has weight 0, so its value does not matter.
        plane = np.append(images[..., channel], np.zeros(width + 1, np.uint8))
        upper = _lerp(plane.take(indices), plane[1:].take(indices), x_weight)
        lower = _lerp(
            plane[width:].take(indices), plane[width + 1 :].take(indices), x_weight
        )
        sampled[..., channel] = np.rint(_lerp(upper, lower, y_weight))
    return sampled


def _reflect_coordinates(position: np.ndarray, side: int) -> np.ndarray:
    period = 2 * (side - 1)
    return (
        np.abs(position - period * np.rint(position / period))
        if period
        else 0 * position
    )


def _lerp(start: np.ndarray, end: np.ndarray, weight: np.ndarray) -> np.ndarray:
    result = np.subtract(end, start, dtype=float)
    result *= weight
    result += start
    return result


def _interpolation_neighbours(
    position: np.ndarray, side: int
) -> tuple[np.ndarray, ...]:
    """Return each position's lower and upper neighbour indices, and the weight of the upper one."""
    lower = position.astype(np.intp)
    return lower, np.minimum(lower + 1, side - 1), position - lower


def _bin_centres(n_bins: int, side: int) -> np.ndarray:
    """Return the centre coordinates of ``n_bins`` equal bins along an axis of length ``side``."""
    return np.clip((np.arange(n_bins) + 0.5) * side / n_bins - 0.5, 0, side - 1)


def _centred_grid(images: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    _, height, width, _ = images.shape
    centre_x = (width - 1) / 2
    centre_y = (height - 1) / 2
    return (
        np.arange(width) - centre_x,
        np.arange(height)[:, None] - centre_y,
        centre_x,
        centre_y,
    )
