"""Naive reference implementations of image and model operations, independent of the library."""

import math
from functools import cache

import numpy as np
import onnxruntime

from tests.support.tables import read_records


def row_to_image(row):
    """Return a row's pixels as an array of shape (height, width, channels)."""
    return np.frombuffer(row.pixels, np.uint8).reshape(row.height, row.width, -1)


def load_valid_photos(folder, channels=(3,)):
    """Load photos whose byte count matches their shape, keyed by id and with ``image`` added."""
    photos = {}
    for row in read_records(folder, "photo_arrays"):
        dims = row.height or 0, row.width or 0
        if row.channels in channels and min(dims) > 0:
            if len(row.pixels or b"") == math.prod(dims) * row.channels:
                row.image, photos[row.photo_id] = row_to_image(row), row
    return photos


def sample_bilinear(image, x, y):
    """Interpolate bilinearly at (x, y), reflecting the image about the edge pixels' centres."""

    def reflect(index, side):
        while side > 1 and not 0 <= index < side:
            index = -index if index < 0 else 2 * (side - 1) - index
        return index if side > 1 else 0

    value = 0.0
    for row in (math.floor(y), math.floor(y) + 1):
        for column in (math.floor(x), math.floor(x) + 1):
            weight = (1.0 - abs(y - row)) * (1.0 - abs(x - column))
            value = (
                value
                + weight
                * image[reflect(row, len(image)), reflect(column, len(image[0]))]
            )
    return value


def warp(image, inverse_map, size=None):
    """Warp an image by sampling each output pixel (x, y) at ``inverse_map(x, y)``."""
    height, width = size or image.shape[:2]
    values = [
        sample_bilinear(image, *inverse_map(x, y)) for y, x in np.ndindex(height, width)
    ]
    return np.reshape(values, (height, width, 3))


def resize(image, height, width):
    def map_coord(index, target_size, side):
        return min(max((index + 0.5) * side / target_size - 0.5, 0), side - 1)

    def inverse_map(x, y):
        return map_coord(x, width, image.shape[1]), map_coord(y, height, image.shape[0])

    return warp(image, inverse_map, (height, width))


def crop_top(image):
    return image[len(image) * 50 // 512 :]


def model_input(image):
    return resize(crop_top(image), 14, 14).transpose(2, 0, 1)


def rotate(image, angle):
    centre = complex(image.shape[1] - 1, image.shape[0] - 1) / 2

    def inverse_map(x, y):
        rotated = centre + (complex(x, y) - centre) * np.exp(1j * math.radians(angle))
        return rotated.real, rotated.imag

    return warp(image, inverse_map)


def lens_distort(image, strength):
    height, width, _ = image.shape
    cx, cy = (width - 1) / 2, (height - 1) / 2

    def inverse_map(x, y):
        r2 = ((x - cx) / width) ** 2 + ((y - cy) / height) ** 2
        factor = 1 + strength * r2 + strength * r2 * r2
        return cx + (x - cx) * factor, cy + (y - cy) * factor

    return warp(image, inverse_map)


def grid_distort(image, x_steps, y_steps):
    def map_coord(index, side, steps):
        cell_size = side / 5
        j = math.floor(index / cell_size)
        return cell_size * sum(steps[:j]) + (index - j * cell_size) * steps[j]

    height, width, _ = image.shape
    return warp(
        image,
        lambda x, y: (map_coord(x, width, x_steps), map_coord(y, height, y_steps)),
    )


def perspective(image, corners):
    equations = []
    for (u, v), x, y in zip(
        [(0, 0), (1, 0), (1, 1), (0, 1)], corners[::2], corners[1::2]
    ):
        equations += [
            [u, v, 1, 0, 0, 0, -u * x, -v * x],
            [0, 0, 0, u, v, 1, -u * y, -v * y],
        ]
    homography = np.append(np.linalg.solve(equations, corners), 1).reshape(3, 3)
    right = image.shape[1] - 1
    bottom = image.shape[0] - 1

    def inverse_map(x, y):
        u, v, w = homography @ [x / max(right, 1), y / max(bottom, 1), 1]
        return u / w * right, v / w * bottom

    return warp(image, inverse_map)


def median_blur(image, side):
    height, width, _ = image.shape
    blurred = np.empty_like(image)
    offsets = np.arange(side) - side // 2
    for y, x in np.ndindex(height, width):
        window = image[np.clip(y + offsets, 0, height - 1)][
            :, np.clip(x + offsets, 0, width - 1)
        ]
        blurred[y, x] = np.sort(window.reshape(-1, 3), axis=0)[side * side // 2]
    return blurred


def cutout(image, hole_x, hole_y):
    masked = image.copy()
    for x, y in zip(map(int, hole_x), map(int, hole_y)):
        masked[y : y + 8, x : x + 8] = 0
    return masked


def checkpoint(folder, name="model_best"):
    return next(
        row
        for row in read_records(folder, "model_checkpoints")
        if row.checkpoint_name == name
    )


def run_network(weights, tensor):
    """Run a forward pass on one input and return both feature maps and the logits."""

    def conv_silu(inputs, flat_kernel, bias, side):
        kernel = np.reshape(flat_kernel, (len(bias), len(inputs), side, side))
        z = np.empty((len(bias), *((np.array(inputs.shape[1:]) - side) // 2 + 1)))
        for y, x in np.ndindex(z.shape[1:]):
            window = inputs[:, 2 * y : 2 * y + side, 2 * x : 2 * x + side]
            z[:, y, x] = (kernel * window).sum(axis=(1, 2, 3)) + bias
        return z / (1 + np.exp(-z))

    conv1 = conv_silu(tensor, weights.conv1_weight, weights.conv1_bias, 2)
    conv2 = conv_silu(conv1, weights.conv2_weight, weights.conv2_bias, 3)
    logits = (
        np.reshape(weights.fc_weight, (18, 32)) @ conv2.mean(axis=(1, 2))
        + weights.fc_bias
    )
    return conv1, conv2, logits


def run_exported_model(model, image):
    """Preprocess a photo for a ``model_files`` row and return that model's logits and features."""
    values = (crop_top(image) if model.crop_top else image).astype(float)
    for axis, size in enumerate((model.input_height, model.input_width)):
        side = values.shape[axis]
        coords = np.clip((np.arange(size) + 0.5) * side / size - 0.5, 0, side - 1)
        weights = np.maximum(1 - abs(coords[:, None] - np.arange(side)), 0)
        values = np.moveaxis(np.tensordot(weights, values, (1, axis)), 0, axis)
    feed = {"input": values.transpose(2, 0, 1)[None].astype(np.float32)}
    return [
        output[0]
        for output in _get_onnx_session(model.model_bytes).run(
            ["logits", "features"], feed
        )
    ]


@cache
def _get_onnx_session(content):
    return onnxruntime.InferenceSession(content)


def softmax(logits):
    exp_logits = np.exp(logits - logits.real.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def loss(name, logits, labels):
    """Compute the named training loss. Accepts complex logits, which :func:`slopes` relies on."""
    if name == "MSE":
        return ((logits - np.eye(logits.shape[1])[labels]) ** 2).mean()
    probs, eps = softmax(logits), 1e-7
    if name == "CE_loss":
        return -np.log(probs[np.arange(len(labels)), labels]).mean()
    scores = []
    for c in range(logits.shape[1]):
        tp = probs[labels == c, c].sum()
        precision = tp / (probs[:, c].sum() + eps)
        recall = tp / ((labels == c).sum() + eps)
        f1 = 2 * precision * recall / (precision + recall + eps)
        scores.append(
            f1 if eps <= f1.real <= 1 - eps else np.clip(f1.real, eps, 1 - eps)
        )
    return 1 - np.mean(scores)


def slopes(function, point):
    """Compute a function's gradient to machine precision by complex-step differentiation."""
    steps = np.eye(point.size).reshape(-1, *point.shape) * 1e-30j
    return np.reshape(
        [np.imag(function(point + step)) * 1e30 for step in steps], point.shape
    )


def macro_f1(predictions, labels):
    def f1(c):
        tp = np.sum((predictions == c) & (labels == c))
        return 2 * tp / (np.sum(predictions == c) + np.sum(labels == c))

    return np.mean([f1(c) for c in {*predictions, *labels}])


def load_feature_samples(folder, phase=None):
    """Load the ids, features and labels of the valid samples."""
    rows = [
        row
        for row in read_records(folder, "sample_features")
        if phase in (None, row.phase) and row.class_label in range(18)
        if len(row.features or []) == 32
        and np.isfinite(np.array(row.features, float)).all()
    ]
    columns = ("sample_id", "features", "class_label")
    return [np.array([getattr(row, column) for row in rows]) for column in columns]
