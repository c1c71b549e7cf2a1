"""Group the images of an Arrow batch into stacks for vectorised kernel calls."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from photomill.kernels.arrow import to_numpy

# Kernels need on the order of 100 bytes of working memory per pixel; these limits keep it in cache.
MAX_STACK_PIXELS = 1 << 16
MAX_STACK_IMAGES = 128

# Approximate size limit for each output batch when forward-filling pixels to copies.
MAX_SHARED_BYTES = 32 << 20


class ImageStack(NamedTuple):
    """Equally sized images that share the same transforms, and their row indices in the batch."""

    rows: np.ndarray
    images: np.ndarray


class KernelCall(NamedTuple):
    """A kernel and the struct column holding its arguments. Rows where it is null are skipped.

    ``geometry`` fields are passed as one scalar per stack, ``drawn`` fields as one value per image.
    The column is retained in the output if ``kept`` is true.
    """

    kernel: Callable
    column: str
    geometry: Sequence[str]
    drawn: Sequence[str]
    kept: bool


def forward_fill_pixels(
    batches: Iterable[pa.RecordBatch], copy_index_col: str
) -> Iterator[pa.RecordBatch]:
    """Forward-fill ``pixels`` from each photo's copy 0; ``copy_index_col`` holds the row offset."""
    last_pixels = None
    for batch in batches:
        pixels = pa.concat_arrays(
            [pa.array([last_pixels], batch["pixels"].type), batch["pixels"]]
        )
        source_indices = np.maximum(
            np.arange(1, len(pixels)) - to_numpy(batch[copy_index_col]), 0
        )
        last_pixels = pixels[source_indices[-1]].as_py()
        chunk_size = (
            MAX_SHARED_BYTES // (pc.max(pc.binary_length(pixels)).as_py() or 1) + 1
        )
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size).drop_columns("pixels")
            yield chunk.append_column(
                "pixels", pixels.take(source_indices[start : start + chunk_size])
            )


def iter_transformed_stacks(
    batch: pa.RecordBatch, calls: Sequence[KernelCall]
) -> Iterator[ImageStack]:
    """Yield image stacks with ``calls`` applied, inferring channels from the size of ``pixels``."""
    key_columns = [batch["height"], batch["width"], pc.binary_length(batch["pixels"])]
    for call in calls:
        arguments = batch[call.column]
        key_columns.append(arguments.is_valid())
        key_columns += [
            pc.struct_field(arguments, ["geometry", name]) for name in call.geometry
        ]
    filled_columns = (
        column.fill_null(0) if column.null_count else column for column in key_columns
    )
    keys = zip(*(to_numpy(column).tolist() for column in filled_columns))
    for (height, width, n_bytes, *_), group_indices in _group_indices_by_key(
        keys
    ).items():
        stack_size = min(MAX_STACK_IMAGES, max(1, MAX_STACK_PIXELS // (height * width)))
        for rows in map(np.array, batched(group_indices, stack_size)):
            pixel_buffer = batch["pixels"].take(rows).buffers()[2]
            images = np.frombuffer(pixel_buffer, np.uint8, len(rows) * n_bytes)
            stack = ImageStack(rows, images.reshape(len(rows), height, width, -1))
            yield from _apply_kernels(batch, stack, calls)


def _apply_kernels(
    batch: pa.RecordBatch, stack: ImageStack, calls: Sequence[KernelCall]
) -> Iterator[ImageStack]:
    """Apply ``calls`` to a stack, splitting it by shape when a kernel returns a list of images."""
    rows, images = stack
    for n_done, call in enumerate(calls, start=1):
        arguments = batch[call.column]
        first_row_args = arguments[rows[0]]
        if not first_row_args.is_valid:
            continue
        geometry = {
            name: first_row_args["geometry"][name].as_py() for name in call.geometry
        }
        per_image_args = {
            name: to_numpy(arguments.field(name).take(rows)) for name in call.drawn
        }
        images = call.kernel(images, **geometry, **per_image_args)
        if isinstance(images, list):
            for indices in _group_indices_by_key(
                image.shape for image in images
            ).values():
                substack = ImageStack(
                    rows[indices], np.stack([images[index] for index in indices])
                )
                yield from _apply_kernels(batch, substack, calls[n_done:])
            return
    yield ImageStack(rows, images)


def _group_indices_by_key(keys: Iterable[tuple]) -> dict[tuple, list[int]]:
    indices_by_key = defaultdict(list)
    for index, key in enumerate(keys):
        indices_by_key[key].append(index)
    return indices_by_key
