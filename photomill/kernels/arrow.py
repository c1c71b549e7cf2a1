"""Conversions between Arrow columns and numpy arrays whose first axis is the row."""

import numpy as np
import pyarrow as pa


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a 1-D array, or a column of equal-length lists to a 2-D array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray, dtype: type) -> pa.ListArray:
    """Convert to an Arrow list array with one flattened list per row."""
    flat_values = np.ascontiguousarray(values, dtype).ravel()
    return pa.ListArray.from_arrays(_row_offsets(values), flat_values)


def to_binary_array(values: np.ndarray) -> pa.BinaryArray:
    """Convert to an Arrow binary array with one byte string per row."""
    data_buffer = pa.py_buffer(np.ascontiguousarray(values, np.uint8))
    buffers = [None, _row_offsets(values).buffers()[1], data_buffer]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def to_shape_array(values: np.ndarray) -> pa.ListArray:
    """Return an Arrow list array containing the shape of each row."""
    return to_list_array(np.tile(values.shape[1:], (len(values), 1)), np.int32)


def _row_offsets(values: np.ndarray) -> pa.Int32Array:
    return pa.array(np.arange(len(values) + 1) * values[0].size, pa.int32())
