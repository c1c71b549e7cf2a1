"""Pack many small records into a few rows of typed arrays (packets) for Spark to group by shard.

Each shuffled row costs Spark about 40 bytes and a microsecond, which adds up in steps that emit
one record per word of the corpus. A packet holds all of one batch's records for one shard.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from photomill.llm.arrays import find_run_starts, to_list_array

# Limit the records per stored packet, because Parquet is read thousands of rows at a time.
MAX_STORED_PACKET_RECORDS = 256

_SQL_TYPES = {
    "bool": "boolean",
    "int8": "byte",
    "int16": "short",
    "int32": "int",
    "int64": "long",
    "float64": "double",
}


def make_records(record_dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from per-field values. Any field but the first may be a scalar."""
    records = np.empty(len(fields[0]), record_dtype)
    for name, values in zip(record_dtype.names, fields, strict=True):
        records[name] = values
    return records


def schema(record_dtype: np.dtype) -> str:
    """Return the DDL schema for packets: ``shard`` plus one array column per record field."""
    fields = (
        f"{name} array<{_SQL_TYPES[_to_signed_dtype(record_dtype[name]).name]}>"
        for name in record_dtype.names
    )
    return ", ".join(["shard long", *fields])


def pack(
    shard_ids: np.ndarray, records: np.ndarray, max_records: int | None = None
) -> pa.RecordBatch:
    """Pack records into one row per non-empty shard, splitting rows to stay within ``max_records``.

    Array-valued fields are flattened.
    """
    order = np.argsort(shard_ids, kind="stable")
    starts = find_run_starts(shard_ids[order])
    if max_records:
        starts = np.union1d(starts, np.arange(0, len(order), max_records))
    offsets = np.append(starts, len(order))
    columns = {"shard": shard_ids[order[starts]].astype(np.int64)}
    for name in records.dtype.names:
        field_dtype = records.dtype[name]
        values = records[name][order].ravel().view(_to_signed_dtype(field_dtype))
        columns[name] = to_list_array(values, offsets * math.prod(field_dtype.shape))
    return pa.record_batch(columns)


def unpack(packets: pa.Table | pa.RecordBatch, record_dtype: np.dtype) -> np.ndarray:
    """Unpack packets into a single structured array of records."""
    fields = {
        name: np.asarray(pc.list_flatten(packets[name])).reshape(
            -1, *record_dtype[name].shape
        )
        for name in record_dtype.names
    }
    records = np.empty(len(fields[record_dtype.names[0]]), record_dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _to_signed_dtype(field_dtype: np.dtype) -> np.dtype:
    """Return the signed dtype used to reinterpret a field's bits, as Spark has no unsigned types."""
    return np.dtype(field_dtype.base.str.replace("u", "i"))
