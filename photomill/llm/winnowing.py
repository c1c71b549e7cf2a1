"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken 2003).

Each k-gram of ``gram_size`` bytes gets a rolling hash, and the minimum of every ``window_size``
consecutive hashes is selected, the rightmost on a tie. Two texts with a common substring of
``gram_size + window_size - 1`` bytes are guaranteed to share a selected hash, whose positions
locate the match. Whitespace and ASCII case are ignored, so reflowing a text preserves its hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from photomill.llm import arrays
from photomill.llm.corpus import let, sanitize_text

SLICE_BYTES = 1 << 16

FINGERPRINT_SCHEMA = "struct<hashes: array<long>, positions: array<int>>"


def fingerprint(
    column: str = "text", gram_size: int = 12, window_size: int = 24
) -> Column:
    """Return a text's selected ``hashes``, in order, and their ``positions`` as UTF-8 byte offsets.

    A text with fewer than ``window_size`` hashes yields its minimum hash, and one shorter than
    ``gram_size`` is padded to that length. Null, empty and blank texts yield two empty lists. Texts
    are never truncated, and identical texts, including duplicate rows, have identical fingerprints.
    This is a column expression: it reads no other column, keeps every row and needs no shuffle.
    """
    if min(gram_size, window_size) < 1:
        raise ValueError("gram and window must be positive")

    @F.arrow_udf(FINGERPRINT_SCHEMA)
    def winnow_udf(texts: pa.Array) -> pa.Array:
        batches = arrays.slice_batches([pa.record_batch({"text": texts})], SLICE_BYTES)
        return pa.concat_arrays(
            [winnow(batch["text"], gram_size, window_size) for batch in batches]
        )

    return winnow_udf(sanitize_text(column))


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left.hashes, right.hashes))
    union_size = F.size(F.array_union(left.hashes, right.hashes))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def find_shared_positions(left: Column, right: Column) -> Column:
    """Return the positions in the left text of the hashes found in both fingerprints."""

    def filter_positions(bound: Column) -> Column:
        source = bound.own
        return F.filter(
            source.positions,
            lambda _, i: F.array_contains(bound.common, source.hashes[i]),
        )

    shared_hashes = F.array_intersect(left.hashes, right.hashes).alias("common")
    return let(F.struct(left.alias("own"), shared_hashes), filter_positions)


def format_fingerprint(column: Column) -> Column:
    """Format a fingerprint as the lower 32 bits of each hash in hexadecimal, space-separated."""
    hex_hashes = F.transform(
        column.hashes, lambda value: F.hex(value.bitwiseAND(0xFFFFFFFF))
    )
    return F.array_join(hex_hashes, " ")


def winnow(column: pa.Array, gram_size: int, window_size: int) -> pa.Array:
    """Compute the fingerprints of an array of non-null texts."""
    data, bounds = arrays.flatten(column)
    normalised = arrays.translate(data, arrays.NORMALISE_WHITESPACE_TABLE)
    source_positions = np.flatnonzero(normalised != arrays.SPACE)
    stripped_bounds = np.searchsorted(source_positions, bounds)
    lengths = np.diff(stripped_bounds)
    gram_counts = np.where(lengths > 0, np.maximum(lengths - gram_size + 1, 1), 0)
    window_counts = np.where(
        lengths > 0, np.maximum(gram_counts - window_size + 1, 1), 0
    )
    # Pad so that even the shortest text has its own window. Padding hashes are never selected.
    starts = arrays.offsets(lengths + gram_size + window_size)
    padded = np.full(starts[-1] + gram_size, arrays.SPACE, np.uint8)
    padded[arrays.concat_ranges(starts[:-1], lengths)] = normalised[source_positions]
    hashes = arrays.rolling_hashes(padded, gram_size) >> 1
    hashes[
        arrays.concat_ranges(starts[:-1] + gram_counts, np.diff(starts) - gram_counts)
    ] = (1 << 63)
    selected = arrays.sliding_window_argmin(hashes, window_size)[
        arrays.concat_ranges(starts[:-1], window_counts)
    ]
    selected = selected[arrays.find_run_starts(selected)]
    list_bounds = np.searchsorted(selected, starts)
    rows = arrays.row_indices(list_bounds)
    positions = (
        source_positions[selected - starts[rows] + stripped_bounds[rows]] - bounds[rows]
    )
    columns = [hashes[selected].view(np.int64), positions.astype(np.int32)]
    fields = [arrays.to_list_array(values, list_bounds) for values in columns]
    return pa.StructArray.from_arrays(fields, ["hashes", "positions"])
