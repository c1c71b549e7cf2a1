"""Vectorised helpers for the texts in an Arrow batch: tokenisation, hashing and sliding windows."""

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

SPACE = 0x20

# The CRC-32 of each byte value, and the span length at which calling zlib directly becomes faster.
SINGLE_BYTE_CRCS = np.array(
    [zlib.crc32(bytes([byte])) for byte in range(256)], np.uint32
)
LONG_SPAN_BYTES = 48

# A translation table that lowercases A-Z and maps all ASCII whitespace to spaces.
NORMALISE_WHITESPACE_TABLE = bytes(
    SPACE if 9 <= byte <= 13 else byte for byte in range(256)
).lower()

# As above, but every non-alphanumeric ASCII character becomes a space.
NORMALISE_PUNCTUATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


class TextBuffer(NamedTuple):
    """Concatenated byte strings, where string i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Word spans in ``data``. Text i has spans ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


class HashIndex:
    """A linear-probing hash table of 64-bit keys, with vectorised insertion and lookup.

    ``leaders`` holds, for each key, the representative index shared by all its duplicates.
    """

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys, np.uint64(0))
        self._bits = (3 * len(self._keys)).bit_length()
        self._slots = np.full(1 << self._bits, -1, np.int32)
        self.leaders = np.empty(len(keys), np.int32)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            entries = self._slots.take(slots)
            self._slots[slots] = np.where(entries < 0, pending, entries)
            self.leaders[pending] = entries = self._slots.take(slots)
            collided = np.flatnonzero(self._keys.take(entries) != keys)
            pending = pending[collided]
            keys = keys[collided]
            slots = self._next(slots[collided])

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is not found."""
        indices = np.empty(len(keys), np.int32)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            indices[pending] = entries = self._slots.take(slots)
            collided = np.flatnonzero(
                (entries >= 0) & (self._keys.take(entries) != keys)
            )
            pending = pending[collided]
            keys = keys[collided]
            slots = self._next(slots[collided])
        return indices

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_GAMMA >> 64 - self._bits).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        starts = find_run_starts(offsets(sizes)[:-1] // target_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by ``key`` so no group is split, yielding tables with group offsets.

    With many small groups, this is much cheaper than calling a grouped function once per group.
    """
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        starts = find_run_starts(table[key].to_numpy())
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
            table = table.slice(starts[-1])
        buffered = table.to_batches()
    if n_rows := sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered), np.array([0, n_rows])


def flatten(column: pa.Array | pa.ChunkedArray) -> TextBuffer:
    """Return the bytes and offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data = column.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return TextBuffer(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary_array(texts: TextBuffer) -> pa.Array:
    """Convert a text buffer to an Arrow binary array; the inverse of :func:`flatten`."""
    buffers = [
        None,
        pa.py_buffer(texts.bounds.astype(np.int32)),
        pa.py_buffer(texts.data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts.bounds) - 1, buffers)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row i holds ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def extract_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract possibly overlapping spans of ``data`` into an Arrow binary array."""
    return to_binary_array(
        TextBuffer(data[concat_ranges(starts, lengths)], offsets(lengths))
    )


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``counts`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row offsets in ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    bounds = offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and the start of each distinct key in sorted order."""
    order = np.argsort(keys)
    return order, find_run_starts(keys[order])


def find(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for ``queries``; return match indices in ``queries`` and ``sorted_values``."""
    positions = np.searchsorted(sorted_values, queries)
    found = np.flatnonzero(positions < len(sorted_values))
    found = found[sorted_values[positions[found]] == queries[found]]
    return found, positions[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every bit affects every other."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read a zero-padded 64-bit integer at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Replace each byte with its entry in ``table``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(
    texts: TextBuffer, table: bytes = NORMALISE_WHITESPACE_TABLE
) -> WordSpans:
    """Normalise the texts with the translation ``table`` and split them on spaces."""
    data = translate(texts.data, table)
    in_word = np.concatenate([[False], data != SPACE, [False]])
    mid_word = in_word[:-1] & in_word[1:]
    mid_word[texts.bounds] = False
    starts = np.flatnonzero(in_word[1:] & ~mid_word)
    ends = np.flatnonzero(in_word[:-1] & ~mid_word)
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, texts.bounds))


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each word."""
    chunks = uint64_windows(words.data)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        content = chunks[positions] & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(content + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(words.starts, words.lengths)
    long_words = np.flatnonzero(words.lengths > 8)
    n_extra_chunks = (words.lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            words.starts[word_indices] + chunk_offsets,
            words.lengths[word_indices] - chunk_offsets,
        ),
    )
    return hashes


def extend_crcs_by_byte(crcs: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    """Return each running CRC-32 updated with one more byte."""
    return SINGLE_BYTE_CRCS[crcs.astype(np.uint8) ^ byte] ^ (crcs >> 8)


def extend_crcs(
    crcs: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extend each CRC-32 with a span of ``data``. Short spans are vectorised, a byte at a time."""
    crcs = crcs.copy()
    active_spans = np.flatnonzero(lengths < LONG_SPAN_BYTES)
    for offset in range(LONG_SPAN_BYTES):
        active_spans = active_spans[lengths[active_spans] > offset]
        crcs[active_spans] = extend_crcs_by_byte(
            crcs[active_spans], data[starts[active_spans] + offset]
        )
    for span in np.flatnonzero(lengths >= LONG_SPAN_BYTES):
        crcs[span] = zlib.crc32(
            data[starts[span] : starts[span] + lengths[span]], int(crcs[span])
        )
    return crcs


def rolling_hashes(data: np.ndarray, window_size: int, seed: int = 0) -> np.ndarray:
    """Compute the Karp-Rabin hash, modulo 2^64, of every full window of ``window_size`` bytes.

    Each step adds one byte and removes one, so all hashes are differences of a single prefix sum,
    regardless of the window size.
    """
    n_windows = max(len(data) - window_size + 1, 0)
    base = pow(int(GOLDEN_GAMMA), 2 * seed + 1, 2**64)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_powers(pow(base, -1, 2**64), len(data)) * data, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[window_size : window_size + n_windows] - prefix_sums[:n_windows])
        * _powers(base, n_windows)
    )


def sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the rightmost on ties.

    Hashes are compared by their upper 32 bits; the lower 32 bits are used to encode the index.
    """
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes | index_mask) - np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (~minima & index_mask).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
