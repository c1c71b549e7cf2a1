"""Word shingles and their HyperMinHash sketches (Yu and Weber 2017).

Each shingle is hashed to a bucket, and each bucket stores its minimum hash in a 16-bit register:
the number of leading zeros, then the ten bits after the leading one. This takes a quarter of the
space of MinHash at the cost of a few random collisions, which the similarity estimate corrects for.
"""

import numpy as np
import pyarrow as pa

from photomill.llm import arrays

BUCKET_BITS, ZERO_BITS, MANTISSA_BITS = 8, 5, 10

NUM_BUCKETS = 1 << BUCKET_BITS

# Flags an empty bucket, whose register is copied from another to keep LSH bands selective.
DENSIFIED_FLAG = 1 << (ZERO_BITS + MANTISSA_BITS)

COMPARISON_BATCH_SIZE = 1 << 20


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased word shingles.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = arrays.split_words(arrays.flatten(texts))
    word_counts = np.diff(words.bounds)
    offsets = arrays.offsets(word_counts + shingle_size - 1)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], word_counts)] = arrays.hash_words(words)
    hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(shingle_size):
        hashes = arrays.mix64(hashes + padded[i : i + len(hashes)])
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(offsets, shingle_counts)
    )
    return [shingles[arrays.find_run_starts(shingles)] for shingles in sorted_hashes]


def compute_sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Compute one sketch (a row of registers) for each set of hashes."""
    hashes = np.concatenate(hash_sets)
    sizes = [len(shingles) for shingles in hash_sets]
    indices = np.repeat(np.arange(len(hash_sets)) * NUM_BUCKETS, sizes) + (
        hashes % NUM_BUCKETS
    ).view(np.int64)
    min_hashes = np.full(len(hash_sets) * NUM_BUCKETS, 1.0)
    np.minimum.at(min_hashes, indices, (hashes >> 11) * 2.0**-53)
    fraction, exponent = np.frexp(np.maximum(min_hashes, 2.0 ** -(1 << ZERO_BITS)))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.where(
        min_hashes < 1, -exponent << MANTISSA_BITS | mantissa, DENSIFIED_FLAG
    )
    return _densify(registers.astype("<u2").reshape(len(hash_sets), NUM_BUCKETS))


def count_matches(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the matching buckets, and the buckets occupied in either sketch, for each pair."""
    matches = np.count_nonzero((left == right) & (left < DENSIFIED_FLAG), axis=-1)
    return matches, np.count_nonzero((left & right) < DENSIFIED_FLAG, axis=-1)


def count_cross_matches(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute :func:`count_matches` for every left/right sketch pair, returning two matrices."""
    left_registers = np.where(left < DENSIFIED_FLAG, left, DENSIFIED_FLAG).T.copy()[
        :, :, None
    ]
    right_registers = np.where(
        right < DENSIFIED_FLAG, right, DENSIFIED_FLAG + 1
    ).T.copy()[:, None]
    matches = np.zeros((len(left), len(right)), np.uint16)
    step = COMPARISON_BATCH_SIZE // (matches.size + 1) + 1
    for buckets in (
        slice(start, start + step) for start in range(0, NUM_BUCKETS, step)
    ):
        matches += (left_registers[buckets] == right_registers[buckets]).sum(
            axis=0, dtype=np.uint16
        )
    left_empty, right_empty = (
        (sketches >= DENSIFIED_FLAG).astype(np.float32) for sketches in (left, right)
    )
    return matches, NUM_BUCKETS - left_empty @ right_empty.T


def estimate_jaccard(
    matches: np.ndarray,
    occupied: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of non-empty sets from the output of :func:`count_matches`."""
    collisions = expected_collisions(left_size, right_size)
    return np.maximum(matches - collisions, 0) / (occupied - collisions)


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions for two disjoint sets of the given sizes.

    Minimum hashes are exponentially distributed with the bucket load as the rate, and a register
    near x covers a range of about x ln 2 / 2^10. Integrating over x gives this closed form.
    """
    load = (left_size + right_size) / NUM_BUCKETS
    left_fraction = left_size / (left_size + right_size)
    integral = left_fraction * (1 - left_fraction) * (1 - np.exp(-load) * (1 + load))
    return NUM_BUCKETS * integral * np.log(2) / (1 << MANTISSA_BITS)


def may_reach_threshold(
    threshold: float,
    matches: np.ndarray,
    occupied: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
) -> np.ndarray:
    """Return False where the size ratio or the estimate plus five standard errors rules out ``threshold``."""
    estimate = estimate_jaccard(matches, occupied, left_size, right_size)
    unsampled_fraction = np.maximum(
        1 - occupied * (1 + threshold) / (left_size + right_size), 0
    )
    std_error = np.sqrt(threshold * (1 - threshold) / occupied * unsampled_fraction)
    size_ratio = np.minimum(left_size, right_size) / np.maximum(left_size, right_size)
    return (
        np.minimum(estimate + 5 * std_error, size_ratio) >= threshold - 1 / NUM_BUCKETS
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first occupied one in its probe order (Shrivastava 2017)."""
    sort_keys = arrays.mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64))
    probe_order = sort_keys.reshape(NUM_BUCKETS, NUM_BUCKETS).argsort(axis=0)
    is_occupied = registers < DENSIFIED_FLAG
    dense = registers.copy()
    rows, buckets = np.nonzero(~is_occupied & is_occupied.any(axis=1, keepdims=True))
    for probe in probe_order:
        found = is_occupied[rows, probe[buckets]]
        dense[rows[found], buckets[found]] |= registers[
            rows[found], probe[buckets[found]]
        ]
        rows, buckets = rows[~found], buckets[~found]
    return dense
