"""A run-length Burrows-Wheeler transform (BWT) index of a text block, with matching statistics.

The index stores the BWT runs and samples the suffix array only at run boundaries (Gagie, Navarro
and Prezza 2018). Patterns are scanned from right to left. While the BWT matches the next byte, an
LF-mapping step extends the match by one. On a mismatch, the search jumps to the boundary of the
preceding or following run of that byte, whichever has the longer common prefix with the pattern
(Boucher et al. 2021). The block's text is kept in memory for that comparison.
"""

import numpy as np

from photomill.llm.arrays import (
    TextBuffer,
    uint64_windows,
    offsets,
    concat_ranges,
    find_run_starts,
)

# Sentinel bytes that never occur in UTF-8: one follows each text, the other ends the block.
SEPARATOR, TERMINATOR = 0xFE, 0xFF

# Patterns are split into lanes of this many positions, which are vectorized in lockstep.
LANE_SIZE = 384


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. The last byte must be unique."""
    order = np.arange(len(data))
    ranks = np.empty(len(data), np.int64)
    tied = order.copy()
    keys = uint64_windows(data, ">u8")[:-1].astype(np.uint64)
    prefix_length = 8
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        starts = find_run_starts(keys[key_order])
        sizes = np.diff(starts, append=len(tied))
        ranks[suffixes] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = ranks[order[tied]] * len(data) + ranks[order[tied] + prefix_length]
        prefix_length *= 2
    return order


class RunLengthIndex:
    """A run-length BWT index of UTF-8 texts or fragments. Matches never cross text boundaries."""

    def __init__(self, texts: TextBuffer):
        data = np.append(
            np.insert(texts.data, texts.bounds[1:], SEPARATOR), np.uint8(TERMINATOR)
        )
        suffix_array = build_suffix_array(data)
        bwt = data[suffix_array - 1]
        self.size = len(data)
        self.starts = find_run_starts(bwt)
        self.heads = bwt[self.starts]
        run_lengths = np.diff(self.starts, append=self.size)
        self._text = uint64_windows(data)
        is_start = np.zeros(self.size + -self.size % 64, bool)
        is_start[self.starts] = True
        self._start_bits = np.packbits(is_start, bitorder="little").view("<u8")
        self._runs_before = offsets(np.bitwise_count(self._start_bits)) - 1
        # A stable sort by byte puts the runs in the order of their LF-mapping target rows.
        lf_order = np.argsort(self.heads, kind="stable")
        self._keys = (
            self.heads[lf_order].astype(np.int64) * self.size + self.starts[lf_order]
        )
        self._targets = offsets(run_lengths[lf_order])
        self._first_samples = suffix_array[self.starts][lf_order]
        self._last_samples = suffix_array[self.starts + run_lengths - 1][lf_order]
        self._shifts = np.empty(len(lf_order), np.int64)
        self._shifts[lf_order] = self._targets[:-1] - self.starts[lf_order]

    def matching_statistics(
        self, patterns: TextBuffer, limit: int, at_least: int = 0
    ) -> np.ndarray:
        """Return the longest match length in bytes at each pattern position, capped at ``limit``.

        Lengths below ``at_least`` may be reported as 0, because a lane stops early once no
        remaining match can reach that length.
        """
        lane_counts = -(-np.diff(patterns.bounds) // LANE_SIZE)
        lane_starts = np.repeat(
            patterns.bounds[:-1], lane_counts
        ) + LANE_SIZE * concat_ranges(0, lane_counts)
        positions = np.minimum(
            lane_starts + LANE_SIZE + limit - 1,
            np.repeat(patterns.bounds[1:], lane_counts),
        )
        windows = uint64_windows(patterns.data)
        statistics = np.zeros(len(patterns.data), np.min_scalar_type(limit))
        rows, lengths = np.zeros((2, len(positions)), np.int64)
        while True:
            active = positions - lane_starts >= np.maximum(at_least - lengths, 1)
            if not active.any():
                return statistics
            lane_starts, positions, rows, lengths = (
                x[active] for x in (lane_starts, positions, rows, lengths)
            )
            next_bytes = patterns.data[positions - 1]
            runs = self._run_of(rows)
            misses = np.flatnonzero(self.heads[runs] != next_bytes)
            jumps = self._jump(
                next_bytes[misses],
                rows[misses],
                lengths[misses],
                windows,
                positions[misses],
            )
            positions, rows, lengths = (
                positions - 1,
                rows + self._shifts[runs],
                lengths + 1,
            )
            rows[misses], lengths[misses] = jumps
            np.minimum(lengths, limit, out=lengths)
            statistics[positions] = np.maximum(statistics[positions], lengths)

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's run index, using a rank query on the run-start bit vector."""
        word_indices = rows >> 6
        prefix_bits = self._start_bits[word_indices] << (~rows & 63).view(np.uint64)
        return self._runs_before[word_indices] + np.bitwise_count(prefix_bits)

    def _jump(
        self,
        next_bytes: np.ndarray,
        rows: np.ndarray,
        lengths: np.ndarray,
        windows: np.ndarray,
        positions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Resume each match from a run of its next byte and return the new rows and lengths."""
        next_bytes = next_bytes.astype(np.int64)
        next_runs = np.searchsorted(self._keys, next_bytes * self.size + rows)

        def compute_lcp(runs: np.ndarray, samples: np.ndarray) -> np.ndarray:
            valid = np.flatnonzero((runs >= 0) & (runs < len(self._keys)))
            valid = valid[self._keys[runs[valid]] // self.size == next_bytes[valid]]
            lcp = np.full(len(runs), -1)
            lcp[valid] = _common_prefix_lengths(
                self._text,
                samples[runs[valid]],
                windows,
                positions[valid],
                lengths[valid],
            )
            return lcp

        prev_lcp = compute_lcp(next_runs - 1, self._last_samples)
        next_lcp = compute_lcp(next_runs, self._first_samples)
        return (
            self._targets[next_runs] - (prev_lcp > next_lcp),
            np.maximum(prev_lcp, next_lcp) + 1,
        )


def _common_prefix_lengths(
    left: np.ndarray,
    left_pos: np.ndarray,
    right: np.ndarray,
    right_pos: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, capped at ``limits``.

    ``left`` and ``right`` are outputs of ``uint64_windows``.
    """
    lcp = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits > 0)
    while len(active):
        diff_bits = (
            left[left_pos[active] + lcp[active]]
            ^ right[right_pos[active] + lcp[active]]
        )
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        active = active[(diff_bits == 0) & (lcp[active] < limits[active])]
    return np.minimum(lcp, limits)
