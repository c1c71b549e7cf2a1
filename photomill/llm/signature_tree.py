"""Set similarity join within one task, by dual traversal of signature trees (Mamoulis 2003).

A leaf stores a set's size and token bitmap. An internal node stores the OR of its children's
bitmaps and the range of their sizes. The number of bits two nodes share is an upper bound on the
overlap of any two sets below them, so node pairs that cannot reach the threshold are pruned.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from photomill.llm import arrays

FAN_OUT = 4

# Bitmaps are compared in chunks of about this many 64-bit words.
CHUNK_WORDS = 1 << 18


class Level(NamedTuple):
    """The nodes at one tree level. ``most_bits`` is the maximum popcount of any descendant leaf."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_bits: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level, where node i merges ``FAN_OUT`` nodes from ``FAN_OUT * i`` on."""
        starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.maximum
        return Level(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )

    def take(self, indices: np.ndarray) -> "Level":
        """Return the nodes at ``indices``, in the order given."""
        return Level(*(values[indices] for values in self))


def build_leaves(tokens: np.ndarray, bounds: np.ndarray) -> Level:
    """Build a leaf for each set ``tokens[bounds[i]:bounds[i + 1]]``.

    Each token found in at least two sets gets its own bit; the others need none. The bits that two
    leaves share are therefore exactly their intersection.
    """
    order, starts = arrays.sort_and_group(tokens)
    token_counts = np.diff(starts, append=len(tokens))
    is_shared = token_counts > 1
    rows = arrays.row_indices(bounds)[order[np.repeat(is_shared, token_counts)]]
    bits = np.repeat(
        np.arange(is_shared.sum(), dtype=np.uint64), token_counts[is_shared]
    )
    sizes = np.diff(bounds).astype(np.int64)
    bitmaps = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(bitmaps, (rows, bits >> 6), np.uint64(1) << (bits & 63))
    return Level(bitmaps, sizes, sizes, np.bincount(rows, minlength=len(sizes)))


def build_tree(leaves: Level, height: int) -> list[Level]:
    """Build the tree levels from the leaves up to ``height``."""
    levels = [leaves]
    while len(levels) <= height:
        levels.append(levels[-1].parents())
    return levels


def find_similar_leaf_pairs(
    one: Level, other: Level | None, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all leaf pairs across the two sides with Jaccard similarity of at least ``percent``.

    If ``other`` is None, perform a self-join and return each pair once.
    """
    is_self_join, other = other is None, other or one
    height = 0
    while FAN_OUT**height < max(len(one.bitmaps), len(other.bitmaps)):
        height += 1
    left_tree = build_tree(one, height)
    trees = left_tree, left_tree if is_self_join else build_tree(other, height)
    left = right = np.zeros(1, np.int64)
    for level in reversed(range(height + 1)):
        nodes = [tree[level] for tree in trees]
        if level < height:
            left, right = _child_pairs(left, right, nodes)
        if is_self_join:
            is_ordered = left <= right if level else left < right
            left, right = left[is_ordered], right[is_ordered]
        left, right = _hopeful_pairs(left, right, *nodes, percent)
    return left, right


def _child_pairs(
    left: np.ndarray, right: np.ndarray, children: Sequence[Level]
) -> tuple[np.ndarray, np.ndarray]:
    left_offset, right_offset = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    left = FAN_OUT * left[:, None] + left_offset
    right = FAN_OUT * right[:, None] + right_offset
    in_bounds = (left < len(children[0].bitmaps)) & (right < len(children[1].bitmaps))
    return left[in_bounds], right[in_bounds]


def _hopeful_pairs(
    left: np.ndarray, right: np.ndarray, one: Level, other: Level, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep node pairs whose overlap bound meets the threshold for the smallest feasible set sizes.

    The size filter runs first, which avoids the bitmap comparison for most pairs.
    """
    min_left_size = np.maximum(
        one.smallest[left], -(-percent * other.smallest[right] // 100)
    )
    min_right_size = np.maximum(
        other.smallest[right], -(-percent * one.smallest[left] // 100)
    )
    min_overlap = -(-percent * (min_left_size + min_right_size) // (100 + percent))
    feasible = (min_left_size <= one.largest[left]) & (
        min_right_size <= other.largest[right]
    )
    feasible &= np.minimum(one.most_bits[left], other.most_bits[right]) >= min_overlap
    left, right, min_overlap = left[feasible], right[feasible], min_overlap[feasible]
    overlap = np.empty(len(left), np.int64)
    step = CHUNK_WORDS // one.bitmaps.shape[1] + 1
    for chunk in (slice(start, start + step) for start in range(0, len(left), step)):
        intersection = one.bitmaps[left[chunk]] & other.bitmaps[right[chunk]]
        overlap[chunk] = np.bitwise_count(intersection).sum(axis=1)
    return left[overlap >= min_overlap], right[overlap >= min_overlap]
