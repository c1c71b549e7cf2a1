"""Extract n-grams from texts and assign them to shards.

The shard key is the *pivot*, the last word of an n-gram's context. A shard therefore holds all
continuations of its contexts and all left extensions of its n-grams, at every order, so a probability
lookup needs only one record per token. Skewed pivots are *split* across shards by the next word.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photomill.llm import arrays
from photomill.llm.corpus import shares

# Special tokens; all others are 32-bit word hashes. ANY is the last token of a context-only record.
START, END, ANY = 0, 1, 2

SLICE_BYTES = 1 << 19

TOKENS_PER_SHARD = 600_000

BYTES_PER_TOKEN = 6

# Caps every list of shards or split pivots held on the driver. Past this limit, shards get larger.
MAX_SHARDS = 1 << 22

# Default number of equally sized passes in which the shards are joined.
JOIN_PASSES = 6

# Fraction of texts sampled to estimate key frequencies. Estimates affect the plan, not the result.
LOAD_SAMPLE = 0.02

# One token array per n-gram position, with the predicted word last.
Ngrams = Sequence[np.ndarray]


class ShardLayout(NamedTuple):
    """The number of ``shards``, the sorted skewed ``pivots``, and the number of ``parts`` for each."""

    order: int
    shards: int
    pivots: np.ndarray
    parts: np.ndarray

    def record(self, **extra_fields: str) -> np.dtype:
        """Return a structured dtype for an n-gram's tokens followed by ``extra_fields``."""
        return np.dtype(
            [
                *((f"w{position}", "u4") for position in range(self.order)),
                *extra_fields.items(),
            ]
        )

    def grams(self, records: np.ndarray) -> Ngrams:
        """Extract the token arrays from n-gram records."""
        return [records[f"w{position}"] for position in range(self.order)]

    def is_split(self, pivots: np.ndarray) -> np.ndarray:
        """Return a mask of the given pivots that are split across shards."""
        prefilter = np.zeros(1 << 16, bool)
        prefilter[self.pivots.astype(np.uint16)] = True
        mask = prefilter[pivots.astype(np.uint16)]
        candidate_idx = np.flatnonzero(mask)
        mask[candidate_idx] = False
        mask[candidate_idx[arrays.find(self.pivots, pivots[candidate_idx])[0]]] = True
        return mask

    def route(
        self, texts: pa.Array, pass_index: int = 0, num_passes: int = 1
    ) -> tuple[np.ndarray, Ngrams, np.ndarray]:
        """Return the shard, tokens and row index of n-grams with ``shard % num_passes == pass_index``.

        Each word and each END token ends one n-gram. An n-gram with a split pivot also emits a
        context-only record, whose shard does not depend on the next word.
        """
        tokens, offsets = tokenise(texts, self.order - 1)
        base_shards = tokens[:-1] % np.uint32(self.shards)
        split = self.is_split(tokens[:-1])
        is_eligible = (split | (base_shards % np.uint32(num_passes) == pass_index)) & (
            tokens[1:] != START
        )
        unsplit = np.flatnonzero(is_eligible & ~split)
        split = np.flatnonzero(is_eligible & split)
        num_parts = self.parts[np.searchsorted(self.pivots, tokens[split])]
        prev_tokens = tokens[split - 1] if self.order > 2 else 0
        salts = [
            np.zeros(len(unsplit), np.int64),
            tokens[split + 1] % num_parts,
            prev_tokens % num_parts,
        ]

        positions = np.concatenate([unsplit, split, split])
        shard_ids = (base_shards[positions] + np.concatenate(salts)) % self.shards
        selected_idx = np.flatnonzero(shard_ids % num_passes == pass_index)
        positions = positions[selected_idx]
        ngrams = [tokens[positions + shift] for shift in range(2 - self.order, 2)]
        ngrams[-1][selected_idx >= len(unsplit) + len(split)] = ANY
        return (
            shard_ids[selected_idx],
            ngrams,
            np.searchsorted(offsets, positions, "right") - 1,
        )

    def bare_pivots(self) -> tuple[np.ndarray, Ngrams]:
        """Return shard ids and context-only n-grams that replicate each split pivot to all its parts."""
        pivots = np.repeat(self.pivots, self.parts)
        padding = [np.full_like(pivots, START)] * (self.order - 2)
        shard_ids = (pivots + arrays.concat_ranges(0, self.parts)) % self.shards
        return shard_ids, [*padding, pivots, np.full_like(pivots, ANY)]


def plan_shard_layout(texts: DataFrame, order: int) -> ShardLayout:
    """Plan the n-gram shards for ``texts`` so that no pivot fills more than half a shard.

    Every shard that a text queries returns a partial sum, so the shard count is kept to a minimum.
    """
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    target_shards = max(total_bytes // (BYTES_PER_TOKEN * TOKENS_PER_SHARD), 1)
    num_shards = min(-(-target_shards // JOIN_PASSES) * JOIN_PASSES, MAX_SHARDS)
    pivots, num_parts = find_skewed_keys(
        texts, lambda column: tokenise(column)[0], TOKENS_PER_SHARD // 2
    )
    return ShardLayout(
        order, num_shards, pivots.astype(np.uint32), np.minimum(num_parts, num_shards)
    )


def find_skewed_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray], limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys with an estimated count above ``limit``, and each one's partition count."""

    def count_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, SLICE_BYTES):
            keys, counts = np.unique(extract_keys(batch["text"]), return_counts=True)
            yield pa.record_batch({"key": keys.astype(np.int64), "load": counts})

    sample_counts = texts.sample(LOAD_SAMPLE, seed=0).mapInArrow(
        count_keys, "key long, load long"
    )
    part_counts = sample_counts.groupBy("key").agg(
        shares(F.sum("load") / LOAD_SAMPLE, limit).alias("parts")
    )
    skewed_keys = (
        part_counts.where("parts > 1").orderBy(F.desc("parts"), "key").limit(MAX_SHARDS)
    )
    skewed_keys = skewed_keys.toArrow().sort_by("key")
    return skewed_keys["key"].to_numpy(), skewed_keys["parts"].to_numpy()


def tokenise(
    column: pa.Array, num_start_tokens: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat token array, with each text wrapped in START and END, and the text offsets."""
    words = arrays.split_words(arrays.flatten(column))
    word_counts = np.diff(words.bounds)
    offsets = arrays.offsets(word_counts + num_start_tokens + 1)
    tokens = np.full(offsets[-1], START, np.uint32)
    tokens[offsets[1:] - 1] = END
    hashes = np.maximum(arrays.hash_words(words) >> 32, ANY + 1)
    tokens[arrays.concat_ranges(offsets[:-1] + num_start_tokens, word_counts)] = hashes
    return tokens, offsets


def ngram_keys(ngrams: Ngrams) -> np.ndarray:
    """Return a 64-bit key per n-gram. Up to two tokens are bit-packed; longer n-grams are hashed."""
    prev_tokens = ngrams[-2].astype(np.uint64) if len(ngrams) > 1 else np.uint64(ANY)
    keys = prev_tokens << 32 | ngrams[-1]
    for tokens in reversed(ngrams[:-2]):
        keys = arrays.mix64(keys + arrays.GOLDEN_GAMMA) + tokens
    return keys
