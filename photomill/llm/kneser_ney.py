"""Sharded interpolated modified Kneser-Ney language model (Chen and Goodman 1998).

Each text is one sequence of lower-cased words between start and end tokens. Only highest-order
n-gram counts are stored; each shard derives its lower orders and probabilities on demand.
Cross-shard sums (for unigrams and the contexts of split pivots) are aggregated once during
training and replicated to every shard that needs them.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photomill.llm import arrays, packets
from photomill.llm.arrays import HashIndex
from photomill.llm.corpus import settle, sanitize_text
from photomill.llm.ngram_shards import (
    ANY,
    END,
    START,
    Ngrams,
    ShardLayout,
    ngram_keys,
    plan_shard_layout,
)

# Discounts and weights are rounded to multiples of this step so their sums are order-independent.
QUANTIZATION_STEP = 2.0**-24

SLICE_BYTES = 4 << 20

# Histogram bins for n-gram counts: 0, 1, 2, 3, 4 and 5+.
NUM_COUNT_BINS = 6

# A context's total count and the mass freed by discounting, or a unigram count.
CONTEXT_SUM_DTYPE = np.dtype([("key", "u8"), ("total", "f8"), ("freed", "f8")])

# Distinguishes unigram count keys from context keys, since contexts never follow an end token.
WORD_BIT = np.uint64(END << 32)


class Level(NamedTuple):
    """A shard's distinct n-grams of one order. ``suffixes`` indexes into the next lower order."""

    grams: Ngrams
    raw: np.ndarray
    counts: np.ndarray
    suffixes: np.ndarray


class SmoothingParams(NamedTuple):
    """Model-wide smoothing parameters. ``discounts`` is keyed by n-gram order."""

    min_count: int
    discounts: dict[int, list[float]]
    word_total: int = 1
    unknown_probability: float = 1.0

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return ``counts`` minus the discounts for the given n-gram order."""
        return (
            counts
            - _quantize([0, *self.discounts[order]])[np.minimum(counts, 3).astype(int)]
        )

    def kept(self, level: Level) -> np.ndarray:
        """Return a level's discounted counts, with zero for pruned n-grams."""
        return self.discounted(len(level.grams), level.counts) * (
            level.raw >= self.min_count
        )

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        """Compute unigram probabilities from continuation counts."""
        return self.discounted(1, counts) / self.word_total + self.unknown_probability


class LanguageModel(NamedTuple):
    """A trained model. ``table`` holds each shard's packets of counts and cross-shard sums."""

    layout: ShardLayout
    smoothing: SmoothingParams
    end_probability: float
    table: DataFrame


def train_language_model(
    reference_docs: DataFrame, order: int = 3, min_count: int = 1
) -> LanguageModel:
    """Train a language model on the ``text`` column of ``reference_docs``.

    All n-grams contribute to discounts, totals and lower orders. N-grams of two or more words that
    occur fewer than ``min_count`` times are pruned and their mass goes to the lower order, which
    prevents the model from memorising its training data. By default no n-gram is pruned.

    Null and empty texts are empty sequences. With no training data, every token has probability 1.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    texts = reference_docs.select(sanitize_text())
    layout = plan_shard_layout(texts, order)
    counts = settle(_count_ngrams(texts, layout))
    histograms = (
        _sum_histograms(counts, (order - 1) * NUM_COUNT_BINS)
        .reshape(order - 1, -1)
        .tolist()
    )
    discounts = {
        n: estimate_discounts(dict(enumerate(hist)))
        for n, hist in enumerate(histograms, 2)
    }

    sums = settle(
        _aggregate_cross_shard_sums(
            counts, layout, SmoothingParams(min_count, discounts)
        )
    )
    *unigram_hist, total, end_count = _sum_histograms(sums, NUM_COUNT_BINS + 2).tolist()
    discounts = {1: estimate_discounts(dict(enumerate(unigram_hist))), **discounts}
    # Spread the discounted unigram mass uniformly over the vocabulary plus one unknown word.
    discount_mass = float(
        _quantize(discounts[1])
        @ [unigram_hist[1], unigram_hist[2], sum(unigram_hist[3:])]
    )
    unknown_probability = (
        discount_mass / total / (sum(unigram_hist[1:]) + 1) if total else 1.0
    )
    smoothing = SmoothingParams(min_count, discounts, total or 1, unknown_probability)
    table = counts.unionByName(sums, allowMissingColumns=True).drop("tally")
    return LanguageModel(
        layout, smoothing, float(smoothing.word_probability(end_count)), table
    )


def estimate_discounts(histogram: dict[int, int]) -> list[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with each count.

    Falls back to the standard 0.5, 1 and 1.5 when there is too little data for an estimate.
    """
    if all(histogram.get(count) for count in (1, 2, 3, 4)):
        ratio = histogram[1] / (histogram[1] + 2 * histogram[2])
        discounts = [
            k - (k + 1) * ratio * histogram[k + 1] / histogram[k] for k in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return [0.5, 1.0, 1.5]


class ModelShard:
    """Scoring weights derived from one shard of the model table.

    An n-gram's weight is the log ratio of its last word's probability to the back-off estimate.
    A context's weight is the log of its back-off factor; a pivot also adds the log ratio of its
    probability to an unknown word's. These terms telescope: a text's log probability is the sum of
    its weights, plus the unknown-word log probability per word, plus that of the end token.
    """

    def __init__(self, rows: pa.Table, layout: ShardLayout, smoothing: SmoothingParams):
        self.layout, self.levels = layout, []
        global_sums = packets.unpack(rows, CONTEXT_SUM_DTYPE)
        index = HashIndex(global_sums["key"])

        def word_probability(words: np.ndarray) -> np.ndarray:
            counts = _lookup_or_zero(
                index, global_sums["total"], words.astype(np.uint32) | WORD_BIT
            )
            return smoothing.word_probability(counts)

        levels = _build_levels(packets.unpack(rows, layout.record(raw="i8")), layout)
        probability = word_probability(levels[0].grams[0])
        for level in levels[1:]:
            discounted_counts = smoothing.kept(level)
            sums, context_ids = _context_sums(level, discounted_counts)
            positions = index.places(sums["key"])
            sums[positions >= 0] = global_sums[positions[positions >= 0]]
            total = np.maximum(sums["total"], 1)
            backoff = np.where(sums["total"] > 0, sums["freed"] / total, 1)
            backoff_probability = backoff[context_ids] * probability[level.suffixes]
            probability = discounted_counts / total[context_ids] + backoff_probability
            if len(level.grams) == 2:
                backoff *= word_probability(sums["key"]) / smoothing.unknown_probability
            ngram_weights = HashIndex(ngram_keys(level.grams)), _quantize(
                np.log(probability / backoff_probability)
            )
            self.levels.append(
                (ngram_weights, (HashIndex(sums["key"]), _quantize(np.log(backoff))))
            )

    def weigh(self, grams: Ngrams) -> np.ndarray:
        """Sum the weights of each routed n-gram's suffixes and their contexts."""
        ngram_scores, context_scores = np.zeros((2, len(grams[0])))
        for order, (ngram_weights, backoff_weights) in enumerate(self.levels, 2):
            ngram_scores += _lookup_or_zero(*ngram_weights, ngram_keys(grams[-order:]))
            context_scores += _lookup_or_zero(
                *backoff_weights, ngram_keys(grams[-order:-1])
            )
        # For a split pivot, only the shard with the context-only record is sure to have the context.
        return ngram_scores + context_scores * (
            (grams[-1] == ANY) | ~self.layout.is_split(grams[-2])
        )


def _count_ngrams(texts: DataFrame, layout: ShardLayout) -> DataFrame:
    """Return each shard's highest-order n-gram counts and a count histogram per order above one."""
    record_dtype = layout.record(raw="i8")

    def merge_counts(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order, starts = arrays.sort_and_group(ngram_keys(layout.grams(records)))
        distinct = records.take(order[starts])
        distinct["raw"] = np.add.reduceat(records["raw"][order], starts)
        return distinct, order[starts]

    def map_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, SLICE_BYTES):
            shards, grams, _ = layout.route(batch["text"])
            records, indices = merge_counts(
                packets.make_records(record_dtype, *grams, grams[-1] != ANY)
            )
            yield packets.pack(shards[indices], records)

    def reduce_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        records = np.empty(0, record_dtype)
        for batch in batches:
            records, _ = merge_counts(
                np.concatenate([records, packets.unpack(batch, record_dtype)])
            )
        histograms = np.concatenate(
            [
                _count_histogram(level.counts)
                for level in _build_levels(records, layout)[1:]
            ]
        )
        # Sort so that equal pivots are adjacent and compress well.
        records = records.take(np.argsort(ngram_keys(layout.grams(records)[-2:])))
        yield _to_storage_batch(
            np.full(len(records), key[0].as_py()), records, histograms
        )

    partial_counts = texts.mapInArrow(map_counts, packets.schema(record_dtype))
    if len(layout.pivots):
        shards, pivot_grams = layout.bare_pivots()
        placeholders = pa.table(
            packets.pack(shards, packets.make_records(record_dtype, *pivot_grams, 0))
        )
        partial_counts = partial_counts.union(
            texts.sparkSession.createDataFrame(placeholders, partial_counts.schema)
        )
    return partial_counts.groupBy("shard").applyInArrow(
        reduce_counts, _storage_schema(record_dtype)
    )


def _aggregate_cross_shard_sums(
    counts: DataFrame, layout: ShardLayout, smoothing: SmoothingParams
) -> DataFrame:
    """Aggregate partial sums across shards and route each total back to its contributing shards."""
    partial_dtype = np.dtype([*CONTEXT_SUM_DTYPE.descr, ("sender", "i4")])

    def map_sums(key: tuple, rows: pa.Table) -> pa.Table:
        unigrams, *levels = _build_levels(
            packets.unpack(rows, layout.record(raw="i8")), layout
        )
        # A shard also needs the counts of its pivots, even if it contributes nothing to them.
        tokens = np.concatenate([unigrams.grams[0], levels[0].grams[0]])
        values = np.zeros((2, len(tokens)))
        values[0, : len(unigrams.counts)] = unigrams.counts
        sums = [_sum_by_key(tokens | WORD_BIT, *values)[0]]
        for level in levels:
            local_sums, context_ids = _context_sums(level, smoothing.kept(level))
            sums.append(
                local_sums[
                    np.bincount(context_ids, layout.is_split(level.grams[-2])) > 0
                ]
            )
        sums = np.concatenate(sums)
        partials = packets.make_records(
            partial_dtype,
            *(sums[name] for name in CONTEXT_SUM_DTYPE.names),
            key[0].as_py(),
        )
        return pa.table(
            packets.pack(arrays.mix64(sums["key"]) % layout.shards, partials)
        )

    def reduce_sums(rows: pa.Table) -> pa.Table:
        partials = packets.unpack(rows, partial_dtype)
        sums, inverse = _sum_by_key(
            partials["key"], partials["total"], partials["freed"]
        )
        unigram_counts = sums["total"][sums["key"] >> 32 == END].astype(np.int64)
        end_count = int(sums["total"][sums["key"] == END | WORD_BIT].sum())
        count_stats = np.append(
            _count_histogram(unigram_counts), [unigram_counts.sum(), end_count]
        )
        return pa.table(
            _to_storage_batch(partials["sender"], sums[inverse], count_stats)
        )

    partial_sums = (
        counts.drop("tally")
        .groupBy("shard")
        .applyInArrow(map_sums, packets.schema(partial_dtype))
    )
    return partial_sums.groupBy("shard").applyInArrow(
        reduce_sums, _storage_schema(CONTEXT_SUM_DTYPE)
    )


def _build_levels(records: np.ndarray, layout: ShardLayout) -> list[Level]:
    """Build one level per order, from unigrams up. Lower orders use continuation counts."""
    grams, raw, counts, levels = (
        layout.grams(records),
        records["raw"],
        records["raw"],
        [],
    )
    while len(grams) > 1:
        # Nothing precedes a start token, so use the raw count there. Extra start tokens are padding.
        counts = np.where(grams[0] == START, raw, counts) * (grams[1] != START)
        unique_indices, suffixes = _distinct(ngram_keys(grams[1:]))
        levels.append(Level(grams, raw, counts, suffixes))
        grams, raw = [tokens[unique_indices] for tokens in grams[1:]], np.bincount(
            suffixes, raw
        )
        counts = np.bincount(suffixes) * (raw > 0)
    return [Level(grams, raw, counts, np.empty(0, int)), *reversed(levels)]


def _context_sums(
    level: Level, discounted_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _sum_by_key(
        ngram_keys(level.grams[:-1]), level.counts, level.counts - discounted_counts
    )


def _sum_by_key(
    keys: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ``CONTEXT_SUM_DTYPE`` record per distinct key, and each input key's record index."""
    unique_indices, inverse = _distinct(keys)
    sums = (np.bincount(inverse, column) for column in columns)
    return packets.make_records(CONTEXT_SUM_DTYPE, keys[unique_indices], *sums), inverse


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one input index per distinct key, and each key's index among the distinct keys."""
    representatives = HashIndex(keys).leaders
    is_representative = representatives == np.arange(len(keys))
    return (
        np.flatnonzero(is_representative),
        np.cumsum(is_representative).take(representatives) - 1,
    )


def _lookup_or_zero(
    index: HashIndex, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return the value for each key, or 0 if the key is missing."""
    return np.append(values, 0).take(index.places(keys))


def _quantize(values: np.ndarray | list[float]) -> np.ndarray:
    return np.rint(np.asarray(values) / QUANTIZATION_STEP) * QUANTIZATION_STEP


def _count_histogram(counts: np.ndarray) -> np.ndarray:
    return np.bincount(
        np.minimum(counts, NUM_COUNT_BINS - 1).astype(int), minlength=NUM_COUNT_BINS
    )


def _storage_schema(record_dtype: np.dtype) -> str:
    return f"{packets.schema(record_dtype)}, tally array<long>"


def _to_storage_batch(
    shards: np.ndarray, records: np.ndarray, count_stats: np.ndarray
) -> pa.RecordBatch:
    """Pack records into storage-sized packets, attaching ``count_stats`` to the first only."""
    rows = packets.pack(shards, records, packets.MAX_STORED_PACKET_RECORDS)
    offsets = np.minimum(np.arange(len(rows) + 1), 1) * len(count_stats)
    return rows.append_column("tally", arrays.to_list_array(count_stats, offsets))


def _sum_histograms(table: DataFrame, size: int) -> np.ndarray:
    sums = dict(table.select(F.posexplode("tally")).groupBy("pos").sum("col").collect())
    return np.array([sums.get(pos, 0) for pos in range(size)])
