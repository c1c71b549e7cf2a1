"""Data selection via importance resampling (DSIR) towards a target corpus (Xie et al. 2023).

Word n-grams are hashed into a fixed number of buckets. Each bucket gets the log ratio of its
probability in the target to that in the corpus, and a document's log importance weight is the sum
of these ratios over its n-grams. Gumbel top-k sampling then selects documents without replacement,
in proportion to the likelihood ratio. Log values are fixed-point integers (thousandths of a nat),
so sums do not depend on the order of addition.

To avoid a global sort of the corpus, a binary search over count aggregations finds the cutoff score
and id. Only the sampled rows are range-partitioned for ranking.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from photomill.llm import arrays
from photomill.llm.corpus import Materializer, doc_id, settle, sanitize_text, workspace
from photomill.session import get_parallelism

UNITS_PER_NAT = 1000

SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hashing of word n-grams of up to ``longest`` words, bucketed by CRC-32.

    Text is tokenized on ASCII whitespace, control characters and punctuation, with A-Z lowercased.
    The words of an n-gram are joined by a single space.
    """

    longest: int = 3
    n_buckets: int = 10_000

    def buckets(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and buckets of all n-grams, for each n from 1 to ``longest``."""
        words = arrays.split_words(
            arrays.flatten(column), arrays.NORMALISE_PUNCTUATION_TABLE
        )
        rows = arrays.row_indices(words.bounds)
        crcs = np.zeros(len(rows), np.uint32)
        for offset in range(self.longest):
            crcs = arrays.extend_crcs(
                crcs, words.data, words.starts[offset:], words.lengths[offset:]
            )
            same_row = rows[offset:] == rows[: len(crcs)]
            yield rows[offset:][same_row], crcs[same_row] % self.n_buckets
            crcs = arrays.extend_crcs_by_byte(crcs[:-1], arrays.SPACE)

    def counts(self, texts: DataFrame) -> list[int]:
        """Count n-grams per bucket over all texts. Each task emits at most one row per bucket."""

        def count_buckets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for batch in arrays.slice_batches(batches, SLICE_BYTES):
                for _, buckets in self.buckets(batch["text"]):
                    counts += np.bincount(buckets, minlength=self.n_buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts = texts.select(sanitize_text()).mapInArrow(
            count_buckets, "bucket long, n long"
        )
        totals = dict(partial_counts.groupBy("bucket").sum("n").collect())
        return [totals.get(bucket, 0) for bucket in range(self.n_buckets)]


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    features: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` per row.

    Samples ``percent`` percent of the documents with at least ``min_words`` words, rounded down.
    ``rank`` starts at 1, orders by descending score then ascending id, and is null for rows that
    are not sampled.

    Texts are never truncated; null and empty texts have no features and a weight of 0. Every row
    contributes to the log ratios, but rows with the same id and score are one candidate and share
    a rank. Rows with a null id have a null score and are never sampled. An empty target is treated
    as uniform over the buckets. Other columns are not read, and empty input returns no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, got {percent}")
    log_ratios = bucket_log_ratios(features.counts(target), features.counts(docs))
    with workspace(docs.sparkSession) as materialize:
        weighted = compute_importance_weights(docs, log_ratios, features)
        scored = materialize(
            weighted.withColumn("score", F.col("weight") + gumbel_noise(seed))
        )
        eligible = scored.where((F.col("n_words") >= min_words) & F.isnotnull("doc_id"))
        candidates = materialize(eligible.select("doc_id", "score").distinct())
        sampled = candidates.where(
            is_in_top_k(candidates, percent * candidates.count() // 100)
        )
        ranked = scored.join(
            _add_global_rank(sampled, materialize), ["doc_id", "score"], "left"
        )
        return settle(
            ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
        )


def bucket_log_ratios(target: list[int], corpus: list[int]) -> list[int]:
    """Return each bucket's target-to-corpus log ratio with add-one smoothing, rounded down."""
    target_total, corpus_total = (
        float(sum(counts) + len(counts)) for counts in (target, corpus)
    )
    ratios = (
        (t + 1) * corpus_total / ((c + 1) * target_total)
        for t, c in zip(target, corpus)
    )
    return [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]


def compute_importance_weights(
    docs: DataFrame, log_ratios: list[int], features: HashedNgrams
) -> DataFrame:
    """Compute ``n_words``, ``n_features`` and ``weight`` per row, given the bucket log ratios."""
    lookup = np.array(log_ratios, np.int64)

    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, SLICE_BYTES):
            weights = np.zeros(len(batch), np.int64)
            counts = []
            for rows, buckets in features.buckets(batch["text"]):
                np.add.at(weights, rows, lookup[buckets])
                counts.append(np.bincount(rows, minlength=len(batch)))
            columns = {
                "n_words": counts[0],
                "n_features": sum(counts),
                "weight": weights,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = "doc_id long, n_words long, n_features long, weight long"
    return docs.select(doc_id(), sanitize_text()).mapInArrow(compute_weights, schema)


def gumbel_noise(seed: int) -> Column:
    """Return fixed-point standard Gumbel noise, rounded down, determined by seed and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))


def is_in_top_k(candidates: DataFrame, k: int) -> Column:
    """Return a predicate for the top ``k`` distinct rows by ``score``, then lowest ``doc_id``.

    ``candidates`` should be materialized: the search runs up to 64 count jobs per column.
    """
    if k == 0:
        return F.lit(False)
    score = F.col("score")
    tiebreaker = F.bitwise_not("doc_id")
    cutoff, n_above = _find_kth_largest(candidates, score, k)
    tie_cutoff, _ = _find_kth_largest(
        candidates.where(score == cutoff), tiebreaker, k - n_above
    )
    return (score > cutoff) | ((score == cutoff) & (tiebreaker >= tie_cutoff))


def _find_kth_largest(df: DataFrame, value: Column, k: int) -> tuple[int, int]:
    """Return the ``k``-th largest value of an integer column and the number of rows above it.

    Each binary search step is one job that counts the rows in the upper half of the interval. It
    also finds the nearest value on each side of the midpoint, to skip the gaps in a long tail.
    """
    (low, high), n_above = df.agg(F.min(value), F.max(value)).first(), 0
    while low < high:
        in_upper = value >= (low + high + 1) // 2
        aggs = (
            F.count_if(in_upper),
            F.min(F.when(in_upper, value)),
            F.max(F.when(~in_upper, value)),
        )
        n_upper, min_upper, max_lower = (
            df.where(value.between(low, high)).agg(*aggs).first()
        )
        if n_above + n_upper >= k:
            low = min_upper
        else:
            high, n_above = max_lower, n_above + n_upper
    return low, n_above


def _add_global_rank(sampled: DataFrame, materialize: Materializer) -> DataFrame:
    """Add ``rank``: a row's position in its range partition plus the sizes of earlier partitions.

    The partitions are materialized before counting, since Spark resamples range boundaries on
    every evaluation.
    """
    order = F.desc("score"), F.asc("doc_id")
    partitioned = sampled.repartitionByRange(
        get_parallelism(sampled.sparkSession), *order
    )
    position_cols = {
        "range": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    partitioned = materialize(
        partitioned.sortWithinPartitions(*order).withColumns(position_cols)
    )
    sizes = partitioned.groupBy("range").agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    end_ranks = sizes.withColumn("end", F.sum("size").over(Window.orderBy("range")))
    return partitioned.join(end_ranks, "range").selectExpr(
        "doc_id", "score", "end - (last - place) AS rank"
    )
