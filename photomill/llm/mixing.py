"""Mix sources to target weights on a low-discrepancy schedule, using only built-in functions.

Each source's documents are shuffled once per epoch and split into blocks with a fixed word count,
up to the source's target. Training reads one block per slot. Slot i maps to the golden-ratio point
i / phi modulo 1 and is assigned to the source whose cumulative weight interval contains that point,
so every contiguous range of slots approximates the target proportions.

Documents, slots and sources are all DataFrames. Only a few aggregates are collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photomill.functions.draws import KeyedRandom
from photomill.llm.corpus import (
    WORD_PATTERN,
    Materializer,
    broadcast_if_small,
    doc_id,
    join_results,
    settle,
    text_hash,
    sanitize_text,
    workspace,
)
from photomill.operators.ranking import (
    BLOCKS_PER_TASK,
    with_random_row_numbers,
    with_row_numbers,
    with_running_sums,
)
from photomill.session import get_parallelism

GOLDEN_RATIO = (1 + math.sqrt(5)) / 2

SourceWeights = Mapping[str | None, float] | Sequence[float]


class MixResult(NamedTuple):
    """The result of :func:`mix_sources`.

    ``documents`` has one row per input row, with ``doc_id``, ``text_hash``, ``size``,
    ``source_size``, the source's ``target``, ``taken`` (words sampled, including repeats) and
    ``slots`` (the slot where the document starts in each epoch).

    ``schedule`` is the read order. Each row places ``n_words`` words of ``doc_id``, starting at
    ``first_word``, at word offset ``place`` of the block in ``slot``, for ``epoch`` of ``source``.
    """

    documents: DataFrame
    schedule: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixResult:
    """Allocate ``budget`` times the corpus word count across ``source`` values by weight.

    ``weights`` is either a mapping from source to weight (0 if absent) or a sequence that is cycled
    over the sources sorted by name, nulls last. No source is read more than ``max_epochs`` times;
    any shortfall is redistributed to the others. Each target is met to the nearest word.

    A null source is treated as a separate source. Texts without words are never sampled, and long
    texts span multiple blocks. Duplicate rows and rows with a null id count as separate documents.
    Other columns are ignored, empty input gives empty output, and the result is deterministic.
    """
    size = (
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = docs.select(doc_id(), text_hash(), F.col("source").cast("string"), size)
    with workspace(docs.sparkSession) as materialize:
        doc_sizes = materialize(
            doc_sizes.withColumn("row", F.monotonically_increasing_id())
        )
        sources = _plan_sources(
            doc_sizes, weights, budget, max_epochs, block_words, materialize
        )
        planned_docs = doc_sizes.join(
            sources, F.col("source").eqNullSafe(F.col("name"))
        )
        segments = _split_into_blocks(planned_docs, block_words, seed)
        schedule = settle(
            segments.join(
                _assign_slots(sources, seed, materialize), ["source_no", "block"]
            )
        )
        start_slots = F.collect_list(
            F.when(F.col("first_word") == 0, F.struct("epoch", "slot"))
        )
        usage_aggs = F.sum("n_words").alias("taken"), F.sort_array(
            start_slots
        ).slot.alias("slots")
        documents = planned_docs.join(
            schedule.groupBy("row").agg(*usage_aggs), "row", "left"
        ).select(
            *("doc_id", "text_hash", "source", "size", "source_size", "target"),
            F.zeroifnull("taken").alias("taken"),
            F.coalesce("slots", F.array()).alias("slots"),
        )
        return MixResult(
            settle(documents),
            schedule.select(
                "slot", "place", "source", "epoch", "doc_id", "first_word", "n_words"
            ),
        )


def repeat_documents(docs: DataFrame, mix: MixResult) -> DataFrame:
    """Repeat each row of ``docs`` as many times as the mix reads it, ordered by starting slot.

    Intended for steps that need whole documents. A document truncated by its source's target is
    included if at least half of it is sampled. Rows with the same id and text share their slots.
    """
    num_repeats = F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int")
    slots = F.slice(F.max(F.struct("taken", "slots")).slots, 1, num_repeats).alias(
        "slots"
    )
    doc_slots = mix.documents.groupBy("doc_id", "text_hash").agg(slots)
    doc_slots = settle(
        doc_slots.select("doc_id", "text_hash", F.explode("slots").alias("slot"))
    )
    joined = join_results(docs, broadcast_if_small(doc_slots))
    return joined.orderBy("verdicts.slot", "docs.doc_id").select("docs.*")


def golden_stride(num_slots: int) -> int:
    """Return a low-discrepancy stride near ``num_slots / phi`` that is coprime to ``num_slots``.

    Approximating 1 / phi by ``stride / num_slots`` makes every source's slot count exact. The sum
    of that fraction's partial quotients bounds the discrepancy, so the stride minimizes that sum.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots / GOLDEN_RATIO)
    candidates = sorted(
        range(max(ideal - 100, 1), ideal + 101), key=lambda stride: abs(stride - ideal)
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, num_slots) == 1),
        key=sum_partial_quotients,
    )


def _plan_sources(
    doc_sizes: DataFrame,
    weights: SourceWeights,
    budget: float,
    max_epochs: int,
    block_words: int,
    materialize: Materializer,
) -> DataFrame:
    """Compute each source's target and range ``[first_point, end_point)``, one point per block."""
    totals = doc_sizes.groupBy(F.col("source").alias("name")).agg(
        F.sum("size").alias("source_size")
    )
    by_name = F.asc_nulls_last("name")
    totals = materialize(
        totals.repartitionByRange(by_name).withColumn("range", F.spark_partition_id())
    )
    ranked = with_row_numbers(totals, [], F.col("range"), [by_name])
    ranked = ranked.withColumnRenamed("position", "source_no")
    weighted = materialize(ranked.withColumn("weight", _weight(weights)))
    capacity = (max_epochs * F.col("source_size")).cast("double")
    target = F.least(
        capacity, F.col("weight") * _solve_words_per_weight(weighted, capacity, budget)
    )
    planned = weighted.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )
    planned = planned.withColumn("blocks", F.ceil(F.col("quota") / block_words))
    cumulative = with_running_sums(
        planned, [], F.col("range"), [by_name], {"end_point": F.col("blocks")}
    )
    first_point = (F.col("end_point") - F.col("blocks")).alias("first_point")
    output_columns = [
        "name",
        "source_no",
        "source_size",
        "target",
        "quota",
        first_point,
        "end_point",
    ]
    return materialize(cumulative.select(output_columns))


def _weight(weights: SourceWeights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if not isinstance(weights, Mapping):
        return F.lit([float(value) for value in values])[
            F.col("source_no") % len(values)
        ]
    weight_cases = (
        F.when(F.col("name").eqNullSafe(name), float(weights[name])) for name in weights
    )
    return F.coalesce(*weight_cases, F.lit(0.0))


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, budget: float
) -> float:
    """Find the words per unit weight by water-filling: uncapped sources absorb any shortfall."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= F.col("weight") * words_per_weight
        remaining_words, remaining_weight, num_capped = sources.agg(
            budget * F.sum("source_size")
            - F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if not remaining_weight or num_capped <= prev_num_capped:
            return words_per_weight
        words_per_weight = remaining_words / remaining_weight
        prev_num_capped = num_capped


def _split_into_blocks(
    planned_docs: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents at their source's block boundaries, returning one row per segment."""
    size = F.col("size")
    quota = F.col("quota")
    source_size = F.col("source_size")
    epochs = F.sequence(F.lit(0), F.ceil(quota / source_size).cast("int") - 1)
    doc_epochs = planned_docs.where((size > 0) & (quota > 0)).withColumn(
        "epoch", F.explode(epochs)
    )
    rng = KeyedRandom("mix documents", "doc_id", "text_hash", "epoch", seed=seed)
    rank_partition = F.floor(F.col("draw") * _num_rank_partitions(planned_docs))
    doc_epochs = doc_epochs.withColumn("draw", rng.unit())
    cumulative = with_running_sums(
        doc_epochs,
        ["source_no", "epoch"],
        rank_partition,
        ["draw", "row"],
        {"end": size},
    )
    end = F.col("epoch") * source_size + F.col("end")
    spans = cumulative.withColumns({"start": end - size, "end": F.least(end, quota)})
    blocks = F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    block_start = F.col("block") * block_words
    segment_start = F.greatest("start", block_start)
    return (
        spans.where("start < end")
        .withColumn("block", F.explode(blocks))
        .select(
            *("source_no", "block", "row", "source", "epoch", "doc_id"),
            (segment_start - block_start).alias("place"),
            (segment_start - F.col("start")).alias("first_word"),
            (F.least("end", block_start + block_words) - segment_start).alias(
                "n_words"
            ),
        )
    )


def _assign_slots(
    sources: DataFrame, seed: int, materialize: Materializer
) -> DataFrame:
    """Assign each slot to a source, then map the source's n-th slot to its n-th shuffled block."""
    num_sources, num_slots = sources.agg(
        F.count("*"), F.zeroifnull(F.max("end_point"))
    ).first()
    num_partitions = _num_rank_partitions(sources)
    point = (
        F.col("slot").cast("decimal(19)") * golden_stride(num_slots) % max(num_slots, 1)
    ).cast("long")
    slots = (
        sources.sparkSession.range(num_slots).toDF("slot").withColumn("point", point)
    )
    # Equal-width bins turn the range join against the sources into a balanced equi-join.
    bin_width = num_slots // max(num_sources, num_partitions) + 1
    bins = F.expr(
        f"sequence(first_point div {bin_width}, (end_point - 1) div {bin_width})"
    )
    spans = sources.where("quota > 0").withColumn("cell", F.explode(bins))
    assigned_slots = materialize(
        slots.withColumn("cell", F.expr(f"point div {bin_width}"))
        .join(spans, "cell")
        .where("point >= first_point AND point < end_point")
        .select(
            "source_no", "slot", (F.col("point") - F.col("first_point")).alias("block")
        )
    )
    rank_partition = F.expr(f"slot div {num_slots // num_partitions + 1}")
    ranked = with_row_numbers(
        assigned_slots.drop("block"), ["source_no"], rank_partition, ["slot"]
    )
    rng = KeyedRandom("mix blocks", "source_no", "block", seed=seed)
    shuffled = with_random_row_numbers(
        assigned_slots.drop("slot"), ["source_no"], "block", rng
    )
    return ranked.join(shuffled, ["source_no", "position"]).select(
        "source_no", "block", "slot"
    )


def _num_rank_partitions(df: DataFrame) -> int:
    """Return the number of ranking partitions per source, so no task processes a whole source."""
    return BLOCKS_PER_TASK * get_parallelism(df.sparkSession)
