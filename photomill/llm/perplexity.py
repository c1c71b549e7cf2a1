"""A quality classifier: perplexity under a model of trusted text, cut at quantiles by language.

The model grows with its training text, so it stays a table of sharded counts, and the documents'
n-grams are joined to it by shard. A shard that too many of them ask for is copied.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photomill.llm import arrays, packets
from photomill.llm.corpus import doc_id, settle, text_hash, sanitize_text, workspace
from photomill.llm.kneser_ney import LanguageModel, ModelShard
from photomill.llm.ngram_shards import ANY, JOIN_PASSES, SLICE_BYTES, find_skewed_keys
from photomill.operators.joins import join_lookup_table
from photomill.operators.ranking import with_running_sums

# A turn for less text than this would spare too little disk to be worth its jobs.
LEAST_BYTES_PER_TURN = 24 << 20

# One copy of a shard is asked for about this many n-grams at most, and weighs them in lots.
GRAMS_PER_COPY = 4_000_000
NGRAMS_PER_BATCH = 1 << 20

# A shard's answer to one text. Answers travel in packets, to groups of about this many texts, and
# a group is added up whenever this many answers wait.
PARTIAL_SCORE_DTYPE = np.dtype([("row", "i8"), ("weight", "f8"), ("n_words", "i4")])
TEXTS_PER_GROUP = 10_000
ANSWERS_PER_LOT = 1 << 20

# Quantiles are taken over all documents, in steps of 0.1% of perplexity.
BINS_PER_NAT = 1000


def classify_by_perplexity(
    docs: DataFrame,
    model: LanguageModel,
    keep_quantile: float = 0.9,
    trusted: DataFrame | None = None,
    turns: int = JOIN_PASSES,
) -> DataFrame:
    """:func:`score_perplexity`, with each language's ``cutoff`` and whether the row is ``kept``.

    The model knows the texts that it was trained on by heart, so their perplexities say nothing.
    Rows with one of these ``trusted`` texts are marked as such, stay, and set no cutoff. The cutoff
    is the ``keep_quantile`` of all other texts with words that have the same ``lang``; ties stay.

    A null ``lang`` is a language of its own. A text without words is never kept. Repeated rows, and
    rows without an id, each count and get their own verdict. Other columns are not read, and an
    empty table gives no rows.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("keep_quantile must be above 0 and at most 1")
    known = (
        (docs.limit(0) if trusted is None else trusted).select(text_hash()).distinct()
    )
    known = settle(known).withColumn("trusted", F.lit(True))
    scores = join_lookup_table(
        score_perplexity(docs, model, turns), known, ["text_hash"], "left"
    )
    scores = scores.fillna({"trusted": False})
    level = F.ceil(F.log("perplexity") * BINS_PER_NAT)
    language = F.struct("lang").alias("language")
    levels = scores.where("n_words > 0 AND NOT trusted")
    levels = levels.groupBy(language, level.alias("level")).count()
    stretch = F.shiftright("level", 5)
    summed = with_running_sums(
        levels, ["language"], stretch, ["level"], {"below": F.col("count")}
    )
    enough = summed.where(F.col("below") / F.col("below_total") >= keep_quantile)
    cutoffs = settle(enough.groupBy("language").agg(F.min("level").alias("level")))
    return scores.join(
        cutoffs, F.col("lang").eqNullSafe(F.col("language.lang")), "left"
    ).select(
        *scores.columns,
        F.exp(F.col("level") / BINS_PER_NAT).alias("cutoff"),
        ((F.col("n_words") > 0) & (F.col("trusted") | (level <= F.col("level")))).alias(
            "kept"
        ),
    )


def score_perplexity(
    docs: DataFrame, model: LanguageModel, turns: int = JOIN_PASSES
) -> DataFrame:
    """Per row: ``doc_id``, ``text_hash``, ``lang``, ``n_words`` and the text's ``perplexity``.

    Texts of any length are taken whole. The end of a text is a token too, so null and empty texts
    have the perplexity of ending at once.

    The join takes the shards in up to ``turns``, each of which reads ``docs`` again. More turns need
    less disk and more time, and give the same result.
    """
    if turns < 1:
        raise ValueError("turns must be at least 1")
    texts = docs.select(
        doc_id(), text_hash(), F.col("lang").cast("string"), sanitize_text()
    )
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text_hash"))
    layout = model.layout
    asking = texts.select("row", "text")
    busy, parts = find_skewed_keys(
        asking, lambda column: layout.route(column)[0], GRAMS_PER_COPY
    )
    copies = np.ones(layout.shards, np.int32)
    copies[busy] = parts

    with workspace(docs.sparkSession) as keep:
        rows = keep(texts.withColumn("size", F.octet_length("text")).drop("text"))
        size, n_rows = rows.agg(F.zeroifnull(F.sum("size")), F.count("*")).first()
        turns = min(turns, layout.shards, size // LEAST_BYTES_PER_TURN + 1)
        answers = (
            _join_turn(asking, model, copies, turn, turns, n_rows)
            for turn in range(turns)
        )
        sums = [keep(_sum_partial_scores(each)) for each in answers]
        # Repeated rows share their key, so its sums are divided among them.
        sums = reduce(DataFrame.union, sums).withColumn("repeats", F.lit(0))
        sums = sums.union(rows.selectExpr("row", "0", "0", "1")).groupBy("row")
        sums = sums.agg(
            F.expr("sum(weight) / sum(repeats) AS weight"),
            F.expr("sum(n_words) div sum(repeats) AS n_words"),
        )
        base = F.col("n_words") * math.log(model.smoothing.unknown_probability)
        log_probability = F.col("weight") + base + math.log(model.end_probability)
        perplexity = F.exp(-log_probability / (F.col("n_words") + 1)).alias(
            "perplexity"
        )
        scored = join_lookup_table(rows, keep(sums), ["row"], "left")
        return settle(
            scored.select("doc_id", "text_hash", "lang", "n_words", perplexity)
        )


def _join_turn(
    texts: DataFrame,
    model: LanguageModel,
    copies: np.ndarray,
    turn: int,
    turns: int,
    n_texts: int,
) -> DataFrame:
    """The answers of one turn's shards, as one packet per shard and group of texts.

    A text gets an answer from each shard that it asks, so at most one for each record it sends.
    """
    layout, smoothing = model.layout, model.smoothing
    n_groups = n_texts // TEXTS_PER_GROUP + 1
    record = layout.record(row="i8")
    # Narrow numbers sort faster.
    address = np.min_scalar_type(layout.shards * int(copies.max()))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            addresses, records = [], []
            for piece in arrays.slice_batches([batch], SLICE_BYTES):
                shards, grams, numbers = layout.route(piece["text"], turn, turns)
                rows = piece["row"].to_numpy()[numbers]
                addresses.append(
                    (shards + rows % copies[shards] * layout.shards).astype(address)
                )
                records.append(packets.make_records(record, *grams, rows))
            yield packets.pack(np.concatenate(addresses), np.concatenate(records))

    def copy(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for number in range(copies[shards].max(initial=0)):
                moved = batch.set_column(
                    0, "shard", pa.array(shards + number * layout.shards)
                )
                yield moved.filter(copies[shards] > number)

    def answer(counts: pa.Table, asked: pa.Table) -> pa.Table:
        shard = ModelShard(counts, layout, smoothing)
        records = packets.unpack(asked, record)
        lots = []
        for lot in np.array_split(records, len(records) // NGRAMS_PER_BATCH + 1):
            grams = layout.grams(lot)
            starts = arrays.find_run_starts(lot["row"])
            weights = np.add.reduceat(shard.weigh(grams), starts)
            words = np.add.reduceat(grams[-1] > ANY, starts, dtype=np.int64)
            lots.append(
                packets.make_records(
                    PARTIAL_SCORE_DTYPE, lot["row"][starts], weights, words
                )
            )
        answers = np.concatenate(lots)
        groups = (answers["row"] % n_groups).astype(np.min_scalar_type(n_groups))
        return pa.table(packets.pack(groups, answers))

    counts = model.table.where(F.col("shard") % turns == turn)
    if copies[turn::turns].max() > 1:
        counts = counts.mapInArrow(copy, counts.schema)
    asked = texts.mapInArrow(ask, packets.schema(record))
    joined = counts.groupBy("shard").cogroup(asked.groupBy("shard"))
    return joined.applyInArrow(answer, packets.schema(PARTIAL_SCORE_DTYPE))


def _sum_partial_scores(answers: DataFrame) -> DataFrame:
    """Each ``row``'s ``weight`` and ``n_words``, over all shards that have answered it."""
    total = np.dtype([("row", "i8"), ("weight", "f8"), ("n_words", "i8")])

    def added(parts: list[np.ndarray]) -> np.ndarray:
        records = np.concatenate(parts)
        records = records.take(np.argsort(records["row"]))
        starts = arrays.find_run_starts(records["row"])
        sums = (
            np.add.reduceat(records[name], starts) for name in ("weight", "n_words")
        )
        return packets.make_records(total, records["row"][starts], *sums)

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            parts.append(packets.unpack(batch, total))
            if sum(map(len, parts)) > ANSWERS_PER_LOT:
                parts = [added(parts)]
        sums = added(parts)
        yield pa.record_batch(
            {name: np.ascontiguousarray(sums[name]) for name in total.names}
        )

    return answers.groupBy("shard").applyInArrow(
        add, "row long, weight double, n_words long"
    )
