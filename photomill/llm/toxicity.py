"""A toxicity classifier trained by weak supervision (Ratner et al. 2016).

1. Handwritten lexicons and patterns act as labeling functions (LFs). More lexicons are mined from
   labelled texts that no LF flags, which extends coverage to other languages and local slang.
2. All LFs are applied to the whole corpus, and a generative label model learns their accuracies
   and correlations from the votes, anchored by the labelled texts.
3. Its posterior labels train a logistic regression on words and stems, which produces the score.

In all three steps, a group of exact or near duplicates counts as one text, or as a few. Otherwise
every neutral word in a heavily reposted toxic text would be learned as an indicator of toxicity.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photomill.llm import arrays
from photomill.llm.corpus import (
    Materializer,
    broadcast_if_small,
    doc_id,
    join_results,
    text_hash,
    sanitize_text,
    workspace,
)
from photomill.llm.hyperminhash import shingle_sets
from photomill.llm.label_model import MAX_PATTERNS, LabelModel, fit_label_model, sigmoid
from photomill.llm.logistic import fit_logistic
from photomill.llm.toxicity_voters import (
    FREQUENCY_RULES,
    SLICE_BYTES,
    BatchTerms,
    LabelingFunctions,
    greedy_set_cover,
    find_significant_terms,
    with_evidence,
    build_labeling_functions,
)

NUM_MINED_LEXICONS = 3

# Prior probability that a text is toxic, before any votes are observed.
TOXIC_CLASS_PRIOR = 0.1

L2_PENALTY = 0.03

# Duplicates are detected with a bottom-k sketch of each text's five-word shingle hashes.
SKETCH_SHINGLES, SHINGLE_WORDS = 9, 5

# Human labels on near duplicates are separate judgements, so up to this many are kept per group.
MAX_LABELLED_DUPLICATES = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the labeling functions and label model used to train it.

    Its features are an intercept, the lexicon and frequency indicators, and each of ``terms``.
    """

    voters: LabelingFunctions
    label_model: LabelModel
    terms: np.ndarray
    weights: np.ndarray | None = None

    def features(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse binary feature matrix as row indices and feature indices."""
        terms = BatchTerms(column)
        lexicons = [*self.voters.lexicons.values()]
        dense = np.column_stack([np.ones(len(column)), terms.signs(lexicons)])
        rows, columns = np.unique(terms.occurrences(self.terms), axis=1)
        return np.concatenate(
            [np.nonzero(dense), [rows, columns + dense.shape[1]]], axis=1
        )

    def score(self, column: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns = self.features(column)
        return sigmoid(np.bincount(rows, self.weights[columns]))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lfs: LabelingFunctions | None = None,
    sample_size: int = 50_000,
    page_size: int = 1024,
) -> ToxicityModel:
    """Train a model on the texts of ``docs`` and on ``labels``, which has ``doc_id`` and ``toxic``.

    Duplicates count once, and labelled near duplicates at most ``MAX_LABELLED_DUPLICATES`` times.
    The label model is fitted to the votes on the whole corpus. Lexicon mining and the classifier
    each use a hash-based sample of about ``sample_size`` texts. Mining fetches candidate terms in
    pages of ``page_size`` until none remain, and the classifier uses every significant term.

    Null labels are ignored, and an id with several labels is toxic if any is positive. Without
    labels, only the handwritten labeling functions provide supervision. Without documents, every
    text scores ``TOXIC_CLASS_PRIOR``.
    """
    doc_labels = labels.where("toxic IS NOT NULL").groupBy(doc_id())
    doc_labels = doc_labels.agg(
        F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("label")
    )
    with workspace(docs.sparkSession) as materialize:
        doc_labels = broadcast_if_small(materialize(doc_labels))
        texts = docs.select(doc_id(), sanitize_text())
        deduped = materialize(
            _deduplicate_texts(texts.join(doc_labels, "doc_id", "left"))
        )
        labelled = _sample_unique_texts(
            texts, deduped.where("label IS NOT NULL"), sample_size
        )
        lfs = _add_mined_lexicons(
            lfs or build_labeling_functions(), labelled, page_size
        )
        label_model = _fit_label_model_to_votes(lfs, texts, deduped, materialize)
        posterior = _apply_text_udf(
            lambda x: label_model.posterior(lfs.vote(x).view("i1")), "double"
        )
        target = F.coalesce("label", posterior).alias("target")
        train_df = materialize(
            _sample_unique_texts(texts, deduped, sample_size).select("text", target)
        )
        model = ToxicityModel(
            lfs,
            label_model,
            _collect_terms(find_significant_terms(*with_evidence(train_df))),
        )
        examples = _with_features(train_df, model.features, "target").hint("rebalance")
        prior = np.zeros(
            1 + len(lfs.lexicons) + len(FREQUENCY_RULES) + len(model.terms)
        )
        prior[0] = np.log(TOXIC_CLASS_PRIOR / (1 - TOXIC_CLASS_PRIOR))
        return replace(
            model, weights=fit_logistic(materialize(examples), prior, L2_PENALTY)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and full-text ``score`` from 0 to 1, without a shuffle.

    Null and empty texts score the same as a text with no matching terms, and identical texts get
    identical scores. Duplicate rows and rows with a null id are preserved. Other columns are not
    read, and empty input returns no rows.
    """
    texts = docs.select(doc_id(), sanitize_text())
    return texts.select("doc_id", _apply_text_udf(model.score, "double").alias("score"))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``label`` for each duplicate group's representatives.

    Each sketch shingle is owned by the first text containing it, ordered by hash and id. A text
    that owns at most half of its sketch is a duplicate. This takes only two aggregations,
    regardless of group size.
    """

    def compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, SLICE_BYTES):
            sets = shingle_sets(batch["text"], SHINGLE_WORDS)
            sketches = [
                x[:SKETCH_SHINGLES].view("i8") if len(x) else np.zeros(1, "i8")
                for x in sets
            ]
            yield batch.drop_columns("text").append_column("sketch", pa.array(sketches))

    schema = "text_hash long, doc_id long, label int, sketch array<long>"
    sketch_df = texts.select(text_hash(), "doc_id", "label", "text").mapInArrow(
        compute_sketches, schema
    )
    candidate = F.struct("text_hash", "doc_id", F.size("sketch").alias("size")).alias(
        "claim"
    )
    exploded = sketch_df.select(
        "label", candidate, F.explode("sketch").alias("shingle")
    )
    salt = F.when(
        F.isnotnull("label"), F.pmod("claim.text_hash", MAX_LABELLED_DUPLICATES)
    )
    owners = exploded.groupBy("label", salt, "shingle").agg(
        F.min("claim").alias("claim")
    )
    representatives = (
        owners.groupBy("label", "claim").count().where("2 * count > claim.size")
    )
    return representatives.select("claim.doc_id", "claim.text_hash", "label")


def _add_mined_lexicons(
    lfs: LabelingFunctions, labelled: DataFrame, page_size: int
) -> LabelingFunctions:
    """Add disjoint lexicons, each mined to cover the toxic texts that ``lfs`` miss."""
    is_flagged = _apply_text_udf(lambda column: lfs.vote(column).any(axis=1), "boolean")
    mined, used_terms = {}, []
    with workspace(labelled.sparkSession) as materialize:
        unflagged = materialize(
            labelled.where(~is_flagged).selectExpr("text", "double(label) AS target")
        )
        term_evidence = _compute_term_evidence(unflagged, materialize)
        for index in range(NUM_MINED_LEXICONS):
            lexicon = mined[f"mined_{index}"] = _mine_lexicon(
                term_evidence, used_terms, page_size
            )
            used_terms += lexicon.tolist()
    return replace(lfs, lexicons={**lfs.lexicons, **mined})


class _TermEvidence(NamedTuple):
    """Texts with their evidence, the significance threshold (``luck``), and the terms above it."""

    texts: DataFrame
    luck: float
    terms: DataFrame


def _compute_term_evidence(
    texts: DataFrame, materialize: Materializer
) -> _TermEvidence:
    texts, threshold = with_evidence(texts)
    return _TermEvidence(
        texts, threshold, materialize(find_significant_terms(texts, threshold))
    )


def _mine_lexicon(
    uncovered: _TermEvidence, used_terms: list[int], page_size: int
) -> np.ndarray:
    """Select terms page by page, until the uncovered texts have no unused significant term."""
    lexicon = np.empty(0, np.int64)
    with workspace(uncovered.texts.sparkSession) as materialize:
        while len(
            selected := _select_top_covering_terms(uncovered, used_terms, page_size)
        ):
            lexicon = np.union1d(lexicon, selected)
            uncovered = _compute_term_evidence(
                materialize(uncovered.texts.where(~_contains_any_term(selected))),
                materialize,
            )
    return lexicon


def _select_top_covering_terms(
    term_evidence: _TermEvidence, used_terms: list[int], page_size: int
) -> np.ndarray:
    """Select from the top ``page_size`` unused terms with :func:`greedy_set_cover`.

    Texts with the same candidate terms are collected as one row, with their evidence summed.
    """
    unused = term_evidence.terms.where(~F.col("term").isin(used_terms))
    page = _collect_terms(unused.orderBy(F.desc("evidence"), "term").limit(page_size))
    if not len(page):
        return page
    texts = _with_features(
        term_evidence.texts, lambda x: BatchTerms(x).occurrences(page), "evidence"
    )
    grouped = texts.groupBy(F.sort_array("features")).sum("evidence").toArrow()
    feature_lists, evidence = (column.combine_chunks() for column in grouped.columns)
    columns = feature_lists.value_parent_indices(), feature_lists.flatten(), evidence
    return page[
        greedy_set_cover(*(column.to_numpy() for column in columns), term_evidence.luck)
    ]


def _contains_any_term(terms: np.ndarray) -> Column:
    return _apply_text_udf(
        lambda column: BatchTerms(column).signs([terms])[:, 0], "boolean"
    )


def _collect_terms(terms: DataFrame) -> np.ndarray:
    return np.array(sorted(row.term for row in terms.collect()), np.int64)


def _fit_label_model_to_votes(
    lfs: LabelingFunctions,
    texts: DataFrame,
    deduped: DataFrame,
    materialize: Materializer,
) -> LabelModel:
    if 2 ** len(lfs.names) > MAX_PATTERNS:
        raise ValueError(f"these voters can vote in more than {MAX_PATTERNS} ways")
    bits = 1 << np.arange(len(lfs.names))
    vote_mask = _apply_text_udf(lambda column: lfs.vote(column) @ bits, "long").alias(
        "ballot"
    )
    votes_df = materialize(texts.select(text_hash(), vote_mask).distinct()).join(
        deduped, "text_hash"
    )
    count_rows = sorted(
        votes_df.groupBy("ballot", F.coalesce("label", F.lit(-1))).count().collect()
    )
    vote_masks, labels, counts = np.array(count_rows, np.int64).reshape(-1, 3).T
    votes = (vote_masks[:, None] & bits > 0).view(np.int8)
    initial_posterior = np.where(labels >= 0, labels, 1 - 0.2 ** votes.sum(axis=1))
    return fit_label_model(
        votes,
        counts,
        initial_posterior,
        TOXIC_CLASS_PRIOR,
        labels >= 0,
        correlated=True,
    )


def _sample_unique_texts(
    texts: DataFrame, deduped: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``text`` and ``label`` for about ``sample_size`` of the deduplicated texts."""
    fraction = sample_size / max(deduped.count(), 1)
    sampled = broadcast_if_small(
        deduped.where(F.pmod("text_hash", 2**40) < fraction * 2**40)
    )
    return join_results(texts, sampled).select("text", "label").distinct()


def _apply_text_udf(func: Callable[[pa.Array], np.ndarray], return_type: str) -> Column:
    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        batches = arrays.slice_batches([pa.record_batch({"text": texts})], SLICE_BYTES)
        return pa.array(np.concatenate([func(batch["text"]) for batch in batches]))

    return text_udf("text")


def _with_features(texts: DataFrame, featurize: Callable, value_col: str) -> DataFrame:
    """Return ``value_col`` and a ``features`` list per text, from (row, feature) index pairs."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, SLICE_BYTES):
            rows, columns = featurize(batch["text"])
            bounds = arrays.offsets(np.bincount(rows, minlength=len(batch)))
            feature_lists = arrays.to_list_array(
                columns[np.argsort(rows, kind="stable")], bounds
            )
            yield pa.record_batch(
                {"features": feature_lists, value_col: batch[value_col]}
            )

    return texts.select("text", value_col).mapInArrow(
        extract_features, f"features array<long>, {value_col} double"
    )
