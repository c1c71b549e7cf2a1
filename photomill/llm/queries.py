"""Predefined corpus queries. Each takes a SparkSession and a directory containing ``documents``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from photomill.llm import (
    bpe,
    filter_audit,
    jaccard_join,
    kneser_ney,
    licenses,
    mixing,
    near_duplicates,
    perplexity,
    quality_rules,
    repeated_passages,
    resampling,
    sharding,
    toxicity,
)
from photomill.llm.corpus import (
    broadcast_if_small,
    read_documents,
    read_labels,
    sanitize_text,
)
from photomill.session import new_scratch_path
from photomill.sources.tables import table_path

# Weights assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)

SHARD_COUNT = 64

# Phrases that the license report counts wherever they occur, even inside a longer match.
BASELINE_LICENSE_PHRASES = (
    "under the mit license",
    "apache license version 2",
    "cc by nc",
)

TOXICITY_THRESHOLD = 0.7

TOKENIZER_FILE = "word_bpe_49k.json"


def perplexity_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Classify documents by perplexity, training on all texts labelled good and not toxic."""
    docs = read_documents(spark, tables)
    good_labels = read_labels(spark, tables).where(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    trusted = docs.join(
        broadcast_if_small(good_labels.select("doc_id")), "doc_id", "left_semi"
    )
    model = kneser_ney.train_language_model(trusted)
    return perplexity.classify_by_perplexity(docs, model, trusted=trusted).drop(
        "text_hash"
    )


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's declared licenses and where the three most common phrases occur."""
    rules = licenses.load_default_rules()
    rule_ids = [
        i for i, rule in enumerate(rules) if rule.pattern in BASELINE_LICENSE_PHRASES
    ]
    baseline_matches = F.filter(
        "detections", lambda detection: detection.rule.isin(rule_ids)
    )
    labels = F.sort_array(F.array_union("labels", baseline_matches.label))
    return licenses.scan_licenses(read_documents(spark, tables), rules).select(
        "doc_id",
        "n_words",
        F.size(baseline_matches).cast("long").alias("n_base"),
        F.array_min(baseline_matches.first_word).alias("first_word"),
        F.array_max(baseline_matches.first_word).alias("last_word"),
        F.array_join(licenses.distinct_labels(baseline_matches), ",").alias(
            "base_labels"
        ),
        F.array_join(labels, ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's sampled word count and first slot in a corpus-sized source mix."""
    mix = mixing.mix_sources(read_documents(spark, tables), SOURCE_WEIGHTS)
    first_slot = F.array_min("slots").alias("first_slot")
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_slot
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicates.find_near_duplicate_groups(
        read_documents(spark, tables)
    ).drop("text_hash")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_documents(spark, tables)
    model = toxicity.train_toxicity_model(
        docs, read_labels(spark, tables).where(~_is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def shard_placement(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to shards and return each document's shard, slot and size."""
    shard_names = sharding.make_shard_names(SHARD_COUNT)
    assigned = sharding.assign_shards(read_documents(spark, tables), shard_names)
    written = sharding.write_shards(assigned, new_scratch_path(spark, "shards"))
    n_bytes = F.octet_length(sanitize_text()).cast("long")
    return written.select("doc_id", "shard", "slot", n_bytes.alias("n_bytes"))


def quality_votes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's main quality signals and whether the rule-based filter keeps it."""
    return quality_rules.classify_quality(read_documents(spark, tables)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality"),
    )


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode_texts(
        read_documents(spark, tables), load_default_vocabulary(), verify=True
    )
    digest = F.sha2("token_ids", 256).alias("ids_sha256")
    return encoded.select("doc_id", "n_tokens", digest, "decoded_sha256")


def passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return per-document statistics."""
    deduplicated = repeated_passages.remove_repeated_passages(
        read_documents(spark, tables)
    )
    return deduplicated.select(
        "document.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """Report per-language removal counts for every ordering of five filters, with Shapley values."""
    docs = read_documents(spark, tables)
    labels = read_labels(spark, tables)
    return filter_audit.audit_text_filters(docs, labels)


FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           concat(if(len(words) < 200, 'A', ''),
                  if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts
), patterns AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS n_good,
           count(*) FILTER (toxic) AS n_toxic
    FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter,
           list_min([i FOR i IN range(1, 6) IF contains(fails, filter_order[i])] || [6]) AS gone
    FROM patterns, steps
), counts AS (
    SELECT part, filter_order, step, letter,
           sum(if(gone > step, n, 0))::BIGINT AS kept,
           sum(if(gone = step, n, 0))::BIGINT AS removed,
           sum(if(gone < step AND contains(fails, letter), n, 0))::BIGINT AS redundant,
           sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(gone = step, n_good, 0))::BIGINT AS good_lost,
           sum(if(gone = step, n_toxic, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE letter, (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       shapley / 120 AS shapley_value, letter AS "filter"
FROM counts"""


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents with an exact Jaccard join on three-word shingles at a 90% threshold."""
    return jaccard_join.jaccard_components(read_documents(spark, tables)).drop(
        "text_hash"
    )


def benchmark_resample(spark: SparkSession, tables: str) -> DataFrame:
    """Weight documents by similarity to ``benchmark`` and rank them in a 5% weighted sample."""
    target = spark.read.parquet(table_path(tables, "benchmark"))
    return resampling.importance_resample(read_documents(spark, tables), target)


def load_default_vocabulary(folder: str | None = None) -> dict:
    """Load the word-level BPE model from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.load_vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
