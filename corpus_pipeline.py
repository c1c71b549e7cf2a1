"""Text preprocessing pipeline: filter, deduplicate, remove repeated passages, mix and tokenize.

Every stage takes the Spark session, the previous stage's output, and the input table directory.
All stages process texts of any length without truncation, drop columns outside the ``documents``
schema, and return no rows for empty input. Duplicate rows are treated identically, and null
handling follows each underlying operator.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photomill.llm import bpe, mixing
from photomill.llm.corpus import (
    DOCUMENT_COLUMNS,
    filter_kept_documents,
    read_documents,
    run_stages,
)
from photomill.llm.near_duplicates import find_near_duplicate_groups
from photomill.llm.quality_rules import classify_quality
from photomill.llm.queries import SOURCE_WEIGHTS, load_default_vocabulary
from photomill.llm.repeated_passages import remove_repeated_passages


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality-rule vote. Drops null, empty and very short texts."""
    return filter_kept_documents(docs.select(*DOCUMENT_COLUMNS), classify_quality(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group, and all rows with no words or no ID."""
    return filter_kept_documents(
        docs.select(*DOCUMENT_COLUMNS), find_near_duplicate_groups(docs)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, dropping fully duplicated documents.

    A character split by a span boundary is removed entirely, and null text becomes an empty string.
    """
    deduplicated = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    first_span = F.get("spans", 0)
    is_fully_removed = (first_span.end - first_span.start).eqNullSafe(F.col("n_bytes"))
    return deduplicated.where(~is_fully_removed).select(
        "document.doc_id",
        F.col("kept_text").alias("text"),
        "document.lang",
        "document.source",
        F.length("kept_text").cast("long").alias("n_chars"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each up to three times, in slot order.

    A null source is treated as a separate source, and texts without words are never sampled.
    """
    mix = mixing.mix_sources(docs, SOURCE_WEIGHTS)
    return mixing.repeat_documents(docs.select(*DOCUMENT_COLUMNS), mix)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token IDs and a digest of the decoded text.

    Null and empty texts produce no tokens.
    """
    return bpe.encode_texts(docs, load_default_vocabulary(), verify=True)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet and deleted once the next stage's is written.
    """
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_stages(read_documents(spark, sf_dir), stages)
