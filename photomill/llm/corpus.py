"""Helpers to read the corpus, materialize intermediate tables and join results to documents."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from photomill.session import configured, get_shared_folder
from photomill.sources.outputs import temporary_folder
from photomill.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Broadcast threshold. With a few numeric columns, this many rows take under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

# Smaller tables tend to have a single row group, which would be read by only one task.
SMALL_CORPUS_ROWS = 20_000

STAGE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes of text at a time, so larger batches only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Thread-local Spark property that overrides the shared folder as the output location.
RESULTS_FOLDER_KEY = "photomill.resultsFolder"

Materializer = Callable[[DataFrame], DataFrame]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning a small corpus to use every core."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    is_small = docs.count() < SMALL_CORPUS_ROWS
    return docs.repartition(spark.sparkContext.defaultParallelism) if is_small else docs


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``labels`` table of 0/1 ``quality`` and ``toxic`` flags for a subset of documents."""
    return spark.read.parquet(table_path(folder, "labels"))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def text_hash() -> Column:
    """Hash the text into a join key that distinguishes rows with duplicate or null ids."""
    return F.xxhash64(sanitize_text()).alias("text_hash")


def shares(size: Column, max_size: int) -> Column:
    """Return the number of splits (at least 1) of ``size`` needed to keep each within ``max_size``."""
    return F.greatest(F.ceil(size / max_size), F.lit(1))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), body)[0]


def settle(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage and let Spark clean up the shuffle files.

    The table survives executor loss, and a long job only needs disk space for its largest step.
    """
    spark = rows.sparkSession
    folder = (
        folder
        or spark.sparkContext.getLocalProperty(RESULTS_FOLDER_KEY)
        or get_shared_folder(spark)
    )
    path = f"{folder}/corpus-{uuid.uuid4().hex}"
    with configured(spark, STAGE_SPARK_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield :func:`settle` bound to a temporary folder that is deleted on exit."""
    with temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield partial(settle, folder=folder)


def run_stages(
    docs: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run the stages in sequence, materializing each output and retaining only the last.

    A stage's materialized input and intermediate tables are deleted once its output is written.
    """
    spark = docs.sparkSession
    shared_folder = get_shared_folder(docs.sparkSession)
    with ExitStack() as input_cleanup:
        for stage_number, stage in enumerate(stages, 1):
            with input_cleanup.pop_all(), temporary_folder(
                spark, shared_folder
            ) as scratch_folder:
                output_folder = shared_folder
                if stage_number < len(stages):
                    output_folder = input_cleanup.enter_context(
                        temporary_folder(spark, shared_folder)
                    )
                spark.sparkContext.setLocalProperty(RESULTS_FOLDER_KEY, scratch_folder)
                try:
                    docs = settle(stage(docs), output_folder)
                finally:
                    spark.sparkContext.setLocalProperty(RESULTS_FOLDER_KEY, None)
    return docs


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow numeric table and broadcast it if small, to avoid shuffling document text."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_results(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents to an operator's results on ``doc_id`` (null-safe) and ``text_hash``."""
    docs = docs.alias("docs")
    results = results.alias("verdicts")
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("verdicts.doc_id"))
    same_text = F.xxhash64(sanitize_text("docs.text")) == F.col("verdicts.text_hash")
    joined = docs.join(results, same_id & same_text, how)
    return joined.drop(F.col("verdicts.doc_id"), F.col("verdicts.text_hash"))


def filter_kept_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag is false in ``results``, preserving all columns."""
    rejected = settle(results.where("NOT kept").select("doc_id", "text_hash"))
    return join_results(docs, broadcast_if_small(rejected), "left_anti")
