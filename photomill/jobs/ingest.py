"""Incrementally ingest a growing collection of files into a table of decoded images.

A run anti-joins the store's catalog against a ledger of processed files and splits the remainder
into batches, identified by the ``lot`` column. Each batch writes one partition to ``images``, to
``ingest_rejects`` and, last, to ``ingest_ledger``. A batch is committed only once its ledger
partition is complete, so an interrupted run loses only in-flight batches and creates no duplicates.
Only one run at a time may write to an output directory.
"""

import logging
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import Event
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photomill.functions.paths import is_image_file
from photomill.session import stored, workspace
from photomill.sources.image_stores import ImageStore
from photomill.sources.outputs import (
    prepare_output_path,
    glob_paths,
    write_numbered_output,
    list_committed_numbers,
)
from photomill.sources.tables import table_path

logger = logging.getLogger(__name__)

IMAGES = "images"
REJECTS = "ingest_rejects"
LEDGER = "ingest_ledger"

# Each table is also partitioned by ``lot``. ``replaces`` is the batch of a file's previous version.
TABLE_SCHEMAS = {
    IMAGES: """
        file_path string, file_format string, status string, reason string,
        height int, width int, pixels binary, run_no int""",
    REJECTS: "file_path string, file_format string, reason string, run_no int",
    LEDGER: "file_path string, modified_at timestamp, file_size bigint, replaces int, run_no int",
}

# A batch is one Spark job across all executors, and the unit of work lost on interruption.
FILES_PER_BATCH = 1_000_000

# Batches overlap to keep cores busy while one waits for straggler tasks and its commit.
MAX_CONCURRENT_BATCHES = 3


class IngestResult(NamedTuple):
    """Summary of a run. The first run always creates the tables; later runs may write nothing."""

    run_no: int
    n_files: int
    n_lots: int


@dataclass(frozen=True)
class IngestDataset:
    """The decoded images, rejected files and ingest ledger of one image collection."""

    spark: SparkSession
    path: str

    def catch_up(
        self,
        store: ImageStore,
        files_per_lot: int = FILES_PER_BATCH,
        lots_in_flight: int = MAX_CONCURRENT_BATCHES,
        refresh: bool = False,
    ) -> IngestResult:
        """Decode images that no earlier run processed. Undecodable files count as processed.

        With ``refresh``, files whose size or modification time has changed are decoded again, which
        handles files ingested mid-upload. Files deleted from the store remain in the tables.
        """
        self._shelve_unfinished()
        committed = self.finished_lots()
        ledger = self._read(LEDGER, committed)
        first_batch_id = max(committed, default=0) + 1
        run_no = (ledger.agg(F.max("run_no")).first()[0] or 1) + 1 if committed else 1
        if committed and not refresh:
            store = store.beyond(ledger)
        n_files = _find_pending_images(store.catalog, ledger, refresh).count()
        if committed and not n_files:
            return IngestResult(run_no, 0, 0)
        n_batches = max(math.ceil(n_files / files_per_lot), 1)
        with workspace(self.spark) as materialize:
            plan = _find_pending_images(store.dealt(n_batches), ledger, refresh).hint(
                "rebalance", "lot"
            )
            plan = materialize(plan, partition_by=["lot"]).withColumn(
                "run_no", F.lit(run_no)
            )

            def ingest_batch(batch_index: int) -> None:
                files = plan.where(F.col("lot") == batch_index).drop("lot")
                self._add_lot(
                    first_batch_id + batch_index,
                    files,
                    store.of_lot(batch_index, n_batches),
                )

            batch_indices = sorted(
                row.lot for row in plan.select("lot").distinct().collect()
            ) or [0]
            _run_concurrently(self.spark, ingest_batch, batch_indices, lots_in_flight)
        return IngestResult(run_no, n_files, len(batch_indices))

    def images(self) -> DataFrame:
        """Return one row per processed file, with its ``run_no`` and, if status is 'ok', pixels."""
        return self._current(IMAGES).drop("reason")

    def rejected(self) -> DataFrame:
        """Return the undecodable files, each with its ``reason``."""
        return self._current(REJECTS)

    def ledger(self) -> DataFrame:
        """Return each processed file's modification time and size as of when it was listed."""
        return self._current(LEDGER).drop("replaces")

    def finished_lots(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return list_committed_numbers(self.spark, self._lots(LEDGER))

    def _add_lot(self, batch_id: int, files: DataFrame, store: ImageStore) -> None:
        decoded = store.decode(files.select("file_path", "run_no"))
        write_numbered_output(decoded, self._lots(IMAGES), batch_id)
        rejects = self._read(IMAGES, [batch_id]).where("status <> 'ok'")
        rejects = rejects.select("file_path", "file_format", "reason", "run_no")
        write_numbered_output(rejects.hint("rebalance"), self._lots(REJECTS), batch_id)
        write_numbered_output(files, self._lots(LEDGER), batch_id)
        logger.info("lot %d is finished", batch_id)

    def _shelve_unfinished(self) -> None:
        """Move uncommitted partitions left by an interrupted run to ``_replaced``."""
        committed = set(self.finished_lots())
        for table_name in TABLE_SCHEMAS:
            for path in glob_paths(self.spark, f"{self._lots(table_name)}*"):
                if int(path.rpartition("=")[2]) not in committed:
                    prepare_output_path(self.spark, path)

    def _current(self, table_name: str) -> DataFrame:
        """Read a table, excluding superseded file versions.

        The superseded keys are materialized first so that Spark knows their size for the join.
        """
        batch_ids = self.finished_lots()
        df = self._read(table_name, batch_ids)
        superseded = (
            self._read(LEDGER, batch_ids)
            .selectExpr("file_path", "replaces AS lot")
            .dropna()
        )
        if not superseded.isEmpty():
            df = df.join(stored(superseded), ["file_path", "lot"], "left_anti")
        return df.drop("lot")

    def _read(self, table_name: str, batch_ids: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(f"{TABLE_SCHEMAS[table_name]}, lot int")
        if batch_ids:
            reader = reader.option("basePath", table_path(self.path, table_name))
        return reader.parquet(
            *(f"{self._lots(table_name)}{batch_id}" for batch_id in batch_ids)
        )

    def _lots(self, table_name: str) -> str:
        return f"{table_path(self.path, table_name)}/lot="


def ingest_images(store: ImageStore, output: str, **options) -> DataFrame:
    """Update ``output`` with :meth:`IngestDataset.catch_up` and return all of its images."""
    dataset = IngestDataset(store.session, output)
    logger.info("%s", dataset.catch_up(store, **options))
    return dataset.images()


def _find_pending_images(
    catalog: DataFrame, ledger: DataFrame, refresh: bool
) -> DataFrame:
    """Return the images still to be decoded, with any previous version's batch in ``replaces``."""
    images = catalog.where(is_image_file(F.col("file_path")))
    if not refresh:
        new_images = images.join(ledger, "file_path", "left_anti")
        return new_images.withColumn("replaces", F.lit(None).cast("int"))
    version = F.struct("modified_at", "file_size")
    latest_aggs = F.max("lot").alias("replaces"), F.max_by(version, "lot").alias(
        "finished"
    )
    joined = images.join(
        ledger.groupBy("file_path").agg(*latest_aggs), "file_path", "left"
    )
    return joined.where(~version.eqNullSafe(F.col("finished"))).drop("finished")


def _run_concurrently(
    spark: SparkSession,
    process_batch: Callable[[int], None],
    batches: Sequence[int],
    max_workers: int,
) -> None:
    """Process batches concurrently. After a failure, running batches finish and no others start."""
    stop_event = Event()

    def run_unless_stopped(batch: int) -> None:
        try:
            if not stop_event.is_set():
                process_batch(batch)
        except Exception:
            stop_event.set()
            raise

    with ThreadPoolExecutor(max_workers) as pool:
        try:
            futures = [
                pool.submit(inheritable_thread_target(spark)(run_unless_stopped), batch)
                for batch in batches
            ]
            for future in futures:
                future.result()
        finally:
            stop_event.set()
