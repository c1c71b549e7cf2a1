"""Upserts to a Parquet table, for deployments without a table format that supports MERGE."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from photomill.sources.outputs import write_numbered_output, list_committed_numbers


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table where each write replaces all rows for the keys it contains.

    A write only appends a versioned directory of changes, so its cost is independent of table
    size. Reads select the latest rows per key, ordered by the ``precedence`` columns and then by
    version, both descending. After ``compact_after`` writes, the table is compacted into a
    snapshot, which bounds the merge work on read. Readers never see uncommitted writes.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str]
    precedence: Sequence[str] = ()
    compact_after: int = 24

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``df`` and read it back. Retrying the latest ``version`` is idempotent."""
        snapshot_versions, change_versions = self._live_versions()
        latest_version = max([*snapshot_versions, *change_versions], default=-1)
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version}, cannot write version {version}"
            )
        if version > latest_version and len(change_versions) >= self.compact_after:
            write_numbered_output(self.read(), self._snapshots, latest_version)
        write_numbered_output(df, self._changes, version)
        return self.spark.read.schema(self.schema).parquet(f"{self._changes}{version}")

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``keys_df`` on its key columns."""
        snapshot_versions, change_versions = self._live_versions()
        paths = [f"{self._snapshots}{version}" for version in snapshot_versions]
        paths += [f"{self._changes}{version}" for version in change_versions]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        version = F.regexp_extract("_metadata.file_path", r"version=(\d+)/[^/]+$", 1)
        df = df.withColumn("_version", version.cast("long"))
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        if len(paths) > 1:
            latest_first = [F.desc(column) for column in (*self.precedence, "_version")]
            recency_rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(*latest_first)
            )
            df = df.withColumn("_age", recency_rank).where("_age = 1")
        return df.drop("_version", "_age")

    def _live_versions(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the change versions after it."""
        snapshot_versions = list_committed_numbers(self.spark, self._snapshots)[-1:]
        change_versions = list_committed_numbers(self.spark, self._changes)
        return snapshot_versions, [
            version
            for version in change_versions
            if version > max(snapshot_versions, default=-1)
        ]

    @property
    def _changes(self) -> str:
        return f"{self.path}/changes/version="

    @property
    def _snapshots(self) -> str:
        return f"{self.path}/snapshots/version="
