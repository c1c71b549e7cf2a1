"""A data source that lists a directory tree on the executors, pruning paths by query filters.

Spark's built-in file sources hold the whole listing in one process, and skip empty files and names
that start with a dot or an underscore. This source scans a bounded number of directories during
planning, splits large ones into name ranges, and leaves the remaining listing to the tasks.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from photomill.session import get_parallelism
from photomill.sources.folders import FILE_LAYOUT, describe_files
from photomill.sources.listers import Entry, Lister, MountedLister, Span, open_lister
from photomill.sources.outputs import qualify_path

FILTER_PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"

LISTING_SCHEMA = FILE_LAYOUT.append(pa.field("tree", pa.string()))
ENTRIES_PER_BATCH = 10_000

# Maximum entries read per directory during planning. Larger directories are split into ranges.
LARGE_FOLDER_THRESHOLD = 2000

# Target number of splits per task, to reduce skew between tasks.
SPLITS_PER_TASK = 4


def list_files(spark: SparkSession, root: str, subdir: str = "") -> DataFrame:
    """List files under ``root`` or its ``subdir``, with mtime, size and top-level ``tree``.

    When ``FILTER_PUSHDOWN_CONF`` is enabled, filters on ``tree`` and ``file_path`` prune the
    directories to list. On a mounted file system, mtime and size cost one request per file, so
    these lookups are distributed across all tasks and skipped if the query does not need them.
    """
    root = qualify_path(spark, root)
    lister = open_lister(root)
    spark.dataSource.register(FileTreeSource)
    # Each task reads every name in a large mounted directory, so run only one wave of tasks.
    is_mounted = isinstance(lister, MountedLister)
    n_tasks = (
        spark.sparkContext.defaultParallelism if is_mounted else get_parallelism(spark)
    )
    reader = spark.read.format(FileTreeSource.name()).options(
        below=subdir, tasks=n_tasks
    )
    listing_df = reader.option("prune", spark.conf.get(FILTER_PUSHDOWN_CONF)).load(root)
    if not is_mounted:
        return listing_df

    @F.arrow_udf(from_arrow_schema(FILE_LAYOUT))
    def get_file_metadata(paths: pa.Array) -> pa.Array:
        return describe_files(root, paths)

    repartitioned_df = listing_df.repartition(get_parallelism(spark), "file_path")
    metadata_df = repartitioned_df.withColumn("found", get_file_metadata("file_path"))
    return metadata_df.select(
        "file_path", "found.modified_at", "found.file_size", "tree"
    )


class FileTreeSource(DataSource):
    """The ``file_tree`` data source. Options: ``below``, ``tasks`` (task count) and ``prune``."""

    @classmethod
    def name(cls) -> str:
        return "file_tree"

    def schema(self) -> StructType:
        return from_arrow_schema(LISTING_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        # Spark rejects a reader that implements pushFilters unless filter pushdown is enabled.
        reader_cls = (
            PruningTreeReader if self.options.get("prune") == "true" else TreeReader
        )
        subdir = self.options.get("below", "").strip("/")
        n_tasks = self.options.get("tasks", 1)
        return reader_cls(self.options["path"], [subdir and f"{subdir}/"], int(n_tasks))


@dataclass
class ListingPartition(InputPartition):
    """The spans one task lists: ``deep`` recursively and ``shallow`` non-recursively."""

    deep: Sequence[Span]
    shallow: Sequence[Span]


@dataclass
class TreeReader(DataSourceReader):
    """Lists the files whose paths start with one of the ``prefixes``."""

    root: str
    prefixes: list[str]
    n_tasks: int

    def partitions(self) -> list[ListingPartition]:
        """Expand directories breadth-first into enough splits, then assign them round-robin."""
        lister = open_lister(self.root)
        target_splits = SPLITS_PER_TASK * self.n_tasks
        queue, deep, shallow = deque(self.prefixes), [], []
        for _ in range(target_splits):
            if not 0 < len(queue) < target_splits:
                break
            prefix = queue.popleft()
            entries = list(islice(lister.entries(Span(prefix)), LARGE_FOLDER_THRESHOLD))
            if len(entries) == LARGE_FOLDER_THRESHOLD:
                bounds = ["", *lister.bounds(prefix, self.n_tasks), None]
                deep += [Span(prefix, *name_range) for name_range in pairwise(bounds)]
                continue
            queue.extend(entry.file_path for entry in entries if entry.is_folder)
            if not all(entry.is_folder for entry in entries):
                shallow.append(Span(prefix))
        deep += map(Span, queue)
        n_partitions = min(self.n_tasks, max(len(deep), len(shallow), 1))
        return [
            ListingPartition(deep[i::n_partitions], shallow[i::n_partitions])
            for i in range(n_partitions)
        ]

    def read(self, partition: ListingPartition) -> Iterator[pa.RecordBatch]:
        """Traverse depth-first, so a task holds only one open listing per directory level."""
        for entries in batched(
            _walk_partition(open_lister(self.root), partition), ENTRIES_PER_BATCH
        ):
            path_parts = (entry.file_path.partition("/") for entry in entries)
            trees = [
                top_dir if separator else None for top_dir, separator, _ in path_parts
            ]
            yield pa.record_batch(
                [*map(list, zip(*entries)), trees], schema=LISTING_SCHEMA
            )


class PruningTreeReader(TreeReader):
    """A reader that narrows its prefixes using pushed-down filters."""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Narrow the prefixes. They can over-match, so return all filters for Spark to apply."""
        for filter_prefixes in (
            prefixes
            for prefixes in map(_extract_path_prefixes, filters)
            if prefixes is not None
        ):
            retained = [
                prefix
                for prefix in self.prefixes
                if prefix.startswith(tuple(filter_prefixes))
            ]
            narrowed = [
                prefix
                for prefix in filter_prefixes
                if prefix.startswith(tuple(self.prefixes))
            ]
            self.prefixes = _remove_nested_prefixes(retained + narrowed)
        return filters


def _extract_path_prefixes(condition: Filter) -> list[str] | None:
    """Return the path prefixes a filter allows, or None if it cannot be used for pruning."""
    if not isinstance(condition, (EqualTo, In, StringStartsWith)):
        return None
    if condition.attribute not in (("tree",), ("file_path",)):
        return None
    values = condition.value if isinstance(condition, In) else [condition.value]
    is_folder = condition.attribute == ("tree",) and not isinstance(
        condition, StringStartsWith
    )
    prefixes = [value + "/" * is_folder for value in values if value is not None]
    return [
        prefix
        for prefix in prefixes
        if not {"", ".", ".."} & set(prefix.split("/")[:-1])
    ]


def _remove_nested_prefixes(prefixes: list[str]) -> list[str]:
    root_prefixes = []
    for prefix in sorted(prefixes):
        if not root_prefixes or not prefix.startswith(root_prefixes[-1]):
            root_prefixes.append(prefix)
    return root_prefixes


def _walk_partition(lister: Lister, partition: ListingPartition) -> Iterator[Entry]:
    for span in partition.shallow:
        yield from (entry for entry in lister.entries(span) if not entry.is_folder)
    for span in partition.deep:
        yield from _walk(lister, span)


def _walk(lister: Lister, span: Span) -> Iterator[Entry]:
    for entry in lister.entries(span):
        yield from _walk(lister, Span(entry.file_path)) if entry.is_folder else [entry]
