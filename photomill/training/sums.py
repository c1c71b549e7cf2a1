"""Distributed sums for training. Only these aggregates, sized by the model, leave the executors.

Each pass accumulates into one NumPy structured record of doubles, whose dtype is the ``layout``.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photomill.kernels.arrow import to_list_array, to_numpy
from photomill.session import get_parallelism

# Maximum total size of partial sums to collect to the driver without aggregating in Spark first.
FETCH_LIMIT_BYTES = 32 << 20

BatchAccumulator = Callable[[np.ndarray, pa.RecordBatch], None]


def flatten_record(sums: np.ndarray) -> np.ndarray:
    """Return a view of a structured record as a single-row matrix of doubles."""
    return sums.reshape(1, 1).view(float)


def merge_partial_sums(
    partials_df: DataFrame, n_partials: int, layout: np.dtype
) -> np.ndarray:
    """Sum the flattened records in ``sums``, aggregating in Spark above ``FETCH_LIMIT_BYTES``."""
    if n_partials * layout.itemsize > FETCH_LIMIT_BYTES:
        totals_df = (
            partials_df.select(F.posexplode("sums"))
            .groupBy("pos")
            .agg(F.sum("col").alias("sum"))
        )
        values = totals_df.toArrow().sort_by("pos")["sum"]
    else:
        values = pc.list_flatten(partials_df.select("sums").toArrow()["sums"])
    return (
        to_numpy(values)
        .reshape(-1, layout.itemsize // 8)
        .sum(axis=0)
        .view(layout)
        .reshape(())
    )


def sum_rows(
    df: DataFrame, layout: np.dtype, accumulate: BatchAccumulator
) -> np.ndarray:
    """Aggregate in one pass: ``accumulate`` batches into one record per partition, then merge."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((), layout)
        for batch in batches:
            accumulate(sums, batch)
        yield pa.record_batch({"sums": to_list_array(flatten_record(sums), float)})

    n_tasks = get_parallelism(df.sparkSession)
    partials_df = df.coalesce(n_tasks).mapInArrow(sum_partition, "sums array<double>")
    return merge_partial_sums(partials_df, n_tasks, layout)


class CachedRows(AbstractContextManager):
    """A DataFrame persisted for multi-pass training. Lost partitions are recomputed from lineage."""

    def __init__(self, df: DataFrame):
        self.rows = df.persist()

    def __exit__(self, *_) -> None:
        self.rows.unpersist()

    def sum(self, layout: np.dtype, accumulate: BatchAccumulator) -> np.ndarray:
        """See :func:`sum_rows`."""
        return sum_rows(self.rows, layout, accumulate)
