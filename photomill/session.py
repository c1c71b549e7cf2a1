"""Spark session setup and shared storage for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photomill.sources.outputs import temporary_folder

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A decoded camera photo is 590 KB, so Spark's default 4,096-row batch would use 2.4 GB.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Avoid loopback TCP, which can stall when sending this much pixel data to Python workers.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Push down path filters to prune directory listings.
    "spark.sql.python.filterPushdown.enabled": "true",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for image tables. The library also works with any session."""
    builder = SparkSession.builder.appName("photomill")
    builder = builder.config(map={**SESSION_DEFAULTS, **(conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark applies this setting automatically only if it was set before application startup.
        if (
            not current_dir
            or urlsplit(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="photomill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(
    rows: DataFrame, partition_by: Sequence[str] = (), folder: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back.

    Unlike :func:`checkpoint_to_shared_folder`, this gives later plans pruning and size statistics.
    """
    spark = rows.sparkSession
    path = f"{folder or get_shared_folder(spark)}/stored-{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield :func:`stored` bound to a temporary folder that is deleted on exit."""
    with temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield partial(stored, folder=folder)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks per stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions to use all cores. Larger scans are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def repartition_by_row_count(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition if any partition exceeds ``rows_per_task`` or twice the mean rows per core.

    Use this instead of :func:`repartition_small_scan` when cost scales with rows rather than bytes.
    A split with highly compressed data or one large row group can hold any number of rows, so this
    runs a job to count them first.
    """
    partition_counts = df.groupBy(F.spark_partition_id()).count()
    n_rows, max_partition_rows = (
        partition_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if max_partition_rows <= min(rows_per_task, 2 * n_rows / n_cores):
        return df
    return df.repartition(n_cores * math.ceil(n_rows / (n_cores * rows_per_task)))
