"""Output helpers for any file system configured in Spark. Existing output is never deleted."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Readers ignore directories whose names start with an underscore.
BACKUP_NAME = "_replaced"


def prepare_output_path(spark: SparkSession, path: str) -> str:
    """Move any existing output at ``path`` to a backup directory and return ``path``.

    Spark's overwrite mode would delete existing data even if the job then failed or the path was
    wrong. Backups are stored in the sibling directory ``_replaced/<timestamp>``.
    """
    fs, output_path = _get_filesystem_and_path(spark, path)
    if fs.exists(output_path):
        backup_dir = output_path.getParent().suffix(
            f"/{BACKUP_NAME}/{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"
        )
        fs.mkdirs(backup_dir)
        if not fs.rename(output_path, backup_dir.suffix(f"/{output_path.getName()}")):
            raise OSError(f"could not move {path} to {backup_dir.toString()}")
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary directory in ``parent`` and delete it on exit."""
    fs, temp_dir = _get_filesystem_and_path(
        spark, f"{parent}/_unfinished-{uuid.uuid4().hex}"
    )
    fs.mkdirs(temp_dir)
    try:
        yield temp_dir.toString()
    finally:
        fs.delete(temp_dir, True)


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move staged output to ``path``. Staging keeps the previous output intact if a job fails."""
    fs, target = _get_filesystem_and_path(spark, prepare_output_path(spark, path))
    if not fs.rename(_get_filesystem_and_path(spark, staging_path)[1], target):
        raise OSError(f"could not move {staging_path} to {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as Spark would resolve it."""
    return _get_filesystem_and_path(spark, path)[1].toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, target = _get_filesystem_and_path(spark, path)
    with closing(fs.create(target, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Read a small file, even a hidden one. Return None if it does not exist."""
    fs, source = _get_filesystem_and_path(spark, path)
    if not fs.exists(source):
        return None
    with closing(fs.open(source)) as stream:
        return bytes(stream.readAllBytes())


def write_numbered_output(df: DataFrame, prefix: str, number: int) -> None:
    """Write ``df`` as Parquet to ``<prefix><number>``, replacing any previous attempt."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(prepare_output_path(df.sparkSession, f"{prefix}{number}"))


def list_committed_numbers(spark: SparkSession, prefix: str) -> list[int]:
    """Return the output numbers committed by :func:`write_numbered_output`, in ascending order."""
    markers = glob_paths(spark, f"{prefix}*/_SUCCESS")
    return sorted(int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
