"""Parquet table I/O. Each table is a file or directory at ``<folder>/<name>.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from photomill.sources.outputs import glob_paths, publish, temporary_folder

SCHEMAS = {
    "person_profiles": "line_no bigint, profile_path string, gender string, age int",
    "image_files": "file_path string, modified_at timestamp, file_size bigint, file_bytes binary",
    "eval_manifest": "line_no bigint, image_id string, ans int",
    "photo_arrays": """
        photo_id bigint, phase string, class_label int,
        height int, width int, channels int, pixels binary""",
    "sample_features": "sample_id bigint, phase string, class_label int, features array<float>",
    "training_runs": """
        run_id bigint, run_name string, started_at timestamp, arch string, loss_name string,
        optimizer string, lr double, batch_size int, cutmix boolean, epochs int, save_period int,
        monitor string, early_stop int, resumed_from bigint, resumed_epoch int""",
    "sample_scores": """
        score_id bigint, run_id bigint, epoch int, phase string, batch_no int, sample_id bigint,
        class_label int, mix_label int, lam double, logits array<float>, logged_at timestamp""",
    "metric_updates": """
        update_id bigint, run_id bigint, epoch int, batch_no int,
        metric string, metric_value double, n bigint, logged_at timestamp""",
    "eval_scores": """
        eval_score_id bigint, image_id string, run_id bigint,
        logits array<float>, scored_at timestamp""",
    "model_checkpoints": """
        checkpoint_name string, epoch int,
        conv1_weight array<float>, conv1_bias array<float>,
        conv2_weight array<float>, conv2_bias array<float>,
        fc_weight array<float>, fc_bias array<float>""",
    "model_files": """
        model_name string, model_bytes binary,
        input_height int, input_width int, crop_top boolean, n_features int""",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the standard tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read one of the standard tables as a stream that picks up files as they are added."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # A streaming source rejects a single file's path, but accepts a glob that matches it.
    return reader.parquet(table_path(folder, "{" + name + "}"))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table ``name`` exists in ``folder``."""
    return bool(glob_paths(spark, table_path(folder, name)))


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the table ``name`` and read it back.

    The output is staged and only published, replacing any existing table, once it is complete.
    """
    spark = df.sparkSession
    path = table_path(folder, name)
    with temporary_folder(spark, folder) as staging_dir:
        df.write.parquet(table_path(staging_dir, name), partitionBy=partition_by)
        publish(spark, table_path(staging_dir, name), path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def from_records(
    spark: SparkSession, records: Sequence[dict | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as model weights or a training log.

    Passing them as an Arrow table embeds them in the plan, so reading them starts no Python task.
    """
    spark_schema = StructType.fromDDL(schema)
    rows = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )
