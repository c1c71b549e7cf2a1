"""Streaming jobs over uploaded files: ``file_path``, ``modified_at``, ``file_size`` and bytes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photomill.functions.labels import MASK, MINORITY_AGE_THRESHOLD
from photomill.kernels.network import Model
from photomill.operators.catalog import (
    filter_evaluation_images,
    get_labelled_files,
    filter_training_images,
)
from photomill.operators.images import InputFormat
from photomill.operators.inference import score_photos
from photomill.sources.image_stores import ImageTable
from photomill.sources.outputs import write_numbered_output, list_committed_numbers
from photomill.sources.tables import table_path
from photomill.streaming.live import StreamingTable, materialize_aggregate

SECONDS_PER_DAY = 86_400

PREDICTION_SCHEMA = "file_path string, status string, ans int, mask_state int"


def daily_class_counts(files: DataFrame, folder: str) -> StreamingTable:
    """Count training photos, total bytes and minority age group photos per UTC day and class.

    There is no watermark, so no late file is dropped; the state grows by 18 rows a day.
    """
    unix_days = F.floor(F.unix_seconds("modified_at") / SECONDS_PER_DAY).cast("int")
    counts_df = (
        get_labelled_files(filter_training_images(files))
        .groupBy(F.date_from_unix_date(unix_days).alias("upload_day"), "class_label")
        .agg(
            F.count("*").alias("n_photos"),
            F.sum("file_size").alias("total_bytes"),
            F.count_if(F.col("age") >= MINORITY_AGE_THRESHOLD).alias("n_minority"),
        )
    )
    return materialize_aggregate(
        counts_df, ["upload_day", "class_label"], folder, "class_counts"
    )


def score_uploads(
    files: DataFrame, model: Model, folder: str, input_format: InputFormat | None = None
) -> StreamingTable:
    """Append each evaluation photo's predicted class and mask state using a stateless query."""
    spark = files.sparkSession
    path = table_path(folder, "predictions")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_photos(ImageTable(batch_df).decode(), model, input_format)
        mask_state = MASK.of(F.col("ans")).cast("int").alias("mask_state")
        predictions_df = scored_df.select("file_path", "status", "ans", mask_state)
        write_numbered_output(predictions_df, f"{path}/delivery=", batch_id)

    def read_predictions() -> DataFrame:
        batch_paths = [
            f"{path}/delivery={n}"
            for n in list_committed_numbers(spark, f"{path}/delivery=")
        ]
        return spark.read.schema(PREDICTION_SCHEMA).parquet(*batch_paths)

    return StreamingTable(
        spark,
        folder,
        filter_evaluation_images(files).writeStream.foreachBatch(process_batch),
        read_predictions,
    )
