"""Batch inference jobs for saved models: submissions, scores, features and validation."""

from collections.abc import Mapping
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photomill.functions.paths import eval_image_path
from photomill.jobs.intake import process_photos
from photomill.kernels.network import Model, Network
from photomill.operators import inference, predictions
from photomill.operators.batching import BATCH_SIZE, shuffle_epochs
from photomill.operators.images import IMAGE_COLUMNS, InputFormat, filter_valid_photos
from photomill.operators.joins import join_lookup_table
from photomill.operators.metrics import compute_batch_means
from photomill.operators.scores import ScoreLog
from photomill.session import stored
from photomill.sources.csv_files import OTHER_COLUMNS_FIELD, write_submission
from photomill.sources.image_stores import ImageStore
from photomill.sources.models import network_from_record
from photomill.sources.tables import from_records, write_table

# Model weights are serialized with each task, so cap the checkpoints per pass over the photos.
CHECKPOINTS_PER_PASS = 64
METRICS_SCHEMA = """
    checkpoint_name string, n_rows bigint, loss double, accuracy double, f1_score double"""


def classify_manifest(
    manifest: DataFrame,
    store: ImageStore,
    model: Model,
    output: str,
    file_name: str = "submission.csv",
    input_format: InputFormat | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Assign a ``status`` and predicted class to each manifest line, and write a submission.

    Files are looked up by path and deduplicated, so each is read and scored only once.
    Lines with status 'no_id', 'missing' or 'undecodable' get an empty prediction and are listed in
    ``unanswered``. Any extra columns read from the manifest are passed through to the output.
    """
    extra_columns = (
        [OTHER_COLUMNS_FIELD] if OTHER_COLUMNS_FIELD in manifest.columns else []
    )
    lines = manifest.select(
        "line_no", F.nullif("image_id", F.lit("")).alias("image_id"), *extra_columns
    )
    lines = stored(lines.withColumn("file_path", eval_image_path(F.col("image_id"))))
    existing_files = store.find(lines.select("file_path").distinct()).select(
        "file_path"
    )
    scored = inference.score_photos(store.decode(existing_files), model, input_format)
    scored = stored(scored.select("file_path", "status", "ans"))
    status = F.when(F.isnull("image_id"), "no_id").otherwise(
        F.coalesce("status", F.lit("missing"))
    )
    predictions_df = join_lookup_table(lines, scored, ["file_path"], "left")
    predictions_df = predictions_df.select(
        "line_no", "image_id", status.alias("status"), "ans", *extra_columns
    )
    return _write_submission(predictions_df, output, file_name, single_file)


def classify_to_single_file(
    manifest: DataFrame,
    store: ImageStore,
    model: Model,
    output: str,
    input_format: InputFormat | None = None,
) -> DataFrame:
    """Run :func:`classify_manifest`, writing the predictions to a single ``output.csv`` file."""
    return classify_manifest(
        manifest, store, model, output, "output.csv", input_format, True
    )


def submit_stored_scores(
    manifest: DataFrame, scores: DataFrame, output: str
) -> DataFrame:
    """Write a submission from each photo's latest score. Unmatched lines go to ``unanswered``."""
    latest = predictions.get_latest_predictions(ScoreLog(scores)).select(
        "image_id", "ans", "run_id"
    )
    return _write_submission(
        predictions.attach_predictions(manifest, latest), output, "submission.csv"
    )


def write_scores(
    photos: DataFrame,
    model: Model,
    output: str,
    input_format: InputFormat | None = None,
) -> DataFrame:
    """Score decoded photos, write the results to ``scores``, and report invalid photos."""
    score_fn = partial(inference.score_photos, model=model, input_format=input_format)
    return process_photos(photos, score_fn, output, "scores")


def write_features(
    photos: DataFrame,
    model: inference.HasEndpoints,
    output: str,
    input_format: InputFormat | None = None,
) -> DataFrame:
    """Write the pooled features of valid photos to ``sample_features`` for fitting heads."""
    features = inference.pooled_features(
        filter_valid_photos(photos), model, input_format=input_format
    )
    samples = features.withColumnRenamed("photo_id", "sample_id")
    return write_table(samples, output, "sample_features")


def evaluate_checkpoints(photos: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Compute each checkpoint's loss, accuracy and macro F1 on valid, labelled photos."""
    photos = photos.select("class_label", *IMAGE_COLUMNS)
    results = [from_records(photos.sparkSession, [], METRICS_SCHEMA)]
    for checkpoint_batch in batched(
        checkpoints.toLocalIterator(), CHECKPOINTS_PER_PASS
    ):
        networks = {
            row.checkpoint_name: network_from_record(row.asDict())
            for row in checkpoint_batch
        }
        results.append(_evaluate_networks(photos, networks))
    return reduce(DataFrame.unionByName, results)


def validate_in_batches(
    photos: DataFrame, model: Model, epochs: range, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute a model's batch-averaged and full-dataset metrics for each epoch's shuffle."""
    scored = inference.logits_of(photos, {"logits": model})
    scored = stored(scored.select("photo_id", "class_label", "logits"))
    shuffled = shuffle_epochs(scored, epochs, key="photo_id", batch_size=batch_size)
    return compute_batch_means(ScoreLog(shuffled), by=["epoch"])


def _evaluate_networks(photos: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
    """Return one row of metrics per network name, even if there are no photos.

    Networks with identical weights, such as a copy of the best checkpoint, are evaluated only once.
    """
    weights_by_name = {
        name: network.parameters.tobytes() for name, network in networks.items()
    }
    canonical_names = {weights: name for name, weights in weights_by_name.items()}
    name_pairs = [
        (name, canonical_names[weights]) for name, weights in weights_by_name.items()
    ]
    name_mapping = from_records(
        photos.sparkSession, name_pairs, "checkpoint_name string, model string"
    )
    unique_networks = {name: networks[name] for name in canonical_names.values()}
    metrics = name_mapping.join(
        inference.compare_models(photos, unique_networks), "model", "left"
    )
    return metrics.drop("model").fillna({"n_rows": 0})


def _write_submission(
    predictions_df: DataFrame, output: str, file_name: str, single_file: bool = False
) -> DataFrame:
    """Write the submission, materializing predictions so sorting and reporting can reuse them."""
    predictions_df = write_table(predictions_df, output, "answers")
    write_submission(predictions_df, output, file_name, single_file)
    write_table(predictions_df.where(F.isnull("ans")).drop("ans"), output, "unanswered")
    return predictions_df
