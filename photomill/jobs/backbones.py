"""Select a pretrained backbone by fitting a classification head on each candidate's features."""

from pyspark.sql import DataFrame, SparkSession

from photomill.kernels.network import Network, global_average_pool
from photomill.operators.inference import pooled_features
from photomill.session import repartition_by_row_count, stored
from photomill.sources.models import (
    OnnxModel,
    list_onnx_models,
    load_model,
    read_heads,
    write_heads,
)
from photomill.sources.tables import from_records, table_path, write_table
from photomill.training.descent import HEAD_SETTINGS, FeatureSet
from photomill.training.heads import fit_soft_f1
from photomill.training.state import FitState

# Name of the exported model's output that feeds the classification head.
FEATURES = "features"

# Inference time does not depend on photo size, so partitions are sized by row count.
PHOTOS_PER_TASK = 10_000

REPORT_SCHEMA = """
    model_name string, n_train bigint, n_valid bigint,
    head_weight array<double>, head_bias array<double>,
    train_loss double, train_f1 double, val_f1 double, chosen boolean"""


class RefittedModel:
    """An ONNX backbone with a replacement classification head."""

    def __init__(self, backbone: OnnxModel, head: Network):
        self.input_format = backbone.input_format
        self._backbone, self._head = backbone, head

    def __call__(self, inputs):
        return self._head(
            global_average_pool(self._backbone.endpoints(inputs)[FEATURES]).astype(
                float
            )
        )


def select_backbone(photos: DataFrame, model_dir: str, output: str) -> DataFrame:
    """Fit a soft F1 head for each ONNX model in ``model_dir``, using valid, labelled photos.

    Writes the comparison to ``backbones``, and the head with the highest validation F1 to ``heads``
    under its model's name. Ties go to the first name. Returns no rows without training photos.
    """
    spark = photos.sparkSession
    photos = repartition_by_row_count(photos, PHOTOS_PER_TASK)
    reports, heads = [], {}
    if not photos.where("phase = 'train'").isEmpty():
        for name in list_onnx_models(spark, model_dir):
            heads[name], report = _evaluate_backbone(
                photos, load_model(spark, model_dir, name)
            )
            reports.append({"model_name": name, **report, "chosen": False})
    if reports:
        best = max(reports, key=lambda report: report["val_f1"] or 0)
        best["chosen"] = True
        write_heads(spark, {best["model_name"]: heads[best["model_name"]]}, output)
    return write_table(from_records(spark, reports, REPORT_SCHEMA), output, "backbones")


def load_selected_backbone(
    spark: SparkSession, model_dir: str, output: str
) -> RefittedModel:
    """Load the backbone and head chosen by :func:`select_backbone` for inference."""
    name = spark.read.parquet(table_path(output, "heads")).first().checkpoint_name
    return RefittedModel(
        load_model(spark, model_dir, name), *read_heads(spark, output, [name])
    )


def _evaluate_backbone(photos: DataFrame, model: OnnxModel) -> tuple[Network, dict]:
    samples = stored(pooled_features(photos, model, FEATURES))
    with FeatureSet(samples, len(samples.first().features)) as features:
        head = fit_soft_f1(features)
        (metrics,) = features.measure([FitState.start(head, HEAD_SETTINGS)])
        return head, {
            "n_train": features.n_train,
            "n_valid": features.rows.count() - features.n_train,
            "head_weight": head.layers[0].weight.ravel().tolist(),
            "head_bias": head.layers[0].bias.tolist(),
            "train_loss": metrics.train["Train_loss"],
            "train_f1": metrics.train["Train_f1_score"],
            "val_f1": metrics.valid["Val_f1_score"],
        }
