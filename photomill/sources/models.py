"""Model persistence using checkpoint tables and ONNX files."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photomill.kernels.network import Layer, Model, Network
from photomill.operators.images import MODEL_INPUT, InputFormat
from photomill.sources.outputs import glob_paths
from photomill.sources.tables import (
    from_records,
    table_exists,
    read_table,
    table_path,
    write_table,
)
from photomill.sources.worker_cache import WorkerCachedResource

BEST_MODEL = "model_best"
CLASS_HEAD = "class"

# Weight shapes of the network in ``model_checkpoints``: outputs, inputs, kernel rows and columns.
NETWORK_SHAPES = {"conv1": (8, 3, 2, 2), "conv2": (32, 8, 3, 3), "fc": (18, 32)}

Shapes = Mapping[str, Sequence[int]]


def network_from_record(record: Mapping, shapes: Shapes = NETWORK_SHAPES) -> Network:
    """Deserialize a network from a checkpoint row, validating its weights against ``shapes``."""

    def parse_tensor(column: str, shape: Sequence[int]) -> np.ndarray:
        values = np.array(record.get(column) or [], dtype=float)
        if values.size != math.prod(shape) or not np.isfinite(values).all():
            raise ValueError(
                f"checkpoint {record.get('checkpoint_name')!r}: {column} must hold "
                f"{math.prod(shape)} finite values for shape {list(shape)}, it has {values.size}"
            )
        return values.reshape(shape)

    layers = [
        Layer(
            name,
            parse_tensor(f"{name}_weight", shape),
            parse_tensor(f"{name}_bias", shape[:1]),
        )
        for name, shape in shapes.items()
    ]
    return Network(tuple(layers))


def read_network(
    checkpoints_df: DataFrame, name: str = BEST_MODEL, shapes: Shapes = NETWORK_SHAPES
) -> Network:
    """Load the network from the named checkpoint."""
    matching_rows = checkpoints_df.where(F.col("checkpoint_name") == name).take(2)
    if not matching_rows:
        raise ValueError(f"no checkpoint is named {name!r}")
    if len(matching_rows) > 1:
        raise ValueError(f"several checkpoints are named {name!r}")
    return network_from_record(matching_rows[0].asDict(), shapes)


def network_to_record(name: str, epoch: int, network: Network) -> dict:
    """Serialize a network to a checkpoint table row."""
    record = {"checkpoint_name": name, "epoch": epoch}
    for layer in network.layers:
        record[f"{layer.name}_weight"] = layer.weight.ravel().tolist()
        record[f"{layer.name}_bias"] = layer.bias.tolist()
    return record


def get_network_schema(network: Network, precision: str) -> str:
    """Return the DDL schema for :func:`network_to_record`, with 'float' or 'double' weights."""
    columns = [
        f"{layer.name}_{param}"
        for layer in network.layers
        for param in ("weight", "bias")
    ]
    weights_ddl = ", ".join(f"{column} array<{precision}>" for column in columns)
    return f"checkpoint_name string, epoch int, {weights_ddl}"


def write_heads(spark: SparkSession, heads: Mapping[str, Network], folder: str) -> None:
    """Write fitted linear heads to the ``heads`` table, keyed by name."""
    records = [network_to_record(name, 0, head) for name, head in heads.items()]
    schema = get_network_schema(next(iter(heads.values())), "double")
    write_table(
        from_records(spark, records, schema).drop("epoch").coalesce(1), folder, "heads"
    )


def read_heads(spark: SparkSession, folder: str, names: Sequence[str]) -> list[Network]:
    """Load the named heads written by :func:`write_heads`."""
    schema = "checkpoint_name string, fc_weight array<double>, fc_bias array<double>"
    heads_df = spark.read.schema(schema).parquet(table_path(folder, "heads"))
    heads = {}
    for row in heads_df.where(F.col("checkpoint_name").isin(*names)).take(len(names)):
        shape = (len(row.fc_bias), len(row.fc_weight) // len(row.fc_bias))
        heads[row.checkpoint_name] = network_from_record(row.asDict(), {"fc": shape})
    if missing := [name for name in names if name not in heads]:
        raise ValueError(f"{folder} has no heads named {missing}")
    return [heads[name] for name in names]


class OnnxModel:
    """A network exported to ONNX, which limits files to 2 GB.

    The model bytes are broadcast. Each Python worker creates one single-threaded inference session
    and reuses it across tasks. The input format defaults to the one declared in the file.
    """

    def __init__(
        self,
        spark: SparkSession,
        content: bytes,
        input_format: InputFormat | None = None,
    ):
        self.session = WorkerCachedResource(spark, content, _open_session)
        self.input_format = input_format or self._declared_input()

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        """Return the model's first output, which must be the logits."""
        return next(iter(self.endpoints(inputs).values()))

    def endpoints(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """Run inference and return all model outputs, keyed by name."""
        session = self.session.get()
        output_names = [output.name for output in session.get_outputs()]
        input_feed = {
            session.get_inputs()[0].name: np.ascontiguousarray(inputs, np.float32)
        }
        return dict(zip(output_names, session.run(output_names, input_feed)))

    def _declared_input(self) -> InputFormat:
        """Return an uncropped format if the model's input size is static, else ``MODEL_INPUT``."""
        size = self.session.get().get_inputs()[0].shape[2:]
        is_static = len(size) == 2 and all(isinstance(dim, int) for dim in size)
        return InputFormat(*size, crop_top=False) if is_static else MODEL_INPUT


def _open_session(content: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(content, options)


def load_model(spark: SparkSession, folder: str, name: str = BEST_MODEL) -> Model:
    """Load a model from ``<name>.onnx``, ``model_files`` or ``model_checkpoints``, in that order.

    A ``<name>.json`` sidecar next to an ONNX file can override fields of its :class:`InputFormat`.
    """
    if content := _read_binary_file(spark, f"{folder}/{name}.onnx"):
        model = OnnxModel(spark, content)
        overrides = json.loads(
            _read_binary_file(spark, f"{folder}/{name}.json") or "{}"
        )
        model.input_format = replace(model.input_format, **overrides)
        return model
    if table_exists(spark, folder, "model_files"):
        models_df = read_table(spark, folder, "model_files")
        if row := models_df.where(F.col("model_name") == name).first():
            input_format = InputFormat(
                row.input_height, row.input_width, crop_top=row.crop_top
            )
            return OnnxModel(spark, bytes(row.model_bytes), input_format)
    if not table_exists(spark, folder, "model_checkpoints"):
        raise ValueError(f"{folder} has no model named {name!r}")
    return read_network(
        spark.read.parquet(table_path(folder, "model_checkpoints")), name
    )


def list_onnx_models(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted model names from a folder's ONNX files and ``model_files`` table."""
    paths = glob_paths(spark, f"{folder}/*.onnx")
    names = {path.rpartition("/")[2].removesuffix(".onnx") for path in paths}
    if table_exists(spark, folder, "model_files"):
        names_df = read_table(spark, folder, "model_files").select("model_name")
        names.update(name for (name,) in names_df.toLocalIterator())
    return sorted(names)


def _read_binary_file(spark: SparkSession, path: str) -> bytes | None:
    if not glob_paths(spark, path):
        return None
    return bytes(spark.read.format("binaryFile").load(path).first().content)
