"""CutMix (Yun et al., 2019): paste a patch from a partner image and weight both labels by area."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from photomill.functions.draws import KeyedRandom
from photomill.functions.labels import N_CLASSES
from photomill.functions.scores import mix_label_vectors, one_hot
from photomill.kernels.arrow import to_list_array, to_numpy
from photomill.kernels.pixels import paste_box
from photomill.operators.images import (
    IMAGE_COLUMNS,
    MODEL_INPUT,
    InputFormat,
    model_inputs,
)
from photomill.operators.ranking import with_random_row_numbers
from photomill.session import checkpoint_to_shared_folder

BOX_COLUMNS = ("drawn_lam", "centre", "box", "lam")


@dataclass(frozen=True)
class CutMixConfig:
    """Mixing probability and weight distribution: Beta(alpha, alpha), clipped to ``lam_range``.

    An ``alpha`` of 0 or less disables mixing.
    """

    probability: float = 0.4
    alpha: float = 1.0
    lam_range: tuple[float, float] = (0.3, 0.4)


BATCH_CUTMIX_CONFIG = CutMixConfig()
SAMPLE_CUTMIX_CONFIG = CutMixConfig(probability=1.0, lam_range=(0.0, 1.0))


def sample_boxes(
    df: DataFrame, rng: KeyedRandom, mixing: CutMixConfig, frame: InputFormat
) -> DataFrame:
    """Add a random bounding box to each row selected for mixing, and nulls to the others.

    ``drawn_lam`` sets the size of the ``box`` around a uniformly sampled ``centre``. The box is
    clipped to the image bounds, so ``lam``, the weight of the original label, is recomputed as
    the fraction of the image outside the box.
    """
    sampled_lam = F.lit(None).cast("double")
    if mixing.alpha > 0:
        weight = _clip(rng.of("lam").beta(mixing.alpha), *mixing.lam_range)
        sampled_lam = F.when(rng.of("gate").chance(mixing.probability), weight)
    dimensions = (frame.width, frame.height)
    cut_ratio = F.sqrt(1 - F.col("drawn_lam"))
    centre = [rng.of(axis).integer(size) for axis, size in zip("xy", dimensions)]
    edges = [
        _clip(
            F.col("centre")[axis] + sign * F.floor(F.floor(size * cut_ratio) / 2),
            0,
            size,
        )
        for sign in (-1, 1)
        for axis, size in enumerate(dimensions)
    ]
    is_mixed = F.isnotnull("drawn_lam")
    area = F.expr("(box[2] - box[0]) * (box[3] - box[1])")
    return (
        df.withColumn("drawn_lam", sampled_lam)
        .withColumn("centre", F.when(is_mixed, F.array(*centre).cast("array<int>")))
        .withColumn("box", F.when(is_mixed, F.array(*edges).cast("array<int>")))
        .withColumn("lam", 1 - area / (frame.width * frame.height))
    )


def plan_batch_mixes(
    samples: DataFrame,
    batch_keys: Sequence[str],
    key: str,
    frame: InputFormat,
    mixing: CutMixConfig = BATCH_CUTMIX_CONFIG,
    seed: int = 0,
) -> DataFrame:
    """Compute the mixes :func:`mix_batches` applies for the same arguments, without reading pixels.

    Samples in a mixed batch share one box, and ``partner_id`` is a permutation of their keys. The
    collected lists are bounded by the batch size.
    """
    rng = KeyedRandom("cutmix", *batch_keys, seed=seed)
    candidate = F.struct(rng.of(F.col(key)).unit().alias("order"), key, "class_label")
    batches = samples.groupBy(*batch_keys).agg(
        F.sort_array(F.collect_list(F.struct(key, "class_label"))).alias("own"),
        F.sort_array(F.collect_list(candidate)).alias("partner"),
    )
    pairs = sample_boxes(batches, rng, mixing, frame).select(
        *batch_keys, *BOX_COLUMNS, F.inline(F.arrays_zip("own", "partner"))
    )
    partner = F.when(F.isnotnull("lam"), F.col("partner"))
    return pairs.select(
        *batch_keys,
        "own.*",
        partner[key].alias("partner_id"),
        partner["class_label"].alias("mix_label"),
        *BOX_COLUMNS,
    )


def mix_batches(
    inputs: DataFrame,
    batch_keys: Sequence[str],
    key: str,
    frame: InputFormat = MODEL_INPUT,
    mixing: CutMixConfig = BATCH_CUTMIX_CONFIG,
    seed: int = 0,
    postprocess: Callable[[np.ndarray], np.ndarray] = np.asarray,
    load_tensors: Callable[[pa.ChunkedArray], np.ndarray] = to_numpy,
) -> DataFrame:
    """Apply CutMix within batches, patching each ``tensor`` from its partner's unmixed tensor.

    Adds the columns of :func:`plan_batch_mixes`. The tensors are shuffled once, by batch.
    ``postprocess`` runs on them in the same task, e.g. to apply a network's frozen layers. If the
    column holds only references, ``load_tensors`` reads them in that task and no pixel data is
    shuffled.
    """
    rng = KeyedRandom("cutmix", *batch_keys, seed=seed)
    with_boxes = sample_boxes(inputs, rng, mixing, frame)
    passthrough_columns = with_boxes.drop("tensor").columns
    schema = (
        StructType([with_boxes.schema[name] for name in passthrough_columns])
        .add("partner_id", inputs.schema[key].dataType)
        .add("mix_label", inputs.schema["class_label"].dataType)
        .add("tensor", ArrayType(FloatType()))
    )

    def mix_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by(key)
        tensors = load_tensors(batch["tensor"]).reshape(-1, *frame.shape)
        partner_indices = pa.nulls(batch.num_rows, pa.int64())
        if batch["box"][0].is_valid:
            partner_indices = np.argsort(to_numpy(batch["_order"]), kind="stable")
            tensors = paste_box(
                tensors, tensors[partner_indices], to_numpy(batch["box"][:1])
            )
        partner_columns = (
            batch.select([key, "class_label"]).take(partner_indices).columns
        )
        mixed = to_list_array(postprocess(tensors), np.float32)
        return pa.table(
            [*batch.select(passthrough_columns).columns, *partner_columns, mixed],
            schema.names,
        )

    with_sort_key = with_boxes.withColumn("_order", rng.of(F.col(key)).unit())
    return with_sort_key.groupBy(*batch_keys).applyInArrow(mix_batch, schema)


def sample_partners(keys: DataFrame, key: str, rng: KeyedRandom) -> DataFrame:
    """Assign each unique key a ``partner_id``, sampled from all keys with replacement."""
    numbered = with_random_row_numbers(keys, [], key, KeyedRandom("place", key))
    sampled_positions = numbered.select(
        key, rng.integer(F.col("group_size")).alias("position")
    )
    partner_lookup = numbered.select("position", F.col(key).alias("partner_id"))
    return sampled_positions.join(partner_lookup, "position").drop("position")


def mix_samples(
    photos: DataFrame,
    key: str = "photo_id",
    n_mixes: int = 1,
    mixing: CutMixConfig = SAMPLE_CUTMIX_CONFIG,
    frame: InputFormat = MODEL_INPUT,
    n_classes: int = N_CLASSES,
    seed: int = 0,
) -> DataFrame:
    """Mix each photo up to ``n_mixes`` times, with partners sampled from the whole table.

    Returns the mixed ``tensor`` and its ``soft_label``. The partner and box columns describe the
    last mix, and are null if it was skipped.
    """
    if n_mixes < 1:
        raise ValueError(f"n_mixes must be at least 1, got {n_mixes}")
    keys = checkpoint_to_shared_folder(photos.select(key))
    unmixed = model_inputs(
        photos.select(key, "class_label", *IMAGE_COLUMNS), input_format=frame
    )
    # Base and partner inputs are both joined by key, so they share one scan and one shuffle.
    unmixed = unmixed.repartition(key)
    mixed = unmixed.withColumn("soft_label", one_hot("class_label", n_classes))
    for mix_index in range(n_mixes):
        rng = KeyedRandom(f"cutmix:{mix_index}", key, seed=seed)
        pairs = sample_partners(keys, key, rng.of("partner")).alias("pair")
        partners = pairs.join(
            unmixed.alias("other"), F.col("partner_id") == F.col(f"other.{key}")
        )
        partners = partners.selectExpr(
            f"pair.{key}",
            "partner_id",
            "class_label AS mix_label",
            "tensor AS mix_tensor",
        )
        base_samples = mixed.select(key, "class_label", "soft_label", "tensor")
        with_boxes = sample_boxes(base_samples.join(partners, key), rng, mixing, frame)
        mixed = _paste_pairs(_blend_pair_labels(with_boxes, n_classes), frame)
    return mixed


def mix_with_partners(
    inputs: DataFrame,
    key: str,
    position: Column,
    partner_position: Column,
    rng: KeyedRandom,
    mixing: CutMixConfig = SAMPLE_CUTMIX_CONFIG,
    n_classes: int = N_CLASSES,
    postprocess: Callable[[np.ndarray], np.ndarray] = np.asarray,
    paste: bool = True,
) -> DataFrame:
    """Apply one round of :func:`mix_samples` to model inputs that each have a unique ``position``.

    Each row is paired with the row at its ``partner_position``. ``postprocess`` is applied to the
    mixed tensors. If ``paste`` is false, ``tensor`` and ``mix_tensor`` stay separate and may hold
    references. The consumer must then complete the mix with :func:`paste_partner_patches`.
    """
    partners = inputs.select(position, key, "class_label", "tensor")
    partners = partners.toDF("_place", "partner_id", "mix_label", "mix_tensor")
    pairs = (
        inputs.withColumn("_place", partner_position)
        .join(partners, "_place")
        .drop("_place")
    )
    pairs = pairs.withColumn("soft_label", one_hot("class_label", n_classes))
    blended = _blend_pair_labels(
        sample_boxes(pairs, rng, mixing, MODEL_INPUT), n_classes
    )
    return _paste_pairs(blended, MODEL_INPUT, postprocess) if paste else blended


def paste_partner_patches(
    base_tensors: np.ndarray,
    partner_tensors: np.ndarray,
    boxes: pa.Array,
    frame: InputFormat = MODEL_INPUT,
) -> np.ndarray:
    """Reshape the flat tensors and paste in each partner's patch where the box is not null."""
    stacks = (
        tensors.reshape(-1, *frame.shape) for tensors in (base_tensors, partner_tensors)
    )
    return paste_box(*stacks, to_numpy(boxes.fill_null([0] * 4)))


def _paste_pairs(
    pairs: DataFrame,
    frame: InputFormat,
    postprocess: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    @F.arrow_udf("array<float>")
    def paste_patches(
        base_tensors: pa.Array, partner_tensors: pa.Array, boxes: pa.Array
    ) -> pa.Array:
        mixed = paste_partner_patches(
            to_numpy(base_tensors), to_numpy(partner_tensors), boxes, frame
        )
        return to_list_array(postprocess(mixed), np.float32)

    return pairs.withColumn(
        "tensor", paste_patches("tensor", "mix_tensor", "box")
    ).drop("mix_tensor")


def _blend_pair_labels(pairs: DataFrame, n_classes: int) -> DataFrame:
    """Blend the labels of rows that have a box, leaving the other labels unchanged."""
    is_mixed = F.isnotnull("lam")
    blended_label = mix_label_vectors("soft_label", "mix_target", "lam", n_classes)
    mix_columns = (
        "partner_id",
        *BOX_COLUMNS,
        "soft_label",
        "tensor",
        "mix_label",
        "mix_tensor",
    )
    return pairs.withColumn("mix_target", one_hot("mix_label", n_classes)).select(
        *(name for name in pairs.columns if name not in mix_columns),
        F.when(is_mixed, F.col("partner_id")).alias("partner_id"),
        *BOX_COLUMNS,
        F.when(is_mixed, blended_label)
        .otherwise(F.col("soft_label"))
        .alias("soft_label"),
        "tensor",
        "mix_tensor",
    )


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
