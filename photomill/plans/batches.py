"""Queries that assign samples to mini-batches and apply CutMix."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photomill.functions.draws import KeyedRandom, uniform_random_sql
from photomill.functions.labels import label_or_unlabelled
from photomill.operators import batching, cutmix, images
from photomill.sources.tables import read_table

EPOCHS = range(1, 21)
SCORING_BATCH_SIZE = 32

# Input size of a full-scale network, used to plan CutMix boxes when there is no pixel data.
FULL_SIZE_INPUT = images.InputFormat(224, 224)


def epoch_shuffle(spark: SparkSession, tables: str) -> DataFrame:
    """Shuffle samples within each phase and assign ranks and mini-batches for each of 20 epochs."""
    samples = read_table(spark, tables, "sample_features").select("sample_id", "phase")
    return batching.shuffle_epochs(samples, EPOCHS, ["phase"])


EPOCH_ORDER_SQL = f"""
SELECT epoch, sample_id, phase,
       (count(*) OVER (PARTITION BY epoch, phase) + 255) // 256 AS n_batches,
       row_number() OVER drawn - 1 AS draw_rank, draw_rank // 256 AS batch_no
FROM (SELECT *, unnest(range(1, 21))::INT AS epoch FROM sample_features)
WINDOW drawn AS (
    PARTITION BY epoch, phase ORDER BY {uniform_random_sql("'shuffle'", "epoch", "sample_id")}
)"""


def cycle_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Assign samples to training steps for 2.5 passes over the data."""
    samples = _read_train_samples(spark, tables).select("sample_id")
    return batching.cycle_steps(samples, lambda steps_per_pass: 5 * steps_per_pass // 2)


CYCLED_STEPS_SQL = f"""
WITH passes AS (
    SELECT sample_id, pass_no, row_number() OVER drawn - 1 AS place,
           (count(*) OVER (PARTITION BY pass_no) + 255) // 256 AS per_pass
    FROM (SELECT *, unnest([0, 1, 2]) AS pass_no FROM sample_features WHERE phase = 'train')
    WINDOW drawn AS (
        PARTITION BY pass_no ORDER BY {uniform_random_sql("'shuffle'", "pass_no", "sample_id")}
    )
)
SELECT pass_no * per_pass + place // 256 AS step_no, (place % 256)::INT AS slot, pass_no,
       place // 256 AS batch_no, sample_id
FROM passes WHERE step_no < 5 * per_pass // 2"""


def dataset_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Count samples and batches per epoch for each run's training and validation phases."""
    scores = read_table(spark, tables, "sample_scores")
    return batching.dataset_sizes(scores, read_table(spark, tables, "training_runs"))


DATASET_SIZES_SQL = """
SELECT run_id, phase, count(DISTINCT sample_id) AS n_samples, batch_size,
       if(batch_size >= 1, ceil(n_samples / batch_size)::BIGINT, NULL) AS n_batches,
       (n_samples - (n_batches - 1) * batch_size)::INT AS last_batch_size
FROM sample_scores JOIN training_runs USING (run_id) GROUP BY run_id, phase, batch_size"""


def assign_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Assign manifest rows to scoring mini-batches of 32, in line order."""
    manifest = read_table(spark, tables, "eval_manifest").select("line_no", "image_id")
    batch_numbers = batching.batch_in_order(
        manifest, "line_no", batch_size=SCORING_BATCH_SIZE
    )
    return manifest.join(batch_numbers, "line_no")


MANIFEST_BATCHES_SQL = """
SELECT line_no, image_id, (row_number() OVER (ORDER BY line_no) - 1) // 32 AS batch_no
FROM eval_manifest"""


def collate_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Collate each phase's photos, in order, into one row of stacked inputs and labels per batch."""
    photos = images.filter_valid_photos(read_table(spark, tables, "photo_arrays"))
    labelled = photos.withColumn(
        "class_label", label_or_unlabelled(F.col("class_label"))
    )
    batch_numbers = batching.batch_in_order(labelled, "photo_id", ["phase"])
    inputs = images.model_inputs(labelled).join(batch_numbers, ["photo_id", "phase"])
    return batching.collate(inputs, ["phase", "batch_no"], "photo_id")


def cutmix_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Plan CutMix for 20 epochs: which training batches to mix, with partners, boxes and ratios."""
    samples = _read_train_samples(spark, tables).select("sample_id", "class_label")
    batched = batching.shuffle_epochs(samples, EPOCHS)
    plan = cutmix.plan_batch_mixes(
        batched, ["epoch", "batch_no"], "sample_id", FULL_SIZE_INPUT
    )
    pair_columns = ("sample_id", "class_label", "batch_no", "partner_id", "mix_label")
    return plan.select("epoch", *pair_columns, *cutmix.BOX_COLUMNS)


def _batch_draw_sql(key_part: str) -> str:
    return uniform_random_sql("'cutmix'", "epoch", "batch_no", key_part)


CUTMIX_PLAN_SQL = f"""
WITH members AS (
    SELECT epoch, batch_no, sample_id, class_label,
           row_number() OVER (PARTITION BY epoch, batch_no ORDER BY sample_id) AS slot,
           row_number() OVER (PARTITION BY epoch, batch_no ORDER BY {_batch_draw_sql("sample_id")})
               AS serves_slot
    FROM ({EPOCH_ORDER_SQL}) JOIN sample_features USING (sample_id, phase) WHERE phase = 'train'
),
partners AS (
    SELECT epoch, batch_no, serves_slot AS slot, sample_id AS partner_id, class_label AS mix_label,
           least(greatest({_batch_draw_sql("'lam'")}, 0.3), 0.4) AS drawn_lam,
           floor(224 * {_batch_draw_sql("'x'")})::INT AS x,
           floor(224 * {_batch_draw_sql("'y'")})::INT AS y,
           floor(224 * sqrt(1 - drawn_lam))::INT // 2 AS r, [x, y] AS centre,
           [greatest(x - r, 0), greatest(y - r, 0), least(x + r, 224), least(y + r, 224)] AS box
    FROM members WHERE {_batch_draw_sql("'gate'")} < 0.4
)
SELECT epoch, sample_id, class_label, batch_no, partner_id, mix_label, drawn_lam, centre, box,
       1 - (box[3] - box[1]) * (box[4] - box[2]) / 224 ** 2 AS lam
FROM members LEFT JOIN partners USING (epoch, batch_no, slot)"""


def cutmix_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Batch the training photos in order and apply CutMix to every batch, using one box per batch."""
    photos = _read_train_photos(spark, tables)
    batch_numbers = batching.batch_in_order(photos, "photo_id")
    inputs = images.model_inputs(photos).join(batch_numbers, "photo_id")
    always_mix_config = replace(cutmix.BATCH_CUTMIX_CONFIG, probability=1.0)
    mixed = cutmix.mix_batches(
        inputs, ["batch_no"], "photo_id", mixing=always_mix_config
    )
    pair_columns = ("photo_id", "batch_no", "class_label", "partner_id", "mix_label")
    return mixed.select(*pair_columns, *cutmix.BOX_COLUMNS, "tensor")


def pair_across_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each training sample a CutMix partner, drawn from the training set with replacement."""
    samples = _read_train_samples(spark, tables).select("sample_id")
    return cutmix.sample_partners(
        samples, "sample_id", KeyedRandom("partner", "sample_id")
    )


DATASET_PARTNERS_SQL = f"""
WITH placed AS (
    SELECT sample_id,
           row_number() OVER (ORDER BY {uniform_random_sql("'place'", "sample_id")}) - 1 AS place,
           floor({uniform_random_sql("'partner'", "sample_id")} * count(*) OVER ()) AS wish
    FROM sample_features WHERE phase = 'train'
)
SELECT own.sample_id, partner.sample_id AS partner_id
FROM placed own JOIN placed partner ON partner.place = own.wish"""


def cutmix_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Mix each training photo with a partner from the whole training set, producing a soft label."""
    return cutmix.mix_samples(_read_train_photos(spark, tables))


def _read_train_samples(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sample_features").where(F.col("phase") == "train")


def _read_train_photos(spark: SparkSession, tables: str) -> DataFrame:
    photos = read_table(spark, tables, "photo_arrays")
    return images.filter_labelled_photos(photos, ["train"]).drop("phase")
