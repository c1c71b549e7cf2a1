"""Queries that split the data, plan oversampling and report the resulting class balance."""

from pyspark.sql import DataFrame, SparkSession

from photomill.functions.draws import uniform_random_sql
from photomill.jobs import datasets
from photomill.operators import catalog, oversampling, profiles, splits
from photomill.plans.catalog import CATALOG_CTES, read_files_and_folders
from photomill.session import new_scratch_path
from photomill.sources.image_stores import ImageTable
from photomill.sources.tables import read_table

DATASET_CTES = rf"""{CATALOG_CTES},
strata AS (
    SELECT stratum, count(*) AS stratum_size, sum(count(*)) OVER () AS n,
           n - (n + 9) // 10 AS places
    FROM people GROUP BY stratum
),
quotas AS (
    SELECT stratum, stratum_size, (stratum_size * places // n + (
               row_number() OVER (ORDER BY stratum_size * places % n DESC, stratum)
               <= places - sum(stratum_size * places // n) OVER ())::INT)::BIGINT AS train_quota
    FROM strata
),
sides AS (
    SELECT profile_path, stratum, stratum_size, train_quota,
           if(row_number() OVER drawn <= train_quota, 'train', 'valid') AS split
    FROM people JOIN quotas USING (stratum)
    WINDOW drawn AS (PARTITION BY stratum ORDER BY {uniform_random_sql("'split'", "profile_path")})
),
copies AS (
    SELECT file_path AS source_path, variant_name,
           regexp_replace(file_path, '(?s)^train(.*)\.', variant_name || '\1' || suffix || '.')
               AS variant_path,
           flipped, min_angle, max_angle, class_label
    FROM (
        SELECT file_path, class_label,
               unnest(['60HFlip', '60Rotaten45', '60Rotatep45', '60HFRotatep45', '60HFRotaten45'])
                   AS variant_name,
               unnest(['_HF', '_Rn45', '_Rp45', 'HRp45', 'HRn45']) AS suffix,
               unnest([true, false, false, true, true]) AS flipped,
               unnest([0, -45, 15, 15, -45]) AS min_angle,
               unnest([0, -15, 45, 45, -45]) AS max_angle
        FROM resolved JOIN labelled USING (file_path) WHERE age >= 60
    )
),
samples AS (
    SELECT sample_path, source_path, profile_path, variant_name, class_label,
           if(split = 'valid' AND variant_name <> 'original', 'unused', split) AS split
    FROM (
        SELECT variant_path AS sample_path, source_path, variant_name, class_label
        FROM copies WHERE variant_name ^@ '60HFRotate'
        UNION ALL SELECT file_path, file_path, 'original', class_label FROM labelled
    ) JOIN listed_files ON file_path = source_path JOIN sides USING (profile_path)
),
classes AS (SELECT range::INT AS class_label FROM range(18))"""


def stratified_group_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split people 90:10 into training and validation sets, stratified by gender and age."""
    people = profiles.get_valid_people(read_table(spark, tables, "person_profiles"))
    return splits.stratified_split(people.select("profile_path", "stratum"))


PERSON_SPLIT_SQL = f"WITH {DATASET_CTES} SELECT * FROM sides"


def holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    """Hold out exactly 10% of the training images for validation, without grouping by person."""
    samples = catalog.filter_training_images(read_table(spark, tables, "image_files"))
    return splits.holdout_split(samples.select("file_path"), "file_path")


HOLDOUT_SQL = f"""
WITH {CATALOG_CTES}
SELECT file_path, count(*) OVER () // 10 AS n_valid,
       if(row_number() OVER drawn <= n_valid, 'valid', 'train') AS split
FROM images WHERE file_path ^@ 'train/'
WINDOW drawn AS (ORDER BY {uniform_random_sql("'holdout'", "file_path")})"""


def plan_five_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Plan the path, flip, angle range and label of five variants per photo of people aged 60+."""
    files, folders = read_files_and_folders(spark, tables)
    source_files = catalog.aggregate_files_by_stem(files).join(
        profiles.filter_by_min_age(folders), "profile_path"
    )
    labelled = catalog.get_labelled_files(source_files).selectExpr(
        "file_path AS source_path", "class_label"
    )
    plan = oversampling.plan_variants(labelled, oversampling.ALL_VARIANTS)
    transform_columns = ("flipped", "min_angle", "max_angle")
    return plan.select(
        "source_path", "variant_name", "variant_path", *transform_columns, "class_label"
    )


VARIANT_PLAN_SQL = f"WITH {DATASET_CTES} SELECT * FROM copies"


def write_augmented(spark: SparkSession, tables: str) -> DataFrame:
    """Generate each photo's five planned variants from packed files, write and read them back."""
    people = read_table(spark, tables, "person_profiles")
    store = ImageTable.open(spark, tables)
    output_path = new_scratch_path(spark, "variants")
    return datasets.oversample(people, store, output_path, oversampling.ALL_VARIANTS)


def class_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count photos and people per class, before oversampling and with two or five variants."""
    originals = oversampling.original_photos(*read_files_and_folders(spark, tables))
    return oversampling.class_distribution(originals)


CLASS_DISTRIBUTION_SQL = f"""
WITH {DATASET_CTES}
SELECT class_label, count(file_path) AS n_photos, count(DISTINCT profile_path) AS n_people,
       count(*) FILTER (file_path IN (SELECT source_path FROM copies)) AS n_minority,
       n_photos + 2 * n_minority AS with_two_copies, n_photos + 5 * n_minority AS with_five_copies
FROM classes LEFT JOIN (FROM listed_files JOIN labelled USING (file_path)) USING (class_label)
GROUP BY class_label"""


def assemble_training_set(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the samples: originals and variants for training, originals for validation."""
    people = read_table(spark, tables, "person_profiles")
    files = read_table(spark, tables, "image_files")
    return datasets.assemble_samples(people, files, new_scratch_path(spark, "samples"))


TRAINING_SAMPLES_SQL = f"WITH {DATASET_CTES} SELECT * FROM samples"


def split_class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Count photos and people per class and split, after splitting by person and oversampling."""
    people = read_table(spark, tables, "person_profiles")
    files = read_table(spark, tables, "image_files")
    samples = oversampling.training_samples(datasets.split_originals(people, files))
    return oversampling.class_balance(samples)


CLASS_BALANCE_SQL = f"""
WITH {DATASET_CTES}
SELECT class_label, count(DISTINCT profile_path) AS n_people,
       count(*) FILTER (variant_name = 'original') AS n_originals,
       count(*) FILTER (variant_name <> 'original') AS n_variants,
       count(DISTINCT profile_path) FILTER (split = 'train') AS train_people,
       count(DISTINCT profile_path) FILTER (split = 'valid') AS valid_people,
       count(*) FILTER (split = 'train') AS train_images,
       count(*) FILTER (split = 'valid') AS valid_images,
       count(*) FILTER (split = 'unused') AS unused_variants
FROM classes LEFT JOIN samples USING (class_label) GROUP BY class_label"""


def preview_augmentations(spark: SparkSession, tables: str) -> DataFrame:
    """Flip, blur and rotate the first two training photos for inspection before a full run."""
    store = ImageTable.open(spark, tables)
    return datasets.preview_effects(read_table(spark, tables, "person_profiles"), store)
