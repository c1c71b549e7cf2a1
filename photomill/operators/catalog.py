"""Select, label and match files by path alone. A catalog has one row per ``file_path``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photomill.functions import labels, paths
from photomill.operators.joins import join_lookup_table


def build_image_catalog(catalog: DataFrame) -> DataFrame:
    """Return image files with their top-level folder ``tree``, ``folder`` and ``file_name``."""
    path = F.col("file_path")
    return catalog.where(paths.is_image_file(path)).select(
        path,
        paths.top_level_folder(path).alias("tree"),
        paths.parent_folder(path).alias("folder"),
        paths.file_name(path).alias("file_name"),
        "file_size",
    )


def filter_training_images(catalog: DataFrame) -> DataFrame:
    """Return the image files at any depth under the training folder."""
    path = F.col("file_path")
    return catalog.where(path.startswith(paths.TRAIN_DIR) & paths.is_image_file(path))


def filter_evaluation_images(catalog: DataFrame) -> DataFrame:
    """Return the image files at any depth under the evaluation folder."""
    path = F.col("file_path")
    return catalog.where(path.startswith(paths.EVAL_IMAGES) & paths.is_image_file(path))


def label_files(
    files: DataFrame,
    strict: bool = False,
    age_thresholds: Sequence[int] = labels.LABEL_AGE_THRESHOLDS,
) -> DataFrame:
    """Add the class label and its component attributes, parsed from the folder and file name.

    An unparseable path gets ``parsed`` false and null attributes, or fails the job if ``strict``.
    """
    path = F.col("file_path")
    folder = paths.parent_folder(path)
    file_name = paths.file_name(path)
    is_parseable = F.coalesce(
        paths.is_profile_key(folder) & file_name.contains("."), F.lit(False)
    )
    if strict:
        message = F.concat(F.lit("no label in the path "), path)
        files = files.where(
            F.when(is_parseable, True).otherwise(F.raise_error(message))
        )
    attributes = {
        "gender": labels.gender_code(paths.profile_key_field(folder, 2)),
        "age": paths.profile_key_field(folder, 4).try_cast("int"),
        "mask_state": labels.mask_state(file_name),
    }
    age_band = labels.age_band(F.col("age"), age_thresholds)
    label = labels.encode_label(F.col("mask_state"), F.col("gender"), age_band)
    return (
        files.withColumn("parsed", is_parseable)
        .withColumns(
            {name: F.when(F.col("parsed"), value) for name, value in attributes.items()}
        )
        .withColumns({"age_band": age_band, "class_label": label})
        .select(
            *files.columns,
            "parsed",
            "gender",
            "age",
            "age_band",
            "mask_state",
            "class_label"
        )
    )


def get_labelled_files(files: DataFrame) -> DataFrame:
    """Return the files with a parseable path, adding ``class_label`` and the person's ``age``."""
    return (
        label_files(files).where("parsed").select(*files.columns, "age", "class_label")
    )


def get_profile_files(catalog: DataFrame) -> DataFrame:
    """Return image files directly in a profile folder, with ``profile_path`` and ``file_name``."""
    path = F.col("file_path")
    in_profile_folder = F.size(F.split(path, "/")) == paths.TRAIN_IMAGES.count("/") + 2
    files = catalog.where(
        path.startswith(paths.TRAIN_IMAGES) & paths.is_image_file(path)
    )
    return files.where(in_profile_folder & paths.file_name(path).contains(".")).select(
        path,
        paths.parent_folder(path).alias("profile_path"),
        paths.file_name(path).alias("file_name"),
    )


def join_files_to_folders(catalog: DataFrame, folders: DataFrame) -> DataFrame:
    """Inner join profile photos to ``folders``, which must have one row per ``profile_path``."""
    return join_lookup_table(get_profile_files(catalog), folders, ["profile_path"])


def check_expected_files(catalog: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the seven expected JPEG paths per folder, and whether each is ``present``."""
    path = paths.expected_photo_path(F.col("profile_path"), F.col("stem"))
    expected = _explode_stems(folders).withColumn("file_path", path)
    existing = catalog.where(F.col("file_path").startswith(paths.TRAIN_IMAGES))
    existing = existing.select("file_path", F.lit(True).alias("present"))
    joined = expected.join(existing, "file_path", "left")
    return joined.select(*expected.columns, F.isnotnull("present").alias("present"))


def aggregate_files_by_stem(catalog: DataFrame) -> DataFrame:
    """Count the file names starting with each stem per folder, keeping the first sorted path."""
    files = get_profile_files(catalog).withColumn(
        "stem", paths.photo_stem(F.col("file_name"))
    )
    return (
        files.where(F.isnotnull("stem"))
        .groupBy("profile_path", "stem")
        .agg(F.count("*").alias("n_candidates"), F.min("file_path").alias("file_path"))
    )


def resolve_stems(catalog: DataFrame, folders: DataFrame) -> DataFrame:
    """Resolve each folder's seven stems to image files of any extension, or null if missing."""
    resolved = _explode_stems(folders).join(
        aggregate_files_by_stem(catalog), ["profile_path", "stem"], "left"
    )
    return resolved.fillna({"n_candidates": 0})


def resolve_manifest_paths(manifest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return distinct manifest paths with ``first_line_no`` and, if catalogued, ``file_size``."""
    manifest_paths = manifest.select(
        paths.eval_image_path(F.col("image_id")).alias("file_path"), "line_no"
    )
    manifest_paths = (
        manifest_paths.dropna()
        .groupBy("file_path")
        .agg(F.min("line_no").alias("first_line_no"))
    )
    existing = catalog.where(F.col("file_path").startswith(paths.EVAL_IMAGES))
    return manifest_paths.join(
        existing.select("file_path", "file_size"), "file_path", "left"
    )


def check_manifest(manifest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each manifest line's path, file status and the first line referencing that path."""
    lines = manifest.select(
        "line_no", paths.eval_image_path(F.col("image_id")).alias("file_path")
    )
    status = (
        F.when(F.isnull("file_path"), "no_id")
        .when(F.isnull("file_size"), "missing")
        .otherwise("found")
    )
    return join_lookup_table(
        lines, resolve_manifest_paths(manifest, catalog), ["file_path"], "left"
    ).select(
        "line_no", "file_path", status.alias("status"), "file_size", "first_line_no"
    )


def find_unlisted_images(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return evaluation images that are missing from the manifest and would not be classified.

    If ``listing`` comes directly from ``list_files``, only the evaluation folder is scanned.
    """
    manifest_paths = manifest.select(
        paths.eval_image_path(F.col("image_id")).alias("file_path")
    ).distinct()
    existing = filter_evaluation_images(listing).select("file_path", "file_size")
    return existing.join(manifest_paths, "file_path", "left_anti")


def _explode_stems(folders: DataFrame) -> DataFrame:
    return folders.withColumn("stem", F.explode(F.lit(list(paths.PHOTO_STEMS))))
