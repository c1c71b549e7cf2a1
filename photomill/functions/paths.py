"""Column expressions for slash-separated file paths relative to the data directory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data directory layout.
TRAIN_DIR = "train/"
TRAIN_IMAGES = "train/images/"
PROFILE_MANIFEST = "train/train.csv"
EVAL_IMAGES = "eval/images/"
EVAL_MANIFEST = "eval/info.csv"

# Image file extensions, and the prefix of macOS metadata sidecar files.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png")
SIDECAR_PREFIX = "._"

# File name stems of the seven photos per person. No stem is a prefix of another.
PHOTO_STEMS = ("incorrect_mask", "mask1", "mask2", "mask3", "mask4", "mask5", "normal")

# Each person's directory is named <code>_<gender>_<group>_<age>.
PROFILE_KEY_PATTERN = r"\A[^_]*_[^_]*_[^_]*_[0-9]{1,3}\z"


def is_image_file(path: Column) -> Column:
    """Check whether the path has a lowercase image extension and is not a sidecar file."""
    has_extension = F.lit(False)
    for extension in IMAGE_EXTENSIONS:
        has_extension |= path.endswith(extension)
    return has_extension & ~path.contains(SIDECAR_PREFIX)


def file_name(path: Column) -> Column:
    """Return the last path segment."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the parent directory name, or null for a file in the root."""
    return top_level_folder(F.substring_index(path, "/", -2))


def top_level_folder(path: Column) -> Column:
    """Return the first path segment, or null for a file in the root."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1))


def photo_stem(name: Column) -> Column:
    """Return the known stem that a file name starts with, or null if none matches."""
    return F.coalesce(*(F.when(name.startswith(stem), stem) for stem in PHOTO_STEMS))


def is_profile_key(key: Column) -> Column:
    """Check whether a directory name has four fields, the last being an age."""
    return key.rlike(PROFILE_KEY_PATTERN)


def profile_key_field(key: Column, position: int) -> Column:
    """Extract the profile key field at the given 1-based position."""
    return F.split_part(key, F.lit("_"), F.lit(position))


def profile_key_age(key: Column) -> Column:
    """Extract the age from a profile key, or return null if the key is malformed."""
    return F.when(is_profile_key(key), profile_key_field(key, 4).try_cast("int"))


def expected_photo_path(profile_path: Column, stem: Column) -> Column:
    """Build a training photo's path, assuming the standard name and a ``.jpg`` extension."""
    return F.concat(F.lit(TRAIN_IMAGES), profile_path, F.lit("/"), stem, F.lit(".jpg"))


def eval_image_path(image_id: Column) -> Column:
    """Build an evaluation photo's path, or return null for a null or empty ID."""
    return F.when(image_id != "", F.concat(F.lit(EVAL_IMAGES), image_id))


def variant_path(path: Column, target_dir: Column, suffix: Column) -> Column:
    """Replace the top-level directory and insert ``suffix`` before the file extension."""
    first_slash = F.instr(path, "/")
    extension = F.substring_index(path, ".", -1)
    subpath = F.substr(
        path, first_slash, F.length(path) - F.length(extension) - first_slash
    )
    return F.concat(target_dir, subpath, suffix, F.lit("."), extension)
