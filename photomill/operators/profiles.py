"""Validate and summarize the profiles table: ``line_no``, ``profile_path``, ``gender``, ``age``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photomill.functions import labels, paths


def validate_profiles(profiles_df: DataFrame) -> DataFrame:
    """Add ``status`` (the first failed check, or 'ok') and, for valid rows, ``stratum``."""
    # Join on the unique line number to avoid skew from heavily duplicated paths.
    first_lines_df = profiles_df.groupBy("profile_path").agg(
        F.min("line_no").alias("line_no")
    )
    first_lines_df = first_lines_df.select("line_no", F.lit(True).alias("is_first"))
    gender = F.col("gender")
    age = F.col("age")
    status = (
        F.when(F.isnull("profile_path"), "no_path")
        .when(F.isnull("is_first"), "repeated")
        .when(labels.gender_code(gender, strict=True).isNull(), "bad_gender")
        .when(age.isNull() | (age < 0), "bad_age")
        .otherwise("ok")
    )
    return profiles_df.join(first_lines_df, "line_no", "left").select(
        *profiles_df.columns,
        status.alias("status"),
        F.when(status == "ok", labels.stratification_key(gender, age)).alias("stratum"),
    )


def get_distinct_folders(profiles_df: DataFrame) -> DataFrame:
    """Return the distinct non-empty ``profile_path`` values without validating other columns."""
    return (
        profiles_df.select("profile_path").where(F.col("profile_path") != "").distinct()
    )


def get_valid_people(profiles_df: DataFrame) -> DataFrame:
    """Return each person's first row with its ``stratum``, if its gender and age are valid."""
    deduplicated_df = (
        profiles_df.where(F.col("profile_path") != "")
        .groupBy("profile_path")
        .agg(F.min(F.struct("line_no", "gender", "age")).alias("line"))
        .select("profile_path", "line.*")
    )
    stratum = labels.stratification_key(F.col("gender"), F.col("age"))
    return deduplicated_df.withColumn("stratum", stratum).where(F.isnotnull("stratum"))


def filter_by_min_age(
    profiles_df: DataFrame, min_age: int = labels.MINORITY_AGE_THRESHOLD
) -> DataFrame:
    """Keep rows where the age parsed from ``profile_path`` is at least ``min_age``."""
    return profiles_df.where(paths.profile_key_age(F.col("profile_path")) >= min_age)


def parse_keys(
    profiles_df: DataFrame, min_age: int = labels.MINORITY_AGE_THRESHOLD
) -> DataFrame:
    """Parse each folder name into fields and compare them with the row's ``gender`` and ``age``."""
    key = F.col("profile_path")
    is_well_formed = paths.is_profile_key(key)
    gender = paths.profile_key_field(key, 2)
    age = paths.profile_key_age(key)
    fields = {
        "person_code": paths.profile_key_field(key, 1),
        "key_gender": gender,
        "key_group": paths.profile_key_field(key, 3),
        "key_age": age,
        "minority": age >= min_age,
        "gender_agrees": gender.eqNullSafe(F.col("gender")),
        "age_agrees": age.eqNullSafe(F.col("age")),
    }
    return profiles_df.where(key.isNotNull()).select(
        "line_no",
        is_well_formed.alias("well_formed"),
        *(F.when(is_well_formed, expr).alias(name) for name, expr in fields.items()),
    )


def compute_demographics(
    people_df: DataFrame, thresholds: Sequence[int] = labels.REPORT_AGE_THRESHOLDS
) -> DataFrame:
    """Count people overall and by gender, age, age group, and gender and age group combined."""
    age_group = labels.age_band(F.col("age"), thresholds).cast("string")
    breakdowns = {
        "all": F.lit("all"),
        "gender": F.col("gender"),
        "age": F.col("age").cast("string"),
        "age_group": age_group,
        "gender_age_group": F.concat_ws("/", "gender", age_group),
    }
    counts_df = (
        people_df.groupBy("gender", "age")
        .count()
        .withColumns(breakdowns)
        .unpivot("count", list(breakdowns), "breakdown", "group_value")
        .groupBy("breakdown", "group_value")
        .agg(F.sum("count").alias("n_people"))
    )
    total_people = F.sum("n_people").over(Window.partitionBy("breakdown"))
    return counts_df.withColumn("people_share", F.col("n_people") / total_people)
