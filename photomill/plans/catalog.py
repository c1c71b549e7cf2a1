"""Queries on person profiles and file paths. None of them reads image content."""

from pyspark.sql import DataFrame, SparkSession

from photomill.jobs import intake
from photomill.operators import catalog, profiles
from photomill.session import new_scratch_path
from photomill.sources.tables import read_table

# Common table expressions shared by the SQL statements in this module and its sibling modules.
CATALOG_CTES = """
folders AS (SELECT DISTINCT profile_path FROM person_profiles WHERE profile_path <> ''),
stems AS (
    SELECT profile_path,
           unnest(['incorrect_mask', 'mask1', 'mask2', 'mask3', 'mask4', 'mask5', 'normal']) AS stem
    FROM folders
),
people AS (
    SELECT *, (if(gender = 'male', 0, 3) + age // 30)::INT AS stratum FROM person_profiles
    WHERE line_no IN (SELECT min(line_no) FROM person_profiles GROUP BY profile_path)
      AND profile_path <> '' AND gender IN ('male', 'female') AND age >= 0
),
images AS (
    SELECT file_path, modified_at, file_size, string_split(file_path, '/') AS segments,
           segments[-2] AS folder, segments[-1] AS file_name, string_split(folder, '_') AS fields
    FROM image_files
    WHERE regexp_matches(file_path, '(jpg|jpeg|png)$') AND NOT contains(file_path, '._')
),
labelled AS (
    SELECT file_path, modified_at, file_size, (fields[2] <> 'male')::INT AS gender,
           try_cast(fields[4] AS INT) AS age, (age >= 26)::INT + (age >= 58)::INT AS age_band,
           2 * (file_name ^@ 'normal')::INT + (file_name ^@ 'incorrect')::INT AS mask_state,
           6 * mask_state + 3 * gender + age_band AS class_label
    FROM images
    WHERE file_path ^@ 'train/' AND contains(file_name, '.')
      AND len(fields) = 4 AND regexp_full_match(fields[4], '[0-9]{1,3}')
),
listed_files AS (
    SELECT file_path, profile_path, file_name FROM images JOIN folders ON folder = profile_path
    WHERE file_path ^@ 'train/images/' AND len(segments) = 4 AND contains(file_name, '.')
),
resolved AS (
    SELECT s.profile_path, stem, count(file_path) AS n_candidates, min(file_path) AS file_path
    FROM stems s LEFT JOIN listed_files f ON f.profile_path = s.profile_path AND file_name ^@ stem
    GROUP BY ALL
)"""


def label_image_files(spark: SparkSession, tables: str) -> DataFrame:
    """Derive each training image's mask state, gender, age band and class from its path."""
    files = read_table(spark, tables, "image_files")
    return intake.label_images(files, new_scratch_path(spark, "labels"))


IMAGE_LABELS_SQL = f"""
WITH {CATALOG_CTES}
SELECT file_path, class_label IS NOT NULL AS parsed, gender, age, age_band, mask_state, class_label
FROM images LEFT JOIN labelled USING (file_path) WHERE file_path ^@ 'train/'"""


def parse_profile_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each profile's folder name and flag mismatches with its gender and age columns."""
    return profiles.parse_keys(read_table(spark, tables, "person_profiles"))


PROFILE_KEYS_SQL = """
WITH keys AS (
    SELECT *, string_split(profile_path, '_') AS parts,
           len(parts) = 4 AND regexp_full_match(parts[-1], '[0-9]{1,3}') AS well_formed,
           if(well_formed, parts, NULL) AS fields
    FROM person_profiles WHERE profile_path IS NOT NULL
)
SELECT line_no, well_formed, fields[1] AS person_code, fields[2] AS key_gender,
       fields[3] AS key_group, fields[4]::INT AS key_age, key_age >= 60 AS minority,
       if(well_formed, key_gender IS NOT DISTINCT FROM gender, NULL) AS gender_agrees,
       if(well_formed, key_age IS NOT DISTINCT FROM age, NULL) AS age_agrees
FROM keys"""


def profile_demographics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the distribution of people by gender and age to show imbalance before training."""
    return profiles.compute_demographics(
        profiles.get_valid_people(read_table(spark, tables, "person_profiles"))
    )


DEMOGRAPHICS_SQL = f"""
WITH {CATALOG_CTES},
grouped AS (SELECT *, ((age >= 30)::INT + (age >= 60)::INT)::VARCHAR AS age_group FROM people),
entries AS (
    SELECT unnest(['all', 'gender', 'age', 'age_group', 'gender_age_group']) AS breakdown,
           unnest(['all', gender, age::VARCHAR, age_group, gender || '/' || age_group])
               AS group_value
    FROM grouped
)
SELECT *, count(*) AS n_people, count(*) / (SELECT count(*) FROM people) AS people_share
FROM entries GROUP BY breakdown, group_value"""


def files_of_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the image files located directly in each profile's folder."""
    return catalog.join_files_to_folders(*read_files_and_folders(spark, tables))


PROFILE_FILES_SQL = f"WITH {CATALOG_CTES} SELECT * FROM listed_files"


def expected_files(spark: SparkSession, tables: str) -> DataFrame:
    """List the seven JPEG paths expected for each person and flag which ones exist."""
    return catalog.check_expected_files(*read_files_and_folders(spark, tables))


EXPECTED_FILES_SQL = f"""
WITH {CATALOG_CTES},
expected AS (
    SELECT *, 'train/images/' || profile_path || '/' || stem || '.jpg' AS file_path FROM stems
)
SELECT *, file_path IN (SELECT file_path FROM image_files) AS present FROM expected"""


def resolve_stem_files(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each of a person's seven filename stems to a file and count the candidate matches."""
    return catalog.resolve_stems(*read_files_and_folders(spark, tables))


STEM_FILES_SQL = f"WITH {CATALOG_CTES} SELECT * FROM resolved"


def read_files_and_folders(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    """Read all file paths and the distinct profile folders."""
    folders = profiles.get_distinct_folders(
        read_table(spark, tables, "person_profiles")
    )
    return read_table(spark, tables, "image_files").select("file_path"), folders
