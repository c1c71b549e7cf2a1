"""Queries on the content of packed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photomill.functions.paths import eval_image_path
from photomill.operators.catalog import join_files_to_folders
from photomill.operators.decoding import file_format
from photomill.operators.profiles import get_distinct_folders
from photomill.plans.catalog import CATALOG_CTES
from photomill.session import new_scratch_path
from photomill.sources.image_stores import ImageTable, pack_files
from photomill.sources.tables import read_table


def checksum_listed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return the format and SHA-256 of each photo referenced by the profiles or the manifest.

    The checksums identify the exact input data of a run. Files are fetched from a bucketed store,
    which is built first if needed, so the profile list and manifest can be of any size.
    """
    store = ImageTable.open(spark, tables)
    store = (
        store
        if store.bucketed
        else pack_files(store, new_scratch_path(spark, "packed"))
    )
    folders = get_distinct_folders(read_table(spark, tables, "person_profiles"))
    profile_files = join_files_to_folders(store.catalog, folders).select(
        "file_path", F.lit("people")
    )
    manifest = read_table(spark, tables, "eval_manifest")
    manifest_files = manifest.select(
        eval_image_path(F.col("image_id")), F.lit("manifest")
    ).distinct()
    fetched = store.fetch(
        profile_files.union(manifest_files).toDF("file_path", "listed_in")
    )
    return fetched.select(
        *("file_path", "listed_in"),
        file_format(F.col("file_bytes")).alias("file_format"),
        F.sha2("file_bytes", 256).alias("sha256"),
    )


FILE_CHECKSUMS_SQL = f"""
WITH {CATALOG_CTES},
wanted AS (
    SELECT file_path, 'people' AS listed_in FROM listed_files
    UNION SELECT 'eval/images/' || image_id, 'manifest' FROM eval_manifest
)
SELECT file_path, listed_in,
       CASE WHEN hex(file_bytes) ^@ '89504E47' THEN 'png'
            WHEN hex(file_bytes) ^@ 'FFD8FF' THEN 'jpeg' END AS file_format,
       sha256(file_bytes) AS sha256
FROM image_files JOIN wanted USING (file_path)"""
