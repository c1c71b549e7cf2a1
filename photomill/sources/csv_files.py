"""CSV readers and writers for person profiles, manifests, submissions and prediction audits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from photomill.operators.ranking import with_row_numbers
from photomill.sources.outputs import (
    prepare_output_path,
    glob_paths,
    publish,
    temporary_folder,
)

# RFC 4180: quotes inside quoted fields are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Header name -> column name and type.
PROFILE_HEADERS = {
    "path": ("profile_path", "string"),
    "gender": ("gender", "string"),
    "age": ("age", "int"),
}
MANIFEST_HEADERS = {"ImageID": ("image_id", "string"), "ans": ("ans", "int")}

# The struct column used to pass through a file's extra columns.
OTHER_COLUMNS_FIELD = "other_columns"

# Matches any complete fields followed by an unclosed quoted field. Other quotes are literal text.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read person profiles: ``line_no``, ``profile_path``, ``gender`` and ``age``."""
    return read_csv_columns(spark, path, PROFILE_HEADERS)


def read_manifest(
    spark: SparkSession, path: str, keep_extra_columns: bool = False
) -> DataFrame:
    """Read the evaluation manifest: ``line_no``, ``image_id`` and any placeholder ``ans``."""
    return read_csv_columns(spark, path, MANIFEST_HEADERS, ["ans"], keep_extra_columns)


def read_csv_columns(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, tuple[str, str]],
    optional_headers: Sequence[str] = (),
    keep_extra_columns: bool = False,
) -> DataFrame:
    """Read columns by header name from a CSV file or a folder of part files.

    Empty strings and values that fail to cast become null. ``line_no`` comes from the file if it
    has that column, and is otherwise the zero-based row number. Large files are split across
    tasks, unless quoted fields contain line breaks, which makes them unsplittable.

    Missing ``optional_headers`` become null columns. Extra columns are dropped, or kept as strings
    in the ``other_columns`` struct if ``keep_extra_columns`` is set.
    """
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False)
    df = reader.csv(path, multiLine=_has_quoted_line_breaks(spark, path))
    missing_headers = [header for header in headers if header not in df.columns]
    if missing_required := [
        header for header in missing_headers if header not in optional_headers
    ]:
        raise ValueError(f"{path} lacks the columns {missing_required}")
    columns = {
        name: (F.lit(None) if header in missing_headers else F.col(header))
        .try_cast(dtype)
        .alias(name)
        for header, (name, dtype) in headers.items()
    }
    known_headers = {*headers, "line_no"}
    extra_columns = [
        name.replace("`", "``") for name in df.columns if name not in known_headers
    ]
    if keep_extra_columns and extra_columns:
        columns[OTHER_COLUMNS_FIELD] = F.struct(
            *(f"`{name}`" for name in extra_columns)
        ).alias(OTHER_COLUMNS_FIELD)
    if "line_no" in df.columns:
        return df.select(F.col("line_no").cast("long"), *columns.values())
    df = df.select(
        *columns.values(),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_part"),
        F.monotonically_increasing_id().alias("_place"),
    )
    numbered = with_row_numbers(df, [], F.col("_part"), ["_place"])
    return numbered.select(F.col("position").alias("line_no"), *columns)


def write_submission(
    predictions: DataFrame,
    folder: str,
    name: str = "submission.csv",
    single_file: bool = False,
) -> None:
    """Write ``ImageID,ans`` and any pass-through columns in manifest order.

    By default, the output is a folder of part files whose names sort in the same order.
    ``single_file`` writes one file from a single task, which suits manifests of up to a few
    hundred million rows.
    """
    spark = predictions.sparkSession
    extra_columns = (
        [f"{OTHER_COLUMNS_FIELD}.*"]
        if OTHER_COLUMNS_FIELD in predictions.columns
        else []
    )
    df = predictions.orderBy("line_no").select(
        F.col("image_id").alias("ImageID"), "ans", *extra_columns
    )
    with temporary_folder(spark, folder) as staging_dir:
        staged_path = f"{staging_dir}/{name}"
        (df.coalesce(1) if single_file else df).write.options(**CSV_OPTIONS).csv(
            staged_path
        )
        if single_file:
            (staged_path,) = glob_paths(spark, f"{staged_path}/part-*")
        publish(spark, staged_path, f"{folder}/{name}")


def write_audit(predictions: DataFrame, folder: str) -> None:
    """Write predictions as CSV partitioned by epoch, overwriting only the epochs in the input."""
    spark = predictions.sparkSession
    if glob_paths(spark, f"{folder}/audit"):
        for (epoch,) in predictions.select("epoch").distinct().toLocalIterator():
            prepare_output_path(spark, f"{folder}/audit/epoch={epoch}")
    # Rebalance so that a small epoch produces one file and a large one is split across tasks.
    writer = predictions.hint("rebalance", "epoch").write.partitionBy("epoch")
    writer.options(**CSV_OPTIONS).csv(f"{folder}/audit", "append")


def read_audit(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_audit` using the given predictions schema."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    has_strings = any(isinstance(field.dataType, StringType) for field in parsed_schema)
    return spark.read.options(**CSV_OPTIONS, multiLine=has_strings).csv(
        f"{folder}/audit", parsed_schema
    )


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    return (
        not spark.read.text(path)
        .where(F.col("value").rlike(UNCLOSED_QUOTE_PATTERN))
        .isEmpty()
    )
