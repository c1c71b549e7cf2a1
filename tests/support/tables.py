"""Read and write tables without Spark, and compare a DataFrame with a SQL query result."""

import csv
import math
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from photomill.sources.tables import SCHEMAS, read_table, table_path

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def to_arrow_table(name, rows):
    """Build an Arrow table with the named table's schema from dicts, which may omit columns."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema({c: ARROW_TYPES[dtype] for c, dtype in columns})
    )


def write_tables(folder, **tables):
    """Write each named list of rows as a Parquet table and return the folder path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), table_path(folder, name))
    return str(folder)


def write_data_folder(root, tables):
    """Export the tables as a data folder: an image tree and CSV files without line numbers."""
    for row in read_records(tables, "image_files"):
        (root / row.file_path).parent.mkdir(parents=True, exist_ok=True)
        (root / row.file_path).write_bytes(row.file_bytes)
    profile_columns = {"gender": "gender", "age": "age", "path": "profile_path"}
    layouts = {
        "train/train.csv": ("person_profiles", profile_columns),
        "eval/info.csv": ("eval_manifest", {"ImageID": "image_id", "ans": "ans"}),
    }
    for path, (name, columns) in layouts.items():
        with open(root / path, "w", newline="", encoding="utf-8") as file:
            records = sorted(read_records(tables, name), key=lambda row: row.line_no)
            values = [
                [getattr(row, column) for column in columns.values()] for row in records
            ]
            csv.writer(file).writerows(
                [["note", *columns], *(["-", *line] for line in values)]
            )
    return str(root)


def read_records(folder, name):
    """Return all rows of a table as objects with one attribute per column."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(table_path(folder, name)).to_pylist()
    ]


def collect_by_key(df, *key_columns):
    """Collect a DataFrame into a dict of rows by key, asserting that the key is unique."""
    rows = [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]
    keys = [tuple(getattr(row, column) for column in key_columns) for row in rows]
    assert len(set(keys)) == len(rows), f"{key_columns} is not unique"
    return {
        key if len(key_columns) > 1 else key[0]: row for key, row in zip(keys, rows)
    }


def run_sql(query, folder):
    """Run a DuckDB query over the folder's tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(table_path(folder, name)).exists():
                connection.read_parquet(table_path(folder, name)).create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df, query, folder):
    """Assert that columns and rows match the query's, with float tolerance for summation order."""
    columns, expected = run_sql(query, folder)
    actual = list(zip(*(column.to_pylist() for column in df.toArrow().columns)))
    assert df.columns == columns
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _row_sort_key(row):
    return repr([None if isinstance(value, (float, list)) else value for value in row])


def _values_match(found, wanted):
    if isinstance(found, (list, tuple)) and wanted is not None:
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return found == wanted
