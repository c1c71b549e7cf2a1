"""Predefined queries over a directory of tables.

Each query takes a SparkSession and the directory path and returns a DataFrame. Where the result
can be expressed in plain SQL, an equivalent DuckDB statement is defined next to the query, and the
tests compare the two.
"""
