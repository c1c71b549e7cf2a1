"""Test the filter audit against a reference that applies the filters sequentially."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F

from photomill.llm import queries
from photomill.llm.filter_audit import (
    audit_filters,
    audit_text_filters,
    shapley_coefficients,
)
from photomill.sources.tables import from_records, table_path
from tests.llm import brute_force as brute
from tests.llm.samples import documents, edge_case_rows, generate_text
from tests.support.tables import collect_by_key

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
COUNT_COLUMNS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
    "shapley",
)


def failed_filters(doc_id, text, rows):
    text, words = text or "", brute.words(text)
    earlier_texts = [
        row[1] or "" for row in rows if None not in (doc_id, row[0]) and row[0] < doc_id
    ]
    checks = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": text in earlier_texts,
    }
    return {name for name, failed in checks.items() if failed}


def compute_expected_audit(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    evaluated = [(row[2] or "", row[0], failed_filters(*row[:2], rows)) for row in rows]
    expected, shapley = {}, Counter()
    for lang in {row[0] for row in evaluated}:
        lang_rows = [row[1:] for row in evaluated if row[0] == lang]
        for order in map("".join, permutations("ABCDE")):
            remaining = lang_rows
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failures in remaining if name in failures]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if name not in failures
                ]
                shapley[lang, name] += len(removed)
                expected[lang, order, step] = [
                    *(
                        len(remaining),
                        len(removed),
                        sum(name in failures for _, failures in lang_rows)
                        - len(removed),
                    ),
                    sum(failures == {name} for _, failures in lang_rows),
                    *(
                        sum(doc_id in ids for doc_id in removed)
                        for ids in (good_ids, toxic_ids)
                    ),
                ]
    return {
        key: (*row, shapley[key[0], key[1][key[2] - 1]])
        for key, row in expected.items()
    }


def collect_audit_counts(audit):
    rows = collect_by_key(audit, "part", "filter_order", "step")
    return {
        key: tuple(getattr(row, name) for name in COUNT_COLUMNS)
        for key, row in rows.items()
    }


@pytest.mark.parametrize("n", [1, 2, 3, 5, 7])
def test_shapley_coefficients_match_closed_form_weights(n):
    def shapley_weight(size):
        return Fraction(
            math.factorial(size) * math.factorial(n - size - 1), math.factorial(n)
        )

    for player, row in enumerate(shapley_coefficients(n)):
        for mask in range(1, 2**n):
            size = mask.bit_count()
            assert row[mask] == (
                shapley_weight(size - 1)
                if mask >> player & 1
                else -shapley_weight(size)
            )


def test_query_matches_reference_sql(spark, given):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(table_path(given, name)).create_view(name)
        result = connection.sql(queries.FILTER_INTERACTIONS_SQL)
        columns = result.columns
        expected = result.fetchall()
    audit = queries.filter_interactions(spark, given)
    assert audit.columns == columns
    assert [dict(audit.dtypes)[name] for name in ("step", *COUNT_COLUMNS)] == [
        "int"
    ] + ["bigint"] * 7
    assert sorted(map(tuple, audit.collect())) == sorted(expected)


def test_filter_threshold_boundaries(spark):
    distinct_words = [f"w{i}" for i in range(200)]
    texts = [
        *(" ".join(distinct_words[:count]) for count in (199, 200)),
        *(" ".join((distinct_words[:count] * 3)[:200]) for count in (99, 100)),
        *("A" * count + "É" * (100 - count) for count in (3, 4)),
        *(f"{generate_text(1, 300)} {symbol}" for symbol in "#$%&*|<"),
        *["X x X x x #"] * 3,
    ]
    rows = [
        (doc_id, text, "ab"[doc_id % 2], "web") for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, doc_id % 2, doc_id % 3) for doc_id in range(12)]
    audit = audit_text_filters(
        documents(spark, rows), from_records(spark, labels, LABELS_SCHEMA)
    )
    assert collect_audit_counts(audit) == compute_expected_audit(rows, labels)


def test_edge_case_rows(spark, odd_docs):
    labels = [
        (1, 1, 0),
        (1, 1, 1),
        (2, None, 1),
        (None, 1, 1),
        (6, 0, None),
        (99, 1, 1),
    ]
    audit = audit_text_filters(odd_docs, from_records(spark, labels, LABELS_SCHEMA))
    assert collect_audit_counts(audit) == compute_expected_audit(
        edge_case_rows(), labels
    )


def test_empty_input(spark, no_docs):
    assert (
        audit_text_filters(no_docs, from_records(spark, [], LABELS_SCHEMA)).collect()
        == []
    )


def test_custom_filters(spark):
    id_col = F.col("id")
    filters = {"even": id_col % 2 == 0, "small": F.when(id_col < 9, id_col < 3)}
    rows = collect_by_key(
        audit_filters(spark.range(10), filters, F.lit("all")), "filter_order", "step"
    )
    assert [rows["even > small", step].removed for step in (1, 2)] == [5, 1]
    assert [rows["small > even", step].shapley_value for step in (1, 2)] == [2, 4]
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit_filters(spark.range(10), {}, F.lit("all"))
