"""Audit what document filters remove individually, in combination and in every order.

A *coalition* is a set of filters, encoded as a bitmask, that removes documents failing any of its
members. A single scan counts the removals for every coalition, and all other metrics derive from
that table. Per-step counts are differences between two coalitions, and Shapley values solve a
kernel-weighted least-squares problem over all coalitions (Charnes et al. 1988).
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photomill.llm.corpus import (
    WORD_PATTERN,
    Materializer,
    doc_id,
    settle,
    sanitize_text,
    workspace,
)
from photomill.operators.joins import join_lookup_table

# The audit emits one row per step of each permutation: 35,280 rows per group for seven filters.
MAX_FILTERS = 7

# Failure conditions for the default filters, as SQL predicates over ``text`` and ``words``.
TEXT_FILTERS = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 3L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
DEDUP_FILTER = "E"

# Maps each loss metric to its label column. A removed document counts if that label is 1.
LOSS_LABEL_COLUMNS = {"good_lost": "quality", "toxic_lost": "toxic"}


def audit_text_filters(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, str] = TEXT_FILTERS
) -> DataFrame:
    """Run :func:`audit_filters` per ``lang`` for the text ``filters`` plus exact deduplication.

    A row is a duplicate if any row in the table has the same text and a smaller id. Texts are never
    truncated, and a null text or ``lang`` is treated as an empty string. Every row is counted, even
    if repeated; rows sharing an id are not duplicates of each other, and a row with a null id is
    neither a duplicate nor an original. An id has a label if it is 1 in any of its ``labels`` rows.
    Other columns are not read, and empty input returns no rows.
    """
    flags = [
        F.bool_or(F.col(label) == 1).alias(name)
        for name, label in LOSS_LABEL_COLUMNS.items()
    ]
    doc_labels = labels.dropna(subset="doc_id").groupBy(doc_id()).agg(*flags)
    with workspace(docs.sparkSession) as materialize:
        results = join_lookup_table(
            _evaluate_filters(docs, filters, materialize),
            doc_labels,
            ["doc_id"],
            "left",
        )
        fail_conditions = {name: F.col("fails")[i] for i, name in enumerate(filters)}
        fail_conditions[DEDUP_FILTER] = F.col("doc_id") > F.col("original")
        loss_conditions = {name: F.col(name) for name in LOSS_LABEL_COLUMNS}
        return audit_filters(results, fail_conditions, F.col("lang"), loss_conditions)


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return filter metrics, one row per ``part`` (the group key), ``filter_order`` and ``step``.

    - ``kept``: rows remaining after the step; ``removed``: rows dropped by the step.
    - ``redundant``: rows that fail the step's ``filter`` but were already removed.
    - ``unique_fails``: rows that fail only this filter.
    - One column per ``loss_conditions`` entry: rows removed by the step that match the condition.
    - ``shapley``: the filter's removals summed over all orders; ``shapley_value`` is the mean.

    Null conditions are treated as false. The input is scanned once, and only counts are shuffled.
    """
    names, loss_conditions = list(fail_conditions), loss_conditions or {}
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters, got {len(names)}")
    n_orders = math.factorial(len(names))
    full_mask = 2 ** len(names) - 1
    coalition_counts = settle(
        count_coalition_removals(df, fail_conditions, group_key, loss_conditions)
    )
    coefficients = [
        [int(n_orders * x) for x in row] for row in shapley_coefficients(len(names))
    ]
    shapley = F.array(
        *(_dot_product(F.lit(row), F.col("removed")) for row in coefficients)
    )
    steps = coalition_counts.withColumn("shapley", shapley).select(
        "*", F.inline(_permutation_steps(names))
    )
    filter_bit = F.expr("shiftleft(1, member)")
    prior_mask = F.col("before")
    removals = F.col("removed")

    def get_marginal_count(counts: Column) -> Column:
        return counts[prior_mask + filter_bit] - counts[prior_mask]

    return steps.select(
        *("part", "filter_order", "step"),
        (F.col("n_rows") - removals[prior_mask + filter_bit]).alias("kept"),
        get_marginal_count(removals).alias("removed"),
        (removals[filter_bit] - get_marginal_count(removals)).alias("redundant"),
        (removals[full_mask] - removals[full_mask - filter_bit]).alias("unique_fails"),
        *(get_marginal_count(F.col(name)).alias(name) for name in loss_conditions),
        F.expr("shapley[member]").alias("shapley"),
        (F.expr("shapley[member]") / n_orders).alias("shapley_value"),
        F.lit(names)[F.col("member")].alias("filter"),
    )


def count_coalition_removals(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column,
    loss_conditions: Mapping[str, Column],
) -> DataFrame:
    """Return ``n_rows`` and per-coalition arrays of ``removed`` and loss counts for each ``part``."""
    bits = (
        F.when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(fail_conditions.values())
    )
    metrics = {"removed": F.lit(True), **loss_conditions}
    patterns = df.groupBy(group_key.alias("part"), sum(bits).alias("pattern"))
    patterns = patterns.agg(
        *(F.count_if(condition).alias(name) for name, condition in metrics.items())
    )

    def sum_by_coalition(name: str) -> Column:
        masks = range(2 ** len(fail_conditions))
        sums = (f"sum(if((pattern & {mask}) > 0, `{name}`, 0))" for mask in masks)
        return F.expr(f"array({', '.join(sums)})").alias(name)

    n_rows = F.sum("removed").alias("n_rows")
    return patterns.groupBy("part").agg(n_rows, *map(sum_by_coalition, metrics))


def shapley_coefficients(n: int) -> list[list[Fraction]]:
    """Return the matrix mapping coalition values to Shapley values, one row for each of ``n`` players.

    Shapley values are the additive fit to the proper coalitions, weighted by the Shapley kernel and
    constrained to sum to the grand coalition's value. The normal equations, augmented with that
    constraint, are the same for every game, so they are solved once with one right-hand side per
    coalition. The empty coalition is assumed to have value zero.
    """
    full_mask = 2**n - 1
    normal_matrix = [[Fraction(0)] * n + [Fraction(1)] for _ in range(n)]
    rhs = [[Fraction(0)] * (full_mask + 1) for _ in range(n)]
    for mask in range(1, full_mask):
        members = [player for player in range(n) if mask >> player & 1]
        size = len(members)
        weight = Fraction(n - 1, math.comb(n, size) * size * (n - size))
        for player in members:
            rhs[player][mask] = weight
            for other in members:
                normal_matrix[player][other] += weight
    normal_matrix.append([Fraction(1)] * n + [Fraction(0)])
    rhs.append([Fraction(0)] * full_mask + [Fraction(1)])
    return _solve_linear_system(normal_matrix, rhs)[:n]


def _solve_linear_system(
    matrix: list[list[Fraction]], rhs: list[list[Fraction]]
) -> list[list[Fraction]]:
    """Solve a linear system by Gauss-Jordan elimination with exact arithmetic."""
    rows = [left + right for left, right in zip(matrix, rhs)]
    for column in range(len(rows)):
        pivot_index = next(i for i in range(column, len(rows)) if rows[i][column])
        pivot_row = rows.pop(pivot_index)
        scaled_row = [value / pivot_row[column] for value in pivot_row]
        rows = [
            [value - row[column] * scaled for value, scaled in zip(row, scaled_row)]
            for row in rows
        ]
        rows.insert(column, scaled_row)
    return [row[len(rows) :] for row in rows]


def _evaluate_filters(
    docs: DataFrame, filters: Mapping[str, str], materialize: Materializer
) -> DataFrame:
    """Compute each row's ``fails`` flags and, for duplicated text, the minimum id as ``original``."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    texts = docs.select(doc_id(), lang, sanitize_text())
    texts = texts.withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    fail_flags = F.array(*map(F.expr, filters.values())).alias("fails")
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    results = materialize(texts.select("doc_id", "lang", fail_flags, digest))
    original_ids = results.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    return join_lookup_table(
        results, original_ids.where("n > 1").drop("n"), ["digest"], "left"
    )


def _permutation_steps(names: list[str]) -> Column:
    """Build an array of all permutation steps, each with its filter index and preceding coalition."""
    orders = ", ".join(
        f"array({', '.join(map(str, x))})" for x in permutations(range(len(names)))
    )
    separator = "" if all(len(name) == 1 for name in names) else " > "

    def build_steps(order: Column) -> Column:
        order_label = F.array_join(
            F.transform(order, lambda member: F.lit(names)[member]), separator
        )

        def build_step(member: Column, index: Column) -> Column:
            prior_mask = F.aggregate(
                F.slice(order, 1, index), F.lit(0), _add_to_coalition
            )
            fields = {
                "filter_order": order_label,
                "step": index + 1,
                "member": member,
                "before": prior_mask,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return F.transform(order, build_step)

    return F.flatten(F.transform(F.expr(f"array({orders})"), build_steps))


def _add_to_coalition(coalition: Column, member: Column) -> Column:
    return coalition + F.call_function("shiftleft", F.lit(1), member)


def _dot_product(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(
        products, F.lit(0).cast("long"), lambda total, product: total + product
    )
