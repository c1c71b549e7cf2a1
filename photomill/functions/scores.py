"""Column expressions for vectors with one value per class.

Higher-order functions such as ``transform`` are interpreted, which disables whole-stage codegen
for the operator. Per-row arithmetic is therefore unrolled over the classes from a SQL template.
Templates index stored vectors with ``get``: Spark may combine a later filter with the one that
removes short vectors, and in ANSI mode an out-of-bounds subscript would then raise an error.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from photomill.functions.labels import N_CLASSES, is_valid_label


def per_class_array(template: str, n_classes: int = N_CLASSES) -> Column:
    """Build an array from the SQL ``template``, substituting each class index for ``{c}``."""
    return F.expr(f"array({', '.join(template.format(c=c) for c in range(n_classes))})")


def sum_over_classes(template: str, n_classes: int = N_CLASSES) -> Column:
    """Sum the SQL ``template`` over all classes, substituting each class index for ``{c}``."""
    return F.expr(" + ".join(f"({template.format(c=c)})" for c in range(n_classes)))


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < math.inf


def is_finite_vector(vector: Column, length: int = N_CLASSES) -> Column:
    """Check that an array has exactly ``length`` elements, none of them null, NaN or infinite."""
    # array_contains returns null, not false, if there is no match and the array contains a null.
    has_no_nan_or_null = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    is_bounded = is_finite(F.array_min(vector)) & is_finite(F.array_max(vector))
    return F.coalesce(
        (F.size(vector) == length) & has_no_nan_or_null & is_bounded, F.lit(False)
    )


def argmax(scores: Column) -> Column:
    """Return the class with the highest score, breaking ties by lowest class index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def top_k_classes(scores: str, k: int, n_classes: int = N_CLASSES) -> Column:
    """Return the top ``k`` classes as structs with a ``class`` field, lower index first on ties."""
    sort_keys = per_class_array(
        f"named_struct('order', -get({scores}, {{c}}), 'class', {{c}})", n_classes
    )
    return F.slice(F.sort_array(sort_keys), 1, k)


def label_rank(scores: str, label: str, n_classes: int = N_CLASSES) -> Column:
    """Return the 0-based rank of ``label`` in the ordering used by :func:`top_k_classes`."""
    label_score = f"get({scores}, {label})"
    class_score = f"get({scores}, {{c}})"
    ranks_higher = f"if({{c}} < {label}, {class_score} >= {label_score}, {class_score} > {label_score})"
    return sum_over_classes(f"int({ranks_higher})", n_classes)


def is_mixed_sample(
    mix_label: Column, lam: Column, n_classes: int = N_CLASSES
) -> Column:
    """Check whether a sample has a valid second label and a mixing weight in [0, 1]."""
    return F.coalesce(
        is_valid_label(mix_label, n_classes) & lam.between(0, 1), F.lit(False)
    )


def one_hot(label: str, n_classes: int = N_CLASSES) -> Column:
    """One-hot encode a label."""
    return per_class_array(f"double({label} = {{c}})", n_classes)


def mix_label_vectors(
    vector_a: str, vector_b: str, lam: str, n_classes: int = N_CLASSES
) -> Column:
    """Linearly interpolate two label vectors, with weight ``lam`` on the first."""
    return per_class_array(
        f"{lam} * {vector_a}[{{c}}] + (1 - {lam}) * {vector_b}[{{c}}]", n_classes
    )
