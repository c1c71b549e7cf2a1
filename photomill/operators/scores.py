"""Row-level transformations of logged model outputs: softmax, top-k classes and target vectors."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photomill.functions import scores as vectors
from photomill.functions.labels import N_CLASSES, is_valid_label

# Softmax SQL templates for class {c}. The maximum logit is subtracted first to prevent overflow.
EXP_LOGIT_TEMPLATE = "exp(get(logits, {c}) - top_logit)"
PROBABILITY_TEMPLATE = f"({EXP_LOGIT_TEMPLATE} / exp_sum)"
LOG_PROBABILITY_TEMPLATE = "(get(logits, {c}) - top_logit - log_sum)"


@dataclass(frozen=True)
class ScoreLog:
    """Model outputs with ``logits`` and ``class_label`` columns.

    Rows with the same value in the ``record_id`` column are duplicates. Leave ``record_id`` as None
    if the data has no duplicates, which avoids a shuffle.
    """

    rows: DataFrame
    record_id: str | None = None
    n_classes: int = N_CLASSES

    @property
    def sound(self) -> DataFrame:
        """Rows with valid logits: exactly one finite value per class."""
        return self.rows.where(
            vectors.is_finite_vector(F.col("logits"), self.n_classes)
        )

    @property
    def measurable(self) -> DataFrame:
        """Rows with valid logits and a valid class label."""
        return self.sound.where(is_valid_label(F.col("class_label"), self.n_classes))

    @property
    def lam(self) -> Column:
        """The mixing coefficient ``lam``, or null if the row is not a mixed sample."""
        is_mixed = vectors.is_mixed_sample(
            F.col("mix_label"), F.col("lam"), self.n_classes
        )
        return F.when(is_mixed, F.col("lam")).alias("lam")

    def once(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Select ``columns`` from ``df``, a subset of this log, and deduplicate its records.

        Projecting first avoids shuffling logits when only a scalar is needed. Duplicates are
        dropped map-side and the shuffle is partitioned by record, so hot runs and hot records do
        not cause skew.
        """
        if self.record_id is None:
            return df.select(*columns)
        deduplicated_df = df.select(
            F.col(self.record_id).alias("_record"), *columns
        ).distinct()
        return deduplicated_df.drop("_record")

    def predictions(self, *columns: Column | str) -> DataFrame:
        """Return ``columns``, ``class_label`` and predicted class ``ans`` for each valid record."""
        prediction = vectors.argmax(F.col("logits")).alias("ans")
        return self.once(self.measurable, *columns, "class_label", prediction)

    def labelled_logits(self, *columns: Column | str) -> DataFrame:
        """Return ``columns``, ``class_label`` and ``logits`` for each valid record."""
        return self.once(self.measurable, *columns, "class_label", "logits")


def with_normalizer(df: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Add the predicted class ``ans`` and the normalization columns used by the softmax templates.

    Requires valid logits.
    """
    logits = F.col("logits")
    top_class_cols = {
        "ans": vectors.argmax(logits),
        "top_logit": F.array_max(logits).cast("double"),
    }
    exp_sum = vectors.sum_over_classes(EXP_LOGIT_TEMPLATE, n_classes)
    exp_sum_df = df.withColumns(top_class_cols).withColumn("exp_sum", exp_sum)
    return exp_sum_df.withColumn("log_sum", F.ln("exp_sum"))


def with_softmax(df: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Add ``ans``, ``confidence``, ``probabilities`` and ``log_probabilities``.

    Requires valid logits.
    """
    return with_normalizer(df, n_classes).select(
        *df.columns,
        "ans",
        (1 / F.col("exp_sum")).alias("confidence"),
        vectors.per_class_array(PROBABILITY_TEMPLATE, n_classes).alias("probabilities"),
        vectors.per_class_array(LOG_PROBABILITY_TEMPLATE, n_classes).alias(
            "log_probabilities"
        ),
    )


def get_top_k_classes(log: ScoreLog, key_col: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` classes for each row with valid logits.

    Each output row has ``key_col``, the one-based rank ``place``, ``top_class`` and ``logit``.
    """
    ranks = range(min(k, log.n_classes))
    top_classes = vectors.top_k_classes("logits", k, log.n_classes)["class"]
    wide_df = log.sound.withColumn("best", top_classes).selectExpr(
        key_col,
        *(f"best[{rank}] AS class_{rank}" for rank in ranks),
        *(f"get(logits, best[{rank}]) AS logit_{rank}" for rank in ranks),
    )
    if log.record_id:
        wide_df = wide_df.dropDuplicates([key_col])
    stack_args = ", ".join(f"{rank + 1}, class_{rank}, logit_{rank}" for rank in ranks)
    return wide_df.selectExpr(
        key_col, f"stack({len(ranks)}, {stack_args}) AS (place, top_class, logit)"
    )


def with_targets(df: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Add ``mixed`` and ``soft_label``: one-hot, or interpolated with ``mix_label`` by ``lam``."""
    is_mixed = vectors.is_mixed_sample(F.col("mix_label"), F.col("lam"), n_classes)
    weight_template = (
        "if(class_label = {c}, _lam, 0) + if(mix_label = {c}, 1 - _lam, 0)"
    )
    return (
        df.withColumn("mixed", is_mixed)
        .withColumn("_lam", F.expr("if(mixed, lam, 1)"))
        .withColumn("soft_label", vectors.per_class_array(weight_template, n_classes))
        .drop("_lam")
    )
