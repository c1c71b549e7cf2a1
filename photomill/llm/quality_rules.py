"""Rule-based quality filtering with weak supervision, using only built-in Spark functions.

Dropping every document that fails any rule loses good text to each rule's false positives.
Instead, each rule votes good or bad, or abstains. EM estimates the reliability of each vote from
the whole corpus, and documents are classified by their posterior probability of being good.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photomill.llm.corpus import (
    WORD_PATTERN,
    doc_id,
    let,
    settle,
    text_hash,
    sanitize_text,
)
from photomill.llm.label_model import MAX_PATTERNS, LabelModel, fit_label_model

# Window size in words for repetition detection. Must be a power of two.
REPEAT_WINDOW = 8

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for with
    der die und den von zu das mit
    de la le et les des un une
    el en que y los las del
""".split()


class QualityRule(NamedTuple):
    """SQL predicates on :func:`compute_text_signals` columns. Abstains if neither holds."""

    name: str
    bad: str
    good: str | None = None

    def vote(self) -> Column:
        """Return -1 for bad, 1 for good and 0 to abstain."""
        return (
            F.when(F.expr(self.bad), -1)
            .when(F.expr(self.good or "false"), 1)
            .otherwise(0)
        )


RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    QualityRule(
        "letters", "n_letters < 0.75 * word_chars", "n_letters > 0.92 * word_chars"
    ),
    QualityRule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    QualityRule(
        "stop_words",
        "n_words >= 40 AND n_stop_words < 0.05 * n_words",
        "n_stop_words > 0.1 * n_words",
    ),
    QualityRule(
        "repeats", "n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.05 * n_words"
    ),
    QualityRule("word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    QualityRule("capitals", "n_capitals > 0.5 * n_letters"),
    QualityRule("vocabulary", "n_words >= 20 AND n_distinct_words < 2 * sqrt(n_words)"),
    QualityRule("duplicate_lines", "n_dup_lines > 0.5 * n_lines"),
    QualityRule("bullets", "n_lines >= 3 AND n_bullet_lines > 0.9 * n_lines"),
    QualityRule("ellipses", "n_lines >= 3 AND n_ellipsis_lines > 0.3 * n_lines"),
)


def classify_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return each row's signals, per-rule ``votes``, ``quality`` score and ``kept`` flag.

    Texts that are too short or too repetitive, including null and empty texts, are flagged
    ``base_failed`` and rejected regardless of the votes. Other texts are kept if their posterior
    ``quality`` is at least ``min_probability``. Texts are never truncated. Identical texts get
    identical results, and duplicate rows and rows with a null id each contribute to the fit. Other
    columns are ignored, and empty input returns no rows.
    """
    signals = settle(compute_text_signals(docs))
    model = fit_rule_model(signals, rules)
    log_odds = F.lit(model.bias)
    for rule, weights in zip(rules, model.weights):
        log_odds += F.lit(weights[0].tolist())[rule.vote() + 1]
    quality = 1 / (1 + F.exp(-log_odds))
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return signals.withColumns(
        {
            "votes": F.struct(*(rule.vote().alias(rule.name) for rule in rules)),
            "quality": quality,
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= min_probability),
        }
    )


def fit_rule_model(
    signals: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies, without labels, from their votes on all documents."""
    if math.prod(3 if rule.good else 2 for rule in rules) > MAX_PATTERNS:
        raise ValueError(f"these rules can vote in more than {MAX_PATTERNS} ways")
    vote_pattern = F.array(*(rule.vote() for rule in rules))
    pattern_counts = sorted(signals.groupBy(vote_pattern).count().collect())
    votes = np.array([votes for votes, _ in pattern_counts], int).reshape(
        -1, len(rules)
    )
    counts = np.array([count for _, count in pattern_counts], float)
    return fit_label_model(
        votes, counts, 0.3 ** (votes < 0).sum(axis=1), expected_share=0.8
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Compute count signals over each full text, without a shuffle.

    All counts are 0 for null or empty text. ``n_dup_lines`` counts lines that contain a word and
    duplicate an earlier line. ``n_repeat_words`` counts words in any eight-word window that occurs
    more than once in the text, including its first occurrence.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(doc_id(), text_hash(), sanitize_text()).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )

    def count_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def count_matches(items: Column, pattern: str) -> Column:
        return F.size(F.filter(items, lambda item: item.rlike(pattern)))

    signals = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
        "n_letters": F.length(text) - count_chars(r"[^\p{L}\p{M}]+"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_plain_words": count_matches(
            words, r"^\p{P}?[\p{L}\p{N}][\p{L}\p{M}\p{N}'’.,-]*+\p{P}?$"
        ),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matches(lines, r"^\s*[-*•‣▪]"),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }
    counts = (count.cast("long").alias(name) for name, count in signals.items())
    return tokenized.select("doc_id", "text_hash", *counts)


def _ends_with_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash of each sliding window of words by repeatedly doubling the width."""

    def double_width(width: int, hashes: Column) -> Column:
        n_windows = F.greatest(F.size(hashes) - width, F.lit(0))
        halves = F.slice(hashes, 1, n_windows), F.slice(hashes, width + 1, n_windows)
        return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

    hashes = words
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, partial(double_width, 1 << level))
    return hashes


def _count_repeated_words(windows: Column) -> Column:
    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                F.get(ordered, i - 1).window, F.get(ordered, i + 1).window
            )

        return F.sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered(starts: Column) -> Column:
        # The first start has no predecessor; least() ignores the resulting null.
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    entries = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    # Fast path: most texts have no repeated windows, which can be checked without sorting.
    all_unique = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_unique, 0).otherwise(
        let(let(F.sort_array(entries), find_duplicate_starts), count_covered)
    )
