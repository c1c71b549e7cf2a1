"""Test text signals against brute force and rule-based predictions against held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from photomill.llm import queries
from photomill.llm.quality_rules import RULES, classify_quality, compute_text_signals
from tests.llm import brute_force as brute
from tests.llm.samples import documents, edge_case_rows, generate_text
from tests.support.session import get_explain_output
from tests.support.tables import collect_by_key, read_records

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_signals_match_brute_force_without_python_udfs_or_shuffles(spark, given_texts):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r\n",
        "#😀 ",
        "\x0b",
        " ",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=count)) for count in range(300)]
    texts += ["x " * 8, "x " * 9, *given_texts.values()]
    signals = compute_text_signals(documents(spark, enumerate(texts)))
    actual = sorted(signals.select("doc_id", *SIGNALS).collect())
    assert [row[1:] for row in actual] == list(map(brute.text_signals, texts))
    assert not re.search("Python|Arrow|Exchange", get_explain_output(signals))


def test_drops_low_quality_and_keeps_high_quality_texts(spark, large):
    rows = collect_by_key(queries.quality_votes(spark, large), "doc_id")
    for row in rows.values():
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality >= 0.5)
    labels = [
        label
        for label in read_records(large, "labels")
        if not rows[label.doc_id].base_failed
    ]
    is_high_quality, is_kept = np.array(
        [(label.quality, rows[label.doc_id].kept) for label in labels], bool
    ).T
    assert (
        is_kept[is_high_quality].mean() > 0.995
        and is_kept[~is_high_quality].mean() < 0.05
    )


def test_single_negative_vote_does_not_drop_document(spark):
    bullet_list = "\n".join(f"- {generate_text(seed, 30)}" for seed in range(5))
    texts = [bullet_list, *(generate_text(seed, 30 + seed) for seed in range(100))]
    rows = collect_by_key(
        classify_quality(documents(spark, enumerate(texts))), "doc_id"
    )
    assert rows[0].votes["bullets"] == -1 and all(row.kept for row in rows.values())


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    predictions = classify_quality(odd_docs)
    expected = [
        (doc_id, *brute.text_signals(text)) for doc_id, text, *_ in edge_case_rows()
    ]
    assert Counter(predictions.select("doc_id", *SIGNALS).collect()) == Counter(
        expected
    )
    assert all(row.kept == (row.n_words >= 20) for row in predictions.collect())
    assert classify_quality(no_docs).collect() == []
    with pytest.raises(ValueError, match="can vote in more than"):
        classify_quality(no_docs, RULES * 2)


def test_posterior_matches_reference_expectation_maximisation(spark, given_texts):
    predictions = classify_quality(documents(spark, given_texts.items()))
    votes, actual = zip(*predictions.select("votes", "quality").collect())
    initial_probs = [0.3 ** list(doc_votes).count(-1) for doc_votes in votes]
    assert actual == pytest.approx(
        brute.vote_posteriors(votes, initial_probs, share=0.8), abs=1e-9
    )
