"""Test the signature-tree Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from photomill.llm import arrays, queries, signature_tree
from photomill.llm.jaccard_join import JaccardJoinConfig, jaccard_components
from tests.llm import brute_force as brute
from tests.llm.samples import (
    generate_near_duplicates,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.support.tables import collect_by_key

TOKEN_SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40)


def leaves(sets):
    tokens = np.array([token for token_set in sets for token in token_set])
    return signature_tree.build_leaves(
        tokens, arrays.offsets([len(token_set) for token_set in sets])
    )


def meets_jaccard_threshold(left, right, threshold_pct):
    return 100 * len(left & right) >= threshold_pct * len(left | right)


def assert_equals_brute_force(result, texts, config=JaccardJoinConfig()):
    rows = collect_by_key(result, "doc_id")
    expected = brute.near_duplicate_components(texts, config.percent, config.words)
    assert {doc_id: row.component_id for doc_id, row in rows.items()} == expected
    for doc_id, row in rows.items():
        assert row.n_shingles == len(brute.shingles(texts[doc_id], config.words))
        assert row.component_size == list(expected.values()).count(expected[doc_id])
    return expected


@settings(deadline=None)
@for_all(TOKEN_SETS, TOKEN_SETS, st.integers(1, 100))
def test_traversal_finds_exactly_the_similar_pairs(
    left_sets, right_sets, threshold_pct
):
    sets = left_sets + right_sets
    all_leaves, split = leaves(sets), len(left_sets)
    pairs = combinations(range(len(sets)), 2)
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if meets_jaccard_threshold(sets[a], sets[b], threshold_pct)
    }
    assert sorted(
        zip(*signature_tree.find_similar_leaf_pairs(all_leaves, None, threshold_pct))
    ) == sorted(similar_pairs)
    sides = all_leaves.take(np.arange(split)), all_leaves.take(
        np.arange(split, len(sets))
    )
    cross_pairs = sorted((a, b - split) for a, b in similar_pairs if a < split <= b)
    assert (
        sorted(zip(*signature_tree.find_similar_leaf_pairs(*sides, threshold_pct)))
        == cross_pairs
    )


def test_inner_nodes_prune_dissimilar_branches(monkeypatch):
    sets = [set(range(100 * (i // 4), 100 * (i // 4) + 50)) for i in range(1024)]
    candidate_counts = []
    prune = signature_tree._hopeful_pairs

    def prune_spy(left, *args):
        candidate_counts.append(len(left))
        return prune(left, *args)

    monkeypatch.setattr(signature_tree, "_hopeful_pairs", prune_spy)
    left, _ = signature_tree.find_similar_leaf_pairs(leaves(sets), None, 90)
    assert len(left) == 256 * 6 and sum(candidate_counts) < 3 * len(sets)


def test_query_matches_brute_force(spark, given, given_texts):
    expected = assert_equals_brute_force(
        queries.similar_documents(spark, given), given_texts
    )
    assert len(set(expected.values())) < len(set(given_texts.values()))


@pytest.mark.parametrize(
    "threshold", [JaccardJoinConfig(tree_tokens=2000), JaccardJoinConfig(60, 2, 5000)]
)
def test_clusters_chains_and_truncated_texts_across_multiple_trees(spark, threshold):
    base = generate_text("base", 200)
    chain = [generate_text("chain", 150)]
    for step in range(40):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *(replace_random_words(base, seed, 1 + seed % 7) for seed in range(150)),
        *(" ".join(base.split()[:count]) for count in range(100, 200, 13)),
        *generate_near_duplicates(300, length=60, swaps=2),
        *chain,
        *(
            f"{generate_text('footer', 40)} {generate_text(seed, seed % 9)}"
            for seed in range(60)
        ),
    ]
    random.Random(0).shuffle(texts)
    result = jaccard_components(documents(spark, enumerate(texts)), threshold)
    assert_equals_brute_force(result, dict(enumerate(texts)), threshold)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    texts = [
        make_text("a", 100),
        make_text("a", 90),
        make_text("b", 100),
        make_text("b", 89),
        "x y",
        "X\ty",
        "x",
        "É",
        "é",
    ]
    result = jaccard_components(documents(spark, enumerate(texts)))
    expected = assert_equals_brute_force(result, dict(enumerate(texts)))
    assert list(expected.values()) == [0, 0, 2, 3, 4, 4, 6, 7, 8]


def test_edge_case_rows(odd_docs):
    rows = jaccard_components(odd_docs).collect()
    duplicate_text = edge_case_rows()[0][1]
    expected = [
        (
            doc_id,
            len(brute.shingles(text, 3)),
            *((1, 3) if text == duplicate_text else (doc_id, 1)),
        )
        for doc_id, text, *_ in edge_case_rows()
    ]
    actual = [
        (row.doc_id, row.n_shingles, row.component_id, row.component_size)
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input(no_docs):
    assert jaccard_components(no_docs).collect() == []
