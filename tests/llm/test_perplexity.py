"""Test the language model against reference Kneser-Ney and the classifier on held-out labels."""

import math
import random

import numpy as np
import pytest

from photomill.llm import ngram_shards, perplexity, queries
from photomill.llm.arrays import HashIndex, mix64
from photomill.llm.corpus import read_documents, read_labels
from photomill.llm.kneser_ney import estimate_discounts, train_language_model
from photomill.sources.tables import write_table
from tests.llm import brute_force as brute
from tests.llm.samples import documents, edge_case_rows
from tests.support.tables import collect_by_key, read_records


def zipfian(seed):
    rng = random.Random(seed)
    n_words = rng.randrange(40)
    return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(n_words))


def force_skew_handling(monkeypatch):
    """Force hot-key splitting, shard replication and multi-pass joins on small inputs."""
    monkeypatch.setattr(ngram_shards, "LOAD_SAMPLE", 1.0)
    monkeypatch.setattr(ngram_shards, "TOKENS_PER_SHARD", 300)
    monkeypatch.setattr(perplexity, "GRAMS_PER_COPY", 200)
    monkeypatch.setattr(perplexity, "LEAST_BYTES_PER_TURN", 1)


@pytest.mark.parametrize(
    ("order", "min_count", "crowded"),
    [(2, 1, True), (3, 2, False), (3, 1, True), (5, 1, True)],
)
def test_perplexity_matches_reference_model(
    spark, monkeypatch, order, min_count, crowded
):
    if crowded:
        force_skew_handling(monkeypatch)
    texts = [zipfian(seed) for seed in range(1100)]
    model = train_language_model(
        documents(spark, enumerate(texts[:1000])), order, min_count
    )
    scored = perplexity.score_perplexity(
        documents(spark, enumerate(texts[900:], 900)), model, 2
    )
    probability, vocabulary = brute.fit_kneser_ney(texts[:1000], order, min_count)
    assert sum(
        probability(("w1",) * (order - 1), word) for word in vocabulary
    ) == pytest.approx(1)
    rows = collect_by_key(scored, "doc_id")
    for doc_id, text in enumerate(texts[900:], 900):
        tokens = ("<S>", *text.split(), "</S>")
        positions = range(1, len(tokens))
        probs = [
            probability(tokens[max(i - order + 1, 0) : i], tokens[i]) for i in positions
        ]
        assert rows[doc_id].perplexity == pytest.approx(
            np.exp(-np.log(probs).mean()), rel=1e-5
        )


def test_perplexity_filter_retains_singleton_ngrams(spark, tmp_path):
    texts = [zipfian(seed) for seed in range(50)]
    folder = str(tmp_path)
    labels = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    write_table(documents(spark, enumerate(texts)), folder, "documents")
    write_table(labels, folder, "labels")
    rows = collect_by_key(queries.perplexity_filter(spark, folder), "doc_id")
    probability, _ = brute.fit_kneser_ney(texts, 3, min_count=1)
    for doc_id, text in enumerate(texts):
        tokens = ("<S>", *text.split(), "</S>")
        positions = range(1, len(tokens))
        probs = [probability(tokens[max(i - 2, 0) : i], tokens[i]) for i in positions]
        assert rows[doc_id].perplexity == pytest.approx(
            np.exp(-np.log(probs).mean()), rel=1e-5
        )


def test_skew_handling_preserves_results(spark, monkeypatch):
    docs = documents(spark, enumerate(map(zipfian, range(400))))
    trusted = docs.where("doc_id < 300")
    expected = sorted(
        perplexity.score_perplexity(docs, train_language_model(trusted), 1).collect()
    )
    force_skew_handling(monkeypatch)
    model = train_language_model(trusted)
    assert model.layout.parts.max() > 5
    assert sorted(perplexity.score_perplexity(docs, model, 3).collect()) == expected


def test_join_emits_at_most_one_row_per_shard_and_text_group(spark, monkeypatch):
    docs = documents(spark, enumerate(map(zipfian, range(400))))
    monkeypatch.setattr(ngram_shards, "TOKENS_PER_SHARD", 300)
    model = train_language_model(docs)
    expected = sorted(perplexity.score_perplexity(docs, model).collect())
    join, passes = perplexity._join_turn, []
    monkeypatch.setattr(
        perplexity, "_join_turn", lambda *x: passes.append(join(*x)) or passes[-1]
    )
    monkeypatch.setattr(perplexity, "TEXTS_PER_GROUP", 150)
    monkeypatch.setattr(perplexity, "ANSWERS_PER_LOT", 10)
    assert sorted(perplexity.score_perplexity(docs, model).collect()) == expected
    assert sum(df.count() for df in passes) <= 3 * model.layout.shards < 400


def test_frequent_word_does_not_skew_shard_sizes(spark, monkeypatch):
    force_skew_handling(monkeypatch)
    texts = (
        " ".join(f"a{row}_{i} the b{row}_{i}" for i in range(20)) for row in range(100)
    )
    table = train_language_model(documents(spark, enumerate(texts))).table
    sizes = (
        table.where("raw IS NOT NULL")
        .selectExpr("shard", "size(raw) AS n")
        .groupBy("shard")
    )
    assert (
        max(size for _, size in sizes.sum("n").collect())
        < 2 * ngram_shards.TOKENS_PER_SHARD
    )


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_hash_index_matches_dict_lookup(count):
    keys = mix64(np.random.default_rng(count).integers(0, 3000, count, np.uint64))
    index = HashIndex(keys)
    lookup_keys = mix64(np.arange(4000, dtype=np.uint64))
    assert (keys[index.leaders] == keys).all() and len(set(index.leaders)) == len(
        set(keys)
    )
    positions = dict(zip(keys, index.leaders))
    assert index.places(lookup_keys).tolist() == [
        positions.get(key, -1) for key in lookup_keys
    ]


def test_estimate_discounts():
    assert estimate_discounts({1: 60, 2: 20, 3: 10, 4: 5}) == pytest.approx(
        [0.6, 1.1, 1.8]
    )
    assert estimate_discounts({1: 9}) == [0.5, 1, 1.5]
    assert estimate_discounts({1: 9, 2: 1, 3: 9, 4: 1}) == [0.5, 1, 1.5]


def test_cutoff_is_per_language_quantile_of_untrusted_texts(spark, given, given_texts):
    rows = collect_by_key(queries.perplexity_filter(spark, given), "doc_id")
    assert rows.keys() == given_texts.keys()
    trusted_ids = (
        x.doc_id
        for x in read_records(given, "labels")
        if x.quality == 1 and x.toxic != 1
    )
    trusted_texts = set(map(given_texts.get, trusted_ids))
    assert all(
        row.trusted == (given_texts[key] in trusted_texts) for key, row in rows.items()
    )
    assert all(row.kept for row in rows.values() if row.trusted)
    untrusted = [row for row in rows.values() if not row.trusted]
    for lang in {row.lang for row in untrusted}:
        lang_rows = sorted(
            (row for row in untrusted if row.lang == lang),
            key=lambda row: row.perplexity,
        )
        quantile = lang_rows[math.ceil(0.9 * len(lang_rows)) - 1].perplexity
        assert quantile <= lang_rows[0].cutoff <= 1.0011 * quantile
        assert all(row.kept == (row.perplexity <= row.cutoff) for row in lang_rows)


def test_classifier_separates_held_out_texts_by_quality(spark, large):
    docs = read_documents(spark, large).join(read_labels(spark, large), "doc_id")
    model = train_language_model(docs.where("quality = 1 AND doc_id % 2 = 0"))
    predictions = perplexity.classify_by_perplexity(docs.where("doc_id % 2 = 1"), model)
    labelled = predictions.join(docs, "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rates = dict(labelled.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.4


def test_edge_case_rows(odd_docs):
    rows = perplexity.classify_by_perplexity(
        odd_docs, train_language_model(odd_docs), 1
    ).collect()
    assert sorted(row.n_words for row in rows) == sorted(
        len(brute.words(r[1])) for r in edge_case_rows()
    )
    assert all(
        1 < row.perplexity < math.inf and row.kept == (row.n_words > 0) for row in rows
    )
    first, duplicate = (row for row in rows if row.doc_id == 1)
    assert first == duplicate


def test_empty_input(spark, no_docs):
    model = train_language_model(no_docs)
    assert perplexity.classify_by_perplexity(no_docs, model).collect() == []
    (row,) = perplexity.score_perplexity(
        documents(spark, [(1, "a b")]), model
    ).collect()
    assert row.perplexity == 1
