"""Test importance resampling against a reference that counts every n-gram and sorts all scores."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from photomill.llm import queries
from photomill.llm.resampling import HashedNgrams, is_in_top_k, importance_resample
from photomill.sources.tables import from_records
from tests.llm.brute_force import ASCII_LOWER
from tests.llm.samples import documents, edge_case_rows, generate_text
from tests.support.tables import read_records


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def compute_expected_resampling(
    rows, targets, percent=5, max_order=3, n_buckets=10_000
):
    def hash_ngrams(text):
        tokens = tokenize(text)
        spans = [
            (i, i + n)
            for n in range(1, max_order + 1)
            for i in range(len(tokens) - n + 1)
        ]
        return [
            zlib.crc32(" ".join(tokens[a:b]).encode()) % n_buckets for a, b in spans
        ]

    def log_ratio(bucket):
        numerator = (target_counts[bucket] + 1) * (corpus_counts.total() + n_buckets)
        denominator = (corpus_counts[bucket] + 1) * (target_counts.total() + n_buckets)
        return math.floor(1000 * math.log(numerator / denominator))

    def gumbel_noise(doc_id):
        hash_value = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))

    corpus_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    log_ratios = {bucket: log_ratio(bucket) for bucket in corpus_counts}
    scored = []
    for doc_id, text in rows:
        log_weight = sum(map(log_ratios.get, hash_ngrams(text)))
        score = None if doc_id is None else log_weight + gumbel_noise(doc_id)
        scored.append(
            (doc_id, len(hash_ngrams(text)), log_weight, score, len(tokenize(text)))
        )
    ranked = sorted(
        {(-row[3], row[0]) for row in scored if row[0] is not None and row[4] >= 20}
    )
    sampled = ranked[: percent * len(ranked) // 100]
    ranks = {(doc_id, -score): rank for rank, (score, doc_id) in enumerate(sampled, 1)}
    return Counter((*row[:4], ranks.get((row[0], row[3])), row[4]) for row in scored)


def test_benchmark_resample_matches_brute_force(spark, given, given_texts):
    targets = [row.text for row in read_records(given, "benchmark")]
    result = queries.benchmark_resample(spark, given)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert Counter(map(tuple, result.collect())) == compute_expected_resampling(
        list(given_texts.items()), targets
    )


def test_samples_texts_similar_to_target(spark):
    rows = [
        (key, generate_text(key, 60, 40 if key % 10 == 0 else 3000))
        for key in range(200)
    ]
    target = documents(spark, [(0, generate_text("target", 5000, 40))])
    result = importance_resample(
        documents(spark, rows), target, 10, features=HashedNgrams(1)
    )
    assert {row.doc_id for row in result.dropna().collect()} == set(range(0, 200, 10))


@pytest.mark.parametrize("count", [0, 1, 2, 7, 12, 13])
def test_top_k_breaks_ties_by_id_across_int64_range(spark, count):
    ids = [-(2**63), -5, 0, 1, 2, 3, 10**12, 2**62, 2**63 - 2, 2**63 - 1]
    rows = [(4, 2**63 - 1), *((doc_id, 7) for doc_id in ids), (5, 6), (6, -(2**63))]
    candidates = from_records(spark, rows, "doc_id long, score long")
    top_rows = candidates.where(is_in_top_k(candidates, count)).collect()
    assert sorted(map(tuple, top_rows)) == sorted(rows[:count])


@pytest.mark.parametrize(
    ("percent", "longest", "n_buckets"), [(50, 3, 10_000), (100, 2, 7)]
)
def test_edge_case_rows(spark, odd_docs, percent, longest, n_buckets):
    targets = [None, "", generate_text(1, 50), "ΣΑΣ İ Under_the-MIT"]
    target = documents(spark, enumerate(targets))
    features = HashedNgrams(longest, n_buckets)
    result = importance_resample(odd_docs, target, percent, features=features)
    expected = compute_expected_resampling(
        [row[:2] for row in edge_case_rows()], targets, percent, longest, n_buckets
    )
    assert Counter(map(tuple, result.collect())) == expected


def test_empty_input(spark, no_docs):
    rows = [(1, generate_text(1, 30))]
    assert importance_resample(no_docs, documents(spark, rows)).collect() == []
    result = importance_resample(documents(spark, rows), no_docs)
    assert Counter(map(tuple, result.collect())) == compute_expected_resampling(
        rows, []
    )
