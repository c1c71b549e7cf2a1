"""Test mixing targets against hand-computed values, and the schedule's blocks and discrepancy."""

import hashlib
import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from photomill.llm import queries
from photomill.llm.mixing import golden_stride, mix_sources, repeat_documents
from tests.llm import brute_force as brute
from tests.llm.samples import documents, edge_case_rows
from tests.support.tables import collect_by_key


def make_docs_with_word_counts(spark, word_counts):
    """Create a documents DataFrame from a mapping of source to per-document word counts."""
    specs = [(source, size) for source, sizes in word_counts.items() for size in sizes]
    return documents(
        spark,
        [(n, "w " * size, "en", source) for n, (source, size) in enumerate(specs)],
    )


def selected_by_source(rows):
    totals = Counter()
    for row in rows:
        totals[row.source] += row.taken
    return totals


def test_source_shortfall_is_redistributed_iteratively(spark):
    docs = make_docs_with_word_counts(
        spark, {"B": [400, 300], "a": [10], "é": [50, 80], None: [160]}
    )
    rows = mix_sources(docs, (1, 2, 3), block_words=16).documents.collect()
    targets = {"B": 290, "a": 30, "é": 390, None: 290}
    assert (
        {row.source: row.target for row in rows} == selected_by_source(rows) == targets
    )
    assert all(row.taken <= 3 * row.size for row in rows)


def test_named_weights_with_budget_exceeding_available_words(spark):
    docs = make_docs_with_word_counts(spark, {"a": [5, 7], "b": [9], None: [4]})
    mix = mix_sources(docs, {"a": 1, None: 0.1}, budget=10, max_epochs=2)
    assert selected_by_source(mix.documents.collect()) == {"a": 24, "b": 0, None: 8}
    assert sorted(row.doc_id for row in repeat_documents(docs, mix).collect()) == [
        0,
        0,
        1,
        1,
        3,
        3,
    ]


def test_schedule_interleaves_equal_blocks_evenly_regardless_of_partitioning(spark):
    word_counts = {"a": [37] * 300 + [3000], "b": [11] * 500, "c": [90] * 40, "d": [3]}
    docs = make_docs_with_word_counts(spark, word_counts)
    segments = sorted(mix_sources(docs, (1, 2, 3), block_words=20).schedule.collect())
    repartitioned_mix = mix_sources(docs.repartition(3), (1, 2, 3), block_words=20)
    assert sorted(repartitioned_mix.schedule.collect()) == segments
    slot_sizes = Counter()
    slot_sources = {}
    word_positions = defaultdict(list)
    for segment in segments:
        assert segment.place == slot_sizes[segment.slot]
        assert slot_sources.setdefault(segment.slot, segment.source) == segment.source
        slot_sizes[segment.slot] += segment.n_words
        word_positions[segment.doc_id, segment.epoch] += range(
            segment.first_word, segment.first_word + segment.n_words
        )
    assert list(slot_sources) == list(range(len(slot_sources)))
    assert sum(size != 20 for size in slot_sizes.values()) <= len(word_counts)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in word_positions.values()
    )
    for source in word_counts:
        source_mask = np.array(list(slot_sources.values())) == source
        assert abs(np.cumsum(source_mask - source_mask.mean())).max() < 3


@pytest.mark.parametrize("slots", [1, 2, 6, 89, 1000, 30030])
def test_golden_stride_visits_every_block_once(slots):
    stride = golden_stride(slots)
    assert len({slot * stride % slots for slot in range(slots)}) == slots


def test_query_meets_source_targets(spark, given, given_texts):
    rows = collect_by_key(queries.source_mix(spark, given), "doc_id")
    assert all(
        rows[doc_id].size == len(brute.words(text))
        for doc_id, text in given_texts.items()
    )
    targets = {row.source: row.target for row in rows.values()}
    assert sum(targets.values()) == pytest.approx(
        sum(row.size for row in rows.values())
    )
    assert selected_by_source(rows.values()) == pytest.approx(targets, abs=0.5)


def test_schedule_matches_golden_ratio_reference(spark):
    """With 89 slots (a Fibonacci number), the points i / phi map one-to-one onto the 89 bins."""
    word_counts = {"a": [7] * 50, "b": [30] * 8, "c": [100] * 3}
    weights = {"a": 19, "b": 40, "c": 30}
    id_counter = itertools.count()
    docs_by_source = {
        source: [(next(id_counter), size) for size in sizes]
        for source, sizes in word_counts.items()
    }
    docs = make_docs_with_word_counts(spark, word_counts)
    hashes = dict(docs.selectExpr("doc_id", "xxhash64(text)").collect())

    def seeded_hash(*parts):
        return hashlib.md5(":".join(map(str, (0, *parts))).encode()).hexdigest()

    blocks = {}
    for source_index, (source, source_docs) in enumerate(docs_by_source.items()):
        doc_epochs = sorted(
            (
                epoch,
                seeded_hash("mix documents", doc_id, hashes[doc_id], epoch),
                doc_id,
                size,
            )
            for epoch in range(3)
            for doc_id, size in source_docs
        )
        words = [
            (doc_id, pos) for *_, doc_id, size in doc_epochs for pos in range(size)
        ]
        order = sorted(
            range(weights[source]),
            key=lambda block: seeded_hash("mix blocks", source_index, block),
        )
        blocks[source] = iter([words[10 * block : 10 * block + 10] for block in order])
    bins = [source for source, count in weights.items() for _ in range(count)]
    expected = [
        next(blocks[bins[round(slot * 0.6180339887 % 1 * 89)]]) for slot in range(89)
    ]

    mix = mix_sources(docs, weights, block_words=10)
    actual = [[] for _ in expected]
    for segment in sorted(mix.schedule.collect()):
        actual[segment.slot] += [
            (segment.doc_id, segment.first_word + n) for n in range(segment.n_words)
        ]
    assert actual == expected
    expected_starts = [
        (slot, doc_id)
        for slot, block in enumerate(expected)
        for doc_id, pos in block
        if not pos
    ]
    actual_starts = [
        (slot, row.doc_id) for row in mix.documents.collect() for slot in row.slots
    ]
    assert sorted(actual_starts) == sorted(expected_starts)
    ordered_ids = iter(doc_id for _, doc_id in sorted(expected_starts))
    repeated_ids = [row.doc_id for row in repeat_documents(docs, mix).collect()]
    assert len(repeated_ids) == len(expected_starts) - 2 and all(
        doc_id in ordered_ids for doc_id in repeated_ids
    )


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    mix = mix_sources(odd_docs, (1, 2, 3))
    rows = mix.documents.collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.taken <= 3 * row.size for row in rows
    )
    assert selected_by_source(rows) == pytest.approx(
        {r.source: r.target for r in rows}, abs=0.5
    )
    repeated_df = repeat_documents(odd_docs, mix)
    copies = Counter(row.doc_id for row in repeated_df.collect())
    assert repeated_df.columns == odd_docs.columns
    assert (copies[1], copies[2], copies[None]) == (6, 0, 3)
    assert all(df.collect() == [] for df in mix_sources(no_docs, (1,)))
