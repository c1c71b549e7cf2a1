"""Test lookup table balance and stability, and the resulting shard assignments."""

import hashlib
from collections import Counter
from itertools import count, cycle, islice

import pytest
import xxhash

from photomill.llm import queries
from photomill.llm.corpus import read_labels
from photomill.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.support.session import get_explain_output
from tests.support.tables import collect_by_key


def assign_slots_round_robin(shards, size):
    """Map slots to shards round-robin, giving each the first free slot in its probe sequence."""

    def probe_sequence(name):
        digest = hashlib.sha256(name.encode()).digest()
        start = int.from_bytes(digest[:8])
        stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
        return (slot % size for slot in count(start, stride))

    table = {}
    for name, probes in islice(
        cycle([(name, probe_sequence(name)) for name in shards]), size
    ):
        table[next(slot for slot in probes if slot not in table)] = name
    return table


def test_lookup_table_is_balanced_and_order_independent():
    shards = make_shard_names(100)
    table = build_lookup_table(shards)
    assert set(Counter(table).values()) == {655, 656} and table == build_lookup_table(
        shards[::-1]
    )


def test_slot_counts_are_proportional_to_weights():
    counts = Counter(build_lookup_table({"a": 1, "b": 2, "c": 0.5}, 701))
    assert counts == pytest.approx({"a": 200, "b": 400, "c": 100}, abs=1)


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    pairs = list(
        zip(
            build_lookup_table(make_shard_names(64)),
            build_lookup_table(make_shard_names(65)),
        )
    )
    n_reassigned = sum(before != after != "shard-00064" for before, after in pairs)
    assert n_reassigned < 0.01 * len(pairs)


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), (["a"], 9), ("abc", 2), ({"a": 0}, 7)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_writes_each_document_once_to_its_assigned_shard(spark, given, given_texts):
    rows = collect_by_key(queries.shard_placement(spark, given), "doc_id")
    table = assign_slots_round_robin([f"shard-{i:05}" for i in range(64)], 65_537)
    for key, text in given_texts.items():
        key_hash = int.from_bytes(
            xxhash.xxh64_digest(str(key).encode(), seed=42), signed=True
        )
        assert rows[key].slot == key_hash % len(table)
        assert (rows[key].shard, rows[key].n_bytes) == (
            table[rows[key].slot],
            len(text.encode()),
        )
    assert " Exchange" not in get_explain_output(
        assign_shards(read_labels(spark, given), ["a"], size=7)
    )


def test_edge_case_rows_and_empty_input(odd_docs, no_docs, tmp_path):
    written = write_shards(
        assign_shards(odd_docs, ["01", "b"], size=7), f"{tmp_path}/odd"
    )
    expected = odd_docs.drop("slot", "shard")
    assert Counter(written.select(expected.columns).collect()) == Counter(
        expected.collect()
    )
    assert collect_by_key(written.select("doc_id", "shard").distinct(), "doc_id")[
        None
    ].shard in ("01", "b")
    assert (
        write_shards(
            assign_shards(no_docs, ["a"], size=7), f"{tmp_path}/none"
        ).collect()
        == []
    )
