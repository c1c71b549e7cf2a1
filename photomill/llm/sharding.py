"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al. 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and the
shards take turns claiming their most preferred free slot. Slot counts of equally weighted shards
differ by at most one, and adding or removing a shard moves few documents between the others.
"""

import hashlib
import heapq
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photomill.sources.tables import from_records

TABLE_SIZE = 65_537

# The table is broadcast, so its size is capped. 100 slots per shard keep the imbalance within 1%.
MAX_TABLE_SIZE = 5_000_000

Shards = Sequence[str] | Mapping[str, float]


def make_shard_names(count: int) -> list[str]:
    """Return shard names that remain stable as ``count`` grows."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Shards, size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table, independent of the order of ``shards``.

    Given a mapping from names to weights, slots are allocated in proportion to weight.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not weights or min(weights.values()) <= 0:
        raise ValueError("name at least one shard, and give each a positive weight")
    if not max(len(weights), 2) <= size <= MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(
            f"size must be a prime from the number of shards to {MAX_TABLE_SIZE}"
        )
    table = [None] * size
    heap = [
        (1 / weight, name, 1, *_offset_and_stride(name, size))
        for name, weight in weights.items()
    ]
    heapq.heapify(heap)
    for _ in range(size):
        _, name, turn, slot, stride = heap[0]
        while table[slot] is not None:
            slot = (slot + stride) % size
        table[slot] = name
        heapq.heapreplace(
            heap, ((turn + 1) / weights[name], name, turn + 1, slot, stride)
        )
    return table


def assign_shards(
    docs: DataFrame,
    shards: Shards,
    key_cols: Sequence[str] = ("doc_id",),
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns, without a shuffle.

    Only ``key_cols`` are read. Rows whose keys are equal when cast to string share a shard, as do
    rows with a null key. All rows and other columns are preserved, including null or very long
    values. Empty input returns no rows.
    """
    slots = list(enumerate(build_lookup_table(shards, size)))
    lookup_df = from_records(docs.sparkSession, slots, "slot long, shard string")
    slot = F.pmod(F.xxhash64(*(F.col(name).cast("string") for name in key_cols)), size)
    return (
        docs.withColumn("slot", slot).drop("shard").join(F.broadcast(lookup_df), "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write :func:`assign_shards` output to a new path, partitioned by shard, and read it back.

    Adaptive query execution splits a large shard across several tasks, producing several files.
    """
    sharded.hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def _offset_and_stride(name: str, size: int) -> tuple[int, int]:
    """Return a shard's first slot and stride. Probing visits every slot since ``size`` is prime."""
    digest = hashlib.sha256(name.encode()).digest()
    return (
        int.from_bytes(digest[:8]) % size,
        int.from_bytes(digest[8:16]) % (size - 1) + 1,
    )


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
