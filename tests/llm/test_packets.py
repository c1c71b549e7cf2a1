"""Test that packed records reach their shards intact, in columns that Spark can read."""

import numpy as np
import pyarrow as pa
import pytest

from photomill.llm import packets

RECORD_DTYPE = np.dtype([("number", "i8"), ("digits", "u1", 2)])


def make_records(numbers):
    records = np.empty(len(numbers), RECORD_DTYPE)
    records["number"], records["digits"] = numbers, np.column_stack(
        np.divmod(numbers % 100, 10)
    )
    return records


@pytest.mark.parametrize(
    ("shards", "size"), [(1, 900), (30, 900), (10**9, 900), (30, 0)]
)
def test_each_record_reaches_its_shard_exactly_once(spark, shards, size):
    records = make_records(np.arange(size))

    def pack_batches(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            yield packets.pack(numbers**2 % shards, records[numbers])
        yield packets.pack(np.empty(0, int), records[:0])

    def unpack_shard(key: tuple, table: pa.Table) -> pa.Table:
        record_bytes = [
            record.tobytes() for record in packets.unpack(table, RECORD_DTYPE)
        ]
        return pa.table(
            {"shard": pa.repeat(key[0], len(record_bytes)), "record": record_bytes}
        )

    packed_df = spark.range(0, size, 1, 5).mapInArrow(
        pack_batches, packets.schema(RECORD_DTYPE)
    )
    actual = (
        packed_df.groupBy("shard")
        .applyInArrow(unpack_shard, "shard long, record binary")
        .collect()
    )
    assert sorted(actual) == sorted(
        (n**2 % shards, records[n].tobytes()) for n in range(size)
    )


def test_spark_can_aggregate_packed_fields(spark):
    numbers = np.arange(10)
    packed = pa.table(packets.pack(numbers % 2, make_records(numbers)))
    exploded_df = spark.createDataFrame(packed).selectExpr(
        "shard", "explode(number) AS number"
    )
    assert dict(exploded_df.groupBy("shard").sum("number").collect()) == {0: 20, 1: 25}


def test_unpacks_extreme_values_and_empty_input():
    dtype = np.dtype([("hash", "u8"), ("tokens", "u4", 2), ("shared", "?")])
    records = np.array(
        [(2**64 - 1, (0, 2**32 - 1), True), (2**63, (2**31, 1), False)], dtype
    )
    packed = packets.pack(np.arange(2), records)
    assert packets.unpack(packed, dtype).tobytes() == records.tobytes()
    assert packets.unpack(packed.slice(1), dtype).tobytes() == records[1:].tobytes()
    assert len(packets.unpack(pa.Table.from_batches([], packed.schema), dtype)) == 0
