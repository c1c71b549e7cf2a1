"""A materialized table and the streaming query that maintains it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from photomill.session import configured
from photomill.sources.upserts import UpsertTable

# Streaming deduplication keeps every id in state, which outgrows Spark's on-heap state store.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingTable:
    """A table whose streaming query checkpoints to ``folder`` and resumes from there on restart.

    After a crash, Spark replays the last micro-batch. Every sink here keys its output by batch
    id, so the replay neither loses nor duplicates rows.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background, passing any kwargs to ``DataStreamWriter.trigger``."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        # A query copies the session configuration when it starts.
        with configured(self.spark, ROCKSDB_STATE_STORE_CONF):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and read the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def materialize_aggregate(
    agg_df: DataFrame, key: Sequence[str], folder: str, name: str
) -> StreamingTable:
    """Materialize a streaming aggregate. Each micro-batch upserts only the groups it changed."""
    table = UpsertTable(agg_df.sparkSession, f"{folder}/{name}", agg_df.schema, key)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamingTable(agg_df.sparkSession, folder, writer, table.read)
