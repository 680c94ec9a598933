"""Shared streaming job infrastructure: checkpointing, state store configuration and query execution."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablewright.runtime import (
    with_default_settings,
    get_shuffle_partitions,
    create_small_dataframe,
    with_settings,
)
from tablewright.sources import filesystem
from tablewright.sources.keyed_table import KeyedTable
from tablewright.sources.tables import OutputFolder

# These jobs accept arbitrarily late data, so their state is unbounded and must be stored off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# A query copies the session config when it starts, so only one job at a time may override that config.
QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables in the ``output`` directory from a stream.

    A job recreated with the same directory resumes from its checkpoint without losing or duplicating rows.
    The ``result`` is independent of arrival order and batch boundaries.
    """

    def __init__(self, stream: DataFrame, output: str):
        self.spark = stream.sparkSession
        self.out = OutputFolder.claim(self.spark, output)

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint directory name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def start(
        self, state_partitions: int | None = None, **trigger: str | bool
    ) -> list[StreamingQuery]:
        """Start the job with a trigger such as ``processingTime="1 minute"``.

        ``state_partitions`` cannot be changed after the first start, so choose it for the stream's eventual
        size. It defaults to ``get_shuffle_partitions`` for the session.
        """
        partition_conf = {
            STATE_PARTITIONS_KEY: str(
                state_partitions or get_shuffle_partitions(self.spark)
            )
        }
        with QUERY_START_LOCK, with_default_settings(
            self.spark, STATE_STORE_SETTINGS
        ), with_settings(self.spark, partition_conf):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=self.out.path("checkpoints", name)
                )
                for name, writer in self.writers().items()
            ]

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop the queries, and return the ``result``."""
        queries = self.start(state_partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Append to a table via Spark's file sink, whose metadata log hides files from uncommitted batches."""
        return df.writeStream.format("parquet").option("path", self.out.path(name))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read one of the job's output tables. Returns an empty DataFrame before the first batch."""
        if not filesystem.exists(self.spark, self.out.path(name)):
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.out.path(name))


def upsert_into(table: KeyedTable, aggregated_df: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts each batch's updated aggregates into ``table``."""

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # The batch is already merged, but Spark only commits its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_df, batch_id)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert)
