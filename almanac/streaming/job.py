"""Base classes for streaming jobs, providing checkpointing and exactly-once batch processing."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from almanac.settings import with_defaults
from almanac.sinks.upserts import UpsertTable
from almanac.sources.scratch import temporary_tables

# Deduplication keeps every event ID in state, which would outgrow the default on-heap state store.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and result in ``folder``, and resumes from there on restart."""

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations managed by Spark."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the stored result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def has_stored(self, batch_id: int) -> bool:
        """Return whether the batch is known to be stored. If not, a replayed batch is passed to ``store`` again."""
        return False

    def start(
        self, stream_df: DataFrame, *, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"), or with ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with with_defaults(stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.has_stored(batch_id):
            # The query stopped between the write and the checkpoint commit. Run the batch so Spark rebuilds its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_tables():
            self.store(batch_df, batch_id)


class UpsertJob(StreamJob):
    """A streaming job that applies each batch as upserts and deletes, by ``key``, to a table with ``schema``."""

    schema: ClassVar[str]
    key: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/result", self.schema, self.key)

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to insert, update or delete for this batch."""
        return batch_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(batch_id, self.changes(batch_df, batch_id))

    def has_stored(self, batch_id: int) -> bool:
        return self.table.has_batch(batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
