"""Streaming ingestion of a source table's Parquet files from an input directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from campusmeter.sinks.store import Store
from campusmeter.sources.schemas import declared_schema

_SMALL_STATE_PARTITIONS = "4"


@dataclass(frozen=True)
class Feed:
    """A streaming file source with its input directory, batch size and trigger settings."""

    # Input directory; defaults to the table's own directory in the source.
    inbox: str | None = None
    # Limits micro-batch size, so a large backlog is processed in checkpointed steps that survive a restart.
    bytes_per_batch: int = 256 << 30
    # A trigger interval such as "10 minutes" keeps the job running; by default it processes available data and stops.
    every: str | None = None

    def read(self, spark: SparkSession, source: str, table_name: str) -> DataFrame:
        """Read the table as a streaming DataFrame with its declared schema."""
        # Using a glob lets the path match either a single file or a directory.
        path = self.inbox or f"{source}/{{{table_name}}}.parquet"
        reader = spark.readStream.schema(declared_schema(table_name)).option(
            "maxBytesPerTrigger", self.bytes_per_batch
        )
        return reader.parquet(path)

    def follow(
        self,
        stream_df: DataFrame,
        store: Store,
        checkpoint_name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, resuming from the named checkpoint.

        An interrupted batch is replayed with the same ID and the same rows.
        """
        _await_termination(
            self._writer(stream_df, store, checkpoint_name)
            .foreachBatch(process_batch)
            .start()
        )

    def follow_totals(
        self,
        aggregated_df: DataFrame,
        store: Store,
        checkpoint_name: str,
        process_batch: Callable[[DataFrame], None],
    ) -> None:
        """Call ``process_batch`` with the complete result of a streaming aggregation after each micro-batch.

        Build the aggregation in a session from ``create_small_state_session``.
        """
        writer = (
            self._writer(aggregated_df, store, checkpoint_name)
            .outputMode("complete")
            .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        )
        _await_termination(writer.start())

    def _writer(
        self, stream_df: DataFrame, store: Store, checkpoint_name: str
    ) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream_df.writeStream.trigger(**trigger).option(
            "checkpointLocation", f"{store.root}/streams/{checkpoint_name}"
        )


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config but few shuffle partitions, since each needs its own state store."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", _SMALL_STATE_PARTITIONS)
    return session


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


CATCH_UP = Feed()
