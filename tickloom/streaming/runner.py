"""Streaming query setup: checkpoint, trigger, output mode and sink."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.scratch import scratch_scope
from tickloom.session import is_local_mode, session_settings, filter_unset_settings

OutputMode = Literal["append", "update", "complete"]

# Receives a micro-batch and a load ID that is stable across retries of that batch.
BatchWriter = Callable[[DataFrame, str], None]

_ALL_ROWS = 2**31 - 1


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger interval of a streaming query.

    With `every_ms`, the query runs on a processing-time trigger until it is stopped. Otherwise it
    processes all available data and terminates, and the next run resumes from the checkpoint.
    """

    checkpoint: str
    every_ms: int | None = None

    def stage(self, name: str) -> "StreamRun":
        """Return a copy that checkpoints in subdirectory `name`, so streams can share a root."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(
        self,
        stream_df: DataFrame,
        batch_writer: BatchWriter,
        mode: OutputMode = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `batch_writer`.

        Any data the writer materializes is cleaned up after the batch.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint. With a new checkpoint, batch IDs restart
            # at zero and must not be mistaken for retries of the old query's batches.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope():
                batch_writer(batch_df, f"{query_id}-{batch_id}")

        writer = stream_df.writeStream.foreachBatch(write_batch).outputMode(mode)
        if self.every_ms is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every_ms} milliseconds")
        # A stream copies the session's settings when it starts.
        with session_settings(
            stream_df.sparkSession, get_state_settings(stream_df.sparkSession)
        ):
            return writer.option("checkpointLocation", self.checkpoint).start()


def get_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one state partition per core in local mode, unless already configured.

    State partitions are never coalesced and each commits files in every batch. A cluster keeps
    Spark's default: it may start with few executors, and the count cannot change once checkpointed.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return filter_unset_settings(spark, settings) if is_local_mode(spark) else {}


def to_console(rows: DataFrame, load_id: str) -> None:
    """Print all rows of a micro-batch without truncation. Intended for monitoring a few topics."""
    rows.show(_ALL_ROWS, truncate=False)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for self-terminating queries to finish. If one fails, stop them all."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
