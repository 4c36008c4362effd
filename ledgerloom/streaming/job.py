"""Base class for streaming jobs, providing checkpointing and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.runtime.folders import Folder


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, output and state under one shared folder.

    After a crash, Spark replays the unfinished micro-batch with the same batch ID and rows. Jobs use that ID as
    the idempotency key for table writes and write output before state, so a replay skips committed writes and
    recomputes the rest from the same inputs.

    State per account or ID is stored in tables rather than in per-key Python state. This keeps the batch logic in
    the JVM and allows map-side aggregation of hot keys, whose rows keyed state would send to a single task.
    """

    output_mode = "append"

    def __init__(self, folder: Folder):
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply transformations in the streaming query, before ``foreachBatch``, where they can prune the scan."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the prepared stream. Batch IDs start at 0."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        writer = writer.option("checkpointLocation", (self.folder / "checkpoint").path)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def batch_name(batch_id: int) -> str:
    return f"batch-{batch_id}"
