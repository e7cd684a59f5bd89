"""Base class for streaming jobs with checkpointing and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bookgauge.sources.scratch import temporary_tables
from bookgauge.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint in a warehouse.

    On restart, Spark replays the last batch to `process` with the same batch ID. Every write is
    keyed by that ID, which gives exactly-once semantics. No job uses a watermark, because records
    can arrive weeks late and must still be included.
    """

    name: ClassVar[str]
    # Spark cannot prune columns through `foreachBatch`, so each job declares the ones it reads.
    columns: ClassVar[tuple[str, ...]] = ("*",)

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as `1 minute`, or `availableNow` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = self.warehouse.folder / "_checkpoints" / self.name
        writer = stream_df.select(*self.columns).writeStream.foreachBatch(
            self._process_and_tidy
        )
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint.path)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.warehouse.spark):
            self.process(batch_df, batch_id)
