"""Structured Streaming jobs that update tables as files land. Late data is never dropped."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldseries.sources.outputs import Table


@dataclass(frozen=True)
class Stream:
    """A streaming job and the output table that it maintains.

    The checkpoint in ``<folder>/progress`` records which files belong to each micro-batch, and writes are
    idempotent per batch. A stream can therefore be stopped and restarted at any time.
    """

    rows: DataFrame
    folder: str
    table: Table
    apply: Callable[[DataFrame, str], None]
    output_mode: str = "append"
    interval: str = "0 seconds"

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="1 hour"``. By default, poll every ``interval``."""
        writer = self.rows.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_df, f"batch{batch_id}")
        )
        writer = writer.trigger(**trigger or {"processingTime": self.interval})
        return writer.start(
            outputMode=self.output_mode, checkpointLocation=f"{self.folder}/progress"
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()
