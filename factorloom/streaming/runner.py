"""Run a streaming job that writes to the lake, either once over the available data or continuously."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from factorloom.sources.versions import VersionedTable
from factorloom.workspace import work_scope


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler, and its result table.

    The checkpoint is stored next to the table, so a job for the same table resumes where the last one stopped.
    If the table holds more than the result, such as retracted rows, ``view`` derives the result from it.
    If ``numbered`` is set, ``process`` also receives the zero-based batch id, which is stable across replays.
    """

    stream: DataFrame
    process: Callable[..., object]
    result: VersionedTable
    output_mode: str = "append"
    view: Callable[[DataFrame], DataFrame] | None = None
    numbered: bool = False

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '30 seconds', or by default stop after the available files."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.stream.writeStream.foreachBatch(self._process_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.result.path}.progress")
            .trigger(**trigger)
            .start()
        )

    def _process_batch(self, batch: DataFrame, batch_id: int) -> None:
        args = (batch, batch_id) if self.numbered else (batch,)
        with work_scope(batch.sparkSession):
            self.process(*args)

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.view(self.result.read()) if self.view else self.result.read()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.read()
