"""Run a handler on each micro-batch of a stream, with exactly-once semantics for table writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from histmart.runtime import cached, coalesce_if_small
from histmart.sources.scratch import scratch_scope
from histmart.sources.tables import Batch

BatchHandler = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class StreamJob:
    """A streaming source, its checkpoint location and a micro-batch handler.

    On restart, Spark replays the unfinished micro-batch with the same :class:`Batch`, and tables
    that have already committed it skip it. Batches are numbered from 1.
    """

    source: DataFrame
    checkpoint: str
    step: BatchHandler

    def run(self) -> None:
        """Process all input that has arrived since the last run, then return."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, triggering every ``interval``."""
        return self._writer().trigger(processingTime=interval).start()

    def _writer(self) -> DataStreamWriter:
        return self.source.writeStream.foreachBatch(self._process).option(
            "checkpointLocation", self.checkpoint
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # The query ID is stored in the checkpoint. A new checkpoint restarts batch IDs at 0 under a new query ID.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            self.step(coalesce_if_small(batch_df), Batch(query_id, batch_id + 1))


def for_each_batch_no(handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to run once per ``batch_no`` in a cached micro-batch, in ascending order.

    Use this when the result depends on batch boundaries, which are otherwise lost when processing a backlog.
    """

    def process_source_batches(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            batch_numbers = sorted(
                row.batch_no for row in batch_df.select("batch_no").distinct().collect()
            )
            for batch_no in batch_numbers:
                source_batch_df = (
                    batch_df
                    if len(batch_numbers) == 1
                    else batch_df.filter(f"batch_no = {batch_no}")
                )
                handler(
                    source_batch_df, Batch(f"{batch.origin}-{batch.number}", batch_no)
                )

    return process_source_batches
