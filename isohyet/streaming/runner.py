"""Run Structured Streaming queries with checkpointing."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

MicroBatchHandler = Callable[[DataFrame, str], None]

# Spark stores the query id in the checkpoint, so it does not depend on how the checkpoint path is written.
_QUERY_ID = "sql.streaming.queryId"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Partial aggregation runs before the shuffle, so totals by day or minute need few state stores at any input rate.
_TOTALS_PARTITIONS = 4


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with a given checkpoint location and trigger.

    By default the query processes all available input and stops, which suits scheduled jobs. With an
    ``interval`` such as ``"5 minutes"`` it keeps running. After a failure the last micro-batch is replayed
    with the same load id, so every handler must be idempotent.
    """

    checkpoint: str
    interval: str | None = None

    def each_delivery(self, stream_df: DataFrame, handler: MicroBatchHandler) -> None:
        """Call ``handler`` on each micro-batch with a load id that sorts after those of earlier batches."""
        self._start(stream_df, handler, "append").awaitTermination()

    def each_total(self, totals_df: DataFrame, handler: MicroBatchHandler) -> None:
        """Call ``handler`` with the full aggregate after each micro-batch. Time buckets must bound its size."""
        conf = totals_df.sparkSession.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS)
        # A streaming query copies the session config when it starts.
        conf.set(_SHUFFLE_PARTITIONS, _TOTALS_PARTITIONS)
        try:
            query = self._start(totals_df, handler, "complete")
        finally:
            conf.set(_SHUFFLE_PARTITIONS, original_partitions)
        query.awaitTermination()

    def _start(
        self, stream_df: DataFrame, handler: MicroBatchHandler, output_mode: str
    ):
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID)
            handler(batch_df, f"stream-{uuid.UUID(query_id).hex}-{batch_id:010d}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
