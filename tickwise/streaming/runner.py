"""Starting and draining streaming queries.

Every streaming job takes a checkpoint folder (offsets and state survive a
restart there) and a trigger. ``available_now`` processes what has landed and
stops, which is how scheduled and test runs drain a stream; long-running
jobs pass a processing-time trigger instead and keep the returned query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = {"availableNow": True}

# Spark's default trigger: a new micro-batch as soon as the previous one ends,
# running until the query is stopped.
CONTINUOUS_MICRO_BATCHES: dict = {}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint folder and trigger (default: drain
    what is available and stop; ``CONTINUOUS_MICRO_BATCHES`` runs until stopped)."""
    w = writer.option("checkpointLocation", checkpoint)
    if trigger is None:
        w = w.trigger(**AVAILABLE_NOW)
    elif trigger:
        w = w.trigger(**trigger)
    if name:
        w = w.queryName(name)
    return w.start()


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                   output_mode: str, distinct: bool = False) -> DataStreamWriter:
    """A writer handing each micro-batch to ``handler`` (persisted while it runs).

    With ``distinct``, copies of a row are dropped once, before the batch is persisted.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = (batch.distinct() if distinct else batch).persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()
    return stream.writeStream.outputMode(output_mode).foreachBatch(run)
