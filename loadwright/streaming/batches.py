"""Helpers for processing a stream in micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_BATCHES_PER_COMPACTION = 32


def should_compact(batch_id: int) -> bool:
    """Return whether the stream is due to compact the small files appended by its micro-batches."""
    return (batch_id + 1) % _BATCHES_PER_COMPACTION == 0


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    every_minutes: float | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``every_minutes`` minutes or, if None, processes available data and stops.

    Spark may replay the last batch after a restart, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    if every_minutes is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(every_minutes * 60_000)} milliseconds"
        )
    return writer.foreachBatch(process_batch).start()
