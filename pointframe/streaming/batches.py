"""Helpers for starting streaming queries and applying each micro-batch exactly once."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pointframe.sources.store import WriteConflictError, WriteId

_RETRIES_AFTER_CONFLICT = 3


def stream_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Return a writer that triggers every ``interval``, or uses ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def for_each_batch(
    stream: DataFrame,
    write: Callable[[DataFrame, WriteId], object],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``write`` with each micro-batch and the write ID it must commit under.

    After a crash, Spark replays the last batch with the same ID, and the duplicate commit is skipped.
    The ID is based on the query ID, not the checkpoint path, so a new checkpoint starts from scratch.
    A batch that conflicts with a concurrent stream, for example when adding columns, is retried.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_id = WriteId(f"stream-{query_id or checkpoint}", batch_id)
        for _ in range(_RETRIES_AFTER_CONFLICT):
            with suppress(WriteConflictError):
                write(batch, write_id)
                return
        write(batch, write_id)

    return stream_writer(stream, checkpoint, interval).foreachBatch(write_batch).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
