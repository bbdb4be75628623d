"""Streaming writes to a remote store, with a dead-letter table for undelivered lines."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from pointframe.operators.batching import pack_lines
from pointframe.plans.scratch import working_folder
from pointframe.sources.push import Sender, dead_letters, push_batches
from pointframe.sources.store import Store, Table, WriteId
from pointframe.streaming.batches import for_each_batch

_DEAD_LETTERS = Table("dead_letters")
_DEAD_LETTER_SCHEMA = "db_name string, time_unit string, line string, cause string, status int, error_message string"


def stream_push(
    lines: DataFrame,
    sender: Sender,
    database: str,
    path: str,
    checkpoint: str,
    max_lines: int = 10_000,
    retries: int = 1,
    sleep: Callable[[float], None] = time.sleep,
    interval: str | None = None,
) -> StreamingQuery:
    """Send each incoming ``line`` to a remote database at nanosecond precision; see ``push_batches``.

    Rejected lines, and all lines of a request that fails entirely, are appended to the dead-letter
    table in ``path`` without stopping the stream. Some lines may be resent after a restart.
    """
    db_name = lit(database).cast("string")
    request_context = {
        "db_name": db_name,
        "time_unit": lit("nanosecond"),
        "accept_partial": lit(True),
    }

    def push_micro_batch(batch: DataFrame, write_id: WriteId) -> None:
        store = Store(batch.sparkSession, path)
        if store.has_applied(write_id):
            return
        with working_folder(batch.sparkSession, "replies") as scratch_dir:
            requests = pack_lines(batch, max_lines).withColumns(request_context)
            push_log = push_batches(
                requests, sender, scratch_dir.path, retries=retries, sleep=sleep
            )
            store.commit(
                [
                    store.stage(
                        _DEAD_LETTERS, dead_letters(push_log, ["db_name", "time_unit"])
                    )
                ],
                write_id,
            )

    Store.create(lines.sparkSession, path)
    return for_each_batch(lines, push_micro_batch, checkpoint, interval)


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Read the full lines that ``stream_push`` could not deliver, with their destination and failure reason."""
    return Store(spark, path).read(_DEAD_LETTERS, _DEAD_LETTER_SCHEMA)
