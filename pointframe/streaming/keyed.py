"""Streaming upserts and deduplication for tables with one row per key.

The table itself holds the state. It can be queried at any time and, unlike a state store, needs
no watermark to stay bounded, so rows can be redelivered arbitrarily late.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from pointframe.operators.series import get_latest_rows
from pointframe.sources.store import Store, Table, WriteId, affected_days_filter
from pointframe.streaming.batches import for_each_batch


@dataclass(frozen=True)
class LatestRowStore:
    """Stores the latest row per key by ``order``. A late-arriving row never replaces a newer one.

    Uses merge-on-read: a micro-batch appends only the keys it updates, and reads return the latest
    row for each. After ``compact_after`` appends, the next write compacts them with its own rows.
    """

    path: str
    table: str
    schema: StructType
    key: str
    order: Sequence[str]
    compact_after: int = 32

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(
            Store(spark, self.path).read(Table(self.table), self.schema)
        )

    def follow(
        self, stream: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts the stream into the table."""
        Store.create(stream.sparkSession, self.path)
        return for_each_batch(stream, self._append, checkpoint, interval)

    def _append(self, batch: DataFrame, write_id: WriteId) -> None:
        store = Store(batch.sparkSession, self.path)
        table = Table(self.table)
        if store.has_applied(write_id):
            return
        changes = []
        if len(partitions := store.parts(table)) >= self.compact_after:
            batch = batch.unionByName(store.read_parts(partitions, self.schema))
            changes.append(store.superseding(partitions))
        store.commit([store.stage(table, self._newest(batch)), *changes], write_id)

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, [self.key], self.order)


def stream_deduplicated_rows(
    stream: DataFrame,
    path: str,
    table: Table,
    key: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to a day-partitioned table, deduplicating by ``key`` across micro-batches.

    Rows with the same key must have the same ``time_ns``, because each micro-batch is checked
    only against the keys stored in the day partitions it affects.
    """

    def append_new_rows(batch: DataFrame, write_id: WriteId) -> None:
        store = Store(batch.sparkSession, path)
        if store.has_applied(write_id):
            return
        new_rows = batch.dropDuplicates([key])
        if store.parts(table):
            new_rows = new_rows.join(
                store.read(
                    table, batch.select(key).schema, affected_days_filter(batch)
                ),
                key,
                "anti",
            )
        store.commit([store.stage(table, new_rows)], write_id)

    Store.create(stream.sparkSession, path)
    return for_each_batch(stream, append_new_rows, checkpoint, interval)
