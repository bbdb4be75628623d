"""Rollups maintained incrementally from a stream."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from pointframe.functions.time import (
    EARLIEST_NS,
    MICROSECOND,
    Duration,
    as_timestamp,
    duration_ns,
)
from pointframe.operators.rollup import merge_summaries, summarize
from pointframe.plans.execution import create_local_dataframe
from pointframe.plans.scratch import working_table
from pointframe.sources.database import Database
from pointframe.sources.maintenance import stage_summaries
from pointframe.sources.store import Store, Table, WriteId
from pointframe.streaming.batches import await_all, for_each_batch

_OPEN = Table("open")
_CLOSED = Table("closed", ["day"])
_LATE = Table("late")
_CLOCK = Table("clock")
_WATERMARK_SCHEMA = "newest_ns bigint, closed_until_ns bigint"


def stream_downsample(
    table: DataFrame,
    every: Duration,
    aggs: Mapping[str, Column],
    lateness: Duration = "1 hour",
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate a stream into tumbling windows for any sink, with a watermark delay of ``lateness``.

    Open buckets are held in Spark's state store. A bucket closes once the maximum event time is
    ``lateness`` past its end, after which its late rows may be dropped. Use ``stream_rollup`` if
    clocks are unreliable or every row must be included.
    """
    window_duration, watermark_delay = (
        f"{duration_ns(d) // MICROSECOND} microseconds" for d in (every, lateness)
    )
    watermarked = table.withColumn("time", as_timestamp("time_ns")).withWatermark(
        "time", watermark_delay
    )
    buckets = watermarked.groupBy(*by, window("time", window_duration)).agg(
        *(aggregate.alias(name) for name, aggregate in aggs.items())
    )
    return buckets.withColumn(
        "time_ns", unix_micros("window.start") * MICROSECOND
    ).drop("window")


def stream_rollup(
    table: DataFrame,
    database: str,
    target: str,
    every: Duration,
    fields: Sequence[str],
    checkpoint: str,
    by: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain measurement ``target`` as the ``summarize`` result for all rows so far, including late data.

    The stored buckets are the only state. Each micro-batch is aggregated and merged into the
    affected day partitions, so no state accumulates in memory and no watermark has to drop rows.
    """

    def merge_batch(batch: DataFrame, write_id: WriteId) -> None:
        db = Database(batch.sparkSession, database)
        if db.has_applied(write_id):
            return
        with working_table(summarize(batch, every, fields, by), "buckets") as buckets:
            db.commit(stage_summaries(db, target, buckets, every, fields, by), write_id)

    return for_each_batch(table, merge_batch, checkpoint, interval)


@dataclass(frozen=True)
class FinalBuckets:
    """Applies ``summarize`` to a stream and writes each finalized bucket once to an append-only table in ``path``.

    A bucket closes when the maximum event time is ``lateness`` past its end. Unlike Spark's watermark,
    this is evaluated only after the stream has caught up, so results do not depend on how a backlog
    is ordered or batched. Rows arriving for a closed bucket go to a late-data table instead of being dropped.
    """

    stream: DataFrame
    path: str
    every: Duration
    fields: Sequence[str]
    by: Sequence[str] = ()
    lateness: Duration = "1 hour"

    def follow(self, checkpoint: str, interval: str | None = None) -> None:
        """Process the backlog and close expired buckets. With an ``interval``, keep running until stopped."""
        spark = Store.create(self.stream.sparkSession, self.path).spark
        await_all(for_each_batch(self.stream, self._add, checkpoint, None))
        self._close(Store(spark, self.path))

        def process_batch(batch: DataFrame, write_id: WriteId) -> None:
            self._close(self._add(batch, write_id))

        if interval:
            await_all(for_each_batch(self.stream, process_batch, checkpoint, interval))

    def closed(self) -> DataFrame:
        """Return the finalized buckets."""
        return self._summaries(Store(self.stream.sparkSession, self.path), _CLOSED)

    def late(self) -> DataFrame:
        """Return the rows that arrived after their bucket closed."""
        return Store(self.stream.sparkSession, self.path).read(
            _LATE, self.stream.schema
        )

    def _add(self, batch: DataFrame, write_id: WriteId) -> Store:
        store = Store(batch.sparkSession, self.path)
        if not store.has_applied(write_id):
            _, watermark = _read_watermark(store)
            is_late = col("time_ns") < watermark
            max_event_time, late_count = batch.agg(
                F.max("time_ns"), count_if(is_late)
            ).first()
            if late_count:
                store.stage(_LATE, batch.filter(is_late))
            store.stage(
                _OPEN,
                summarize(batch.filter(~is_late), self.every, self.fields, self.by),
            )
            store.stage(
                _CLOCK,
                create_local_dataframe(
                    store.spark, [(max_event_time, watermark)], _WATERMARK_SCHEMA
                ),
                arranged=True,
            )
            store.commit([], write_id)
        return store

    def _close(self, store: Store) -> None:
        max_event_time, watermark = _read_watermark(store)
        cutoff = max_event_time - duration_ns(self.lateness)
        if (new_watermark := cutoff - cutoff % duration_ns(self.every)) > watermark:
            buckets = merge_summaries(
                self._summaries(store, _OPEN), self.every, self.fields, self.by
            )
            store.stage(_CLOSED, buckets.filter(col("time_ns") < new_watermark))
            store.stage(_OPEN, buckets.filter(col("time_ns") >= new_watermark))
            store.stage(
                _CLOCK,
                create_local_dataframe(
                    store.spark, [(max_event_time, new_watermark)], _WATERMARK_SCHEMA
                ),
                arranged=True,
            )
            store.commit([store.replacing(_OPEN), store.replacing(_CLOCK)])

    def _summaries(self, store: Store, table: Table) -> DataFrame:
        return store.read(
            table, summarize(self.stream, self.every, self.fields, self.by).schema
        )


def _read_watermark(store: Store) -> list[int]:
    """Return the maximum event time seen and the watermark before which all buckets are closed."""
    latest = store.read(_CLOCK, _WATERMARK_SCHEMA).groupBy().max().first()
    return [EARLIEST_NS if time_ns is None else time_ns for time_ns in latest]
