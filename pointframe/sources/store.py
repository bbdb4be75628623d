"""A directory of partitioned Parquet tables, with one small commit marker per write.

Spark's writer cannot commit multiple tables atomically, and its overwrite deletes before it renames.
Each write therefore goes to its own partition, which becomes visible once its marker exists::

    samples/write=5f0c.../day=2025-03-01/part-00000.parquet
    _writes/5f0c....

An interrupted write is never visible and can be retried. A rewrite's marker lists the directories
it supersedes. Nothing is ever deleted; ``unused_paths`` lists candidates for manual cleanup.
"""

import copy
import hashlib
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pointframe.filesystem import HadoopFolder
from pointframe.functions.time import utc_day
from pointframe.plans.execution import create_local_dataframe, tasks_for_small_input

_FEW_PATHS = 32
_FEW_TASKS = 16
_WRITE_TASK_BYTES = 8 << 20
_REWRITE = ".rewrite"
_COMMIT_LOCK = threading.Lock()
# Markers are immutable, so cache them to avoid rereading them in every micro-batch.
_SUPERSEDED_BY: dict[str, list[str]] = {}

# Predicate on day partition values, such as "2025-03-01".
DayFilter = Callable[[str], bool]


class WriteConflictError(RuntimeError):
    """Raised when a write conflicts with a concurrent commit. None of its data has become visible."""


class WriteId(NamedTuple):
    """An idempotency key that ensures a write is applied only once."""

    writer: str
    number: int = 0

    def token(self) -> str:
        """Return a filename-safe hash of this ID."""
        return hashlib.sha256(f"{self.writer} {self.number}".encode()).hexdigest()[:32]


class Table(NamedTuple):
    """A table, optionally restricted to rows whose leading partition columns equal ``within``."""

    name: str
    partition_by: Sequence[str] = ()
    within: Sequence[str] = ()

    def folder(self, write_uuid: str, partition_values: Sequence[str] = ()) -> str:
        """Return this table's directory for a write; ``partition_values`` follow those in ``within``."""
        partition_spec = zip(self.partition_by, [*self.within, *partition_values])
        return "/".join(
            [
                self.name,
                f"write={write_uuid}",
                *(f"{column}={value}" for column, value in partition_spec),
            ]
        )


class StagedChange(NamedTuple):
    """The partitions that staged files supersede, and a conflict check to run at commit time."""

    supersedes: Collection[str] = ()
    still_fits: Callable[[], bool] | None = None


def every_day(_: str) -> bool:
    """Match all days. Use this ``DayFilter`` to select a whole table."""
    return True


def affected_days_filter(df: DataFrame) -> DayFilter:
    """Return a filter for the days present in ``df``. 64-bit nanosecond timestamps span only 213,504 days."""
    return {
        day
        for (day,) in df.select(utc_day("time_ns").cast("string")).distinct().collect()
    }.__contains__


class Store:
    """A snapshot of a directory's tables, as of when it was opened or last committed to."""

    def __init__(self, spark: SparkSession, path: str, create: bool = False):
        if not path:
            raise ValueError("a database folder is required")
        self.spark = spark
        self._folder = HadoopFolder(spark, path)
        self._markers = HadoopFolder(spark, f"{path}/_writes")
        self.path = self._folder.path
        self._write = uuid.uuid4().hex
        self._list_markers()
        if not self._published:
            if not create:
                raise FileNotFoundError(f"there is no database at {path}")
            self.commit([])

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> Self:
        """Open the store, creating it if it does not exist."""
        return cls(spark, path, create=True)

    def in_session(self, spark: SparkSession) -> Self:
        """Return a copy of this snapshot bound to another Spark session."""
        snapshot = copy.copy(self)
        snapshot.spark = spark
        return snapshot

    def has_applied(self, write_id: WriteId | None) -> bool:
        """Return whether a write has already been committed."""
        return write_id is not None and write_id.token() in self._published

    def parts(self, table: Table, day_filter: DayFilter = every_day) -> list[str]:
        """List a table's visible leaf partition directories for the selected days."""
        return [
            partition
            for partition in self._leaves(table, "*")
            if self._counts(partition, day_filter)
        ]

    def read(
        self,
        table: Table,
        schema: StructType | str | None = None,
        day_filter: DayFilter = every_day,
    ) -> DataFrame:
        """Read the selected days, pruning other partitions before listing files. See ``read_parts``."""
        paths = []
        lists_siblings = len(table.within) < len(table.partition_by)
        for parent, partitions in groupby(
            self._leaves(table, "*"), lambda partition: partition.rpartition("/")[0]
        ):
            is_selected = {
                partition: self._counts(partition, day_filter)
                for partition in partitions
            }
            # Spark launches a listing job for more than a few paths, so use the parent directory where possible.
            can_read_parent = (
                lists_siblings
                and all(is_selected.values())
                and len(is_selected) <= _FEW_PATHS
            )
            paths += (
                [parent] if can_read_parent else filter(is_selected.get, is_selected)
            )
        return self.read_parts(paths, schema)

    def read_parts(
        self, partitions: Sequence[str], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given partitions. ``schema`` may include partition columns; if omitted, file schemas are merged."""
        paths = [f"{self._folder.path}/{partition}" for partition in partitions]
        if schema is None:
            return self.spark.read.options(
                mergeSchema=True, recursiveFileLookup=True
            ).parquet(*paths)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not partitions:
            return create_local_dataframe(self.spark, [], schema)
        base_path = f"{self._folder.path}/{partitions[0].partition('/')[0]}"
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .to(schema.toNullable())
        )

    def stage(
        self, table: Table, df: DataFrame, arranged: bool = False, has_day: bool = False
    ) -> StagedChange:
        """Write rows that become visible on the next commit. The ``day`` partition is derived from ``time_ns``.

        With ``has_day``, the existing ``day`` column is used, so Spark can detect rows that are already sorted.
        """
        if "*" in table.within:
            raise ValueError("a write has to name one database")
        partition_cols = sort_cols = list(table.partition_by[len(table.within) :])
        if "day" in partition_cols:
            df = df if has_day else df.withColumn("day", utc_day("time_ns"))
            sort_cols = [*partition_cols, "time_ns"]
        df = df if arranged else _repartition_for_write(df, partition_cols)
        sorted_df = df.sortWithinPartitions(*sort_cols) if sort_cols else df
        sorted_df.write.partitionBy(*partition_cols).parquet(
            f"{self._folder.path}/{table.folder(self._write)}", "append"
        )
        return StagedChange()

    def staged_parts(self, table: Table) -> list[str]:
        """List the leaf partition directories that the next commit will add to a table."""
        return self._leaves(table, self._write)

    def replacing(
        self, table: Table, day_filter: DayFilter = every_day
    ) -> StagedChange:
        """Return a change that supersedes the selected days. The commit fails if they were modified concurrently."""
        partitions = self.parts(table, day_filter)
        return StagedChange(
            partitions, lambda: self.parts(table, day_filter) == partitions
        )

    def superseding(self, partitions: Sequence[str]) -> StagedChange:
        """Return a change that supersedes only the given partitions, preserving concurrent appends."""
        return StagedChange(partitions, lambda: all(map(self._counts, partitions)))

    def commit(
        self, changes: Iterable[StagedChange], write_id: WriteId | None = None
    ) -> None:
        """Atomically commit all staged data by writing a single marker."""
        changes = list(changes)
        conflict_checks = [change.still_fits for change in changes if change.still_fits]
        superseded = [
            partition for change in changes for partition in change.supersedes
        ]
        marker_ids = [self._write, write_id.token()] if write_id else [self._write]
        with _COMMIT_LOCK:
            if conflict_checks:
                self._list_markers()
            if not all(is_valid() for is_valid in conflict_checks):
                raise WriteConflictError(
                    f"{self.path} changed while this write was under way"
                )
            self._markers.publish_text(
                ".".join(marker_ids) + _REWRITE * bool(superseded),
                "\n".join(superseded),
            )
        self._published, self._superseded = self._published | {
            *marker_ids
        }, self._superseded | {*superseded}
        self._write = uuid.uuid4().hex

    def unused_paths(self) -> list[str]:
        """List data directories that are superseded, orphaned or still being written."""
        unused = [
            write_dir
            for write_dir in self._folder.names("*/write=*")
            if not self._counts(write_dir)
        ]
        for depth in {partition.count("/") - 1 for partition in self._superseded} - {0}:
            unused += self._superseded.intersection(
                self._folder.names("*/write=*" + "/*=*" * depth)
            )
        return sorted(f"{self._folder.path}/{name}" for name in unused)

    def _leaves(self, table: Table, write_pattern: str) -> list[str]:
        return self._folder.names(
            table.folder(write_pattern, ["*"] * len(table.partition_by))
        )

    def _counts(self, partition: str, day_filter: DayFilter = every_day) -> bool:
        write_uuid = partition.split("/")[1].removeprefix("write=")
        return (
            write_uuid in self._published
            and partition not in self._superseded
            and day_filter(partition.rpartition("=")[2])
        )

    def _list_markers(self) -> None:
        markers = self._markers.names("[0-9a-f]*")
        rewrites = [marker for marker in markers if marker.endswith(_REWRITE)]
        _SUPERSEDED_BY.update(
            {
                m: self._markers.read_text(m).split("\n")
                for m in rewrites
                if m not in _SUPERSEDED_BY
            }
        )
        self._published = {
            marker_id
            for marker in markers
            for marker_id in marker.removesuffix(_REWRITE).split(".")
        }
        self._superseded = {
            partition for marker in rewrites for partition in _SUPERSEDED_BY[marker]
        }


def small_write_task_count(df: DataFrame) -> int | None:
    """Return a write's task count if it is low enough for each task to write a file per partition, else None."""
    num_tasks = tasks_for_small_input(df, _WRITE_TASK_BYTES)
    return num_tasks if num_tasks and num_tasks <= _FEW_TASKS else None


def _repartition_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition rows to avoid both skewed tasks and many small files per partition.

    AQE handles this for a rebalanced write, but only splits partitions that are large in bytes.
    Writes that need just a few tasks therefore use round-robin partitioning.
    """
    num_tasks = small_write_task_count(df) if partition_cols else None
    return (
        df.hint("rebalance", *partition_cols)
        if num_tasks in (None, 1)
        else df.repartition(num_tasks)
    )
