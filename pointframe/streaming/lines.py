"""Streaming export to line protocol files and streaming ingestion into a database."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from pointframe.functions.values import has_text
from pointframe.operators.encode import encode_lines
from pointframe.plans.execution import repartition_if_small
from pointframe.sources.line_files import FileStep, split_bodies
from pointframe.sources.store import WriteId
from pointframe.sources.writer import (
    register_column_types,
    parse_for_write,
    write_validated,
    write_table,
)
from pointframe.streaming.batches import await_all, for_each_batch, stream_writer

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_line_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    describe: FileStep | None = None,
) -> DataFrame:
    """Stream lines from files as they arrive in a directory; see ``read_lines``.

    Files whose names start with a dot or an underscore are treated as in-progress uploads and
    are picked up once renamed.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(path).select(col("path").alias("file"), "content")
    return split_bodies(describe(files) if describe else files, "content")


def stream_lines(
    lines: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append the non-empty values of ``line`` to a directory of UTF-8 files."""
    records = lines.filter(has_text("line")).select("line")
    return stream_writer(records, checkpoint, interval).format("text").start(path)


def stream_export(
    points: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Encode incoming points as canonical lines and append them to a directory."""
    return stream_lines(encode_lines(points), path, checkpoint, interval)


def stream_table(
    stream: DataFrame,
    to_table: Callable[[DataFrame], DataFrame],
    database: str,
    measurement: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to one measurement, converting each micro-batch with ``to_table``."""

    def write_batch(batch: DataFrame, write_id: WriteId) -> None:
        write_table(to_table(batch), database, measurement, write_id=write_id)

    return for_each_batch(stream, write_batch, checkpoint, interval)


def stream_ingest(
    lines: DataFrame,
    database: str,
    checkpoint: str,
    precision: str | Column = "ns",
    now: Column | None = None,
    order: Sequence[str] | None = None,
    measurement: str | None = None,
    add_columns: bool = True,
    interval: str | None = None,
    undivided: DataFrame | None = None,
) -> StreamingQuery:
    """Ingest a stream of lines regardless of lateness, storing invalid lines as rejects.

    New tables and columns are added unless ``add_columns`` is false, and their types persist
    across restarts. If ``measurement`` is set, well-formed lines for other measurements are ignored.
    Missing timestamps are set to ``now``, which defaults to the micro-batch's processing time.

    A column's first occurrence determines its type, and a rate-limited source splits a backlog by
    file modification time. Pass the same source without a rate limit as ``undivided`` to infer
    types over the whole backlog before any of it is written.
    """

    def parse_batch(batch: DataFrame) -> DataFrame:
        points = parse_for_write(repartition_if_small(batch), precision, now)
        measurement_filter = isnull("measurement") | (col("measurement") == measurement)
        return points if measurement is None else points.filter(measurement_filter)

    def register_backlog_types(backlog: DataFrame, _: WriteId) -> None:
        register_column_types(parse_batch(backlog), database, order)

    def write_batch(batch: DataFrame, write_id: WriteId) -> None:
        write_validated(
            parse_batch(batch),
            database,
            order=order,
            write_id=write_id,
            add_columns=add_columns,
        )

    if undivided is not None and add_columns:
        await_all(
            for_each_batch(
                undivided, register_backlog_types, f"{checkpoint}/types", None
            )
        )
    return for_each_batch(lines, write_batch, checkpoint, interval)
