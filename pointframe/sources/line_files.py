"""Read and write line-delimited text files, plain or gzipped."""

import io
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    every,
    explode,
    lag,
    length,
    lit,
    posexplode,
    sequence,
    zeroifnull,
)

from pointframe.filesystem import HadoopFolder
from pointframe.functions.values import has_text, quoted
from pointframe.plans.execution import shuffle_partitions, repartition_if_small
from pointframe.plans.expand import expand_rows
from pointframe.plans.scratch import materialize
from pointframe.sources.files import FileListing
from pointframe.sources.line_scanner import (
    CORRUPT_FILE_ERRORS,
    Splitter,
    open_decompressed,
    is_gzipped,
    is_readable,
    line_blocks,
    lines_starting_within,
    open_file,
    plain_blocks,
)

_MIN_RANGE_BYTES = 8 << 20
_MAX_RANGE_BYTES = 64 << 20

_BLOCK_SCHEMA = "first_line_number bigint, lines array<binary>, readable boolean"
_RANGE_SCHEMA = (
    "entry bigint, exit bigint, n_lines bigint, gzipped boolean, readable boolean"
)
_UNREADABLE_BLOCK = ((0, [None], False), 0)

# A transformation that adds columns to a DataFrame with a ``file`` column.
FileStep = Callable[[DataFrame], DataFrame]


def write_lines(
    lines: DataFrame,
    path: str,
    gzip: bool = False,
    partition_by: Sequence[str] = (),
    append: bool = False,
) -> None:
    """Write the non-empty ``line`` values to a directory of UTF-8 files as is, without validation.

    The directory must be empty unless ``append`` is set, so a rerun cannot write duplicates.
    """
    if not append:
        HadoopFolder(lines.sparkSession, path).require_empty()
    records_df = lines.filter(has_text("line")).select(*partition_by, "line")
    writer = records_df.write.mode("append").partitionBy(*partition_by)
    writer.text(path, compression="gzip" if gzip else "none", lineSep="\n")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty, newline-delimited ``line`` in a directory, without line numbers.

    Uses Spark's built-in text reader, which is the fastest option when no string spans multiple
    lines. The reader strips a byte order mark at the start of a file.
    """
    return spark.read.text(path, lineSep="\n").toDF("line").filter(has_text("line"))


def count_row_occurrences(lines: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``, for order-independent file comparison."""
    return lines.groupBy(*lines.columns).agg(count("*").alias("copies"))


def split_bodies(
    bodies_df: DataFrame, column: str = "payload", multiline: bool = True
) -> DataFrame:
    """Explode a column of plain or gzipped bodies into ``line_number``, ``line`` and ``readable``.

    Line numbers start at 1 in each body. Empty lines are counted but produce no row. A body that
    is null, corrupt gzip or invalid UTF-8 produces a single row with line number 0 and ``readable``
    set to false. Strings may contain newlines unless ``multiline`` is disabled.
    """
    split = line_blocks if multiline else plain_blocks

    def read_blocks(row: dict) -> Iterator[tuple]:
        stream = io.BytesIO(row[column] or b"")
        if row[column] is None or not is_readable(stream):
            return iter([_UNREADABLE_BLOCK])
        return _number_blocks(split(open_decompressed(stream)), 1)

    binary_df = bodies_df.withColumn(column, col(column).cast("binary"))
    return _explode_line_blocks(
        repartition_if_small(
            expand_rows(binary_df, read_blocks, _BLOCK_SCHEMA, [column])
        )
    )


def read_lines(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    range_bytes: int | None = None,
    describe: FileStep | None = None,
) -> DataFrame:
    """Read the lines of every ``file`` under a path, in the format returned by ``split_bodies``.

    Gzip is detected from the content, not the file extension. Plain files larger than
    ``range_bytes`` (by default based on the input size per core) are read in parallel byte ranges.
    Gzip is not splittable, so one task streams each large gzipped file and its lines are then
    repartitioned. ``describe`` can add per-file columns before the split, which are propagated
    to every line of that file.
    """
    listing = FileListing(spark, path)
    describe = describe or (lambda df: df)
    if range_bytes is None:
        bytes_per_core = listing.n_bytes // spark.sparkContext.defaultParallelism
        range_bytes = min(max(bytes_per_core, _MIN_RANGE_BYTES), _MAX_RANGE_BYTES)
    lines_df = split_bodies(
        describe(listing.contents(range_bytes)), "content", multiline
    )
    if listing.largest <= range_bytes:
        return lines_df

    start_offsets = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges_df = listing.larger_than(range_bytes).select(
        "file", explode(start_offsets).alias("start")
    )
    n_ranges = max(ranges_df.count(), 1)
    split = line_blocks if multiline else plain_blocks
    aligned_df = _align_to_lines(
        ranges_df.withColumn("end", col("start") + range_bytes), n_ranges, split
    )
    return lines_df.unionByName(
        _read_ranges(describe(aligned_df), n_ranges, split).select(
            *map(quoted, lines_df.columns)
        )
    )


def _align_to_lines(ranges_df: DataFrame, n_ranges: int, split: Splitter) -> DataFrame:
    """Find the offsets of the first line in each byte range (``entry``) and the first line after it (``exit``).

    The initial scan assumes that the first newline in a range terminates a line. If that newline
    is inside a string, the range's entry will not match the previous range's exit. Only the
    mismatched ranges are rescanned, until all boundaries match.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    scanned_df = materialize(_scan_ranges(ranges_df, n_ranges, split), "ranges")
    while True:
        boundaries_df = scanned_df.withColumn(
            "expected", lag("exit", 1, 0).over(file_window)
        )
        is_aligned = col("entry") == col("expected")
        misaligned_df = boundaries_df.filter(~is_aligned).select(
            "file", "start", "end", col("expected").alias("entry")
        )
        if not (n_misaligned := misaligned_df.count()):
            return scanned_df
        corrected_df = (
            boundaries_df.filter(is_aligned)
            .drop("expected")
            .unionByName(_scan_ranges(misaligned_df, n_misaligned, split))
        )
        scanned_df = materialize(corrected_df, "ranges")


def _scan_ranges(ranges_df: DataFrame, n_ranges: int, split: Splitter) -> DataFrame:
    return expand_rows(
        ranges_df.repartition(n_ranges), partial(_scan_range, split), _RANGE_SCHEMA
    )


def _scan_range(split: Splitter, row: dict) -> Iterator[tuple]:
    with open_file(row["file"]) as stream:
        if is_gzipped(stream):
            if row["start"] == 0:
                yield (0, None, 0, True, is_readable(stream)), 0
            return
        entry_offset = row.get("entry") or 0
        if "entry" not in row and row["start"] > 0:
            entry_offset = stream.seek(row["start"] - 1) + len(stream.readline())
        position, n_lines, readable = stream.seek(entry_offset), 0, True
        for lines in lines_starting_within(split(stream), row["end"] - entry_offset):
            position += sum(map(len, lines)) + len(lines)
            n_lines += len(lines)
            try:
                b"\n".join(lines).decode()
            except CORRUPT_FILE_ERRORS:
                readable = False
        yield (
            entry_offset,
            min(position, stream.seek(0, io.SEEK_END)),
            n_lines,
            False,
            readable,
        ), 0


def _read_ranges(ranges_df: DataFrame, n_ranges: int, split: Splitter) -> DataFrame:
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = ranges_df.withColumns(
        {
            "first_line_number": zeroifnull(F.sum("n_lines").over(preceding_window))
            + 1,
            "readable": every("readable").over(Window.partitionBy("file")),
        }
    ).filter(col("readable") | (col("start") == 0))
    range_dfs = (
        numbered_df.filter(col("gzipped") == gzipped).repartition(n_ranges)
        for gzipped in (False, True)
    )
    plain_df, decompressed_df = (
        expand_rows(df, partial(_read_range, split), _BLOCK_SCHEMA) for df in range_dfs
    )
    return _explode_line_blocks(
        plain_df.unionByName(
            decompressed_df.repartition(shuffle_partitions(ranges_df.sparkSession))
        )
    )


def _read_range(split: Splitter, row: dict) -> Iterator[tuple]:
    if not row["readable"]:
        yield _UNREADABLE_BLOCK
        return
    with open_file(row["file"]) as stream:
        if row["gzipped"]:
            blocks = split(open_decompressed(stream))
        else:
            stream.seek(row["entry"])
            blocks = lines_starting_within(split(stream), row["end"] - row["entry"])
        yield from _number_blocks(blocks, row["first_line_number"])


def _number_blocks(
    blocks: Iterator[list[bytes]], first_line_number: int
) -> Iterator[tuple]:
    for lines in blocks:
        yield (first_line_number, lines, True), sum(map(len, lines)) + 8 * len(lines)
        first_line_number += len(lines)


def _explode_line_blocks(blocks_df: DataFrame) -> DataFrame:
    block_columns = ("first_line_number", "lines", "readable")
    passthrough_columns = [
        quoted(name) for name in blocks_df.columns if name not in block_columns
    ]
    return (
        blocks_df.select("*", posexplode("lines").alias("_at", "_text"))
        .filter(~col("readable") | (length("_text") > 0))
        .select(
            *passthrough_columns,
            (col("first_line_number") + col("_at")).alias("line_number"),
            col("_text").cast("string").alias("line"),
            "readable",
        )
    )
