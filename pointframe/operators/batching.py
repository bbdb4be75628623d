"""Batch lines into request bodies."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from pointframe.functions.time import LONG_UNIT_NAMES, normalize_unit_column
from pointframe.functions.values import has_text, lookup_values, truncating_div
from pointframe.plans.ordering import (
    RunningAggregate,
    with_exclusive_running_aggregates,
    slice_by_position,
)


def number_lines(lines: DataFrame, by: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Return the non-empty lines with their 1-based ``position`` and byte ``offset`` within the batch.

    Lines are numbered per slice, so a large batch is distributed across many tasks.
    """
    sliced = slice_by_position(lines.filter(has_text("line")), "line_number")
    running_totals = {
        "position": RunningAggregate(F.sum, lit(1).cast("bigint")),
        "offset": RunningAggregate(F.sum, octet_length("line").cast("bigint") + 1),
    }
    with_totals = with_exclusive_running_aggregates(
        sliced, by, "line_number", running_totals
    )
    return with_totals.withColumns(
        {"position": zeroifnull("position") + 1, "offset": zeroifnull("offset")}
    )


def assign_chunks(
    lines: DataFrame,
    max_lines: int | None = None,
    by: Sequence[str] = ("batch_id",),
    max_bytes: int | None = None,
) -> DataFrame:
    """Return the non-empty lines with a ``chunk_no`` that starts at 1 in each batch.

    A new chunk begins after every ``max_lines`` lines and every ``max_bytes`` bytes of the batch.
    """
    chunk_no = lit(1)
    for offset, limit in ((col("position") - 1, max_lines), (col("offset"), max_bytes)):
        if limit is not None:
            if limit < 1:
                raise ValueError("a body must be allowed at least one line")
            chunk_no += truncating_div(offset, limit)
    return (
        number_lines(lines, by)
        .withColumn("chunk_no", chunk_no)
        .drop("position", "offset")
    )


def batch_lines(
    lines: DataFrame,
    max_lines: int | None = None,
    by: Sequence[str] = ("batch_id",),
    max_bytes: int | None = None,
) -> DataFrame:
    """Return one row per batch with ``first_line_number``, ``n_lines`` and ``body``, using a single shuffle.

    The body contains the non-empty lines in order, newline-separated, with no trailing newline.
    Each body must fit in one task, so set a limit if batches can be very large. With a limit,
    the result has one row per ``chunk_no`` from ``assign_chunks``.
    """
    non_empty = lines.select(*by, "line_number", "line").filter(has_text("line"))
    group_keys = list(by)
    if max_lines is not None or max_bytes is not None:
        non_empty = assign_chunks(non_empty, max_lines, by, max_bytes)
        group_keys = [*by, "chunk_no"]
    return non_empty.groupBy(*group_keys).agg(*_body_aggregates())


def batch_with_units(lines: DataFrame) -> DataFrame:
    """Batch lines that each have a ``time_unit``, like ``batch_lines`` without limits.

    A request can specify only one unit, which is returned in its long form. If a batch has no
    single valid unit, ``unit_problem`` gives the reason: ``unknown_unit`` or ``mixed_units``.
    """
    unit = lookup_values(
        normalize_unit_column("time_unit"),
        {short: name for name, short in LONG_UNIT_NAMES.items()},
    )
    units = collect_set(unit)
    unit_problem = when(count(unit) < count("*"), "unknown_unit").when(
        size(units) > 1, "mixed_units"
    )
    batch_unit = when(unit_problem.isNull(), get(units, 0)).alias("time_unit")
    batches = lines.filter(has_text("line")).groupBy("batch_id")
    return batches.agg(
        *_body_aggregates(), batch_unit, unit_problem.alias("unit_problem")
    )


def _body_aggregates() -> list[Column]:
    sorted_lines = sort_array(collect_list(struct("line_number", "line")))
    return [
        F.min("line_number").alias("first_line_number"),
        count("*").alias("n_lines"),
        array_join(sorted_lines["line"], "\n").alias("body"),
    ]


def assign_chunk_numbers(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the non-empty lines with the ``chunk_no`` of the ``batch_lines`` request that contained them.

    Lines that are not in any of the ``requests`` get 0.
    """
    chunk = struct("chunk_no", "n_lines").alias("_chunk")
    chunk_starts = requests.select(
        "batch_id", col("first_line_number").alias("line_number"), chunk
    ).distinct()
    joined = number_lines(lines).join(chunk_starts, ["batch_id", "line_number"], "left")
    chunk_extent = struct(
        "_chunk.chunk_no", (col("position") + col("_chunk.n_lines")).alias("end")
    )
    new_chunk = when(isnotnull("_chunk"), chunk_extent)
    sliced = slice_by_position(joined, "line_number")
    latest_chunk = coalesce(new_chunk, "_earlier")
    return (
        with_exclusive_running_aggregates(
            sliced,
            ["batch_id"],
            "line_number",
            {"_earlier": RunningAggregate(F.max, new_chunk)},
        )
        .withColumn(
            "chunk_no",
            when(
                col("position") < latest_chunk["end"], latest_chunk["chunk_no"]
            ).otherwise(0),
        )
        .drop("position", "offset", "_chunk", "_earlier")
    )


def pack_lines(
    lines: DataFrame, max_lines: int, max_bytes: int = 256 << 20
) -> DataFrame:
    """Pack lines into bodies of at most ``max_lines`` lines, each with a new ``batch_id``.

    Use this when order does not matter. Each partition is packed independently, avoiding a shuffle.
    """
    if max_lines < 1:
        raise ValueError("a body must be allowed at least one line")

    def build_body(slices: list[pa.Array]) -> pa.RecordBatch:
        texts = pa.concat_arrays(slices)
        body = pc.binary_join(
            pa.ListArray.from_arrays([0, len(texts)], texts),
            pa.scalar("\n", texts.type),
        )
        return pa.record_batch({"n_lines": [len(texts)], "body": body})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, capacity, n_bytes = [], max_lines, 0
        for batch in batches:
            remaining = batch["line"]
            while len(remaining):
                line_slice = remaining[:capacity]
                remaining = remaining[capacity:]
                buffer.append(line_slice)
                capacity = capacity - len(line_slice)
                n_bytes = n_bytes + line_slice.nbytes
                if not capacity or n_bytes >= max_bytes:
                    yield build_body(buffer)
                    buffer, capacity, n_bytes = [], max_lines, 0
        if buffer:
            yield build_body(buffer)

    bodies = (
        lines.filter(has_text("line"))
        .select("line")
        .mapInArrow(pack_partition, "n_lines bigint, body string")
    )
    return bodies.select(monotonically_increasing_id().alias("batch_id"), "*")
