"""Order-dependent operations that avoid processing a whole group in one task.

A window partitioned by a key processes all rows for that key in one task. Here each group is split
into consecutive ranges called *slices*. Each slice is scanned independently, seeded with a carry-in
row that aggregates the preceding slices. This reads the input twice, so it must be deterministic.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pointframe.functions.values import ColumnOrName, any_of, flooring_div, quoted
from pointframe.plans.execution import (
    estimated_bytes,
    shuffle_partitions,
    tasks_for_small_input,
)
from pointframe.plans.scratch import materialize

SLICE_COLUMN = "_slice"
POSITIONS_PER_SLICE = 1 << 14

_SALT_COLUMN = "_salt"
_SLICES_PER_TASK, _MAX_SLICES = 4, 20_000
_SAMPLES_PER_SLICE = 100
_UNSAMPLED_BYTES = 16 << 20


class RunningAggregate(NamedTuple):
    """A running aggregate. ``combine`` must also merge partial results, as sum, min and max do."""

    combine: Callable[[ColumnOrName], Column]
    value: Column
    backward: bool = False


RunningAggregates = Mapping[str, RunningAggregate]


def quantile_cuts(df: DataFrame, column: str) -> list[float]:
    """Return approximate quantiles that split a numeric column into similarly sized slices, a few per task.

    The boundaries affect only how work is distributed, never the result, so large inputs are sampled.
    """
    spark = df.sparkSession
    values_df = df.select(column)
    num_slices = min(_SLICES_PER_TASK * shuffle_partitions(spark), _MAX_SLICES)
    if estimated_bytes(values_df) > _UNSAMPLED_BYTES:
        values_df = values_df.sample(
            min(1.0, _SAMPLES_PER_SLICE * num_slices / max(values_df.count(), 1)),
            seed=1,
        )
    else:
        num_slices = min(
            num_slices, _SLICES_PER_TASK * spark.sparkContext.defaultParallelism
        )
    return values_df.approxQuantile(
        column, [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )


def slice_by_value(
    df: DataFrame, column: str, boundaries: Iterable[float]
) -> DataFrame:
    """Assign slices by bucketing the ordering column at ``boundaries``. The column must not contain nulls."""
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    sliced_df = Bucketizer(
        splits=splits, inputCol=column, outputCol=SLICE_COLUMN
    ).transform(df)
    return sliced_df.withColumn(SLICE_COLUMN, col(SLICE_COLUMN).cast("int"))


def slice_by_position(df: DataFrame, column: str) -> DataFrame:
    """Assign slices of bounded size using a column that is unique within each group, such as a line number."""
    return df.withColumn(SLICE_COLUMN, flooring_div(column, POSITIONS_PER_SLICE))


def with_exclusive_running_aggregates(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    aggs: RunningAggregates,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, or the following rows if ``backward``.

    ``order_col`` must be unique within a group, and the first row of each group gets null. The input
    must come from ``slice_by_value`` or ``slice_by_position``.
    """
    df = sliced_df.withColumns({name: agg.value for name, agg in aggs.items()})
    carry_df = _aggregate_totals(df, [*group_cols, SLICE_COLUMN], aggs).withColumns(
        _window_aggregates(group_cols, SLICE_COLUMN, aggs)
    )
    return _scan_with_carry(
        carry_df,
        df,
        order_col,
        _window_aggregates([*group_cols, SLICE_COLUMN], order_col, aggs),
    ).drop(SLICE_COLUMN)


def with_inclusive_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    aggs: RunningAggregates,
    boundaries: Sequence[float],
    wanted: Column,
) -> DataFrame:
    """Like ``with_exclusive_running_aggregates``, but include the current row and its ties on ``order_col``.

    All rows are aggregated, but only those matching ``wanted`` are returned. A repeated boundary
    indicates a skewed value. That value gets its own slice, whose summary is already the result
    for all of its rows, so they can be salted across any number of tasks.
    """
    repeated_bounds = (
        bound for bound, count in Counter(boundaries).items() if count > 1
    )
    # Include adjacent floats, since a boundary derived from another may be off by one ULP.
    skewed_values = sorted(
        {
            math.nextafter(bound, toward)
            for bound in repeated_bounds
            for toward in (-math.inf, bound, math.inf)
        }
    )
    is_skewed = col(order_col).cast("double").isin(skewed_values)
    hashable_cols = (
        quoted(name) for name, data_type in df.dtypes if "map<" not in data_type
    )
    salt = pmod(
        xxhash64(*hashable_cols),
        lit(_SLICES_PER_TASK * shuffle_partitions(df.sparkSession)),
    )
    sliced_df = slice_by_value(
        df,
        order_col,
        [*boundaries, *(math.nextafter(bound, math.inf) for bound in skewed_values)],
    )
    if skewed_values:
        # Distinct large integers can round to the same double, so add the exact value to the slice key.
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN, struct(SLICE_COLUMN, when(is_skewed, col(order_col)))
        )
    salted_df = sliced_df.withColumns(
        {
            _SALT_COLUMN: when(is_skewed, salt),
            **{name: agg.value for name, agg in aggs.items()},
        }
    )

    partition_cols = [*group_cols, SLICE_COLUMN, _SALT_COLUMN]
    is_salted = isnotnull(_SALT_COLUMN)
    exclusive = _window_aggregates(group_cols, SLICE_COLUMN, aggs)
    inclusive = _window_aggregates(group_cols, SLICE_COLUMN, aggs, with_equals=True)
    carry_df = _aggregate_totals(salted_df, partition_cols, aggs).withColumns(
        {
            name: when(is_salted, inclusive[name]).otherwise(exclusive[name])
            for name in aggs
        }
    )
    unsalted_values = {name: when(~is_salted, col(name)) for name in aggs}
    scan_df = salted_df.filter(wanted | ~is_salted).withColumns(unsalted_values)
    window_exprs = _window_aggregates(partition_cols, order_col, aggs, with_equals=True)
    return (
        _scan_with_carry(carry_df, scan_df, order_col, window_exprs)
        .filter(wanted)
        .drop(SLICE_COLUMN, _SALT_COLUMN)
    )


def _aggregate_totals(
    df: DataFrame, group_cols: Sequence[str], aggs: RunningAggregates
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(agg.combine(name).alias(name) for name, agg in aggs.items())
    )


def _window_aggregates(
    partition_cols: Sequence[str],
    order_col: str,
    aggs: RunningAggregates,
    with_equals: bool = False,
) -> dict[str, Column]:
    def build_window(backward: bool) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(
            (desc_nulls_first if backward else asc_nulls_first)(order_col)
        )
        if with_equals:
            return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    return {
        name: agg.combine(name).over(build_window(agg.backward))
        for name, agg in aggs.items()
    }


def _scan_with_carry(
    carry_df: DataFrame, df: DataFrame, order_col: str, window_exprs: dict[str, Column]
) -> DataFrame:
    """Seed the windows with carry-in rows, whose null ``order_col`` sorts first in both directions and marks them for removal."""
    combined_df = df.unionByName(
        carry_df.filter(any_of(map(isnotnull, window_exprs))), allowMissingColumns=True
    )
    return combined_df.withColumns(window_exprs).filter(isnotnull(order_col))


def number_rows(
    df: DataFrame, order_cols: Sequence[ColumnOrName], output_col: str = "row_no"
) -> DataFrame:
    """Add a global 1-based row number in the given order, using a parallel sort."""
    spark = df.sparkSession
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if tasks_for_small_input(df)
        else shuffle_partitions(spark)
    )
    # Use the source partition as the last range key so that heavily tied rows can span several partitions.
    partitioned_df = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        num_partitions, *order_cols, "_source"
    )
    return number_sorted_rows(
        partitioned_df.sortWithinPartitions(*order_cols).drop("_source"), output_col
    )


def number_sorted_rows(df: DataFrame, output_col: str = "row_no") -> DataFrame:
    """Add a global 1-based row number in the existing row order, such as that of a query's ``ORDER BY``.

    Rows are numbered within each partition, then offset by the row count of the preceding
    partitions. The sorted rows are materialized first, because Spark picks range boundaries by
    sampling and a second evaluation could pick different ones.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.withColumns(position_cols), "sorted")
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    first_row_numbers = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    for (partition_id, first_id, _), first_row_number in zip(
        partition_stats, first_row_numbers
    ):
        offsets[partition_id] = first_row_number - first_id
    offset_expr = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return sorted_df.withColumn(output_col, col("_id") + offset_expr).drop(
        "_range", "_id"
    )
