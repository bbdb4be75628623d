"""Operators to profile a store's load: series cardinality, tag cardinality and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_concat,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from pointframe.functions.points import sorted_entries
from pointframe.plans.joins import frequent_values
from pointframe.plans.ordering import (
    RunningAggregate,
    quantile_cuts,
    with_exclusive_running_aggregates,
    slice_by_value,
)

# A HyperLogLog sketch with 2^14 registers takes 8 KB and has a standard error below 1%.
_SKETCH_BITS = 14


def series_growth(points: DataFrame, day: Column) -> DataFrame:
    """Return exact counts of points and active, new and total series per measurement and ``write_day``.

    Points are pre-aggregated to one row per series and day, so both windows see one row per day.
    """
    series = sorted_entries("tags").alias("series")
    active_series_df = points.groupBy(
        "measurement", series, day.alias("write_day")
    ).count()
    first_day = F.min("write_day").over(Window.partitionBy("measurement", "series"))
    daily_df = (
        active_series_df.withColumn("is_new", col("write_day") == first_day)
        .groupBy("measurement", "write_day")
        .agg(
            F.sum("count").alias("n_points"),
            F.count("*").alias("active_series"),
            count_if("is_new").alias("new_series"),
        )
    )
    cumulative_window = Window.partitionBy("measurement").orderBy("write_day")
    return daily_df.withColumn(
        "total_series", F.sum("new_series").over(cumulative_window)
    )


def estimate_series(points: DataFrame, day: Column) -> DataFrame:
    """Estimate series cardinality per measurement and ``period`` (each day, or ``all`` for the whole input).

    Each task shuffles one sketch per measurement and day. The overall estimate merges the daily sketches.
    """
    sketch = hll_sketch_agg(xxhash64(sorted_entries("tags")), _SKETCH_BITS)
    daily_df = points.groupBy("measurement", day.cast("string").alias("day")).agg(
        F.count("*").alias("n_points"), sketch.alias("sketch")
    )
    return (
        daily_df.withColumn("period", explode(array("day", lit("all"))))
        .groupBy("measurement", "period")
        .agg(
            F.sum("n_points").alias("n_points"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_series"),
        )
    )


def tag_cardinality(points: DataFrame) -> DataFrame:
    """Return the point count, distinct count, most frequent value and coverage per measurement and tag."""
    # Add a sentinel tag to count all points. Its empty key cannot occur in cleaned points.
    tags = map_concat("tags", create_map(lit(""), lit("")))
    exploded_df = points.select(
        "measurement", explode(tags).alias("tag_key", "tag_value")
    )
    tag_stats_df = (
        exploded_df.groupBy("measurement", "tag_key", "tag_value")
        .count()
        .groupBy("measurement", "tag_key")
        .agg(
            F.sum("count").alias("n_points"),
            F.count("*").alias("n_values"),
            min_by("tag_value", struct(-col("count"), "tag_value")).alias("top_value"),
            F.max("count").alias("top_points"),
        )
    )
    total_points = F.max("n_points").over(Window.partitionBy("measurement"))
    return tag_stats_df.withColumn("coverage", col("n_points") / total_points).filter(
        col("tag_key") != ""
    )


def heavy_hitters(df: DataFrame, key: str, min_support: float) -> DataFrame:
    """Return the keys in at least a ``min_support`` fraction of rows, with ``n_rows`` and ``total_rows``.

    A fixed-size sketch finds at most ``2 / min_support`` candidates and a second pass counts only
    those, so memory use and shuffle size do not grow with key cardinality.
    """
    total_rows = df.count()
    candidates_df = broadcast(frequent_values(df, key, min_support / 2))
    counts_df = (
        df.join(candidates_df, key, "semi")
        .groupBy(key)
        .agg(F.count("*").alias("n_rows"))
    )
    heavy_hitters_df = counts_df.filter(col("n_rows") / total_rows >= min_support)
    return heavy_hitters_df.withColumn("total_rows", lit(total_rows).cast("bigint"))


def lower_median(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    boundaries: Sequence[float] | None = None,
) -> DataFrame:
    """Return each group's exact ``median``: the smallest value with at least half the values at or below it.

    Values are counted and then ranked within value ranges, so no task has to hold an entire group.
    """
    counts_df = df.groupBy(*group_cols, column).count()
    sliced_df = slice_by_value(
        counts_df,
        column,
        quantile_cuts(df, column) if boundaries is None else boundaries,
    )
    count = col("count")
    running_totals = {
        "below": RunningAggregate(F.sum, count),
        "above": RunningAggregate(F.sum, count, backward=True),
    }
    ranked_df = with_exclusive_running_aggregates(
        sliced_df, group_cols, column, running_totals
    )
    upper_half_df = ranked_df.filter(zeroifnull("below") + count >= zeroifnull("above"))
    return upper_half_df.groupBy(*group_cols).agg(F.min(column).alias("median"))
