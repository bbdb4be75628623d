"""Aggregations over half-open time buckets aligned to the Unix epoch.

All operators use partial (map-side) aggregation before the shuffle, so a skewed bucket or series
costs no more than any other. ``rollup_fields`` skips that step where it would not reduce the row count.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    isnotnull,
    lead,
    left,
    length,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from pointframe.functions.points import field_value, sorted_entries
from pointframe.functions.time import (
    Duration,
    Instant,
    bucket_start,
    duration_ns,
    instant_ns,
)
from pointframe.functions.values import finite, is_finite, quoted
from pointframe.model import NUMERIC_KINDS
from pointframe.operators.query import latest, sort_by_time
from pointframe.plans.crowding import estimate_skew
from pointframe.plans.execution import shuffle_partitions

_SERIES_KEY = ("measurement", "series")
# Target number of fields per task. Their rollups take tens of megabytes of task memory.
_TASK_FIELDS = 1 << 16


def bucket_aggregate(
    table: DataFrame,
    interval: Duration,
    aggs: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by ``group_cols`` and time bucket, omitting empty buckets. ``time_ns`` is the bucket start."""
    start = bucket_start("time_ns", interval).alias("time_ns")
    grouped = table.filter(isnotnull("time_ns")).groupBy(
        *map(quoted, group_cols), start
    )
    return grouped.agg(*(aggregate.alias(name) for name, aggregate in aggs.items()))


def mean_by_time(
    table: DataFrame,
    measurement: str,
    field: str,
    interval: Duration,
    limit: int | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Return a field's ``mean_value`` per bucket, latest first, omitting buckets with no finite values.

    If ``numbered``, record the order in ``row_no`` instead.
    """
    value = col(quoted(field))
    means_df = bucket_aggregate(
        table.filter(is_finite(value)), interval, {"mean_value": avg(value)}
    )
    result_df = means_df.select(
        lit(measurement).alias("measurement"), "time_ns", "mean_value"
    )
    return sort_by_time(
        result_df if limit is None else latest(result_df, limit),
        descending=True,
        numbered=numbered,
    )


def summarize(
    table: DataFrame,
    interval: Duration,
    fields: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows`` and each field's ``count_``, ``sum_``, ``min_`` and ``max_`` per bucket.

    Non-finite values are ignored. Unlike means, these summaries can be merged exactly, either into
    coarser buckets or with summaries of late-arriving rows.
    """
    aggs = {"n_rows": count("*")}
    for field in fields:
        for statistic in ("count", "sum", "min", "max"):
            aggs[f"{statistic}_{field}"] = call_function(
                statistic, finite(quoted(field))
            )
    return bucket_aggregate(table, interval, aggs, group_cols)


def merge_summaries(
    summaries: DataFrame,
    interval: Duration,
    fields: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge ``summarize`` output into buckets of the same interval or a multiple of it."""
    aggs = {"n_rows": F.sum("n_rows")}
    for field in fields:
        for statistic, merge_func in {
            "count": F.sum,
            "sum": F.sum,
            "min": F.min,
            "max": F.max,
        }.items():
            aggs[f"{statistic}_{field}"] = merge_func(quoted(f"{statistic}_{field}"))
    return bucket_aggregate(summaries, interval, aggs, group_cols)


def summary_mean(field: str) -> Column:
    """Compute a field's mean from ``summarize`` output, or null if it has no values."""
    return try_divide(quoted(f"sum_{field}"), quoted(f"count_{field}"))


def bucket_selectors(
    table: DataFrame,
    field: str,
    interval: Duration,
    group_cols: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Return each bucket's open, high, low and close (OHLC), and when the low and high first occur."""
    value = col(quoted(field))
    time = col("time_ns")
    sort_key = struct(time, *ties)
    aggs = {
        "opening_value": min_by(value, sort_key),
        "closing_value": max_by(value, sort_key),
        "low_value": F.min(value),
        "high_value": F.max(value),
        "low_time_ns": min_by(time, struct(value, time)),
        "high_time_ns": min_by(time, struct(-value, time)),
    }
    return bucket_aggregate(table.filter(is_finite(value)), interval, aggs, group_cols)


def fill_buckets(
    table: DataFrame,
    field: str,
    interval: Duration,
    since: Instant,
    until: Instant,
    group_cols: Sequence[str],
) -> DataFrame:
    """Resample a field to bucket means over ``[since, until)``, with two gap-filled columns.

    ``previous_fill`` forward-fills the mean and ``linear_fill`` interpolates linearly. The window
    runs over each group's buckets rather than its raw rows, so the time grid bounds its size.
    """
    interval_ns = duration_ns(interval)
    since_ns = instant_ns(since)
    until_ns = instant_ns(until)
    value = col(quoted(field))
    start = col("time_ns")
    in_range_df = table.filter(
        is_finite(value) & (start >= since_ns) & (start < until_ns)
    )
    buckets_df = bucket_aggregate(
        in_range_df, interval_ns, {"n": count("*"), "mean": avg(value)}, group_cols
    )

    # Each non-empty bucket generates rows for the gap after it; the first also covers the leading gap.
    time_window = Window.partitionBy(*map(quoted, group_cols)).orderBy(start)
    with_next_df = buckets_df.withColumns(
        {
            "is_first": row_number().over(time_window) == 1,
            "next_start": lead(start).over(time_window),
            "next_mean": lead("mean").over(time_window),
        }
    )
    grid_times = sequence(
        when(col("is_first"), since_ns - since_ns % interval_ns).otherwise(start),
        coalesce("next_start", lit(until_ns)) - 1,
        lit(interval_ns),
    )
    grid_time, mean = col("slot"), col("mean")
    slope = (col("next_mean") - mean) / (col("next_start") - start)
    interpolated = when(grid_time == start, mean).when(
        grid_time > start, mean + slope * (grid_time - start)
    )
    return with_next_df.withColumn("slot", explode(grid_times)).select(
        *map(quoted, group_cols),
        grid_time.alias("time_ns"),
        when(grid_time == start, col("n")).otherwise(0).alias("n_values"),
        when(grid_time == start, mean).alias("mean_value"),
        when(grid_time >= start, mean).alias("previous_fill"),
        interpolated.alias("linear_fill"),
    )


def rollup_fields(points: DataFrame, interval: Duration) -> DataFrame:
    """Compute the count, mean and maximum of every numeric field per series and bucket, for any schema.

    ``series`` holds the tag entries, sorted by key. The output is partitioned by series and bucket,
    so ``rollup_to_points`` needs no additional shuffle. The input is scanned more than once.
    """
    keyed_df = points.select(
        "measurement", sorted_entries("tags").alias("series"), "time_ns", "fields"
    )
    start = bucket_start("time_ns", interval)
    group_cols = [*_SERIES_KEY, "field_key"]
    timestamped_df = keyed_df.filter(isnotnull("time_ns"))
    is_skewed, n_fields = estimate_skew(
        timestamped_df, [*_SERIES_KEY, start], size("fields")
    )

    field = col("field")
    value = coalesce(field["f"], field["i"].cast("double"))
    exploded_df = timestamped_df.select(
        "*", explode("fields").alias("field_key", "field")
    )
    aggs = {"n_values": count("*"), "avg_value": avg(value), "max_value": F.max(value)}
    numeric_df = exploded_df.filter(field["kind"].isin(*NUMERIC_KINDS))
    preaggregated_df = bucket_aggregate(
        numeric_df.filter(is_skewed), interval, aggs, group_cols
    )
    unaggregated_df = numeric_df.filter(~is_skewed).select(
        *group_cols,
        start.alias("time_ns"),
        lit(1).alias("n_values"),
        value.alias("avg_value"),
        value.alias("max_value"),
    )
    n_partitions = _rollup_partition_count(points.sparkSession, n_fields)
    repartitioned_df = preaggregated_df.unionByName(unaggregated_df).repartition(
        n_partitions, *_SERIES_KEY, "time_ns"
    )
    # Each group has either one pre-aggregated row or only raw values, so an unweighted mean is correct.
    return repartitioned_df.groupBy(*group_cols, "time_ns").agg(
        F.sum("n_values").alias("n_values"),
        avg("avg_value").alias("avg_value"),
        F.max("max_value").alias("max_value"),
    )


def _rollup_partition_count(spark: SparkSession, n_fields: int) -> int:
    """Return up to 4x the session's shuffle partition count, as each task holds four aggregation steps at once.

    The count is rounded up to a multiple of the core count, so reads of the output files are balanced.
    """
    n_cores = spark.sparkContext.defaultParallelism
    target_partitions = min(n_fields // _TASK_FIELDS + 1, 4 * shuffle_partitions(spark))
    return n_cores * math.ceil(target_partitions / n_cores)


def rollup_to_points(rollup: DataFrame, suffix: str) -> DataFrame:
    """Convert ``rollup_fields`` output to points with the fields ``count(x)``, ``avg(x)`` and ``max(x)``."""

    def build_entries(row: Column) -> Column:
        def build_entry(statistic: str, kind: str, column: str) -> Column:
            key = concat(lit(f"{statistic}("), row["field_key"], lit(")"))
            return struct(
                key.alias("key"), field_value(kind, row[column]).alias("value")
            )

        return array(
            build_entry("count", "integer", "n_values"),
            build_entry("avg", "float", "avg_value"),
            build_entry("max", "float", "max_value"),
        )

    # The list is bounded: each group has one row per field, regardless of the number of input points.
    field_stats = collect_list(
        struct("field_key", "n_values", "avg_value", "max_value")
    )
    # Sort by key so points with the same fields share a schema, which is type-checked only once on write.
    fields = map_from_entries(
        flatten(transform(sort_array(field_stats), build_entries))
    ).alias("fields")
    point_key = [*_SERIES_KEY, "time_ns"]
    # A leading hash key lets the sort-based aggregation distinguish points without comparing arrays.
    grouped = rollup.groupBy(xxhash64(*point_key), *point_key)
    return grouped.agg(fields).select(
        concat("measurement", lit(suffix)).alias("measurement"),
        map_from_entries("series").alias("tags"),
        "fields",
        "time_ns",
    )


def points_to_rollup(
    points: DataFrame, suffix: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Invert ``rollup_to_points``, copying each point's ``keep`` columns to all of its output rows."""

    def get_statistic(name: str, slot: str) -> Column:
        return try_element_at("fields", concat(lit(f"{name}("), "field_key", lit(")")))[
            slot
        ]

    count_keys = F.filter(map_keys("fields"), lambda key: key.startswith("count("))
    field_keys = transform(
        count_keys,
        lambda key: substring(key, len("count(") + 1, length(key) - len("count()")),
    )
    measurement = left("measurement", length("measurement") - len(suffix))
    keyed_df = points.withColumns(
        {"measurement": measurement, "series": sorted_entries("tags")}
    )
    return keyed_df.withColumn("field_key", explode(field_keys)).select(
        *map(quoted, keep),
        "measurement",
        "series",
        "field_key",
        "time_ns",
        get_statistic("count", "i").alias("n_values"),
        get_statistic("avg", "f").alias("avg_value"),
        get_statistic("max", "f").alias("max_value"),
    )
