"""Time series operators that relate each row to its neighbours in time.

A single series may hold a large share of all rows, so to avoid skew no operator windows over a whole
series. They partition time at ``cuts`` (by default, the input's quantiles) and scan the ranges in parallel.
Pass cuts computed from the raw table when the input is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    try_add,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from pointframe.functions.time import (
    HOUR,
    LATEST_NS,
    Duration,
    Instant,
    duration_ns,
    instant_ns,
)
from pointframe.functions.values import any_of, finite, flooring_div, is_finite, quoted
from pointframe.plans.ordering import (
    RunningAggregate,
    quantile_cuts,
    with_exclusive_running_aggregates,
    with_inclusive_running_aggregates,
    slice_by_value,
)

Cuts = Sequence[float] | None


def _with_previous(
    df: DataFrame, by: Sequence[str], value: Column, cuts: Sequence[float]
) -> DataFrame:
    """Add ``previous``, the preceding row's ``value``. Times must be unique and ``value`` must increase with them."""
    sliced_df = slice_by_value(df, "time_ns", cuts)
    return with_exclusive_running_aggregates(
        sliced_df, by, "time_ns", {"previous": RunningAggregate(F.max, value)}
    )


def rate_of_change(
    table: DataFrame, by: Sequence[str], field: str, version: str, per: Duration = HOUR
) -> DataFrame:
    """Compute a field's ``change`` since the previous row and its ``rate`` per unit of time.

    Finite values with the same timestamp are deduplicated by highest ``version``. The first row
    of each series has no previous value and is omitted.
    """
    valid_df = table.filter(is_finite(field) & isnotnull("time_ns"))
    deduplicated_df = valid_df.groupBy(*by, "time_ns").agg(
        max_by(field, version).alias("value")
    )
    lagged_df = _with_previous(
        deduplicated_df,
        by,
        struct("time_ns", "value"),
        quantile_cuts(valid_df, "time_ns"),
    )
    change = col("value") - col("previous.value")
    elapsed_ns = (col("time_ns").cast("decimal(20,0)") - col("previous.time_ns")).cast(
        "double"
    )
    return lagged_df.filter(isnotnull("previous")).select(
        *by,
        "time_ns",
        col("previous.time_ns").alias("previous_time_ns"),
        change.alias("change"),
        (change / (elapsed_ns / duration_ns(per))).alias("rate"),
    )


def find_gaps(
    table: DataFrame,
    by: Sequence[str],
    longer_than: Duration,
    now: Instant | None = None,
) -> DataFrame:
    """Return the gaps in each series before ``now``, from ``start_ns`` to ``end_ns``.

    A gap that extends to ``now`` is flagged as ``still_open``.
    """
    now_ns = instant_ns(now)
    past_df = table.filter(col("time_ns") < now_ns)
    # Add now to every series as a sentinel timestamp, so an open gap needs no special handling.
    times_df = past_df.select(
        *by, explode(array("time_ns", lit(now_ns))).alias("time_ns")
    ).distinct()
    lagged_df = _with_previous(
        times_df, by, col("time_ns"), quantile_cuts(past_df, "time_ns")
    )
    deadline_ns = try_add("previous", lit(duration_ns(longer_than)))
    return lagged_df.filter(col("time_ns") > deadline_ns).select(
        *by,
        col("previous").alias("start_ns"),
        col("time_ns").alias("end_ns"),
        (col("time_ns") == now_ns).alias("still_open"),
    )


def moving_window(
    table: DataFrame, by: Sequence[str], field: str, width: Duration, cuts: Cuts = None
) -> DataFrame:
    """Add ``n_values``, ``avg_<field>`` and ``max_<field>`` over each row's trailing window.

    The window includes both bounds and all rows with the same timestamp. Time is divided into
    blocks as wide as the window, so each window is a prefix of its own block plus a suffix of the
    previous one. Both are running aggregates, so the work per row is constant regardless of series
    density; a sliding frame would recompute the aggregate for every window.
    """
    width_ns = duration_ns(width)
    timestamped_df = table.filter(isnotnull("time_ns"))
    # Emit two events per value: one when it enters the window, and one in the next block when it exits.
    is_exit, time = col("_leaves"), col("time_ns")
    exit_time = coalesce(try_add(time, lit(width_ns)), lit(LATEST_NS))
    events_df = timestamped_df.withColumn(
        "_leaves", explode(lit([False, True]))
    ).select(
        *by,
        is_exit,
        (flooring_div(time, width_ns) + is_exit.cast("int")).alias("_block"),
        when(is_exit, exit_time).otherwise(time).alias("_at"),
        finite(field).cast("double").alias("_value"),
        when(~is_exit, struct(*map(quoted, timestamped_df.columns))).alias("_row"),
    )
    aggregates = {}
    for side, backward in (("entered", False), ("not_left", True)):
        value = when(is_exit == backward, col("_value"))
        aggregates[f"_n_{side}"] = RunningAggregate(
            F.sum, when(value.isNotNull(), 1).cast("bigint"), backward
        )
        aggregates[f"_sum_{side}"] = RunningAggregate(F.sum, value, backward)
        aggregates[f"_max_{side}"] = RunningAggregate(F.max, value, backward)
    cuts = quantile_cuts(timestamped_df, "time_ns") if cuts is None else cuts
    combined_cuts = [*cuts, *(cut + width_ns for cut in cuts)]
    aggregated_df = with_inclusive_running_aggregates(
        events_df, [*by, "_block"], "_at", aggregates, combined_cuts, wanted=~is_exit
    )

    count = zeroifnull("_n_entered") + zeroifnull("_n_not_left")
    total = zeroifnull("_sum_entered") + zeroifnull("_sum_not_left")
    return aggregated_df.select(
        "_row.*",
        count.alias("n_values"),
        try_divide(total, count).alias(f"avg_{field}"),
        greatest("_max_entered", "_max_not_left").alias(f"max_{field}"),
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    tolerance: Duration,
    cuts: Cuts = None,
) -> DataFrame:
    """Add ``match`` to each left row: the latest right row in its series, at most ``tolerance`` old.

    ``match`` is a struct of the right row's ``time_ns`` and other columns; timestamp ties go to the
    greatest values, in column order. It is null if there is no candidate, and null join keys never match.
    Both sides are merged in time order and scanned once, which avoids generating candidate row pairs.
    """
    value_columns = (
        quoted(name) for name in right.columns if name not in (*by, "time_ns")
    )
    right_events_df = right.dropna(subset=[*by, "time_ns"]).select(
        *by,
        col("time_ns").alias("_at"),
        struct("time_ns", *value_columns).alias("match"),
    )
    left_events_df = left.withColumns(
        {"_at": zeroifnull("time_ns"), "_asks": lit(True)}
    )
    combined_cuts = [
        *(quantile_cuts(left_events_df, "_at") if cuts is None else cuts),
        *quantile_cuts(right_events_df, "_at"),
    ]
    events_df = left_events_df.unionByName(right_events_df, allowMissingColumns=True)
    matched_df = with_inclusive_running_aggregates(
        events_df,
        by,
        "_at",
        {"match": RunningAggregate(F.max, col("match"))},
        combined_cuts,
        col("_asks"),
    )
    is_within_tolerance = try_subtract("time_ns", "match.time_ns") <= duration_ns(
        tolerance
    )
    return matched_df.withColumn("match", when(is_within_tolerance, col("match"))).drop(
        "_at", "_asks"
    )


def last_values(
    table: DataFrame, by: Sequence[str], fields: Sequence[str], version: str
) -> DataFrame:
    """Return the latest finite ``value`` per series and ``field_key``, breaking timestamp ties by ``version``."""
    latest_exprs = (
        F.max(
            when(
                is_finite(field), struct("time_ns", version, col(field).alias("value"))
            )
        )
        for field in fields
    )
    wide_df = table.groupBy(*by).agg(
        *(column.alias(field) for column, field in zip(latest_exprs, fields))
    )
    long_df = wide_df.unpivot(list(by), list(fields), "field_key", "newest").filter(
        isnotnull("newest")
    )
    return long_df.select(*by, "field_key", "newest.time_ns", "newest.value")


def merge_corrections(
    table: DataFrame, by: Sequence[str], fields: Sequence[str], version: str
) -> DataFrame:
    """Merge rows by series and timestamp, taking each field from the highest ``version`` where it is finite.

    ``n_versions`` counts the distinct versions. Merged rows with no finite field are dropped.
    """
    latest_exprs = (
        max_by(f, when(is_finite(f), col(version))).alias(f) for f in fields
    )
    merged_df = table.groupBy(*by, "time_ns").agg(
        *latest_exprs, count_distinct(version).alias("n_versions")
    )
    return merged_df.filter(any_of(isnotnull(field) for field in fields))


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row according to ``order``."""
    non_key_struct = struct(*(name for name in df.columns if name not in key))
    latest_df = df.groupBy(*key).agg(
        max_by(non_key_struct, struct(*order)).alias("_newest")
    )
    return latest_df.select(*key, "_newest.*").select(*df.columns)
