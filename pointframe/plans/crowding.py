"""Skew detection for choosing which rows to pre-aggregate before a shuffle.

Spark only applies map-side partial aggregation when it then shuffles by the grouping key. If the next
step needs a different partitioning, pre-aggregation therefore costs a second shuffle. That pays off for
frequent keys and keeps a hot key from overloading a single task. Other rows are better shuffled only once.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from pointframe.functions.values import ColumnOrName

_SMALLEST_HOT_SHARE = 0.001
_FEWEST_HOT_ROWS = 1_000
# Enough counters to keep the sketch's error below the minimum hot key share.
_SKETCH_COUNTERS = 3_000


class SkewEstimate(NamedTuple):
    """A predicate for the rows to pre-aggregate, and the estimated total weight after full map-side aggregation."""

    is_crowded: Column
    combined_weight: int


def estimate_skew(
    df: DataFrame, key: Sequence[ColumnOrName], weight: Column | int = 1
) -> SkewEstimate:
    """Flag all rows if pre-aggregating by ``key`` would halve the row count; otherwise flag only hot keys.

    This scans the input once using fixed-size sketches, so pass a materialized table. Rows with
    the same key always get the same flag.
    """
    key_hash = xxhash64(*key)
    hashed_df = df.select(
        key_hash.alias("key"),
        spark_partition_id().alias("task"),
        lit(weight).alias("weight"),
    )
    n_rows, n_combined, mean_weight, top_keys = hashed_df.agg(
        F.count("*"),
        approx_count_distinct(xxhash64("key", "task")),
        zeroifnull(avg("weight")),
        expr(f"approx_top_k(key, {_SKETCH_COUNTERS}, {_SKETCH_COUNTERS})"),
    ).first()
    hot_keys = [
        value
        for value, count in top_keys
        if count >= max(_FEWEST_HOT_ROWS, n_rows * _SMALLEST_HOT_SHARE)
    ]
    should_preaggregate = (
        lit(True) if n_rows >= 2 * n_combined else key_hash.isin(hot_keys)
    )
    return SkewEstimate(should_preaggregate, round(n_combined * mean_weight))
