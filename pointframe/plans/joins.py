"""Joins that handle key skew on the large side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from pointframe.plans.execution import estimated_bytes, shuffle_partitions

# Broadcast threshold, compared against Spark's estimate of a table's stored size.
BROADCAST_BYTES = 10 << 20
_MIN_HOT_KEY_SHARE = 0.001
_STREAM_SALT_BUCKETS = 32


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast."""
    return estimated_bytes(table) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough; larger tables are shuffled as usual."""
    return broadcast(table) if fits_broadcast(table) else table


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return at most ``1 / min_support`` values, including all that occur in at least that fraction of rows.

    Each task keeps a fixed number of counters, so no rows are shuffled.
    """
    return df.freqItems([column], min_support).select(
        explode(f"{column}_freqItems").alias(column)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join to a lookup table that has one row per join key. ``how`` is left, inner, semi or anti.

    A small lookup table is broadcast; ``materialize`` a computed one first so that its size is known.
    Otherwise the join is salted: rows with a hot key are spread across all tasks, and only the
    lookup rows for those keys are replicated. Hot keys cannot be detected in a streaming
    DataFrame, so every key is spread across a few salt buckets instead.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    if estimated_bytes(lookup_df) <= broadcast_bytes:
        return df.join(broadcast(lookup_df), join_keys, how)

    num_buckets = shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*join_keys)
    if df.isStreaming:
        num_buckets = min(num_buckets, _STREAM_SALT_BUCKETS)
        is_hot_key = lit(True)
    else:
        hot_keys_df = frequent_values(
            df.select(key_hash.alias("key")),
            "key",
            max(_MIN_HOT_KEY_SHARE, 0.5 / num_buckets),
        )
        is_hot_key = key_hash.isin([row.key for row in hot_keys_df.collect()])
    # The salt must be deterministic across task retries, so it cannot be random.
    salt = spark_partition_id() % num_buckets
    salts = sequence(lit(0), when(is_hot_key, num_buckets - 1).otherwise(0))
    return (
        df.withColumn("_salt", when(is_hot_key, salt).otherwise(0))
        .join(lookup_df.withColumn("_salt", explode(salts)), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
