"""Operators for setting, rescaling and bucketing row timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from pointframe.functions.time import (
    DATETIME_TYPES,
    Duration,
    bucket_start,
    datetime_wide_nanos,
    epoch_wide_nanos,
    nanos_to_unit,
    get_nanos_per_unit,
    normalize_unit,
)


def with_time(df: DataFrame, column: str, precision: str | Column = "ns") -> DataFrame:
    """Set ``time_ns`` from a timestamp, or from an epoch value whose unit may vary by row.

    Also adds ``wide_time_ns``, which preserves values that overflow 64 bits, and ``time_state``:
    ``ok``, or the reason ``time_ns`` is null (``unknown_unit``, ``untimed`` or ``too_large``). Exports
    and writes use these to distinguish missing timestamps from invalid ones.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, DATETIME_TYPES):
        wide_time_ns = datetime_wide_nanos(column, data_type)
        is_unknown_unit = lit(False)
    else:
        wide_time_ns = epoch_wide_nanos(column, data_type, precision)
        is_unknown_unit = get_nanos_per_unit(precision).isNull()
    time_ns = col("wide_time_ns").try_cast("bigint")
    state = (
        when(is_unknown_unit, "unknown_unit")
        .when(isnull(column), "untimed")
        .when(time_ns.isNull(), "too_large")
        .otherwise("ok")
    )
    return df.withColumn("wide_time_ns", wide_time_ns).withColumns(
        {"time_ns": time_ns, "time_state": state}
    )


def exact_time(df: DataFrame) -> Column:
    """Return the time in nanoseconds, using ``wide_time_ns`` if ``with_time`` added it."""
    return col("wide_time_ns" if "wide_time_ns" in df.columns else "time_ns")


def time_state(df: DataFrame) -> Column:
    """Return ``time_state``, deriving it from ``time_ns`` if ``with_time`` did not set it."""
    if "time_state" in df.columns:
        return col("time_state")
    fits_bigint = col("time_ns").try_cast("bigint").isNotNull()
    return (
        when(fits_bigint, "ok")
        .when(isnull("time_ns"), "untimed")
        .otherwise("too_large")
    )


def to_precision(df: DataFrame, precision: str) -> DataFrame:
    """Add ``time_s``, ``time_ms`` or ``time_us``: the time in that unit, truncated toward zero."""
    return df.withColumn(
        f"time_{normalize_unit(precision)}", nanos_to_unit("time_ns", precision)
    )


def date_bin(
    df: DataFrame, interval: Duration, name: str = "bucket_start_ns"
) -> DataFrame:
    """Add the start of each row's epoch-aligned time bucket."""
    return df.withColumn(name, bucket_start("time_ns", interval))
