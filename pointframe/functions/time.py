"""Exact time arithmetic on nanoseconds since the Unix epoch.

Spark timestamps have only microsecond precision, so times are stored as integers and never cast to
double. Results are independent of the session time zone: naive timestamps are treated as UTC.
"""

import re
import time
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_micros,
    try_multiply,
    try_subtract,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    TimestampNTZType,
    TimestampType,
)

from pointframe.functions.values import (
    ColumnOrName,
    as_column,
    flooring_div,
    lookup_values,
    truncating_div,
)

Duration = int | str | timedelta
Instant = int | str | datetime

MICROSECOND = 1_000
MILLISECOND = 1_000_000
SECOND = 1_000_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timestamp units supported by line protocol, and their long-form aliases.
NANOS_PER_UNIT = {"s": SECOND, "ms": MILLISECOND, "us": MICROSECOND, "ns": 1}
LONG_UNIT_NAMES = {
    "second": "s",
    "millisecond": "ms",
    "microsecond": "us",
    "nanosecond": "ns",
}
_SHORT_UNIT_NAMES = {unit: unit for unit in NANOS_PER_UNIT} | LONG_UNIT_NAMES
_NANOS_PER_UNIT_ALIAS = {
    name: NANOS_PER_UNIT[unit] for name, unit in _SHORT_UNIT_NAMES.items()
}

_DURATION_UNITS = _NANOS_PER_UNIT_ALIAS | {
    "m": MINUTE,
    "minute": MINUTE,
    "h": HOUR,
    "hour": HOUR,
    "d": DAY,
    "day": DAY,
    "w": 7 * DAY,
    "week": 7 * DAY,
}

# 64-bit nanoseconds cover the years 1677 to 2262. The wide decimal type also holds times outside that range.
EARLIEST_NS, LATEST_NS = -(2**63), 2**63 - 1
WIDE_NANOS_TYPE = "decimal(38,0)"
DATETIME_TYPES = (TimestampType, TimestampNTZType, DateType)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def duration_ns(duration: Duration) -> int:
    """Convert a positive duration (nanoseconds, a timedelta, ``"5 minutes"`` or ``"5m"``) to nanoseconds."""
    if isinstance(duration, timedelta):
        nanos = duration // timedelta(microseconds=1) * MICROSECOND
    elif isinstance(duration, str):
        match = re.fullmatch(r"([0-9]+) ?([a-z]+)", duration)
        unit = match and (
            match[2] if match[2] in _DURATION_UNITS else match[2].removesuffix("s")
        )
        if unit not in _DURATION_UNITS:
            raise ValueError(
                f"cannot read {duration!r} as a duration such as '5 minutes'"
            )
        nanos = int(match[1]) * _DURATION_UNITS[unit]
    else:
        nanos = duration
    if nanos <= 0:
        raise ValueError(f"a duration must be positive, got {duration!r}")
    return nanos


def instant_ns(instant: Instant | None = None) -> int:
    """Convert an instant (nanoseconds, a datetime or an ISO string) to epoch nanoseconds; None means now."""
    if instant is None:
        return time.time_ns()
    if isinstance(instant, int):
        return instant
    dt = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=UTC)
    return (dt - _EPOCH) // timedelta(microseconds=1) * MICROSECOND


def instant_column(instant: Column | Instant | None) -> Column:
    """Return a nanosecond column unchanged, or convert an instant to a literal fixed at call time."""
    return (
        instant
        if isinstance(instant, Column)
        else lit(instant_ns(instant)).cast("bigint")
    )


def normalize_unit(precision: str) -> str:
    """Normalize a unit name to ``s``, ``ms``, ``us`` or ``ns``; raise ValueError if it is unknown."""
    if precision not in _SHORT_UNIT_NAMES:
        raise ValueError(
            f"unknown time unit {precision!r}; use one of {', '.join(_SHORT_UNIT_NAMES)}"
        )
    return _SHORT_UNIT_NAMES[precision]


def normalize_unit_column(unit: ColumnOrName) -> Column:
    """Normalize each row's unit to its short name. Null defaults to ``ns``; unknown units become null."""
    return lookup_values(coalesce(as_column(unit), lit("ns")), _SHORT_UNIT_NAMES)


def get_nanos_per_unit(precision: str | Column) -> Column:
    """Return nanoseconds per unit for a unit name or column. Unknown units in a column become null."""
    if isinstance(precision, str):
        return lit(NANOS_PER_UNIT[normalize_unit(precision)])
    return lookup_values(coalesce(precision, lit("ns")), _NANOS_PER_UNIT_ALIAS)


def epoch_wide_nanos(
    epoch: ColumnOrName, data_type: DataType, precision: str | Column
) -> Column:
    """Truncate an epoch value toward zero, then scale it to nanoseconds: 1.9 seconds becomes 10^9."""
    number = as_column(epoch)
    if isinstance(data_type, DecimalType):
        truncated = when(number < 0, ceil(number)).otherwise(floor(number))
    else:
        truncated = number - number % 1
    return try_multiply(
        truncated.try_cast(WIDE_NANOS_TYPE), get_nanos_per_unit(precision)
    ).cast(WIDE_NANOS_TYPE)


def timestamp_ntz_to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds.

    Avoids casting to ``timestamp``, which would apply the session time zone.
    """
    since_epoch = as_column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01'")
    seconds = since_epoch.cast("bigint")
    fraction = since_epoch - seconds.cast("interval second")
    return seconds * 1_000_000 + (fraction * 1_000_000).cast("bigint")


def timestamp_ntz_to_nanos(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to 64-bit epoch nanoseconds; null on overflow."""
    return try_multiply(timestamp_ntz_to_micros(timestamp), lit(MICROSECOND))


def datetime_micros(column: ColumnOrName, data_type: DataType) -> Column:
    """Convert a column of any of the ``DATETIME_TYPES`` to epoch microseconds."""
    if isinstance(data_type, TimestampType):
        return unix_micros(column)
    return timestamp_ntz_to_micros(as_column(column).cast("timestamp_ntz"))


def datetime_nanos(column: ColumnOrName, data_type: DataType) -> Column:
    """Convert a column of any of the ``DATETIME_TYPES`` to 64-bit epoch nanoseconds; null on overflow."""
    return try_multiply(datetime_micros(column, data_type), lit(MICROSECOND))


def datetime_wide_nanos(column: ColumnOrName, data_type: DataType) -> Column:
    """Convert a column of any of the ``DATETIME_TYPES`` to decimal epoch nanoseconds without overflow."""
    return (
        datetime_micros(column, data_type).cast("decimal(19,0)") * MICROSECOND
    ).cast(WIDE_NANOS_TYPE)


def as_timestamp(time_ns: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to the microsecond."""
    return timestamp_micros(flooring_div(time_ns, MICROSECOND))


def utc_day(time_ns: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to a UTC date."""
    return date_from_unix_date(flooring_div(time_ns, DAY).cast("int"))


def iso_day(time_ns: int) -> str:
    """Format epoch nanoseconds as a ``YYYY-MM-DD`` UTC date."""
    return (_EPOCH + timedelta(days=time_ns // DAY)).date().isoformat()


def nanos_to_unit(time_ns: ColumnOrName, precision: str) -> Column:
    """Convert nanoseconds to a coarser unit, truncating toward zero: -1500 ns becomes -1 us."""
    return truncating_div(time_ns, NANOS_PER_UNIT[normalize_unit(precision)])


def bucket_start(time_ns: ColumnOrName, interval: Duration) -> Column:
    """Return the start of the half-open, epoch-aligned bucket for ``time_ns``; null on 64-bit underflow."""
    time_col = as_column(time_ns)
    return try_subtract(time_col, pmod(time_col, lit(duration_ns(interval))))
