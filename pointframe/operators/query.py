"""Operators to filter and sort the rows of a measurement."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    map_contains_key,
    some,
    try_element_at,
)

from pointframe.functions.time import Duration, Instant, duration_ns, instant_ns
from pointframe.functions.values import all_of, non_empty, quoted
from pointframe.operators.tables import tag_names
from pointframe.plans.ordering import number_rows

Scalar = str | int | float | bool

_SLOT_OF_SCALAR = {float: "f", int: "i", str: "s", bool: "b"}


def filter_equals(table: DataFrame, values: Mapping[str, Scalar]) -> DataFrame:
    """Return the rows whose columns equal the given values. An unknown column raises ``LookupError``."""
    if unknown_cols := values.keys() - set(table.columns):
        raise LookupError(f"the table has no column {min(unknown_cols)!r}")
    return table.filter(
        all_of(col(quoted(name)) == value for name, value in values.items())
    )


def filter_points(
    points: DataFrame,
    measurement: str,
    tags: Mapping[str, str] | None = None,
    fields: Mapping[str, Scalar] | None = None,
) -> DataFrame:
    """Return a measurement's points that match the given tags and fields in both value and kind.

    A key that none of the measurement's points has raises ``LookupError``. Keys are not part of
    the schema, so this check scans the data, stopping at the first match.
    """
    tags, fields = tags or {}, fields or {}
    conditions = [
        try_element_at("tags", lit(key)) == value for key, value in tags.items()
    ]
    for key, value in fields.items():
        conditions.append(
            try_element_at("fields", lit(key))[_SLOT_OF_SCALAR[type(value)]] == value
        )
    measurement_df = points.filter(col("measurement") == measurement)
    matched_df = measurement_df.filter(all_of(conditions))
    if conditions and matched_df.isEmpty():
        keys = [*tags, *fields]
        key_checks = (
            map_contains_key("tags", k) | map_contains_key("fields", k) for k in keys
        )
        for key, key_exists in zip(
            keys, measurement_df.select(*map(some, key_checks)).first(), strict=True
        ):
            if key_exists is False:
                raise LookupError(f"measurement {measurement!r} has no column {key!r}")
    return matched_df


def filter_recent(
    table: DataFrame, lookback: Duration, now: Instant | None = None
) -> DataFrame:
    """Return the rows with a timestamp at or after ``now - lookback``, including future timestamps."""
    return table.filter(col("time_ns") >= instant_ns(now) - duration_ns(lookback))


def distinct_keys(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the distinct combinations of ``columns`` (default: the tags), treating empty strings as null."""
    keys_df = table.select(
        *map(quoted, tag_names(table) if columns is None else columns)
    )
    string_cols = (name for name, data_type in keys_df.dtypes if data_type == "string")
    return keys_df.withColumns(
        {name: non_empty(quoted(name)) for name in string_cols}
    ).distinct()


def time_sort_order(
    table: DataFrame, descending: bool = False, ties: Sequence[str] | None = None
) -> list[Column]:
    """Return expressions that sort by time, then by ``ties`` (default: the tags) in ascending order."""
    tiebreakers = tag_names(table) if ties is None else ties
    return [
        desc("time_ns") if descending else asc("time_ns"),
        *map(asc, map(quoted, tiebreakers)),
    ]


def sort_by_time(
    table: DataFrame,
    descending: bool = False,
    ties: Sequence[str] | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Sort rows by ``time_sort_order``. If ``numbered``, record the order in ``row_no`` instead."""
    sort_order = time_sort_order(table, descending, ties)
    return number_rows(table, sort_order) if numbered else table.orderBy(*sort_order)


def latest(table: DataFrame, n: int, ties: Sequence[str] | None = None) -> DataFrame:
    """Return the latest ``n`` rows. Each task keeps only its local top ``n``, avoiding a full sort."""
    return sort_by_time(table, descending=True, ties=ties).limit(n)
