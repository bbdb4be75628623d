"""Encode points and tables as canonical line protocol, without shuffles or Python UDFs."""

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, isnull, lit, size, when

from pointframe.functions.line_format import (
    escape_measurement,
    escape_name,
    append_timestamp,
    untimed_line,
    format_field_value,
)
from pointframe.functions.points import clean_fields, clean_tags
from pointframe.model import POINT_COLUMNS, TAG, declared_type, role_of
from pointframe.operators.points import filter_writable_points
from pointframe.operators.tables import rename_by_position, clean_table
from pointframe.operators.times import exact_time
from pointframe.plans.execution import evaluate_once


def encode_lines(points: DataFrame, precision: str = "ns") -> DataFrame:
    """Clean the points, keep the writable ones and add a canonical ``line`` column.

    Tags and fields are sorted by key, unless a tag order was set with ``order_tags``.
    """
    return encode_at_precisions(points, {"line": precision})


def encode_at_precisions(points: DataFrame, precisions: Mapping[str, str]) -> DataFrame:
    """Encode points like ``encode_lines``, adding one line column per ``{column: time unit}`` entry."""
    tags_column = "ordered_tags" if "ordered_tags" in points.columns else None
    encoded = evaluate_once(
        filter_writable_points(points), _untimed=untimed_line(tags_column)
    )
    time = exact_time(points)
    line_columns = {
        name: append_timestamp("_untimed", time, unit)
        for name, unit in precisions.items()
    }
    return encoded.withColumns(line_columns).drop("_untimed")


def with_encoded_lines(points: DataFrame, precision: str = "ns") -> DataFrame:
    """Encode points like ``encode_lines``, but keep those left without fields, with a null ``line``.

    Every point must have a measurement name.
    """
    cleaned = evaluate_once(points, tags=clean_tags(), fields=clean_fields())
    return cleaned.withColumn(
        "line",
        when(
            size("fields") > 0, append_timestamp(untimed_line(), "time_ns", precision)
        ),
    )


def canonicalize_lines(parsed: DataFrame, precision: str = "ns") -> DataFrame:
    """Rewrite each well-formed ``line`` from ``parse_lines`` in canonical form, leaving the others unchanged."""
    canonical = append_timestamp(untimed_line(), "time_ns", precision)
    line = when(isnull("error_message"), canonical).otherwise(col("line"))
    return parsed.withColumn("line", line).drop(*POINT_COLUMNS)


def encode_table(
    table: DataFrame, measurement: str, precision: str = "ns"
) -> DataFrame:
    """Encode each table row that has a field as a canonical ``line``, passing through columns without a role.

    This produces the same lines as converting to points first, but is several times faster: keys
    are sorted and escaped once for the whole table, and no maps are built.
    """
    if not measurement:
        raise ValueError("a measurement needs a name")
    renamed, columns = rename_by_position(clean_table(table))
    series = [escape_measurement(lit(measurement))]
    fields = []
    passthrough_columns = []
    time = lit(None).cast("bigint")
    for name, column in sorted(columns.items(), key=lambda item: item[1].name):
        column_type = declared_type(role_of(column))
        if column_type:
            (series if column_type == TAG else fields).append(
                _encode_key_value(column.name, column_type, name)
            )
        elif column.name == "time_ns":
            time = col(name)
        elif role_of(column) is None:
            passthrough_columns.append(col(name).alias(column.name))
    untimed = concat_ws(" ", concat_ws(",", *series), concat_ws(",", *fields))
    return evaluate_once(
        renamed, line=append_timestamp(untimed, time, precision)
    ).select(*passthrough_columns, "line")


@lru_cache(maxsize=1_024)
def _encode_key_value(key: str, column_type: str, column: str) -> Column:
    """Return ``key=value``, or null if the value is null so that ``concat_ws`` skips it."""
    value = (
        escape_name(column)
        if column_type == TAG
        else format_field_value(column_type, col(column))
    )
    return concat(escape_name(lit(key)), lit("="), value)
