"""Operators to reshape query results based on column roles.

The same rules apply to two input formats. A *table* is a DataFrame with roles in its column metadata.
*Chunks* come from ``sources.columnar`` and hold results with different schemas in one DataFrame:
each row contains consecutive result rows, stored as an array of ``columns`` with their values.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    get,
    length,
    lit,
    map_filter,
    posexplode,
    sequence,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    try_multiply,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    StructType,
)

from pointframe.functions.floats import format_plain_float
from pointframe.functions.points import entries_to_map, field_value, first_set_slot
from pointframe.functions.time import DATETIME_TYPES, datetime_nanos, get_nanos_per_unit
from pointframe.functions.values import any_of, finite, is_finite, quoted
from pointframe.model import (
    FIELDS_TYPE,
    KINDS,
    NUMERIC_KINDS,
    POINT_COLUMNS,
    ROLE_KEY,
    SLOT_BY_COLUMN_TYPE,
    SLOT_TYPES,
    TAG,
    TAGS_TYPE,
    TIMESTAMP,
    INTEGER_KINDS,
    declared_type,
    kind_of,
    role_of,
)
from pointframe.operators.tables import rename_by_position

# Column metadata key for the unit of an integer timestamp. Defaults to milliseconds if absent.
UNIT_KEY = "unit"
CHUNK_COLUMNS = ("error_message", "first_row_no", "n_rows", "columns")
# Maps a result column's storage type to its value slot. Timestamps are integer nanoseconds.
SLOT_BY_STORAGE_TYPE = {kind: SLOT_BY_COLUMN_TYPE[kind] for kind in KINDS} | {
    TIMESTAMP: "i",
    "other": "s",
}


class Naming(NamedTuple):
    """A remote store's naming and metadata conventions for result columns."""

    role_key: str = ROLE_KEY
    role_prefix: str = ""
    measurement_columns: tuple[str, ...] = ("measurement",)


def classify_result_column(
    name: str, role: str | None, storage_type: str, naming: Naming = Naming()
) -> str | None:
    """Classify a result column as a point's measurement, time, tag or field, or return ``None``."""
    if storage_type == "string" and name in naming.measurement_columns:
        return "measurement"
    is_time_column = role == TIMESTAMP or (role is None and name == "time")
    if is_time_column and storage_type in (TIMESTAMP, "integer"):
        return "time"
    if role == TAG and storage_type == "string":
        return TAG
    return "field" if role is None or declared_type(role) in KINDS else None


def coerce_by_role(table: DataFrame) -> DataFrame:
    """Cast numeric columns to the kind their role declares and convert timestamps to nanoseconds.

    A column whose type conflicts with its role, such as a string with a numeric role, is left unchanged.
    """
    positional_df, columns = rename_by_position(table)
    coerced_cols = []
    for name, column in columns.items():
        value, storage_type = _stored_value(name, column)
        declared_kind = declared_type(role_of(column))
        if storage_type == "float" and declared_kind in INTEGER_KINDS:
            value = _truncate_to_long(finite(value))
        elif storage_type == "integer" and declared_kind == "float":
            value = value.cast("double")
        elif storage_type != TIMESTAMP and declared_kind not in NUMERIC_KINDS:
            value = col(name)
        unit_metadata = {UNIT_KEY: "ns"} if storage_type == TIMESTAMP else {}
        coerced_cols.append(
            value.alias(column.name, metadata=column.metadata | unit_metadata)
        )
    return positional_df.select(*coerced_cols)


def result_points(table: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert a table to uncleaned points based on its column roles.

    Columns without a role, such as aggregates, become fields, with timestamps converted to integer
    nanoseconds. ``time_ns`` takes precedence over ``time``, which may be less precise. The ``keep``
    columns are passed through.
    """
    positional_df, columns = rename_by_position(coerce_by_role(table))
    cols_by_part: dict[str | None, dict[str, Column]] = defaultdict(dict)
    passthrough_cols = {
        name: columns.pop(name)
        for name, column in list(columns.items())
        if column.name in keep
    }
    for name, column in sorted(
        columns.items(), key=lambda item: item[1].name == "time_ns"
    ):
        value, storage_type = _stored_value(name, column)
        role = role_of(column) or (TIMESTAMP if column.name == "time_ns" else None)
        part = classify_result_column(column.name, role, storage_type)
        if part == "field" and storage_type == "other":
            raise TypeError(
                f"column {column.name!r} holds nested values, which no field can"
            )
        cols_by_part[part][column.name] = (
            _as_field(column, value) if part == "field" else value
        )

    def build_map(part: str) -> Column:
        return create_map(
            *(
                item
                for key, value in cols_by_part[part].items()
                for item in (lit(key), value)
            )
        )

    def get_last_column(part: str) -> Column:
        return next(reversed(cols_by_part[part].values()), lit(None))

    return positional_df.select(
        *(col(name).alias(column.name) for name, column in passthrough_cols.items()),
        get_last_column("measurement").cast("string").alias("measurement"),
        map_filter(
            build_map(TAG).cast(TAGS_TYPE), lambda _, value: value.isNotNull()
        ).alias("tags"),
        build_map("field").cast(FIELDS_TYPE).alias("fields"),
        get_last_column("time").cast("bigint").alias("time_ns"),
    )


def _as_field(column: StructField, value: Column) -> Column:
    """Build a field struct. Spark has no unsigned type, so unsigned integers are identified by role."""
    field = field_value(kind := kind_of(column.dataType), value)
    if (kind, declared_type(role_of(column))) == ("integer", "uinteger"):
        return when(value >= 0, field_value("uinteger", value)).otherwise(field)
    return field


def _stored_value(name: str, column: StructField) -> tuple[Column, str]:
    """Return a column as a float, integer, string, boolean or nanosecond timestamp, with its storage type."""
    value, data_type = col(name), column.dataType
    if isinstance(data_type, DATETIME_TYPES):
        return datetime_nanos(value, data_type), TIMESTAMP
    try:
        kind = kind_of(data_type)
    except TypeError:
        return value, "other"
    value = value.cast(SLOT_TYPES[SLOT_BY_COLUMN_TYPE[kind]])
    unit = column.metadata.get(UNIT_KEY, "ns" if column.name == "time_ns" else None)
    if kind == "integer" and (
        unit or classify_result_column(column.name, role_of(column), kind) == "time"
    ):
        return try_multiply(value, get_nanos_per_unit(unit or "ms")), TIMESTAMP
    return value, kind


def _truncate_to_long(value: Column) -> Column:
    """Truncate a finite double toward zero, clamping it to the signed 64-bit range."""
    nearest_bound = when(value > 0, 2**63 - 1).when(value < 0, -(2**63))
    return coalesce(value.try_cast("bigint"), nearest_bound)


def _coerce_cell(column_info: Column, value: Column | Mapping[str, Column]) -> Column:
    """Coerce a single result value to the kind declared by its column's role."""
    to_integer = column_info["declared"].isin(*INTEGER_KINDS) & is_finite(value["f"])
    to_float = (column_info["declared"] == "float") & (
        column_info["stored_as"] == "integer"
    )
    return struct(
        column_info["name"].alias("key"),
        column_info["part"].alias("part"),
        when(to_integer, None)
        .when(to_float, value["i"])
        .otherwise(value["f"])
        .alias("f"),
        when(to_float, None)
        .when(to_integer, _truncate_to_long(value["f"]))
        .otherwise(value["i"])
        .alias("i"),
        value["s"].alias("s"),
        value["b"].alias("b"),
    )


def chunk_keys(chunks: DataFrame) -> list[str]:
    """Return the columns that identify a chunk's source file, payload or request."""
    return [quoted(name) for name in chunks.columns if name not in CHUNK_COLUMNS]


def chunk_points(chunks: DataFrame) -> DataFrame:
    """Convert chunks to one uncleaned point per result row, with its ``row_no``. See ``result_points``."""
    non_empty_df = chunks.filter(col("n_rows") > 0)
    exploded_df = non_empty_df.select(
        "*", posexplode(_cells_by_row()).alias("_at", "_cells")
    )
    points = exploded_df.withColumn(
        "_fields", _filter_cells_by_part("field")
    ).withColumns(_point_from_cells())
    return points.select(*chunk_keys(chunks), _row_no(), *POINT_COLUMNS)


@cache
def _cells_by_row() -> Column:
    def build_row(index: Column) -> Column:
        return transform(
            "columns",
            lambda column: _coerce_cell(
                column, {s: get(column[s], index) for s in SLOT_TYPES}
            ),
        )

    return transform(sequence(lit(0), col("n_rows") - 1), build_row)


def _filter_cells_by_part(part: str) -> Column:
    return F.filter("_cells", lambda cell: cell["part"] == part)


@cache
def _point_from_cells() -> dict[str, Column]:
    tags = F.filter(_filter_cells_by_part(TAG), lambda cell: cell["s"].isNotNull())
    return {
        "measurement": try_element_at(_filter_cells_by_part("measurement"), lit(-1))[
            "s"
        ],
        "tags": entries_to_map(tags, lambda cell: cell["s"]),
        "fields": entries_to_map("_fields", first_set_slot),
        "time_ns": try_element_at(_filter_cells_by_part("time"), lit(-1))["i"],
    }


def explode_chunk_values(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per cell, coerced by role, flagging type mismatches in ``contradicts``."""
    column_info = col("_column")
    value = col("_value")
    values = arrays_zip(*(column_info[slot].alias(slot) for slot in SLOT_TYPES))
    declared_kind = column_info["declared"]
    storage_type = column_info["stored_as"]
    is_compatible = (declared_kind == storage_type) | (
        declared_kind.isin(*NUMERIC_KINDS) & storage_type.isin(*NUMERIC_KINDS)
    )
    has_value = any_of(value[slot].isNotNull() for slot in SLOT_TYPES)
    cell = _coerce_cell(column_info, value)
    return (
        chunks.select("*", posexplode("columns").alias("_position", "_column"))
        .withColumns(
            {"_values": values, "_column": column_info.dropFields(*SLOT_TYPES)}
        )
        .select("*", posexplode("_values").alias("_at", "_value"))
        .select(
            *chunk_keys(chunks),
            _row_no(),
            (col("_position") + 1).alias("column_no"),
            column_info["name"].alias("column_name"),
            *(cell[slot].alias(slot) for slot in SLOT_TYPES),
            (has_value & declared_kind.isin(*KINDS) & ~is_compatible)
            .eqNullSafe(True)
            .alias("contradicts"),
        )
    )


def _row_no() -> Column:
    return (col("first_row_no") + col("_at")).alias("row_no")


def row_maps(table: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Serialize all columns except ``keep`` to a JSON ``record``, preserving column order and nulls.

    Timestamps are integer nanoseconds. Floats use plain decimal notation, or null if non-finite.
    """
    positional_df, columns = rename_by_position(coerce_by_role(table))
    passthrough_cols, members = [], []
    for name, column in columns.items():
        if column.name in keep:
            passthrough_cols.append(col(name).alias(column.name))
            continue
        if isinstance(column.dataType, (DoubleType, FloatType)):
            json_value = format_plain_float(finite(col(name).cast("double")))
        elif isinstance(column.dataType, (IntegralType, BooleanType)):
            json_value = col(name).cast("string")
        else:
            json_array = to_json(array(name), {"ignoreNullFields": "false"})
            json_value = substr(json_array, lit(2), length(json_array) - 2)
        key = json.dumps(column.name, ensure_ascii=False)
        members.append(concat(lit(f"{key}:"), coalesce(json_value, lit("null"))))
    record = concat(lit("{"), concat_ws(",", *members), lit("}"))
    return positional_df.select(*passthrough_cols, record.alias("record"))


def map_batches(
    table: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each of a table's Arrow batches, with column roles attached as field metadata."""
    roles = [role_of(column) for column in table.schema]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = (
                field.with_metadata({ROLE_KEY: role} if role else {})
                for field, role in zip(batch.schema, roles, strict=True)
            )
            yield func(pa.record_batch(batch.columns, schema=pa.schema(fields)))

    return table.mapInArrow(process_batches, schema)
