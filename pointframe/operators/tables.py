"""Conversions between ordinary DataFrames, measurement tables and points, each in one projection.

Tag and field names are arbitrary strings and may differ only in case, which makes them ambiguous
to Spark. These functions therefore reference a table's columns by position.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from pointframe.functions.time import DATETIME_TYPES, datetime_wide_nanos
from pointframe.functions.values import (
    ColumnOrName,
    any_of,
    finite,
    non_empty,
    quoted,
    sql_string_literal,
)
from pointframe.model import (
    FIELDS_TYPE,
    KINDS,
    ROLE_KEY,
    SLOT_BY_COLUMN_TYPE,
    SLOT_TYPES,
    TAG,
    TAGS_TYPE,
    TIMESTAMP,
    declared_type,
    kind_of,
    role_for,
    role_of,
    spark_type,
)

# Column names, or a mapping from output names to source columns or expressions.
Selection = Sequence[str] | Mapping[str, ColumnOrName]


def rename_by_position(table: DataFrame) -> tuple[DataFrame, dict[str, StructField]]:
    """Return the table with unique positional column names, and a mapping from those to the original fields."""
    columns = {f"c{position}": column for position, column in enumerate(table.schema)}
    return table.toDF(*columns), columns


def with_role(value: Column, name: str, role: str | None) -> Column:
    """Alias a column and store its role, which may be None, in the column metadata."""
    return value.alias(name, metadata={ROLE_KEY: role})


def as_table(
    df: DataFrame,
    tags: Selection = (),
    fields: Selection = (),
    time: ColumnOrName | None = None,
    keep: Selection = (),
) -> DataFrame:
    """Build a measurement table from any DataFrame by selecting its tag, field and time columns.

    Tags are cast to strings and field kinds are inferred from the column types. ``time`` is a
    timestamp or epoch nanoseconds; if omitted, ``time_ns`` is null. The ``keep`` columns pass
    through without a role. Values are not cleaned.
    """
    tag_columns = _resolve_selection(tags)
    field_columns = _resolve_selection(fields)
    if not all([*tag_columns, *field_columns]):
        raise ValueError("tags and fields need a name")
    time_ns = lit(None).cast("bigint") if time is None else _resolve_column(time)
    time_column, *field_types = df.select(time_ns, *field_columns.values()).schema
    if isinstance(time_column.dataType, DATETIME_TYPES):
        time_ns = datetime_wide_nanos(time_ns, time_column.dataType).cast("bigint")

    columns = [
        with_role(value, name, None) for name, value in _resolve_selection(keep).items()
    ]
    columns += [
        with_role(value.cast("string"), name, TAG)
        for name, value in tag_columns.items()
    ]
    for (name, value), field in zip(field_columns.items(), field_types, strict=True):
        kind = kind_of(field.dataType)
        columns.append(with_role(value.cast(spark_type(kind)), name, role_for(kind)))
    return df.select(*columns, with_role(time_ns, "time_ns", TIMESTAMP))


def _resolve_column(column: ColumnOrName) -> Column:
    return col(quoted(column)) if isinstance(column, str) else column


def _resolve_selection(selection: Selection) -> dict[str, Column]:
    sources = (
        selection
        if isinstance(selection, Mapping)
        else {name: name for name in selection}
    )
    return {name: _resolve_column(source) for name, source in sources.items()}


def tag_names(table: DataFrame) -> list[str]:
    """Return the sorted names of a table's tag columns."""
    return sorted(column.name for column in table.schema if role_of(column) == TAG)


def clean_table(table: DataFrame) -> DataFrame:
    """Replace empty tags and non-finite fields with nulls, and drop rows whose fields are all null."""
    renamed_df, columns = rename_by_position(table)
    cleaned_columns, not_null_checks = [], []
    for name, column in columns.items():
        column_type = declared_type(role_of(column))
        value = {TAG: non_empty, "float": finite}.get(column_type, col)(name)
        cleaned_columns.append(value.alias(column.name, metadata=column.metadata))
        if column_type in KINDS:
            not_null_checks.append(value.isNotNull())
    return renamed_df.filter(any_of(not_null_checks)).select(*cleaned_columns)


def select_typed_columns(
    table: DataFrame, types: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select tags and fields by exact name and type. Missing columns are filled with nulls."""
    renamed_df, columns = rename_by_position(table)
    column_lookup = {
        (c.name, declared_type(role_of(c))): col(name) for name, c in columns.items()
    }
    projection = [column_lookup[name, None].alias(name) for name in keep]
    for name, column_type in types.items():
        value = column_lookup.get((name, column_type), lit(None)).cast(
            spark_type(column_type)
        )
        projection.append(with_role(value, name, role_for(column_type)))
    return renamed_df.select(*projection)


def point_maps_sql(columns: Iterable[tuple[str, str, str | None]]) -> list[str]:
    """Build SQL expressions for ``tags`` and ``fields`` from each column's (identifier, key, role).

    Tables can have hundreds of columns, and a SQL string is much faster to build than a Column tree.
    """
    tags, fields = [], []
    for identifier, key, role in columns:
        column_type = declared_type(role)
        if column_type == TAG:
            tags.append(f"{sql_string_literal(key)}, {identifier}")
        elif column_type:
            values = {
                slot: f"{data_type.simpleString()}(NULL)"
                for slot, data_type in SLOT_TYPES.items()
            }
            values[SLOT_BY_COLUMN_TYPE[column_type]] = identifier
            slots = ", ".join(f"{value} AS {slot}" for slot, value in values.items())
            fields.append(
                f"{sql_string_literal(key)}, struct('{column_type}' AS kind, {slots})"
            )
    return [
        f"CAST(map({', '.join(tags)}) AS {TAGS_TYPE}) AS tags",
        f"CAST(map({', '.join(fields)}) AS {FIELDS_TYPE}) AS fields",
    ]


def table_points(table: DataFrame, measurement: str) -> DataFrame:
    """Convert a table's rows to uncleaned points. Columns without a role pass through."""
    if not measurement:
        raise ValueError("a measurement needs a name")
    renamed_df, columns = rename_by_position(table)
    map_exprs = point_maps_sql(
        (name, column.name, role_of(column)) for name, column in columns.items()
    )
    passthrough = {
        name: c.name
        for name, c in columns.items()
        if role_of(c) is None or c.name == "time_ns"
    }
    points = renamed_df.selectExpr(
        sql_string_literal(measurement), *map_exprs, *passthrough
    )
    return points.toDF("measurement", "tags", "fields", *passthrough.values())


def to_points(
    df: DataFrame,
    measurement: str,
    tags: Selection = (),
    fields: Selection = (),
    time: ColumnOrName | None = None,
    keep: Selection = (),
) -> DataFrame:
    """Convert any DataFrame to uncleaned points of one measurement; see ``as_table``."""
    return table_points(as_table(df, tags, fields, time, keep), measurement)


def to_table(
    points: DataFrame,
    measurement: str,
    types: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert a measurement's points to a wide table with one column per ``types`` entry; missing values are null."""
    projection = [(name, quoted(name), points.schema[name].metadata) for name in keep]
    projection.append(("time_ns", "time_ns", {ROLE_KEY: TIMESTAMP}))
    for name, column_type in sorted(types.items()):
        map_column, slot = (
            ("tags", "")
            if column_type == TAG
            else ("fields", f".{SLOT_BY_COLUMN_TYPE[column_type]}")
        )
        projection.append(
            (
                name,
                f"try_element_at({map_column}, {sql_string_literal(name)}){slot}",
                {ROLE_KEY: role_for(column_type)},
            )
        )
    return select_sql(points.filter(col("measurement") == measurement), projection)


def select_sql(df: DataFrame, columns: Sequence[tuple[str, str, dict]]) -> DataFrame:
    """Select arbitrarily named columns from (name, SQL, metadata) tuples in a fixed number of DataFrame calls."""
    projected_df = df.selectExpr(
        *(f"{sql} AS c{index}" for index, (_, sql, _) in enumerate(columns))
    )
    schema_fields = (
        StructField(c.name, c.dataType, metadata=metadata)
        for c, (*_, metadata) in zip(projected_df.schema, columns)
    )
    return projected_df.to(StructType(list(schema_fields))).toDF(
        *(name for name, *_ in columns)
    )
