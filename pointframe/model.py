"""The library's two representations of time series data.

**Points** store any mix of measurements under one fixed schema, so they also support streaming::

    measurement string, tags map<string,string>, fields map<string,VALUE>, time_ns bigint

A field's VALUE struct records its ``kind`` and stores the value in the matching slot: ``f``, ``i``,
``s`` or ``b``. Operators pass through any extra columns, such as the source row ID.

A **table** stores one measurement, with a typed column per tag and field, plus ``time_ns``. Each
column's role (``tag``, ``field::<kind>`` or ``timestamp``) is stored in its Spark metadata.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
)

TAG = "tag"
TIMESTAMP = "timestamp"
ROLE_KEY = "role"
FIELD_ROLE_PREFIX = "field::"

KINDS = ("float", "integer", "uinteger", "string", "boolean")
NUMERIC_KINDS = ("float", "integer", "uinteger")
INTEGER_KINDS = ("integer", "uinteger")

SLOT_BY_COLUMN_TYPE = {
    "float": "f",
    "integer": "i",
    "uinteger": "i",
    "string": "s",
    "boolean": "b",
    TAG: "s",
}
SLOT_TYPES = {"f": DoubleType(), "i": LongType(), "s": StringType(), "b": BooleanType()}

# Every table has these two columns, so their names are reserved and cannot be used for tags or fields.
TIME_COLUMNS = ("time", "time_ns")

VALUE_TYPE = "struct<kind:string,f:double,i:bigint,s:string,b:boolean>"
TAGS_TYPE = "map<string,string>"
FIELDS_TYPE = f"map<string,{VALUE_TYPE}>"
POINT_SCHEMA = (
    f"measurement string, tags {TAGS_TYPE}, fields {FIELDS_TYPE}, time_ns bigint"
)
POINT_COLUMNS = ("measurement", "tags", "fields", "time_ns")

# Describes a database schema with one row per column. ``column_type`` is ``tag`` or a field kind.
COLUMNS_SCHEMA = "measurement string, column_name string, column_type string"

# Default sort keys that define the write order of lines.
LINE_ORDER = ("batch_id", "line_number")
FILE_ORDER = ("file", "line_number")


def kind_of(data_type: DataType) -> str:
    """Return the field kind for a Spark type. Decimals map to floats."""
    if isinstance(data_type, IntegralType):
        return "integer"
    if isinstance(data_type, FractionalType):
        return "float"
    if isinstance(data_type, (StringType, NullType)):
        return "string"
    if isinstance(data_type, BooleanType):
        return "boolean"
    raise TypeError(f"a field cannot hold a value of type {data_type.simpleString()}")


def spark_type(column_type: str) -> DataType:
    """Return the Spark type for a column type (``tag`` or a field kind)."""
    if column_type not in SLOT_BY_COLUMN_TYPE:
        raise ValueError(
            f"unknown column type {column_type!r}; use one of {', '.join(SLOT_BY_COLUMN_TYPE)}"
        )
    return SLOT_TYPES[SLOT_BY_COLUMN_TYPE[column_type]]


def role_for(column_type: str) -> str:
    """Return the role that marks a table column as a tag or as a field of the given kind."""
    return TAG if column_type == TAG else FIELD_ROLE_PREFIX + column_type


def role_of(column: StructField) -> str | None:
    """Return the role from a column's metadata, or None if it is not set."""
    return column.metadata.get(ROLE_KEY)


def declared_type(role: str | None) -> str | None:
    """Return the column type (``tag`` or a field kind) that a role declares, or None for any other role."""
    return next(
        (
            column_type
            for column_type in SLOT_BY_COLUMN_TYPE
            if role_for(column_type) == role
        ),
        None,
    )


def fold_case(name: str) -> str:
    """Case-fold a name so that all names Spark treats as equal match (e.g. micro sign and Greek mu)."""
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")


def reserve_unique_name(base_name: str, used_names: set[str]) -> str:
    """Return a case-insensitively unique column name, as Spark requires, and record it in ``used_names``."""
    name = base_name or "_"
    while fold_case(name) in used_names:
        name += "_"
    used_names.add(fold_case(name))
    return name
