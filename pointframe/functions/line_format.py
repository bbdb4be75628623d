"""Line protocol encoding and parsing: ``measurement[,tag=value]... field=value[,field=value]...[ time]``.

The regex patterns are valid in both Java and Python. Every group is possessive or atomic, so
matching takes linear time and constant stack space regardless of input length.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    transform,
    when,
)

from pointframe.functions.floats import format_plain_float
from pointframe.functions.points import field_value, sorted_entries
from pointframe.functions.time import nanos_to_unit, normalize_unit
from pointframe.functions.values import ColumnOrName, as_column, non_empty
from pointframe.model import KINDS, SLOT_BY_COLUMN_TYPE

MEASUREMENT = r"(?:[^ ,\n\\]+|\\[ ,=]?)++"
NAME = r"(?:[^ ,=\n\\]+|\\[ ,=]?)++"
OPEN_STRING = r'"(?:[^"\\]+|\\["\\]?)*+'
FLOAT = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
VALUE = rf'(?>(?>{FLOAT})(?![iu])|-?[0-9]+i|[0-9]+u|{OPEN_STRING}"|true|false)'
SERIES = rf"{MEASUREMENT}(?:,{NAME}={NAME})*+"
FIELDS_AND_TIME = rf"{NAME}={VALUE}(?:,{NAME}={VALUE})*+(?: -?[0-9]++)?+"

# Escape sequences for names and tag values. Backslashes are not escaped.
NAME_ESCAPES = {
    " ": r"\ ",
    ",": r"\,",
    "=": r"\=",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
}
# Escape sequences for quoted string field values.
STRING_ESCAPES = {"\\": r"\\", '"': r"\""}
# Type suffixes for integer values.
SUFFIXES = {"integer": "i", "uinteger": "u"}


def _replace_each(
    text: ColumnOrName, replacements: Iterable[tuple[str, str]]
) -> Column:
    replaced = as_column(text)
    for old, new in replacements:
        replaced = replace(replaced, lit(old), lit(new))
    return replaced


def escape_name(text: ColumnOrName) -> Column:
    """Escape a key or tag value for line protocol."""
    name = as_column(text)
    return when(
        name.rlike(f"[{''.join(NAME_ESCAPES)}]"),
        _replace_each(name, NAME_ESCAPES.items()),
    ).otherwise(name)


def escape_measurement(text: ColumnOrName) -> Column:
    """Escape a measurement name using the same rules as keys, but leave ``=`` unescaped."""
    return _replace_each(
        text, (pair for pair in NAME_ESCAPES.items() if pair[0] != "=")
    )


def unescape_name(text: ColumnOrName) -> Column:
    """Unescape a measurement name, key or tag value."""
    return _replace_each(
        text, ((escaped, char) for char, escaped in NAME_ESCAPES.items())
    )


def format_field_value(kind: str, value: Column) -> Column:
    """Format a field value of the given kind for line protocol, preserving nulls."""
    if kind == "float":
        return format_plain_float(value)
    if kind == "string":
        return concat(lit('"'), _replace_each(value, STRING_ESCAPES.items()), lit('"'))
    if kind == "boolean":
        return value.cast("string")
    return concat(value.cast("string"), lit(SUFFIXES[kind]))


def read_tag(pair: Column) -> Column:
    """Parse a valid ``key=value`` tag into a (key, value) struct."""
    unescaped_value = when(
        pair.contains("\\"), unescape_name(regexp_extract(pair, f"{NAME}=({NAME})", 1))
    )
    return struct(
        _extract_key(pair),
        unescaped_value.otherwise(substring_index(pair, "=", -1)).alias("value"),
    )


def split_tag(pair: Column) -> Column:
    """Split an already unescaped ``key=value`` tag with exactly one equals sign into a (key, value) struct."""
    return struct(
        substring_index(pair, "=", 1).alias("key"),
        substring_index(pair, "=", -1).alias("value"),
    )


def read_field(pair: Column) -> Column:
    """Parse a valid ``key=value`` field into a (key, value) struct.

    The kind is inferred from the last character. An out-of-range number yields a field with no usable value.
    """
    escaped_string = regexp_extract(pair, f'(?s){NAME}="(.*)"', 1)
    string_value = regexp_replace(escaped_string, r'\\(["\\])', "$1")
    raw_value = substring_index(pair, "=", -1)
    field = when(pair.endswith('"'), field_value("string", string_value))
    for kind, suffix in SUFFIXES.items():
        number = substring_index(raw_value, suffix, 1).try_cast("bigint")
        field = field.when(pair.endswith(suffix), field_value(kind, number))
    field = field.when(pair.endswith("e"), field_value("boolean", raw_value == "true"))
    return struct(
        _extract_key(pair),
        field.otherwise(field_value("float", raw_value)).alias("value"),
    )


def _extract_key(pair: Column) -> Column:
    unescaped_key = when(
        pair.contains("\\"), unescape_name(regexp_extract(pair, NAME, 0))
    )
    return unescaped_key.otherwise(substring_index(pair, "=", 1)).alias("key")


def format_tags(entries: ColumnOrName) -> Column:
    """Format tag entries as ``key=value,key=value``, preserving their order."""
    pairs = transform(
        entries,
        lambda tag: concat_ws("=", escape_name(tag["key"]), escape_name(tag["value"])),
    )
    return array_join(pairs, ",")


def format_fields(fields: ColumnOrName) -> Column:
    """Format cleaned fields as ``key=value,key=value``, sorted by key."""

    def format_entry(entry: Column) -> Column:
        field = entry["value"]
        formatted_values = (
            when(
                field["kind"] == k, format_field_value(k, field[SLOT_BY_COLUMN_TYPE[k]])
            )
            for k in KINDS
        )
        return concat_ws("=", escape_name(entry["key"]), coalesce(*formatted_values))

    return array_join(transform(sorted_entries(fields), format_entry), ",")


@cache
def untimed_line(ordered_tags: str | None = None) -> Column:
    """Encode a cleaned point without its timestamp, using the ``ordered_tags`` column or else tags sorted by key."""
    tag_entries = ordered_tags or sorted_entries("tags")
    series_key = concat_ws(
        ",", escape_measurement("measurement"), non_empty(format_tags(tag_entries))
    )
    return concat_ws(" ", series_key, format_fields("fields"))


def append_timestamp(
    line: ColumnOrName, time_ns: ColumnOrName, precision: str = "ns"
) -> Column:
    """Append the timestamp to a line, unless the timestamp is null.

    Timestamps that overflow 64 bits are written in full at nanosecond precision. They cannot be
    rescaled, so the result is null at any other precision.
    """
    timestamp_ns = as_column(time_ns)
    if normalize_unit(precision) == "ns":
        return concat_ws(" ", line, timestamp_ns.cast("string"))
    rescaled = nanos_to_unit(timestamp_ns.try_cast("bigint"), precision).cast("string")
    return when(timestamp_ns.isNull(), as_column(line)).otherwise(
        concat(line, lit(" "), rescaled)
    )
