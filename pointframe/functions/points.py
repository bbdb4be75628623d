"""Column expressions for the tag and field maps of points."""

import math
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    arrays_overlap,
    coalesce,
    concat,
    create_map,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from pointframe.functions.values import ColumnOrName, as_column
from pointframe.model import (
    SLOT_BY_COLUMN_TYPE,
    SLOT_TYPES,
    TAG,
    TAGS_TYPE,
    TIME_COLUMNS,
)


def field_value(kind: str | None, value: Column | None) -> Column:
    """Build a field struct with ``value`` in the slot for ``kind``. If ``kind`` is None, all slots are null."""
    slots = (
        (
            value.cast(data_type.simpleString()).alias(slot)
            if slot == SLOT_BY_COLUMN_TYPE.get(kind)
            else _null_slot(slot)
        )
        for slot, data_type in SLOT_TYPES.items()
    )
    return struct(lit(kind).cast("string").alias("kind"), *slots)


@cache
def _null_slot(slot: str) -> Column:
    return lit(None).cast(SLOT_TYPES[slot]).alias(slot)


def first_set_slot(entry: Column) -> Column:
    """Build a field struct from the first non-null of an entry's ``f``, ``i``, ``s`` and ``b`` slots."""
    candidates = (
        when(
            entry[SLOT_BY_COLUMN_TYPE[kind]].isNotNull(),
            field_value(kind, entry[SLOT_BY_COLUMN_TYPE[kind]]),
        )
        for kind in ("float", "integer", "string", "boolean")
    )
    return coalesce(*candidates, field_value(None, None))


def has_value(field: Column) -> Column:
    """Return false if the field is null, NaN or infinite. An empty string counts as a value."""
    return coalesce(
        F.abs(field["f"]) < math.inf,
        field["i"].isNotNull() | field["s"].isNotNull() | field["b"].isNotNull(),
    )


def entries_to_map(
    entries: ColumnOrName,
    get_value: Callable[[Column], Column] = lambda entry: entry["value"],
) -> Column:
    """Convert an array of entries to a map, dropping empty keys and keeping the last entry for each ``key``."""
    entry_array = coalesce(as_column(entries), array())
    keys = entry_array["key"]
    deduplicated = when(all_distinct(keys), entry_array).otherwise(
        F.filter(
            entry_array,
            lambda entry, index: array_position(reverse(keys), entry["key"])
            == size(keys) - index,
        )
    )
    valid_entries = F.filter(deduplicated, lambda entry: entry["key"] != "")
    return map_from_entries(
        transform(valid_entries, lambda e: struct(e["key"], get_value(e)))
    )


def all_distinct(items: Column) -> Column:
    """Return true if the array contains no duplicates."""
    return size(array_distinct(items)) == size(items)


def tag_map(tags: Mapping[str, str | Column | None] | Column) -> Column:
    """Convert a dict of tags to a map column, dropping empty keys. A map column is returned unchanged."""
    if isinstance(tags, Column):
        return tags
    pairs = (
        (lit(key), lit(value).cast("string")) for key, value in tags.items() if key
    )
    return create_map(*(part for pair in pairs for part in pair)).cast(TAGS_TYPE)


def merge_maps(base: ColumnOrName, updates: Column) -> Column:
    """Merge ``updates`` into ``base``, overwriting entries with matching keys."""
    unchanged_entries = map_filter(base, lambda key, _: ~map_contains_key(updates, key))
    return when(size(updates) > 0, map_concat(unchanged_entries, updates)).otherwise(
        as_column(base)
    )


@cache
def clean_tags() -> Column:
    """Drop tags with a null or empty key or value."""
    valid_tags = map_filter("tags", lambda key, value: (key != "") & (value != ""))
    return coalesce(valid_tags, create_map())


@cache
def clean_fields() -> Column:
    """Drop fields with an empty key or a null, NaN or infinite value."""
    valid_fields = map_filter(
        "fields", lambda key, field: (key != "") & has_value(field)
    )
    return coalesce(valid_fields, create_map())


def sorted_entries(map_column: ColumnOrName) -> Column:
    """Return a map's entries sorted by key. Unlike a map, the result can be a grouping key that identifies a series."""
    return sort_array(map_entries(map_column))


def sort_tags_by_priority(tags: ColumnOrName, priority_keys: Column) -> Column:
    """Sort tag entries by first occurrence in ``priority_keys``, followed by the remaining tags in key order."""

    def with_sort_key(entry: Column) -> Column:
        position = coalesce(array_position(priority_keys, entry["key"]), lit(0))
        return struct(
            (position == 0).alias("unlisted"),
            position.alias("place"),
            entry.alias("entry"),
        )

    reordered = sort_array(transform(map_entries(tags), with_sort_key))["entry"]
    return when(size(priority_keys) > 0, reordered).otherwise(sorted_entries(tags))


@cache
def point_shape() -> Column:
    """Return a point's schema as a struct of ``tag_keys``, ``field_keys`` and field ``kinds``."""
    return struct(
        map_keys("tags").alias("tag_keys"),
        map_keys("fields").alias("field_keys"),
        map_values("fields")["kind"].alias("kinds"),
    )


def used_columns(shape: Column) -> Column:
    """Return the tags and fields of a ``point_shape`` as an array of (``column_name``, ``column_type``) structs."""

    def build_column_spec(name: Column, column_type: Column) -> Column:
        return struct(name.alias("column_name"), column_type.alias("column_type"))

    return concat(
        transform(shape["tag_keys"], lambda key: build_column_spec(key, lit(TAG))),
        zip_with(shape["field_keys"], shape["kinds"], build_column_spec),
    )


def key_error(keys: Column) -> Column:
    """Return an error message if reserved or duplicate keys prevent converting a point to a table row, else null."""
    reserved_keys = lit(list(TIME_COLUMNS))
    error_message = when(
        arrays_overlap(keys, reserved_keys), "a tag or field is named time or time_ns"
    )
    valid_keys = array_except(keys, reserved_keys)
    return when(
        size(valid_keys) < size(keys),
        error_message.otherwise("a key is used twice among the tags and fields"),
    )
