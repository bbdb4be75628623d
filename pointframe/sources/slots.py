"""A Parquet layout shared by all measurements, so that a single job can write them all.

Each tag or field is stored in a typed *slot* column, named by the first letter of its type and an
index: a measurement's third float field is ``f2``. The columns table maps each measurement's slots
to column names. Columns beyond the slot limit go into two overflow maps, so any number can be stored.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, substring, when, zeroifnull

from pointframe.functions.line_format import escape_name, format_field_value
from pointframe.functions.values import sql_string_literal
from pointframe.model import (
    FIELDS_TYPE,
    SLOT_BY_COLUMN_TYPE,
    SLOT_TYPES,
    TAG,
    TAGS_TYPE,
    VALUE_TYPE,
    role_for,
    spark_type,
)
from pointframe.plans.execution import codegen_barrier_sql
from pointframe.plans.joins import broadcast_if_small

SLOTS_PER_TYPE = 128
OVERFLOW_SCHEMA = f"more_tags {TAGS_TYPE}, more_fields {FIELDS_TYPE}"

_TYPE_BY_SLOT_PREFIX = {
    column_type[0]: column_type for column_type in SLOT_BY_COLUMN_TYPE
}


class StoredColumn(NamedTuple):
    """A column's type and slot. The slot is None for columns in the overflow maps."""

    column_type: str
    slot: str | None


def slot_type(slot: str) -> str:
    """Return a slot's column type: ``tag`` or a field kind."""
    return _TYPE_BY_SLOT_PREFIX[slot[0]]


def slots_schema(slots: Iterable[str | None]) -> list[str]:
    """Return the DDL for the given slot columns. None represents the overflow maps."""
    return [
        (
            f"{slot} {spark_type(slot_type(slot)).simpleString()}"
            if slot
            else OVERFLOW_SCHEMA
        )
        for slot in slots
    ]


def used_slots(columns: DataFrame) -> list[str | None]:
    """Collect the distinct ``slot`` values. There are at most ``SLOTS_PER_TYPE`` per type."""
    return sorted(
        (slot for (slot,) in columns.select("slot").distinct().collect()), key=str
    )


def stored_column_sql(name: str, column: StoredColumn) -> str:
    """Return SQL that reads a column's value from a stored row."""
    if column.slot:
        return column.slot
    if column.column_type == TAG:
        return f"try_element_at(more_tags, {sql_string_literal(name)})"
    return f"try_element_at(more_fields, {sql_string_literal(name)}).{SLOT_BY_COLUMN_TYPE[column.column_type]}"


def slot_lists_sql(slot_map: str) -> str:
    """Return SQL that converts a map keyed by slot to a struct of per-type arrays (``f2`` becomes ``f[2]``).

    Spark map lookups are linear scans, which are too slow to run for every slot of every row.
    """
    arrays = []
    for prefix in _TYPE_BY_SLOT_PREFIX:
        indices = f"transform(map_keys({slot_map}), _s -> if(startswith(_s, '{prefix}'), int(substr(_s, 2)), NULL))"
        value = f"try_element_at({slot_map}, concat('{prefix}', string(_n)))"
        arrays.append(
            f"transform(sequence(0, array_max({indices})), _n -> {value}) AS {prefix}"
        )
    return f"struct({', '.join(arrays)})"


def slot_element_sql(slot_arrays: str, slot: str) -> str:
    """Return SQL that looks up a slot in a struct of per-type arrays, yielding null if it is absent."""
    return f"get({slot_arrays}.{slot[0]}, {slot[1:]})"


def named_map_sql(map_name: str, slots: Iterable[str], slot_names: str) -> str:
    """Return SQL that builds a stored row's ``tags`` or ``fields`` map, omitting slots without a value."""
    empty_array = f"CAST(array() AS array<struct<key:string,value:{'string' if map_name == 'tags' else VALUE_TYPE}>>)"
    entries = [codegen_barrier_sql(empty_array)]
    for slot in slots:
        if (slot_type(slot) == TAG) == (map_name == "tags"):
            entry = f"struct({slot_element_sql(slot_names, slot)} AS key, {_value_sql(slot)} AS value)"
            entries.append(f"if({_has_value_sql(slot)}, array({entry}), {empty_array})")
    return f"coalesce(map_from_entries(concat({', '.join(entries)})), map())"


@cache
def slot_text(slot: str, labels: str) -> Column:
    """Return a slot's label followed by its line protocol value, or null if it has no value."""
    text = (
        escape_name(slot)
        if slot_type(slot) == TAG
        else format_field_value(slot_type(slot), col(slot))
    )
    return when(
        expr(_has_value_sql(slot)), concat(expr(slot_element_sql(labels, slot)), text)
    )


def _has_value_sql(slot: str) -> str:
    conditions = {TAG: f"{slot} != ''", "float": f"abs({slot}) < double('inf')"}
    return conditions.get(slot_type(slot), f"{slot} IS NOT NULL")


def _value_sql(slot: str) -> str:
    if (kind := slot_type(slot)) == TAG:
        return slot
    values = {
        name: f"{data_type.simpleString()}(NULL)"
        for name, data_type in SLOT_TYPES.items()
    }
    values[SLOT_BY_COLUMN_TYPE[kind]] = slot
    return f"struct('{kind}' AS kind, {', '.join(f'{value} AS {name}' for name, value in values.items())})"


def assign_slots(
    column_types: Mapping[str, str], stored: Mapping[str, StoredColumn]
) -> dict[str, StoredColumn]:
    """Assign slots to columns that are new to a measurement. Raise TypeError if a column's type changed."""
    type_counts = Counter(column.column_type for column in stored.values())
    new_columns = {}
    for name, column_type in sorted(column_types.items()):
        if name not in stored:
            index = type_counts[column_type]
            new_columns[name] = StoredColumn(
                column_type,
                f"{column_type[0]}{index}" if index < SLOTS_PER_TYPE else None,
            )
            type_counts[column_type] += 1
        elif (stored_type := stored[name].column_type) != column_type:
            raise TypeError(
                f"column {name!r} is stored as {role_for(stored_type)}, got {role_for(column_type)}"
            )
    return new_columns


def with_slots(
    new_columns: DataFrame, stored: DataFrame, table_key: Sequence[str]
) -> DataFrame:
    """Assign slots to the new columns of any number of measurements; see ``assign_slots``."""
    group_keys = [*table_key, "column_type"]
    slot_counts = broadcast_if_small(
        stored.groupBy(*group_keys).agg(count("slot").alias("taken"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("column_name")
    )
    indexed = new_columns.join(slot_counts, group_keys, "left").withColumn(
        "taken", zeroifnull("taken") + row_number - 1
    )
    slot = when(
        col("taken") < SLOTS_PER_TYPE, concat(substring("column_type", 1, 1), "taken")
    )
    return indexed.select(*table_key, "column_name", "column_type", slot.alias("slot"))
