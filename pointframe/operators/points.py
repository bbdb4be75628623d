"""Operators to edit, clean and inspect points. Only ``count_points`` triggers a shuffle."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode_outer,
    lit,
    map_entries,
    map_filter,
    map_keys,
    raise_error,
    size,
    sort_array,
    transform_values,
    try_element_at,
    when,
)

from pointframe.functions.points import (
    clean_fields,
    clean_tags,
    entries_to_map,
    field_value,
    first_set_slot,
    merge_maps,
    sort_tags_by_priority,
    sorted_entries,
    tag_map,
)
from pointframe.functions.values import (
    any_of,
    has_text,
    non_empty,
    quoted,
    lookup_values,
)
from pointframe.model import (
    FIELDS_TYPE,
    KINDS,
    SLOT_BY_COLUMN_TYPE,
    SLOT_TYPES,
    TAG,
    kind_of,
)
from pointframe.operators.times import time_state
from pointframe.plans.execution import evaluate_once

# A mapping of tag keys to literals or expressions, or a map column if the tags vary by row.
Tags = Mapping[str, str | Column | None] | Column


def from_entry_lists(df: DataFrame) -> DataFrame:
    """Convert application rows whose ``tags`` and ``fields`` are arrays of entries to points.

    A tag entry is (``key``, ``value``) and a field entry is (``key``, ``f``, ``i``, ``s``, ``b``).
    """
    return df.withColumns(_entry_maps())


@cache
def _entry_maps() -> dict[str, Column]:
    return {
        "tags": entries_to_map("tags"),
        "fields": entries_to_map("fields", first_set_slot),
    }


def with_measurement(points: DataFrame, name: str | Column | None = None) -> DataFrame:
    """Put all points under ``name``. Without one, a point that has no measurement is an error."""
    if isinstance(name, str) and not name:
        raise ValueError("a measurement needs a name")
    measurement = col("measurement") if name is None else lit(name)
    missing_error = raise_error("a point has no measurement")
    return points.withColumn(
        "measurement", coalesce(non_empty(measurement), missing_error)
    )


def rename_measurements(points: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Apply all renames simultaneously and set ``outcome`` to ``renamed``, ``kept`` or ``unnamed``."""
    old_name = non_empty("measurement")
    new_name = lookup_values("measurement", renames)
    outcome = (
        when(old_name.isNull(), "unnamed")
        .when(new_name.isNull(), "kept")
        .otherwise("renamed")
    )
    return points.withColumns(
        {"outcome": outcome, "measurement": coalesce(new_name, old_name)}
    )


def edit_tags(
    points: DataFrame, upserts: Tags | None = None, remove_keys: Sequence[str] = ()
) -> DataFrame:
    """Add or replace the tags in ``upserts``, then drop any listed in ``remove_keys``."""
    updates = tag_map({} if upserts is None else upserts)
    return points.withColumn("tags", _update_map("tags", updates, remove_keys))


def edit_fields(
    points: DataFrame,
    upserts: Mapping[str, object] | None = None,
    remove_keys: Sequence[str] = (),
) -> DataFrame:
    """Add or replace the fields in ``upserts``, then drop any listed in ``remove_keys``.

    Values are literals or columns. Each field's kind is inferred from its value's data type.
    """
    values = {key: lit(value) for key, value in (upserts or {}).items()}
    if not all(values):
        raise ValueError("a field needs a name")
    entries = []
    for (key, value), column in zip(
        values.items(), points.select(*values.values()).schema
    ):
        entries += [lit(key), field_value(kind_of(column.dataType), value)]
    updates = create_map(*entries).cast(FIELDS_TYPE)
    return points.withColumn("fields", _update_map("fields", updates, remove_keys))


def _update_map(map_col: str, updates: Column, remove_keys: Sequence[str]) -> Column:
    merged = merge_maps(coalesce(map_col, create_map()), updates)
    return (
        map_filter(merged, lambda key, _: ~key.isin(*remove_keys))
        if remove_keys
        else merged
    )


def default_tags(
    points: DataFrame, tags: Tags | None, fallback: Tags | None = None
) -> DataFrame:
    """Apply default tags to every point. They override existing tags, so an empty default clears one.

    ``fallback`` is used only when ``tags`` has no entries; the two are never merged.
    """
    if isinstance(tags, Column):
        fallback_map = tag_map({} if fallback is None else fallback)
        return edit_tags(points, when(size(tags) > 0, tags).otherwise(fallback_map))
    return edit_tags(points, tags or fallback)


def order_tags(
    points: DataFrame, tag_order: Sequence[str | None] | Column
) -> DataFrame:
    """Add ``ordered_tags``, the cleaned tags with the listed keys first, for ``encode_lines``."""
    priority_keys = lit(tag_order if isinstance(tag_order, Column) else list(tag_order))
    ordered_tags = sort_tags_by_priority(
        clean_tags(), priority_keys.cast("array<string>")
    )
    return points.withColumn("ordered_tags", ordered_tags)


def clean_points(points: DataFrame) -> DataFrame:
    """Drop empty tags and null or non-finite fields, then drop points with no remaining fields."""
    cleaned_df = evaluate_once(points, fields=clean_fields()).filter(size("fields") > 0)
    return cleaned_df.withColumn("tags", clean_tags())


def filter_writable_points(points: DataFrame) -> DataFrame:
    """The cleaned points that have a measurement, a field and no unknown time unit."""
    return clean_points(points.filter(_has_valid_measurement_and_unit(points)))


def _has_valid_measurement_and_unit(points: DataFrame) -> Column:
    return has_text("measurement") & (time_state(points) != "unknown_unit")


def extract_columns(
    points: DataFrame,
    tags: Sequence[str] = (),
    fields: Mapping[str, str] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Add a typed column for each key in ``tags`` and in ``fields``, a ``{key: kind}`` mapping.

    Missing values are null. A value of the wrong kind is never cast: it fails the job if
    ``strict``, and otherwise becomes null and has its key listed in ``wrong_kind``.
    """
    columns = {key: try_element_at("tags", lit(key)) for key in tags}
    mismatched_keys = []
    for key, kind in sorted((fields or {}).items()):
        if kind not in KINDS:
            raise ValueError(f"unknown kind {kind!r} for field {key!r}")
        field = try_element_at("fields", lit(key))
        has_value = any_of(field[slot].isNotNull() for slot in SLOT_TYPES)
        is_mismatch = (field["kind"] != kind) & has_value
        on_mismatch = (
            raise_error(f"field {key!r} is not of kind {kind}") if strict else None
        )
        columns[key] = when(is_mismatch, on_mismatch).otherwise(
            field[SLOT_BY_COLUMN_TYPE[kind]]
        )
        mismatched_keys.append(when(is_mismatch, key))
    if not strict:
        columns["wrong_kind"] = array_compact(
            array(*mismatched_keys).cast("array<string>")
        )
    return points.withColumns(columns)


def describe_points(points: DataFrame) -> DataFrame:
    """Add each point's sorted ``tag_names`` and ``field_names``, plus ``field_kinds`` and ``has_fields``."""
    fields = sorted_entries("fields")
    return points.withColumns(
        {
            "tag_names": sort_array(map_keys("tags")),
            "field_names": fields["key"],
            "field_kinds": fields["value"]["kind"],
            "has_fields": size("fields") > 0,
        }
    )


def point_values(points: DataFrame) -> DataFrame:
    """Explode points into one row per tag or field, with ``column_name``, ``column_type`` and value slots.

    A row with no point, such as a malformed line, is kept as a single row with nulls in these columns.
    """
    tags = transform_values("tags", lambda _, value: field_value(TAG, value))
    entries = concat(map_entries(tags), map_entries("fields"))
    passthrough_cols = [
        quoted(name) for name in points.columns if name not in ("tags", "fields")
    ]
    return points.select(
        *passthrough_cols, explode_outer(entries).alias("_entry")
    ).selectExpr(
        *passthrough_cols,
        "_entry.key AS column_name",
        "_entry.value.kind AS column_type",
        *(f"_entry.value.{slot} AS {slot}" for slot in SLOT_TYPES),
    )


def count_points(points: DataFrame) -> DataFrame:
    """Count points per measurement, along with the tags, fields and points that cleaning would drop."""
    n_valid_fields = size(clean_fields())
    counts_df = evaluate_once(
        points.withColumn("is_addressable", _has_valid_measurement_and_unit(points)),
        dropped_tags=size("tags") - size(clean_tags()),
        all_fields=size("fields"),
        kept_fields=n_valid_fields,
    )
    has_fields = col("kept_fields") > 0
    return counts_df.groupBy(non_empty("measurement").alias("measurement")).agg(
        count("*").alias("n_points"),
        F.sum("dropped_tags").alias("dropped_tags"),
        (F.sum("all_fields") - F.sum("kept_fields")).alias("dropped_fields"),
        F.sum("kept_fields").alias("kept_fields"),
        count_if(~has_fields).alias("n_without_fields"),
        count_if(has_fields & col("is_addressable")).alias("n_writable"),
    )
