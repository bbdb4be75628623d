"""Schema on write: the first use of a column determines its type, and later uses must match.

Types never widen, not even from integer to float. A schema is represented as a DataFrame of
(``measurement``, ``column_name``, ``column_type``). Points may carry an ``error_message`` from
parsing; those points are excluded from type inference and rejected as malformed.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    md5,
    min_by,
    posexplode,
    size,
    struct,
    to_json,
    transform_values,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from pointframe.functions.points import (
    clean_fields,
    clean_tags,
    field_value,
    key_error,
    point_shape,
    used_columns,
)
from pointframe.functions.time import Instant, instant_column
from pointframe.functions.values import has_text
from pointframe.model import FILE_ORDER, LINE_ORDER, INTEGER_KINDS
from pointframe.operators.times import time_state
from pointframe.plans.execution import evaluate_once
from pointframe.plans.joins import lookup_join
from pointframe.plans.scratch import materialize

COLUMN_KEY = ["measurement", "column_name"]
CONFLICT_COLUMNS = ("column_name", "expected_type", "found_type")
VALIDATION_COLUMNS = ("outcome", "error_message", *CONFLICT_COLUMNS)

# Temporary columns: the ID of a point's shape (its set of typed columns) and that shape's first type conflict.
SHAPE_ID, CONFLICT = "_shape_id", "_conflict"


def validate_points(
    points: DataFrame, now: Column | Instant | None = None
) -> DataFrame:
    """Clean points for writing, default missing timestamps to ``now``, and flag invalid points.

    Points with no remaining fields are dropped. Rows flagged by ``parse_lines`` keep their error.
    """
    state = time_state(points)
    error = coalesce(
        validation_error(points),
        when(~has_text("measurement"), "the point has no measurement"),
        when(state == "unknown_unit", "the time unit is unknown"),
        when(state == "too_large", "the time does not fit 64 bits of nanoseconds"),
        key_error(concat(map_keys("tags"), map_keys("fields"))),
    )
    input_time_ns = col("time_ns").try_cast("bigint")
    time_ns = when(state == "untimed", instant_column(now)).otherwise(input_time_ns)
    cleaned_df = evaluate_once(points, fields=clean_fields()).withColumn(
        "tags", clean_tags()
    )
    filtered_df = cleaned_df.filter(
        (size("fields") > 0) | validation_error(points).isNotNull()
    )
    return filtered_df.withColumns({"error_message": error, "time_ns": time_ns})


def write_order_columns(points: DataFrame) -> Sequence[str]:
    """Return the columns that define write order: batch or file and line number, else point ID, else time."""
    candidates = (LINE_ORDER, FILE_ORDER, ("point_id",))
    return next(
        (order for order in candidates if {*order} <= {*points.columns}), ("time_ns",)
    )


def aggregate_column_usage(
    points: DataFrame, order: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the usage count (``n_uses``) and first occurrence (``first_use``) of each column and type.

    Points are grouped by shape, which has low cardinality, and each shape yields one row per column.
    """
    valid_df = points.filter(validation_error(points).isNull()).withColumn(
        "shape", point_shape()
    )
    # A leading hash key lets the aggregate's sort distinguish shapes without comparing arrays.
    shapes_df = valid_df.groupBy(
        xxhash64("measurement", "shape"), *by, "measurement", "shape"
    ).agg(
        count("*").alias("n_uses"),
        F.min(struct(*(order or write_order_columns(points)))).alias("first_use"),
    )
    return shapes_df.select(
        *by, "measurement", inline(used_columns(col("shape"))), "n_uses", "first_use"
    )


def validation_error(points: DataFrame) -> Column:
    """Return each point's error message, or null if the point is valid or has not been validated."""
    has_error_column = "error_message" in points.columns
    return col("error_message") if has_error_column else lit(None).cast("string")


def infer_columns(
    points: DataFrame,
    known_columns: DataFrame | None = None,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Infer the points' schema. Types in ``known_columns`` take precedence; first use determines the rest.

    The first point to use a column sets its type, even if it conflicts in another column. Each row also
    has ``first_use`` (a struct of the ``order`` columns), ``n_uses``, ``has_conflicts`` and ``was_known``.
    """
    return _resolve_schema(aggregate_column_usage(points, order), known_columns)


def find_conflicting_usage(
    usage_df: DataFrame, known_columns: DataFrame | None = None
) -> DataFrame:
    """Return the ``aggregate_column_usage`` rows whose ``found_type`` differs from the ``expected_type``."""
    schema_df = _resolve_schema(usage_df, known_columns)
    expected_df = schema_df.select(
        *COLUMN_KEY, col("column_type").alias("expected_type")
    )
    found_df = usage_df.withColumnRenamed("column_type", "found_type")
    joined_df = lookup_join(found_df, materialize(expected_df, "types"), COLUMN_KEY)
    return joined_df.filter(col("found_type") != col("expected_type"))


def _resolve_schema(usage_df: DataFrame, known_columns: DataFrame | None) -> DataFrame:
    first_usage = F.min(struct("first_use", "column_type")).alias("first")
    has_mixed_types = (F.min("column_type") != F.max("column_type")).alias(
        "has_conflicts"
    )
    inferred_df = (
        usage_df.groupBy(*COLUMN_KEY)
        .agg(first_usage, F.sum("n_uses").alias("n_uses"), has_mixed_types)
        .select(*COLUMN_KEY, "first.*", "n_uses", "has_conflicts")
    )
    if known_columns is None:
        return inferred_df.withColumn("was_known", lit(False))
    known_types_df = known_columns.select(
        *COLUMN_KEY, col("column_type").alias("known_type")
    )
    has_conflicts = col("has_conflicts") | (col("column_type") != col("known_type"))
    return inferred_df.join(known_types_df, COLUMN_KEY, "full").select(
        *COLUMN_KEY,
        "first_use",
        coalesce("known_type", "column_type").alias("column_type"),
        zeroifnull("n_uses").alias("n_uses"),
        has_conflicts.eqNullSafe(True).alias("has_conflicts"),
        isnotnull("known_type").alias("was_known"),
    )


def with_shape_id(
    points: DataFrame, table_key: Sequence[str] = ("measurement",)
) -> DataFrame:
    """Add a hash of each point's table, keys and kinds, so types are checked once per distinct shape."""
    return points.withColumn(
        SHAPE_ID, unhex(md5(to_json(struct(*table_key, point_shape()))))
    )


def explode_shape_columns(
    points: DataFrame, order: Sequence[str], table_key: Sequence[str] = ("measurement",)
) -> DataFrame:
    """Return ``position``, ``column_name`` and ``found_type`` for each column of each ``with_shape_id`` shape.

    Tags come before fields. ``first_use`` holds the ``order`` columns of the shape's first point.
    """
    valid_df = points.filter(validation_error(points).isNull())
    sample = first(struct(*table_key, point_shape().alias("shape"))).alias("sample")
    shapes_df = valid_df.groupBy(SHAPE_ID).agg(
        F.min(struct(*order)).alias("first_use"), sample
    )
    usage_df = shapes_df.select(
        "*", posexplode(used_columns(col("sample.shape"))).alias("position", "use")
    )
    keys = (f"sample.{name}" for name in table_key)
    return usage_df.selectExpr(
        SHAPE_ID,
        "first_use",
        *keys,
        "position",
        "use.column_name",
        "use.column_type AS found_type",
    )


def first_conflict() -> Column:
    """Aggregate ``explode_shape_columns`` rows, joined to their ``column_type``, to the first type mismatch."""
    details = struct(
        "column_name", col("column_type").alias("expected_type"), "found_type"
    )
    return array_min(
        collect_list(when(~col("found_type").eqNullSafe(col("column_type")), details))
    )


def _with_shape_aggregate(
    points: DataFrame, schema_df: DataFrame, agg_expr: Column
) -> DataFrame:
    """Add an aggregate over the columns of each point's shape and their expected types."""
    keyed_df = with_shape_id(points)
    typed_df = explode_shape_columns(keyed_df, ["measurement"]).join(
        schema_df.select(*COLUMN_KEY, "column_type"), COLUMN_KEY, "left"
    )
    return lookup_join(
        keyed_df,
        materialize(typed_df.groupBy(SHAPE_ID).agg(agg_expr), "shapes"),
        SHAPE_ID,
    ).drop(SHAPE_ID)


def partial_write(
    points: DataFrame, schema_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split points into (accepted, rejected), validating each point independently.

    A rejected point's ``outcome`` is ``malformed`` or ``conflict``. A conflict reports the first
    mismatched column in name order, with both types. A column missing from ``schema_df`` is also
    a conflict, so a schema can disallow new columns.
    """
    return split_valid_and_rejected(
        _with_shape_aggregate(points, schema_df, first_conflict().alias(CONFLICT))
    )


def split_valid_and_rejected(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split points as ``partial_write`` does, when they already carry their shape's ``first_conflict``."""
    checked_df = checked_df.withColumn("error_message", validation_error(checked_df))
    is_valid = isnull("error_message") & isnull(CONFLICT)
    rejected_df = checked_df.filter(~is_valid).withColumns(_validation_columns())
    return checked_df.filter(is_valid).drop(
        CONFLICT, "error_message"
    ), rejected_df.drop(CONFLICT)


@cache
def _validation_columns() -> dict[str, Column]:
    details = {name: col(CONFLICT)[name] for name in CONFLICT_COLUMNS}
    message = format_string(
        "invalid column type for column '%s', expected %s, got %s",
        details["column_name"],
        coalesce(details["expected_type"], lit("no such column")),
        details["found_type"],
    )
    return {
        "outcome": when(isnull("error_message"), "conflict").otherwise("malformed"),
        "error_message": coalesce("error_message", message),
        **details,
    }


def atomic_write(
    points: DataFrame,
    schema_df: DataFrame,
    order: Sequence[str] | None = None,
    accept_partial: bool | Column = False,
) -> tuple[DataFrame, DataFrame]:
    """Split points into (accepted, rejected), rejecting a whole batch if any of its points is invalid.

    The first ``order`` column identifies the batch. A failed batch yields one rejected row, for its
    first invalid point. Batches where ``accept_partial`` is true or null are validated point by point.
    """
    return reject_batches(
        *partial_write(points, schema_df),
        order or write_order_columns(points),
        accept_partial,
    )


def reject_batches(
    valid_df: DataFrame,
    rejected_df: DataFrame,
    order: Sequence[str],
    accept_partial: bool | Column,
) -> tuple[DataFrame, DataFrame]:
    """Apply the batch-level rejection of ``atomic_write`` to the result of ``partial_write``."""
    if len(order) < 2:
        raise ValueError(
            "an atomic write needs an order of a batch column and a place in the batch"
        )
    is_partial = coalesce(lit(accept_partial), lit(True))
    first_rejected = min_by(struct("*"), struct(*order)).alias("first")
    first_errors_df = materialize(
        rejected_df.filter(~is_partial)
        .groupBy(order[0])
        .agg(first_rejected)
        .select("first.*"),
        "failed-batches",
    )
    accepted_df = lookup_join(
        valid_df, first_errors_df.select(order[0]), order[0], "anti"
    )
    return accepted_df, first_errors_df.unionByName(rejected_df.filter(is_partial))


def widen_integers(points: DataFrame, schema_df: DataFrame) -> DataFrame:
    """Cast integer values written to float columns to the nearest float."""
    needs_widening = col("found_type").isin(*INTEGER_KINDS) & (
        col("column_type") == "float"
    )

    def widen_field(key: Column, field: Column) -> Column:
        return when(
            array_contains("_misfits", key), field_value("float", field["i"])
        ).otherwise(field)

    columns_to_widen = collect_list(when(needs_widening, col("column_name")))
    flagged_df = _with_shape_aggregate(
        points, schema_df, columns_to_widen.alias("_misfits")
    )
    return flagged_df.withColumn(
        "fields", transform_values("fields", widen_field)
    ).drop("_misfits")
