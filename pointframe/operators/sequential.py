"""Simulate sequential writes, where only accepted points determine column types.

The semantics are sequential, but few points affect the schema. A point is accepted if and only if
it matches the *final* types, and only the first point of each shape (set of typed columns) can
set a type. The final types are therefore resolved from the distinct shapes, and all points are
then validated against them in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    inline,
    isnotnull,
    isnull,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from pointframe.model import LINE_ORDER
from pointframe.operators.schema import (
    COLUMN_KEY,
    SHAPE_ID,
    explode_shape_columns,
    with_shape_id,
)
from pointframe.plans.joins import lookup_join
from pointframe.plans.scratch import materialize

SHAPES_PER_PASS = 500


def replay_writes_in_order(
    points: DataFrame,
    known_columns: DataFrame,
    order: Sequence[str] = LINE_ORDER,
    shapes_per_pass: int = SHAPES_PER_PASS,
) -> DataFrame:
    """Return each point's ``order`` columns, ``measurement``, ``accepted`` and ``n_new_columns``.

    Only *conflicting* columns, those used with several types, can make one shape depend on
    another. Each pass resolves a measurement's earliest ``shapes_per_pass`` shapes with such columns.
    This limit bounds task memory and never changes the result.
    """
    keyed_df = materialize(
        with_shape_id(points).select(SHAPE_ID, "measurement", "tags", "fields", *order),
        "points",
    )
    usage_df = materialize(
        explode_shape_columns(keyed_df, order).drop("position"), "shapes"
    )
    types_df = known_columns = known_columns.select(*COLUMN_KEY, "column_type")
    while True:
        unresolved_df = materialize(
            _get_unresolved_shapes(usage_df, types_df), "open-shapes"
        )
        types_df = materialize(
            types_df.unionByName(_resolve_column_types(unresolved_df, shapes_per_pass)),
            "types",
        )
        backlog_df = (
            unresolved_df.groupBy("measurement")
            .count()
            .filter(col("count") > shapes_per_pass)
        )
        if backlog_df.isEmpty():
            break

    compatible_df = materialize(
        _filter_compatible_claims(usage_df, types_df), "accepted-shapes"
    )
    first_shapes_df = compatible_df.groupBy(*COLUMN_KEY).agg(
        min_by(SHAPE_ID, "first_use").alias(SHAPE_ID)
    )
    new_column_counts_df = (
        first_shapes_df.join(known_columns, COLUMN_KEY, "anti")
        .groupBy(SHAPE_ID)
        .count()
    )
    accepted_df = (
        compatible_df.select(SHAPE_ID, "first_use")
        .distinct()
        .join(new_column_counts_df, SHAPE_ID, "left")
    )
    n_new_columns = when(col("first_use") == struct(*order), col("count"))
    return lookup_join(keyed_df, materialize(accepted_df, "verdicts"), SHAPE_ID).select(
        *order,
        "measurement",
        isnotnull("first_use").alias("accepted"),
        zeroifnull(n_new_columns).cast("int").alias("n_new_columns"),
    )


def _filter_compatible_claims(usage_df: DataFrame, types_df: DataFrame) -> DataFrame:
    """Return the usage rows of shapes compatible with all resolved types, adding ``column_type`` where known."""
    n_conflicts = count_if(col("found_type") != col("column_type")).over(
        Window.partitionBy(SHAPE_ID)
    )
    return (
        usage_df.join(types_df, COLUMN_KEY, "left")
        .withColumn("contradicted", n_conflicts)
        .filter("contradicted = 0")
    )


def _get_unresolved_shapes(usage_df: DataFrame, types_df: DataFrame) -> DataFrame:
    """Return the shapes that could still be accepted, reduced to their conflicting columns and deduplicated."""
    unresolved_df = _filter_compatible_claims(usage_df, types_df).filter(
        isnull("column_type")
    )
    has_mixed_types = (F.min("found_type") != F.max("found_type")).alias("is_disputed")
    conflicting_df = (
        unresolved_df.groupBy(*COLUMN_KEY).agg(has_mixed_types).filter("is_disputed")
    )
    shape = sort_array(
        collect_list(struct("column_name", col("found_type").alias("column_type")))
    )
    return (
        unresolved_df.join(conflicting_df, COLUMN_KEY, "semi")
        .groupBy("measurement", SHAPE_ID, "first_use")
        .agg(shape.alias("shape"))
        .groupBy("measurement", "shape")
        .agg(F.min("first_use").alias("position"))
    )


def _resolve_column_types(unresolved_df: DataFrame, limit: int) -> DataFrame:
    """Process each measurement's earliest unresolved shapes in order and return the types they set."""
    row_number = F.row_number().over(
        Window.partitionBy("measurement").orderBy("position")
    )
    queues_df = (
        unresolved_df.withColumn("place", row_number)
        .filter(col("place") <= limit)
        .groupBy("measurement")
        .agg(sort_array(collect_list(struct("place", "shape"))).alias("queue"))
    )

    def merge_shape(resolved_types: Column, shape: Column) -> Column:
        def has_conflict(candidate: Column) -> Column:
            return exists(
                resolved_types,
                lambda existing: (existing["column_name"] == candidate["column_name"])
                & (existing["column_type"] != candidate["column_type"]),
            )

        new_types = F.filter(
            shape,
            lambda c: ~array_contains(resolved_types["column_name"], c["column_name"]),
        )
        return when(exists(shape, has_conflict), resolved_types).otherwise(
            concat(resolved_types, new_types)
        )

    initial_types = array().cast(unresolved_df.schema["shape"].dataType.simpleString())
    return queues_df.select(
        "measurement", inline(aggregate("queue.shape", initial_types, merge_shape))
    )
