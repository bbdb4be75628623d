"""Jobs that convert, transform and inspect points and their timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    explode_outer,
    map_zip_with,
    size,
    struct,
)

from pointframe.functions.line_format import format_tags
from pointframe.functions.points import clean_tags
from pointframe.functions.time import datetime_nanos
from pointframe.functions.values import non_empty
from pointframe.jobs.inputs import (
    read_raw_points,
    read_input,
    with_call_options,
    with_call_tags,
)
from pointframe.model import SLOT_TYPES
from pointframe.operators import points
from pointframe.operators.tables import to_points
from pointframe.operators.times import date_bin, to_precision, with_time

RENAMES = {"app log": "logs", "Lab/Rig-1": "lab/rig-1", "lab/rig-1": "lab/rig-old"}
BUCKETS = {"second_start_ns": "1s", "five_minute_start_ns": "5m", "day_start_ns": "1d"}


def table_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the ``events`` table to points, and return one row per tag or field with its type."""
    events = read_input(spark, data_dir, "events")
    event_points = to_points(
        events,
        "events",
        tags=["event_type", "user_id"],
        fields=["event_id", "value", "props"],
        time=datetime_nanos("ts", events.schema["ts"].dataType),
        keep=["event_id"],
    )
    return points.point_values(event_points).select(
        "event_id",
        "measurement",
        "time_ns",
        "column_name",
        "column_type",
        "f",
        "i",
        "s",
    )


def rename_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``RENAMES`` to all points in a single pass, and flag points with no measurement name."""
    return points.rename_measurements(read_raw_points(spark, data_dir), RENAMES).select(
        "point_id",
        "measurement",
        "outcome",
        size("tags").alias("n_tags"),
        size("fields").alias("n_fields"),
    )


def edit_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set archive tags on all points, and drop the tags that identify a host or a request."""
    edited = points.edit_tags(
        read_raw_points(spark, data_dir),
        {"env": "archive", "region": "outer ring"},
        ["host", "trace"],
    )
    return edited.select(
        "point_id", explode_outer("tags").alias("tag_key", "tag_value")
    )


def edit_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set ``checked`` and ``revision`` on all points, reset ``gain``, mask ``code`` and drop two fields."""
    updates = {"checked": True, "revision": 2, "gain": 1.0, "code": "hidden"}
    edited = points.edit_fields(
        read_raw_points(spark, data_dir), updates, ["message", "v_bearing"]
    )
    fields = edited.select(
        "point_id", explode_outer("fields").alias("field_key", "field")
    )
    return fields.select(
        "point_id", "field_key", "field.kind", *(f"field.{slot}" for slot in SLOT_TYPES)
    )


def default_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the tags that each write call's defaults would add, override or remove."""
    tagged_points = with_call_tags(
        read_raw_points(spark, data_dir).withColumn("own_tags", clean_tags()), data_dir
    )
    tag_comparison = map_zip_with(
        "own_tags",
        clean_tags(),
        lambda _, old, new: struct(old.alias("own_value"), new.alias("new_value")),
    )
    tags = tagged_points.select(
        "point_id", explode(tag_comparison).alias("tag_key", "values")
    )
    return tags.select("point_id", "tag_key", "values.*").filter(
        "own_value IS DISTINCT FROM new_value"
    )


def order_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each point's tags as in its encoded line, with those in the write call's ``tag_order`` first."""
    points_with_order = with_call_options(
        read_raw_points(spark, data_dir), data_dir, "tag_order"
    )
    ordered = points.order_tags(points_with_order, col("tag_order"))
    return ordered.select("point_id", format_tags("ordered_tags").alias("tag_text"))


def clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw points and return one row per remaining tag or field."""
    values = points.point_values(points.clean_points(read_raw_points(spark, data_dir)))
    return values.select("point_id", "column_name", "column_type", *SLOT_TYPES)


def extract_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract commonly charted tags and fields into typed columns, and report type mismatches."""
    field_types = {
        "value": "float",
        "disk_free": "integer",
        "message": "string",
        "isActive": "boolean",
    }
    tags = ["location", "host"]
    extracted = points.extract_columns(
        read_raw_points(spark, data_dir), tags, field_types, strict=False
    )
    type_mismatches = non_empty(array_join("wrong_kind", ",")).alias("wrong_kind")
    return extracted.select(
        "point_id", *tags, *field_types, type_mismatches
    ).withColumnRenamed("isActive", "is_active")


def describe_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each point's tag names, field names and field types to inspect data with an unknown schema."""
    array_cols = ("tag_names", "field_names", "field_kinds")
    return points.describe_points(read_raw_points(spark, data_dir)).select(
        "point_id",
        *(array_join(name, "|", "null").alias(name) for name in array_cols),
        "has_fields",
    )


def count_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per measurement, and report what cleaning would drop before a write."""
    return points.count_points(read_raw_points(spark, data_dir))


def normalize_point_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each point's epoch value to exact nanoseconds, or report why it has no valid timestamp."""
    normalized = with_time(
        read_input(spark, data_dir, "raw_points"), "epoch", col("time_unit")
    )
    time_text = col("wide_time_ns").cast("string").alias("time_text")
    return normalized.select("point_id", "time_state", time_text, "time_ns")


def rescale_and_bin_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading's timestamp to coarser units, and add its bucket start for each of ``BUCKETS``."""
    readings = read_input(spark, data_dir, "sensor_readings").select(
        "reading_id", "time_ns"
    )
    for unit in ("us", "ms", "s"):
        readings = to_precision(readings, unit)
    for name, interval in BUCKETS.items():
        readings = date_bin(readings, interval, name)
    return readings
