"""Job input tables, and the readers and transformations shared across jobs.

Timestamps are timezone-naive UTC, and ``received_at`` is a row's arrival time. Device tables have
at-least-once delivery: rows with the same id are duplicates. Measured values may be null, NaN or infinite.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_extract, size, when

from pointframe.filesystem import HadoopFolder
from pointframe.functions.points import entries_to_map
from pointframe.functions.time import timestamp_ntz_to_nanos
from pointframe.functions.values import non_empty
from pointframe.operators.parse import parse_lines
from pointframe.operators.points import default_tags, from_entry_lists
from pointframe.operators.tables import as_table
from pointframe.operators.times import with_time
from pointframe.plans.execution import estimated_bytes, repartition_if_small
from pointframe.plans.joins import broadcast_if_small, lookup_join
from pointframe.plans.scratch import scratch_path
from pointframe.sources.database import Database, create_database
from pointframe.sources.store import WriteId
from pointframe.sources.writer import ingest_lines

# The inputs are complete up to this timestamp. Jobs use it as the default current time.
NOW = "2025-03-15 00:00"

MOTION_FIELDS = ("h_accel", "h_vel", "h_bearing", "v_accel", "v_vel", "v_bearing")
SENSOR_TAGS = ("location", "model", "name")
TEMPERATURE_TAGS = ("location", "region", "host")
LINE_ORIGIN_SCHEMA = "batch_id bigint, line_number bigint"
UPLOAD_ORDER = ("file_id", "line_number")
UPLOAD_ORIGIN = "file_id bigint, line_number bigint"

_STRING_ENTRIES_TYPE = "array<struct<key: string, value: string>>"
_FIELD_ENTRIES_TYPE = (
    "array<struct<key: string, f: double, i: bigint, s: string, b: boolean>>"
)
_RECEIVED_AT_DDL = "received_at timestamp_ntz"
SCHEMAS = {
    "sensor_readings": f"""
        reading_id bigint, sensor_id bigint, time_ns bigint, {_RECEIVED_AT_DDL},
        {", ".join(f"{field} double" for field in MOTION_FIELDS)}""",
    "temperatures": f"""
        sample_id bigint, location string, region string, host string, value double,
        time_ns bigint, {_RECEIVED_AT_DDL}""",
    "unit_stats": f"""
        stat_id bigint, unit string, avg_value double, max_value double, time_ns bigint,
        {_RECEIVED_AT_DDL}""",
    "battery_readings": f"""
        report_id bigint, pack_id string, vehicle string, empty_cells int, total_cells int,
        charge_percent double, measured_at timestamp_ntz, {_RECEIVED_AT_DDL}""",
    "sensors": "sensor_id bigint, name string, model string, location string",
    "raw_points": f"""
        point_id bigint, batch_id bigint, measurement string, tags {_STRING_ENTRIES_TYPE},
        fields {_FIELD_ENTRIES_TYPE}, epoch decimal(23,3), time_unit string, {_RECEIVED_AT_DDL}""",
    "raw_lines": f"batch_id bigint, line_number bigint, line string, time_unit string, {_RECEIVED_AT_DDL}",
    "write_batches": f"""
        batch_id bigint, writer string, client_db string, client_tags {_STRING_ENTRIES_TYPE}, db_name string,
        accept_partial boolean, gzip_threshold int, default_tags {_STRING_ENTRIES_TYPE},
        tag_order array<string>, {_RECEIVED_AT_DDL}""",
    "write_responses": f"""
        batch_id bigint, attempt int, status int, headers {_STRING_ENTRIES_TYPE}, body string,
        responded_at timestamp_ntz""",
    "line_files": f"file_id bigint, payload binary, time_unit string, {_RECEIVED_AT_DDL}",
    "columnar_batches": f"chunk_id bigint, payload binary, {_RECEIVED_AT_DDL}",
    "known_columns": "measurement string, column_name string, column_type string",
    "query_requests": f"""
        request_id bigint, db_name string, client_db string, language string, query_text string,
        params {_FIELD_ENTRIES_TYPE}, measurement_column string""",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<name>.parquet``, inferring the schema if it is not in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream. By default, each micro-batch processes all available files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source only accepts a single file if its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, or a new scratch path if it is None."""
    return scratch_path(spark, "job") if output is None else output


def require_unused_output_folder(spark: SparkSession, output: str | None) -> str:
    """Like ``resolve_output_folder``, but fail on a non-empty folder so that a rerun cannot duplicate output."""
    return HadoopFolder(spark, resolve_output_folder(spark, output)).require_empty()


def create_seeded_database(
    spark: SparkSession, data_dir: str, output: str | None
) -> str:
    """Create a database in ``output`` with column types fixed by ``known_columns``, and return its path."""
    known_columns = read_input(spark, data_dir, "known_columns")
    return create_database(
        spark, resolve_output_folder(spark, output), known_columns
    ).path


def arrival_ns() -> Column:
    """Return ``received_at`` as epoch nanoseconds."""
    return timestamp_ntz_to_nanos("received_at")


def fill_missing_sample_times(temperatures: DataFrame) -> DataFrame:
    """Fill null ``time_ns`` values in temperature samples with the arrival time."""
    return temperatures.withColumn("time_ns", coalesce("time_ns", arrival_ns()))


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with the ``raw_points`` schema as uncleaned points."""
    raw_df = repartition_if_small(
        spark.read.schema(SCHEMAS["raw_points"]).parquet(path)
    )
    return with_time(from_entry_lists(raw_df), "epoch", col("time_unit"))


def read_raw_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the points submitted by applications, without cleaning them."""
    return read_points(spark, f"{data_dir}/raw_points.parquet")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated lines, repartitioning small inputs to parallelize parsing."""
    return repartition_if_small(read_input(spark, data_dir, "raw_lines"))


def read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line using its ``time_unit``, defaulting missing timestamps to the arrival time."""
    return parse_lines(raw_lines(spark, data_dir), col("time_unit"), arrival_ns())


def build_ingested_database(
    spark: SparkSession, data_dir: str, output: str | None, accept_partial: bool = True
) -> Database:
    """Create a seeded database and ingest all raw lines into it. Idempotent for the same input."""
    path = create_seeded_database(spark, data_dir, output)
    lines = raw_lines(spark, data_dir)
    write_id = WriteId("\n".join(sorted(lines.inputFiles())), estimated_bytes(lines))
    ingest_lines(
        lines, path, col("time_unit"), accept_partial, arrival_ns(), write_id=write_id
    )
    return Database(spark, path)


def with_sensor_tags(df: DataFrame, data_dir: str, *tags: str) -> DataFrame:
    """Join tags from the sensor registry. A tag is null if it is empty or the sensor is not registered."""
    sensors = read_input(df.sparkSession, data_dir, "sensors")
    registry = sensors.select("sensor_id", *(non_empty(tag).alias(tag) for tag in tags))
    return lookup_join(df, registry, "sensor_id")


def to_sensor_table(readings: DataFrame, data_dir: str) -> DataFrame:
    """Convert sensor readings to the ``sensor`` measurement table."""
    tags = {"id": "sensor_id"} | {tag: tag for tag in SENSOR_TAGS}
    return as_table(
        with_sensor_tags(readings, data_dir, *SENSOR_TAGS),
        tags,
        MOTION_FIELDS,
        "time_ns",
    )


def read_call_options(spark: SparkSession, data_dir: str, *options: str) -> DataFrame:
    """Read write call options keyed by ``batch_id``, falling back to the client's defaults, then to null."""
    tag_entries = when(size("default_tags") > 0, col("default_tags")).otherwise(
        col("client_tags")
    )
    resolved_options = {
        "db_name": coalesce(non_empty("db_name"), non_empty("client_db")),
        "default_tags": entries_to_map(tag_entries),
        "writer": non_empty("writer"),
    }
    return (
        read_input(spark, data_dir, "write_batches")
        .withColumns(resolved_options)
        .select("batch_id", *options)
    )


def with_call_options(df: DataFrame, data_dir: str, *options: str) -> DataFrame:
    """Join options from ``read_call_options`` onto ``df``, which may be heavily skewed on ``batch_id``."""
    return lookup_join(
        df, read_call_options(df.sparkSession, data_dir, *options), "batch_id"
    )


def with_upload_details(files: DataFrame, data_dir: str) -> DataFrame:
    """Extract ``file_id`` from the ``file`` path, and join the time unit and arrival time from ``line_files``."""
    file_id = regexp_extract("file", r"/(-?[0-9]+)[^/]*$", 1).try_cast("bigint")
    uploads = read_input(files.sparkSession, data_dir, "line_files").drop("payload")
    return files.withColumn("file_id", file_id).join(
        broadcast_if_small(uploads), "file_id", "left"
    )


def with_call_tags(points: DataFrame, data_dir: str, *options: str) -> DataFrame:
    """Apply each write call's default tags to its points, and add the requested call options as columns."""
    joined = with_call_options(points, data_dir, "default_tags", *options)
    return default_tags(joined, col("default_tags")).drop("default_tags")
