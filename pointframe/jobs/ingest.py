"""Jobs that ingest lines, points and files into databases and report on rejected records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit, struct

from pointframe.functions.values import has_text
from pointframe.jobs.inputs import (
    LINE_ORIGIN_SCHEMA,
    UPLOAD_ORDER,
    UPLOAD_ORIGIN,
    arrival_ns,
    build_ingested_database,
    resolve_output_folder,
    read_parsed_lines,
    raw_lines,
    read_raw_points,
    read_input,
    create_seeded_database,
    with_call_options,
    with_call_tags,
    with_upload_details,
)
from pointframe.model import LINE_ORDER, SLOT_TYPES, TAG
from pointframe.operators import schema
from pointframe.operators.encode import encode_lines, with_encoded_lines
from pointframe.operators.parse import well_formed
from pointframe.operators.points import point_values, with_measurement
from pointframe.operators.results import result_points, row_maps
from pointframe.operators.sequential import replay_writes_in_order
from pointframe.operators.tables import select_typed_columns
from pointframe.plans.ordering import number_sorted_rows
from pointframe.plans.scratch import materialize
from pointframe.sources.database import Database, query_sql
from pointframe.sources.line_files import read_lines, split_bodies
from pointframe.sources.writer import (
    ingest_lines,
    ingest_routed,
    replay_rejects,
    write_validated,
    write_points,
)

VALUE_COLUMNS = ("measurement", "time_ns", "column_name", "column_type", *SLOT_TYPES)
_REJECTED_LINE_SCHEMA = f"{LINE_ORIGIN_SCHEMA}, line string"

MACHINE_COLUMNS = {
    "chip": "string",
    "cpu_load": "float",
    "disk_free": "integer",
    "hall": TAG,
    "host": TAG,
    "isActive": "boolean",
    "mem_total": "float",
    "rack": TAG,
    "region": TAG,
    "uptime": "uinteger",
}

MACHINES_IN_REGION_SQL = """
SELECT chip, disk_free, host, "isActive", mem_total, time
FROM machine
WHERE region = $region
ORDER BY time DESC, chip, disk_free, host, "isActive", mem_total
"""


def write_points_to_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all points with their write call's default tags and return every stored tag and field."""
    path = create_seeded_database(spark, data_dir, output)
    points = with_call_tags(read_raw_points(spark, data_dir), data_dir)
    write_points(points, path, now=arrival_ns(), order=["point_id"])
    stored_points = Database(spark, path).points("point_id bigint")
    return point_values(stored_points).select("point_id", *VALUE_COLUMNS)


def ingest_lines_partial(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all lines, allowing partial writes, and read each line's outcome from the database."""
    database = build_ingested_database(spark, data_dir, output)
    accepted = database.rows(LINE_ORIGIN_SCHEMA).select(
        *LINE_ORDER, lit("accepted").alias("outcome"), "measurement", "time_ns"
    )
    rejected = database.rejects(_REJECTED_LINE_SCHEMA).select(
        *LINE_ORDER,
        "outcome",
        "measurement",
        *schema.CONFLICT_COLUMNS,
        col("line").alias("original_line"),
        "error_message",
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def ingest_lines_atomic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each batch atomically and report its stored row count or first error."""
    database = build_ingested_database(spark, data_dir, output, accept_partial=False)
    lines = read_input(spark, data_dir, "raw_lines").filter(has_text("line"))
    input_counts = lines.groupBy("batch_id").agg(count("*").alias("n_lines"))
    stored_stats = (
        database.rows(LINE_ORIGIN_SCHEMA)
        .groupBy("batch_id")
        .agg(count("*").alias("stored_rows"), F.max("time_ns").alias("last_time_ns"))
    )
    errors = database.rejects(_REJECTED_LINE_SCHEMA).selectExpr(
        "batch_id",
        "line_number AS error_line_number",
        "outcome AS error_kind",
        "line AS original_line",
    )
    return (
        input_counts.join(stored_stats, "batch_id", "left")
        .join(errors, "batch_id", "left")
        .fillna(0, "stored_rows")
    )


def ingest_upload_folder(
    spark: SparkSession, data_dir: str, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest a folder of uploaded line protocol files and return every stored tag and field.

    Each file is named by its ``file_id``, the join key for its time unit and arrival time in
    ``line_files``. An unreadable file produces one rejected record, and none of its lines are stored.
    """
    path = create_seeded_database(spark, data_dir, output)
    lines = read_lines(
        spark, folder, describe=partial(with_upload_details, data_dir=data_dir)
    )
    ingest_lines(lines, path, col("time_unit"), now=arrival_ns(), order=UPLOAD_ORDER)
    return point_values(Database(spark, path).points(UPLOAD_ORIGIN)).select(
        *UPLOAD_ORDER, *VALUE_COLUMNS
    )


def ingest_by_batch_options(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each batch using its configured database and write mode, and summarize each stored table."""
    lines = with_call_options(
        raw_lines(spark, data_dir), data_dir, "db_name", "accept_partial"
    )
    databases = ingest_routed(
        lines, resolve_output_folder(spark, output), col("time_unit"), arrival_ns()
    )
    return (
        databases.rows("db_name string, batch_id bigint")
        .groupBy("db_name", "measurement")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("batch_id").alias("n_batches"),
            F.min("time_ns").alias("first_time_ns"),
            F.max("time_ns").alias("last_time_ns"),
        )
    )


def typed_write_and_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the sparse lines of measurement ``machine`` and read them back as one wide table."""
    path = create_seeded_database(spark, data_dir, output)
    # The prefix check is logically redundant, but is pushed down to the scan to avoid parsing other lines.
    is_machine = col("line").startswith("machine") & (col("measurement") == "machine")
    write_validated(read_parsed_lines(spark, data_dir).filter(is_machine), path)
    table = Database(spark, path).scan(
        "machine", origin=LINE_ORIGIN_SCHEMA, missing_ok=True
    )
    typed_table = select_typed_columns(
        table, MACHINE_COLUMNS, keep=[*LINE_ORDER, "time_ns"]
    )
    reordered_table = typed_table.select(
        *LINE_ORDER, *sorted([*MACHINE_COLUMNS, "time_ns"])
    )
    return reordered_table.withColumnRenamed("isActive", "is_active")


def ingest_and_query_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sql: str = MACHINES_IN_REGION_SQL,
    region: str = "upland",
) -> DataFrame:
    """Ingest all lines, query the ``machine`` table, and return numbered rows as JSON and line protocol.

    The query's ``time`` column has nanosecond precision.
    """
    database = build_ingested_database(spark, data_dir, output)
    missing_columns = (
        MACHINE_COLUMNS.keys() - database.scan("machine", missing_ok=True).columns
    )
    database.commit(
        [
            database.declare(
                "machine", {name: MACHINE_COLUMNS[name] for name in missing_columns}
            )
        ]
    )
    result = number_sorted_rows(
        query_sql(spark, database.path, sql, {"region": region}, exact_time=True)
    )
    records = row_maps(
        result.withColumn("row", struct("*")), keep=("row", "row_no")
    ).select("row.*", "record")
    points = with_measurement(
        result_points(records, keep=("row_no", "record")), "machine"
    )
    return with_encoded_lines(points).select("row_no", "time_ns", "record", "line")


def repair_and_replay_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all lines, then repair and replay those rejected only for integers in float columns.

    Returns every initially rejected line: in its stored form if ``repaired``, otherwise unchanged.
    """
    path = build_ingested_database(spark, data_dir, output).path
    repaired = encode_lines(replay_rejects(spark, path)).withColumn(
        "outcome", lit("repaired")
    )
    remaining_rejects = Database(spark, path).rejects(_REJECTED_LINE_SCHEMA)
    return repaired.unionByName(remaining_rejects, allowMissingColumns=True).select(
        *LINE_ORDER, "outcome", "line"
    )


def split_line_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split uploaded files into numbered lines, keeping multiline strings intact."""
    return split_bodies(
        read_input(spark, data_dir, "line_files").select("file_id", "payload")
    )


def parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines into one row per typed, unescaped tag or field. A malformed line yields a single row."""
    values = point_values(read_parsed_lines(spark, data_dir))
    return values.select(
        *LINE_ORDER, isnotnull("error_message").alias("malformed"), *VALUE_COLUMNS
    )


def infer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema that ingesting all lines would produce, with each column's first use and usage count."""
    known_columns = read_input(spark, data_dir, "known_columns")
    return schema.infer_columns(
        read_parsed_lines(spark, data_dir), known_columns
    ).select(
        "measurement",
        "column_name",
        "was_known",
        "column_type",
        col("first_use.batch_id").alias("first_batch_id"),
        col("first_use.line_number").alias("first_line_number"),
        "n_uses",
    )


def sequential_type_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which lines a store would accept if they were written sequentially."""
    known_columns = read_input(spark, data_dir, "known_columns")
    return replay_writes_in_order(
        well_formed(read_parsed_lines(spark, data_dir)), known_columns
    )


def type_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type conflicts per column, with counts of the lines, batches and writers involved."""
    column_usage = materialize(
        schema.aggregate_column_usage(
            read_parsed_lines(spark, data_dir), by=["batch_id"]
        ),
        "column-uses",
    )
    conflicts = schema.find_conflicting_usage(
        column_usage, read_input(spark, data_dir, "known_columns")
    )
    return (
        with_call_options(conflicts, data_dir, "writer")
        .groupBy("measurement", "column_name", "found_type", "expected_type")
        .agg(
            F.sum("n_uses").alias("n_lines"),
            count_distinct("batch_id").alias("n_batches"),
            count_distinct("writer").alias("n_writers"),
            F.min("batch_id").alias("first_batch_id"),
        )
    )
