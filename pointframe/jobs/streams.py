"""Streaming jobs. Each processes the data that has arrived since its last run with the same ``output``.

Checkpoints are stored in ``<output>/progress``. If ``interval`` is set, the job runs continuously.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size, when, zeroifnull

from pointframe.functions.time import duration_ns, timestamp_ntz_to_nanos
from pointframe.functions.values import has_text, is_finite, non_empty
from pointframe.jobs.inputs import (
    LINE_ORIGIN_SCHEMA,
    MOTION_FIELDS,
    SENSOR_TAGS,
    TEMPERATURE_TAGS,
    UPLOAD_ORDER,
    UPLOAD_ORIGIN,
    arrival_ns,
    resolve_output_folder,
    read_input,
    create_seeded_database,
    to_sensor_table,
    stream_input,
    fill_missing_sample_times,
    with_upload_details,
)
from pointframe.model import TAG
from pointframe.operators.encode import encode_lines, encode_table
from pointframe.operators.rollup import summary_mean
from pointframe.operators.tables import as_table
from pointframe.plans.execution import repartition_if_small
from pointframe.sources.database import Database, create_database, scan_measurement
from pointframe.sources.line_files import count_row_occurrences, read_records
from pointframe.sources.push import Sender, dry_run
from pointframe.sources.store import Store, Table
from pointframe.streaming import rollups
from pointframe.streaming.batches import await_all
from pointframe.streaming.keyed import LatestRowStore, stream_deduplicated_rows
from pointframe.streaming.lines import (
    read_line_stream,
    stream_ingest,
    stream_lines,
    stream_table,
)
from pointframe.streaming.push import read_dead_letters, stream_push

SENSOR_COLUMNS = dict.fromkeys(("id", *SENSOR_TAGS), TAG) | dict.fromkeys(
    MOTION_FIELDS, "float"
)


def stream_export_points(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append new sensor readings to line files and return counts of the lines written so far."""
    output_dir = resolve_output_folder(spark, output)
    static_readings = read_input(spark, data_dir, "sensor_readings")
    readings = repartition_if_small(
        stream_input(spark, data_dir, "sensor_readings"), sized_like=static_readings
    )
    lines = encode_table(to_sensor_table(readings, data_dir), "sensor")
    await_all(
        stream_lines(lines, f"{output_dir}/lines", f"{output_dir}/progress", interval)
    )
    return count_row_occurrences(read_records(spark, f"{output_dir}/lines"))


def stream_ingest_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new lines with schema evolution and return ingestion statistics for each batch."""
    path = create_seeded_database(spark, data_dir, output)
    read_stream = partial(stream_input, spark, data_dir, "raw_lines")
    options = {
        "interval": interval,
        "undivided": read_stream() if files_per_batch else None,
    }
    lines = read_stream(files_per_batch)
    progress = f"{path}/progress"
    await_all(
        stream_ingest(lines, path, progress, col("time_unit"), arrival_ns(), **options)
    )
    database = Database(spark, path)
    stored = database.points(LINE_ORIGIN_SCHEMA).select(
        "batch_id", "time_ns", size("fields").alias("n_values")
    )
    rejected = database.rejects(LINE_ORIGIN_SCHEMA).select("batch_id", "outcome")
    return (
        stored.unionByName(rejected, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            count("time_ns").alias("n_stored"),
            count_if(col("outcome") == "malformed").alias("n_malformed"),
            count_if(col("outcome") == "conflict").alias("n_conflicts"),
            zeroifnull(F.sum("n_values")).alias("n_values"),
            F.max("time_ns").alias("last_time_ns"),
        )
    )


def follow_upload_folder(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    output: str | None = None,
    progress: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each file uploaded to ``folder`` once and return the outcome of every line processed so far.

    File names follow the ``ingest_upload_folder`` convention. Stored lines are returned in canonical form.
    """
    path = create_seeded_database(spark, data_dir, output)
    read_stream = partial(
        read_line_stream,
        spark,
        folder,
        describe=partial(with_upload_details, data_dir=data_dir),
    )
    options = {
        "order": UPLOAD_ORDER,
        "interval": interval,
        "undivided": read_stream() if files_per_batch else None,
    }
    progress = progress or f"{path}/progress"
    await_all(
        stream_ingest(
            read_stream(files_per_batch),
            path,
            progress,
            col("time_unit"),
            arrival_ns(),
            **options,
        )
    )

    database = Database(spark, path)
    stored = encode_lines(database.points(UPLOAD_ORIGIN)).selectExpr(
        *UPLOAD_ORDER, "'stored' AS outcome", "line"
    )
    outcome = when(col("readable"), col("outcome")).otherwise("unreadable")
    rejected = database.rejects(f"{UPLOAD_ORIGIN}, readable boolean, line string")
    return stored.union(rejected.select(*UPLOAD_ORDER, outcome, "line"))


def push_temperatures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    send: Sender = dry_run,
    database: str = "plant",
    progress: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Send new temperature samples to a remote database and return all dead-letter records so far."""
    path = resolve_output_folder(spark, output)
    static_samples = read_input(spark, data_dir, "temperatures")
    samples = fill_missing_sample_times(
        repartition_if_small(
            stream_input(spark, data_dir, "temperatures"), sized_like=static_samples
        )
    )
    lines = encode_table(
        as_table(samples, TEMPERATURE_TAGS, ["value"], "time_ns"), "temperature"
    )
    await_all(
        stream_push(
            lines,
            send,
            database,
            path,
            progress or f"{path}/progress",
            interval=interval,
        )
    )
    return read_dead_letters(spark, path)


def durable_sensor_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest readings and possibly invalid raw lines into one ``sensor`` table and summarize it by id.

    The table has a fixed schema, so lines with unknown columns are rejected. The two streams run
    concurrently, and the table can be queried while they run.
    """
    database = create_database(spark, resolve_output_folder(spark, output))
    database.commit([database.declare("sensor", SENSOR_COLUMNS)])
    path = database.path
    progress = progress or f"{database.path}/progress"
    readings_query = stream_table(
        stream_input(spark, data_dir, "sensor_readings"),
        lambda readings: to_sensor_table(readings, data_dir),
        path,
        "sensor",
        f"{progress}/readings",
        interval,
    )
    lines_query = stream_ingest(
        stream_input(spark, data_dir, "raw_lines"),
        path,
        f"{progress}/lines",
        col("time_unit"),
        arrival_ns(),
        measurement="sensor",
        add_columns=False,
        interval=interval,
    )
    await_all(readings_query, lines_query)
    return (
        scan_measurement(spark, path, "sensor")
        .groupBy("id")
        .agg(
            count("*").alias("n_points"),
            F.min("time_ns").alias("first_time_ns"),
            F.max("time_ns").alias("last_time_ns"),
            F.max("h_vel").alias("max_h_vel"),
        )
    )


def stream_downsample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: str = "1 hour",
    interval: str | None = None,
) -> DataFrame:
    """Maintain five-minute averages and maxima of the unit statistics, accepting rows up to ``lateness`` late.

    Lateness is measured against each row's own arrival time rather than a watermark, because one
    device with a fast clock would advance the watermark past all the others.
    """
    path = create_database(spark, resolve_output_folder(spark, output)).path
    target = "stat_downsampled"
    is_on_time = col("time_ns") >= arrival_ns() - duration_ns(lateness)
    stats = stream_input(spark, data_dir, "unit_stats").filter(
        is_on_time & (is_finite("avg_value") | is_finite("max_value"))
    )
    fields = ["avg_value", "max_value"]
    progress = f"{path}/progress"
    await_all(
        rollups.stream_rollup(
            stats, path, target, "5 minutes", fields, progress, interval=interval
        )
    )
    return scan_measurement(spark, path, target).selectExpr(
        "time_ns", "n_rows", "avg_avg_value AS avg_value", "max_max_value AS max_value"
    )


def stream_closed_buckets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append finalized hourly charge aggregates per battery pack, for consumers that cannot handle updates.

    The packs' clocks are accurate, so each bucket is finalized one hour after it ends. Reports that
    arrive after that are written to ``<output>/late``.
    """
    output_dir = resolve_output_folder(spark, output)
    field = "charge_percent"
    reports = (
        stream_input(spark, data_dir, "battery_readings", files_per_batch)
        .filter(has_text("pack_id") & is_finite(field))
        .withColumn("time_ns", timestamp_ntz_to_nanos("measured_at"))
    )
    hourly_buckets = rollups.FinalBuckets(
        reports, output_dir, "1 hour", [field], by=["pack_id"], lateness="1 hour"
    )
    hourly_buckets.follow(f"{output_dir}/progress", interval)
    charge_cols = summary_mean(field).alias("avg_percent"), col(f"max_{field}").alias(
        "max_percent"
    )
    return hourly_buckets.closed().select("pack_id", "time_ns", *charge_cols)


def stream_rollup_with_late_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly temperature aggregates per location, updating past buckets when late rows arrive."""
    path = create_database(spark, resolve_output_folder(spark, output)).path
    target = "temperature_hourly"
    samples = fill_missing_sample_times(
        stream_input(spark, data_dir, "temperatures")
    ).filter(is_finite("value"))
    normalized_samples = samples.withColumn("location", non_empty("location"))
    fields = ["value"]
    group_cols = ["location"]
    progress = f"{path}/progress"
    await_all(
        rollups.stream_rollup(
            normalized_samples,
            path,
            target,
            "1 hour",
            fields,
            progress,
            group_cols,
            interval,
        )
    )
    return scan_measurement(spark, path, target).selectExpr(
        "location", "time_ns", "count_value AS n_values", "avg_value", "max_value"
    )


def stream_latest_values(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of the latest charge reading for each battery pack."""
    path = resolve_output_folder(spark, output)
    time_ns = timestamp_ntz_to_nanos("measured_at").alias("time_ns")
    reports = (
        stream_input(spark, data_dir, "battery_readings")
        .filter(has_text("pack_id") & is_finite("charge_percent"))
        .select("pack_id", "report_id", time_ns, "vehicle", "charge_percent")
    )
    charge_store = LatestRowStore(
        path, "latest_charge", reports.schema, "pack_id", ["time_ns", "report_id"]
    )
    await_all(charge_store.follow(reports, f"{path}/progress", interval))
    return charge_store.read(spark)


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Store each temperature sample exactly once, deduplicating retried deliveries by ``sample_id``."""
    path = resolve_output_folder(spark, output)
    table = Table("samples", ["day"])
    samples = fill_missing_sample_times(
        stream_input(spark, data_dir, "temperatures")
    ).select("sample_id", "time_ns", "location", "region", "host", "value")
    await_all(
        stream_deduplicated_rows(
            samples, path, table, "sample_id", f"{path}/progress", interval
        )
    )
    return Store(spark, path).read(table, samples.schema)
