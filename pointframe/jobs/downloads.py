"""Jobs that process columnar results from remote stores and local tables."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    lit,
    map_keys,
    sort_array,
    transform,
)

from pointframe.functions.points import entries_to_map, first_set_slot, sorted_entries
from pointframe.functions.values import non_empty
from pointframe.jobs.inputs import (
    MOTION_FIELDS,
    resolve_output_folder,
    read_input,
    require_unused_output_folder,
)
from pointframe.model import FIELD_ROLE_PREFIX, ROLE_KEY
from pointframe.operators.encode import encode_lines
from pointframe.operators.points import point_values, with_measurement
from pointframe.operators.results import (
    chunk_points,
    explode_chunk_values,
    map_batches,
    row_maps,
)
from pointframe.operators.tables import as_table
from pointframe.plans.execution import run_concurrently, repartition_if_small
from pointframe.plans.scratch import materialize, save
from pointframe.sources.columnar import (
    decode_payloads,
    profile_columns,
    read_arrow,
    save_tables,
    unreadable_payloads,
)
from pointframe.sources.line_files import write_lines
from pointframe.sources.remote import Fetcher, run_requests

QUERY_LANGUAGES = ("sql", "timeseries")
MAGNITUDES_SCHEMA = (
    "reading_id bigint, time_ns bigint, speed double, acceleration double, n_fields int"
)


def _read_downloaded_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads = read_input(spark, data_dir, "columnar_batches").select(
        "chunk_id", "payload"
    )
    return decode_payloads(repartition_if_small(payloads))


def load_download_folder(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load a folder of Arrow files with arbitrary schemas and profile the columns of each ``file``.

    Rows are saved as typed tables in ``<output>/tables``, one per schema. Unreadable files are
    listed in ``<output>/quarantine``.
    """
    return profile_columns(
        save_tables(
            read_arrow(spark, folder), resolve_output_folder(spark, output)
        ).chunks
    )


def extract_requested(
    spark: SparkSession, data_dir: str, fetch: Fetcher, output: str | None = None
) -> DataFrame:
    """Run all ``query_requests`` on a remote store, save the results as tables, and return the saved values.

    Requests that are invalid or have no readable response are listed in ``<output>/quarantine``.
    """
    requests = repartition_if_small(
        read_input(spark, data_dir, "query_requests")
    ).withColumns(
        {
            "db_name": coalesce(non_empty("db_name"), "client_db"),
            "language": coalesce("language", lit("sql")),
            "params": entries_to_map("params", first_set_slot),
        }
    )
    saved_tables = run_requests(
        requests.drop("client_db"),
        fetch,
        resolve_output_folder(spark, output),
        QUERY_LANGUAGES,
    )
    return point_values(chunk_points(saved_tables.read_back()))


def results_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurement, timestamp, tags and field names of each downloaded row."""
    tag_pairs = transform(
        sorted_entries("tags"), lambda tag: concat_ws("=", tag["key"], tag["value"])
    )
    return chunk_points(_read_downloaded_chunks(spark, data_dir)).select(
        "chunk_id",
        "row_no",
        "measurement",
        "time_ns",
        array_join(tag_pairs, "|").alias("tag_text"),
        array_join(sort_array(map_keys("fields")), "|").alias("field_names"),
    )


def coerce_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each downloaded value to the type declared by its column role and flag type mismatches."""
    return explode_chunk_values(_read_downloaded_chunks(spark, data_dir))


def copy_results_to_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    measurement: str = "imported",
) -> DataFrame:
    """Export downloaded rows as line protocol, using ``measurement`` for rows without one."""
    folder = require_unused_output_folder(spark, output)
    chunks = materialize(_read_downloaded_chunks(spark, data_dir), "chunks")
    measurement_col = coalesce(non_empty("measurement"), lit(measurement))
    lines = encode_lines(
        with_measurement(chunk_points(chunks), measurement_col)
    ).select("chunk_id", "row_no", "line")
    run_concurrently(
        spark,
        [
            partial(write_lines, lines, f"{folder}/lines"),
            partial(save, unreadable_payloads(chunks), f"{folder}/quarantine"),
        ],
    )
    return lines


def rows_as_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each battery report as a JSON record with sorted keys, preserving nulls."""
    reports = read_input(spark, data_dir, "battery_readings").withColumnRenamed(
        "measured_at", "time"
    )
    record_columns = sorted(set(reports.columns) - {"report_id", "received_at"})
    return row_maps(reports.select("report_id", *record_columns), keep=("report_id",))


def motion_magnitudes(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each row's speed and acceleration magnitudes and count its finite field values."""
    fields = {
        column.name: batch[column.name].to_numpy(zero_copy_only=False)
        for column in batch.schema
        if (column.metadata or {})
        .get(ROLE_KEY.encode(), b"")
        .decode()
        .startswith(FIELD_ROLE_PREFIX)
    }
    finite_masks = {name: np.isfinite(values) for name, values in fields.items()}

    def compute_magnitude(horizontal_field: str, vertical_field: str) -> pa.Array:
        magnitude = np.sqrt(fields[horizontal_field] ** 2 + fields[vertical_field] ** 2)
        return pa.array(
            magnitude,
            mask=~(finite_masks[horizontal_field] & finite_masks[vertical_field]),
        )

    return pa.record_batch(
        {
            "reading_id": batch["reading_id"],
            "time_ns": batch["time_ns"],
            "speed": compute_magnitude("h_vel", "v_vel"),
            "acceleration": compute_magnitude("h_accel", "v_accel"),
            "n_fields": np.sum(list(finite_masks.values()), axis=0, dtype=np.int32),
        }
    )


def columnar_user_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``motion_magnitudes``, which selects fields by their role metadata, to all readings."""
    readings = read_input(spark, data_dir, "sensor_readings")
    table = as_table(
        readings, ["sensor_id"], MOTION_FIELDS, "time_ns", keep=["reading_id"]
    )
    return map_batches(table, motion_magnitudes, MAGNITUDES_SCHEMA)
